"""A Kinesis data source (format ``kinesis``) for streaming reads and for publishing.

Reading
    The offset of a query holds the last sequence number read of each shard.  A
    micro-batch reads every shard from there to a record that arrived just now,
    so each record is in one batch only, however late it became readable, and a
    batch that is run again holds the same records.  Shards are listed anew for
    each batch.  One that a split or merge opened is read from its first record,
    by the task that reads what is left of its parents, after them.  A restarted
    query goes on at the saved numbers.  The planner sees a few records of a
    shard at most, to learn where a batch ends; a task holds one page at a time.

Writing
    Rows of ``stream_name``, ``partition_key`` and ``data`` are put in batches
    (at least once: a retried task puts its batches again).

The API client is ``boto3``, which has to be installed.
"""

from __future__ import annotations

import datetime as dt
import itertools
import time
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceStreamReader, DataSourceStreamWriter,
                                    DataSourceWriter, InputPartition, WriterCommitMessage)

from brewflow.schemas import KINESIS_RECORD_SCHEMA
from brewflow.session import ship_package

FORMAT = "kinesis"
#: A batch ends at a record that arrived no longer ago than this, if there is one.
RECENT = dt.timedelta(seconds=1)
#: The service keeps records for a year at most.
KEPT = dt.timedelta(days=365)
#: What one put request may hold; the service takes 500 records and 5 MB.
PUT_RECORDS = 500
PUT_BYTES = 4_000_000
PUT_ATTEMPTS = 10


def connect(options):
    """The Kinesis API; a throttled call waits and tries again."""
    import boto3
    from botocore.config import Config

    return boto3.client("kinesis", region_name=options.get("region", "us-east-1"),
                        config=Config(retries={"mode": "adaptive", "max_attempts": 20}))


# ----------------------------------------------------------------- reading

class ShardSpans(InputPartition):
    """What a batch reads of related shards: (shard, after, until), parents first.

    ``after`` and ``until`` are sequence numbers; ``after`` is empty for a shard's
    first record, or ``@`` and a time for the first one that arrived from then on.
    """

    def __init__(self, spans: list[tuple[str, str, str]]):
        self.spans = spans


def list_shards(api, stream: str) -> dict[str, dict]:
    """Every shard that still holds records, open or closed, by its id."""
    page = api.list_shards(StreamName=stream)
    shards = list(page["Shards"])
    while page.get("NextToken"):
        page = api.list_shards(NextToken=page["NextToken"])
        shards += page["Shards"]
    return {shard["ShardId"]: shard for shard in shards}


def parents(shard: dict) -> list[str]:
    return [shard[name] for name in ("ParentShardId", "AdjacentParentShardId") if shard.get(name)]


def records_from(api, stream: str, shard: str, after: str, limit: int = 10_000) -> Iterator[dict]:
    """A shard's records after a position (see ``ShardSpans``), up to the newest."""
    if after.startswith("@"):
        place = {"ShardIteratorType": "AT_TIMESTAMP", "Timestamp": dt.datetime.fromisoformat(after[1:])}
    elif after:
        place = {"ShardIteratorType": "AFTER_SEQUENCE_NUMBER", "StartingSequenceNumber": after}
    else:
        place = {"ShardIteratorType": "TRIM_HORIZON"}
    iterator = api.get_shard_iterator(StreamName=stream, ShardId=shard, **place)["ShardIterator"]
    while iterator:
        page = api.get_records(ShardIterator=iterator, Limit=limit)
        yield from page["Records"]
        if page.get("MillisBehindLatest") == 0:
            return
        iterator = page.get("NextShardIterator")


def read_spans(api, stream: str, spans: list[tuple[str, str, str]]) -> Iterator[tuple]:
    """The records of these spans, one shard after the other."""
    for shard, after, until in spans:
        for record in records_from(api, stream, shard, after):
            if int(record["SequenceNumber"]) > int(until):
                break
            arrived = record["ApproximateArrivalTimestamp"].astimezone(dt.timezone.utc)
            yield (stream, shard, record["SequenceNumber"], record["PartitionKey"], record["Data"],
                   arrived.replace(tzinfo=None))


def newest(api, stream: str, shard: dict, now: dt.datetime, since: dt.datetime) -> str | None:
    """A sequence number up to which a shard can be read now; None if no record
    arrived from ``since`` on.

    A busy shard gives the first record of the last second.  For a quiet one, ever
    longer times back are looked at until they hold a record; the last one counts.
    """
    if ending := shard["SequenceNumberRange"].get("EndingSequenceNumber"):
        return ending
    at, last = max(now - RECENT, since), None
    for last in records_from(api, stream, shard["ShardId"], f"@{at.isoformat()}", limit=1):
        break
    while last is None and at > since:
        at = max(now - (now - at) * 4, since)
        for last in records_from(api, stream, shard["ShardId"], f"@{at.isoformat()}"):
            pass
    return last and last["SequenceNumber"]


def families(shards: dict[str, dict], wanted: set[str]) -> list[list[str]]:
    """``wanted`` shards by relationship, each family with parents before children."""
    family = {shard: [shard] for shard in wanted}
    # A child's id is greater than its parents'.
    for child in sorted(wanted):
        for parent in parents(shards[child]):
            if parent in family and family[parent] is not family[child]:
                joined = sorted(family[parent] + family[child])
                family |= dict.fromkeys(joined, joined)
    return [members for shard, members in sorted(family.items()) if members[0] == shard]


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


class KinesisStreamReader(DataSourceStreamReader):
    def __init__(self, options, api=connect, now=utc_now):
        self.options, self.api, self.now = options, api, now
        self.stream = options["streamName"]
        self.known: dict[str, str] = {}

    def initialOffset(self) -> dict:
        start, now = self.options.get("startTimestamp"), self.now()
        if start:
            now = min(now, dt.datetime.fromisoformat(start).replace(tzinfo=dt.timezone.utc))
        self.known = dict.fromkeys(list_shards(self.api(self.options), self.stream), f"@{now.isoformat()}")
        return self.known

    def latestOffset(self) -> dict:
        api, now, latest = self.api(self.options), self.now(), {}
        for name, shard in list_shards(api, self.stream).items():
            known = self.known.get(name, "")
            since = dt.datetime.fromisoformat(known[1:]) if known.startswith("@") else now - KEPT
            last = newest(api, self.stream, shard, now, since)
            # Arrival times may be out of order, but a position never moves back.
            if last is None or known.isdigit() and int(known) > int(last):
                last = known
            if last:
                latest[name] = last
        self.known = latest
        return latest

    def partitions(self, start: dict, end: dict) -> list[ShardSpans]:
        self.known = self.known or end
        wanted = {shard for shard, last in end.items() if start.get(shard) != last}
        shards = list_shards(self.api(self.options), self.stream) if wanted else {}
        return [ShardSpans([(shard, start.get(shard, ""), end[shard]) for shard in family])
                for family in families(shards, wanted & {*shards})]

    def read(self, partition: ShardSpans) -> Iterator[tuple]:
        return read_spans(self.api(self.options), self.stream, partition.spans)


# ----------------------------------------------------------------- writing

def put(api, stream: str, entries: list[dict]) -> None:
    """Put entries to a stream; those it refuses are tried again after a growing pause."""
    for attempt in range(PUT_ATTEMPTS):
        results = api.put_records(StreamName=stream, Records=entries)["Records"]
        entries = [entry for entry, result in zip(entries, results) if "ErrorCode" in result]
        if not entries:
            return
        time.sleep(min(0.1 * 2 ** attempt, 10))
    raise RuntimeError(f"{stream} refused {len(entries)} records {PUT_ATTEMPTS} times")


def put_rows(api, rows: Iterator) -> None:
    """Put rows in batches, each to the stream that its rows name."""
    waiting: dict[str, list[dict]] = {}
    sizes: dict[str, int] = {}
    for row in rows:
        stream = row["stream_name"]
        entry = {"Data": bytes(row["data"]), "PartitionKey": row["partition_key"]}
        size = len(entry["Data"]) + len(entry["PartitionKey"].encode())
        batch = waiting.setdefault(stream, [])
        if batch and (len(batch) == PUT_RECORDS or sizes[stream] + size > PUT_BYTES):
            put(api, stream, batch)
            batch = waiting[stream] = []
        sizes[stream] = size + (sizes[stream] if batch else 0)
        batch.append(entry)
    for stream, batch in waiting.items():
        put(api, stream, batch)


class KinesisWriter(DataSourceWriter):
    def __init__(self, options):
        self.options = options

    def write(self, iterator) -> WriterCommitMessage:
        put_rows(connect(self.options), iterator)
        return WriterCommitMessage()


class KinesisStreamWriter(DataSourceStreamWriter):
    def __init__(self, options):
        self.options = options

    def write(self, iterator) -> WriterCommitMessage:
        put_rows(connect(self.options), iterator)
        return WriterCommitMessage()


class KinesisDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self):
        return KINESIS_RECORD_SCHEMA

    def streamReader(self, schema):
        return KinesisStreamReader(self.options)

    def writer(self, schema, overwrite):
        return KinesisWriter(self.options)

    def streamWriter(self, schema, overwrite):
        return KinesisStreamWriter(self.options)


_REGISTRATIONS = itertools.count()


def register(spark: SparkSession, name: str = FORMAT) -> str:
    """Register the data source under ``name`` (default ``kinesis``).

    Streaming queries that run at the same time should each read through a
    registration of their own: queries sharing one registered Python data
    source intermittently failed task deserialization.
    """
    ship_package(spark)
    cls = KinesisDataSource if name == FORMAT else \
        type(f"KinesisDataSource_{name}", (KinesisDataSource,),
             {"name": classmethod(lambda c, _n=name: _n)})
    spark.dataSource.register(cls)
    return name


def read_kinesis(spark: SparkSession, stream: str, start: dt.datetime | None = None,
                 region: str = "us-east-1") -> DataFrame:
    """A stream's records from ``start`` (UTC) on, by default from now.

    Queries of one job that should see the same records are given the same
    ``start``.  Each call registers a data source of its own.
    """
    reader = (spark.readStream.format(register(spark, f"{FORMAT}_{next(_REGISTRATIONS)}"))
              .option("streamName", stream).option("region", region))
    if start is not None:
        reader = reader.option("startTimestamp", start.replace(tzinfo=None).isoformat())
    return reader.load()


def write_kinesis(records: DataFrame, region: str = "us-east-1", checkpoint: str | None = None):
    """Put (stream_name, partition_key, data) rows to the streams they name; a
    streaming input needs a checkpoint and returns the running query."""
    register(records.sparkSession)
    if records.isStreaming:
        return (records.writeStream.format(FORMAT).option("region", region)
                .option("checkpointLocation", checkpoint).start())
    records.write.format(FORMAT).option("region", region).mode("append").save()
    return None
