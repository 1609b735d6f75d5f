"""The Kinesis data source against a made-up service, and replays of recordings."""

import datetime as dt
import sys

import pytest
from pyspark import cloudpickle
from brewflow.sources import kinesis

# The stand-in's code travels with the job, as workers can't import the tests.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

T0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


class Service:
    """Stands in for the Kinesis API: invented records, readable from their arrival on
    or, if they have a fourth value, from then on."""

    def __init__(self, records, parents, clock=None):
        self.records, self.parents, self.clock = records, parents, clock
        self.time, self.puts, self.refuse = T0, [], 0

    @property
    def now(self):
        return at(float(self.clock.read_text())) if self.clock else self.time

    @now.setter
    def now(self, time):
        self.time = time

    def readable(self, shard):
        return [r for r in self.records if r[0] == shard and r[-1] <= self.now]

    def list_shards(self, StreamName=None, NextToken=None):
        born = sorted({r[0] for r in self.records if r[-1] <= self.now})
        closed = {parent for shard in born for parent in self.parents.get(shard, ())}
        first = int(NextToken or 0)
        page = {"Shards": [{"ShardId": shard, "SequenceNumberRange": {"StartingSequenceNumber": "0"} | (
            {"EndingSequenceNumber": str(self.readable(shard)[-1][1] + 5)} if shard in closed else {})} | dict(
            zip(("ParentShardId", "AdjacentParentShardId"), self.parents.get(shard, ())))
            for shard in born[first:first + 1]]}
        return page | ({"NextToken": str(first + 1)} if first + 1 < len(born) else {})

    def get_shard_iterator(self, StreamName, ShardId, ShardIteratorType, Timestamp=None, StartingSequenceNumber=None):
        rows = self.readable(ShardId)
        starts = {"TRIM_HORIZON": lambda r: True, "AT_TIMESTAMP": lambda r: r[2] >= Timestamp,
                  "AFTER_SEQUENCE_NUMBER": lambda r: r[1] > int(StartingSequenceNumber)}[ShardIteratorType]
        return {"ShardIterator": (rows, next((i for i, r in enumerate(rows) if starts(r)), len(rows)))}

    def get_records(self, ShardIterator, Limit):
        rows, first = ShardIterator
        size = min(Limit, 2)
        page = rows[first:first + size]
        return {"Records": [{"SequenceNumber": str(r[1]), "PartitionKey": "k", "Data": b"{}",
                             "ApproximateArrivalTimestamp": r[2]} for r in page],
                "MillisBehindLatest": 0 if first + size >= len(rows) else 1,
                "NextShardIterator": (rows, first + size)}

    def put_records(self, StreamName, Records):
        refused = min(self.refuse, len(Records))
        self.refuse -= refused
        self.puts.append((StreamName, Records[refused:]))
        return {"Records": [{"ErrorCode": "busy"}] * refused + [{}] * (len(Records) - refused)}


PARENTS = {"b": ["a"], "c": ["a"], "d": ["b", "c"]}


def made_up_records():
    # "a" splits into "b" and "c" while the job runs; they merge into "d" while it is stopped.
    # Two records of "a" have arrival times out of order, and the last becomes readable a minute late.
    times = {"a": [-20, 1, 3, 2, 30, 59], "b": [161, 190, 230], "c": [162, 163], "d": [250, 251, 400]}
    records = [(shard, 100 * i + n, at(t), at(t)) for i, (shard, all_) in enumerate(times.items())
               for n, t in enumerate(all_)]
    records[5] = (*records[5][:3], at(119))
    return records


@pytest.fixture
def service(monkeypatch):
    fake = Service(made_up_records(), PARENTS)
    monkeypatch.setattr(kinesis.time, "sleep", lambda seconds: None)
    return fake


def reader_of(service, start):
    return kinesis.KinesisStreamReader({"streamName": "s", "startTimestamp": start.replace(tzinfo=None).isoformat()},
                                       lambda options: service, lambda: service.now)


def check_order(service, seen):
    """Each record from T0 on once; within a shard in order, and never before its parents'."""
    assert sorted(n for _, n, _ in seen) == sorted(r[1] for r in service.records if r[2] >= T0)
    steps = {shard: [step for s, _, step in sorted(seen) if s == shard] for shard in "abcd"}
    assert all(x == sorted(x) for x in steps.values())
    assert all(max(steps[parent]) <= min(steps[child]) for child, all_ in PARENTS.items() for parent in all_)


def test_reads_every_record_once_through_a_reshard_and_a_restart(service):
    service.now = at(0)
    reader, seen = reader_of(service, T0), []
    offset = reader.initialOffset()
    for step, seconds in enumerate([0.5, 1.5, 12, 40, 75, 120, 175, 200, 300, 301, 500]):
        service.now = at(seconds)
        if seconds == 300:                          # stopped at 200, started again with a new start
            reader = reader_of(service, at(300))
        end = reader.latestOffset()
        for part in reader.partitions(offset, end):
            rows = [(row[1], int(row[2]), step) for row in reader.read(part)]
            assert rows == sorted(rows) and rows == [(row[1], int(row[2]), step) for row in reader.read(part)]
            seen += rows
        offset = end
    check_order(service, seen)


def test_spark_reads_through_a_reshard_and_a_restart(spark, tmp_path):
    clock, out = tmp_path / "clock", str(tmp_path / "out")
    clock.write_text("0")
    service = Service(made_up_records(), PARENTS, clock)

    class StandIn(kinesis.KinesisDataSource):
        @classmethod
        def name(cls):
            return "kinesis_stand_in"

        def streamReader(self, schema):
            return reader_of(service, T0)

    kinesis.ship_package(spark)
    spark.dataSource.register(StandIn)
    for times in ([0, 12, 75, 120, 175], [300, 500]):
        query = (spark.readStream.format("kinesis_stand_in").option("streamName", "s").load().writeStream
                 .format("parquet").option("checkpointLocation", str(tmp_path / "checkpoint")).start(out))
        try:
            for seconds in times:
                clock.write_text(str(seconds))
                query.processAllAvailable()
        finally:
            query.stop()
    rows = spark.read.parquet(out).select("shard_id", "sequence_number", "_metadata.file_modification_time").collect()
    check_order(service, [(r[0], int(r[1]), r[2]) for r in rows])


def test_a_start_in_the_future_begins_now(service):
    service.now = at(50)
    reader = reader_of(service, at(10 ** 6))
    start = reader.initialOffset()
    assert reader.partitions(start, reader.latestOffset()) == []


def test_puts_go_to_the_stream_a_row_names_until_taken(service):
    service.refuse = 700
    rows = [{"stream_name": "xy"[i % 2], "partition_key": f"order-{i}", "data": b"%d" % i}
            for i in range(2400)]
    kinesis.put_rows(service, iter(rows))
    for stream in "xy":
        got = [e["PartitionKey"] for name, entries in service.puts if name == stream for e in entries]
        assert sorted(got) == sorted(r["partition_key"] for r in rows if r["stream_name"] == stream)
    assert max(len(entries) for _, entries in service.puts) <= kinesis.PUT_RECORDS
    service.puts.clear()
    kinesis.put_rows(service, iter([{"stream_name": "x", "partition_key": "k", "data": b"x" * 900_000}] * 9))
    assert [len(entries) for _, entries in service.puts] == [4, 4, 1]
    service.refuse = 10 ** 6
    with pytest.raises(RuntimeError, match="refused"):
        kinesis.put_rows(service, iter(rows[:1]))
