"""The order job with one read of its source for all outputs.

Each round takes in all that the source has gained and then ends by itself, so a
scheduler can start it as often as orders are wanted:

1. every message is read and parsed once, and archived with its position;
2. orders whose minute the statistics have closed go to a list of late orders;
3. the statistics go on, and windows that the watermark has passed are written.

Steps 2 and 3 are streaming queries over the files that step 1 has committed.
Each output is written exactly once.  A job that starts again first finishes the
last two steps for what is archived, so both always meet the same orders under the
same watermark.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewflow.operators.price_list import with_dated_prices
from brewflow.operators.windows import WATERMARK_DELAY, WINDOW_SIZE, window_stats
from brewflow.schemas import (ARCHIVE_PARTITIONS, ENRICHED_ARCHIVE_SCHEMA, KAFKA_RECORD_SCHEMA,
                              PRICED_ARCHIVE_SCHEMA, STAT_COLUMNS, stats_schema)
from brewflow.session import use_utc
from brewflow.sinks import datasets as ds
from brewflow.sinks.markers import dataset_exists
from brewflow.streaming.pipeline import PRICED, Feed, in_few_files

TOPIC_POSITION = ("partition", "offset", "timestamp")


def next_watermark(spark: SparkSession, checkpoint: str) -> int:
    """The watermark, in milliseconds, that a stopped query will go on with; 0 if it
    has seen no event time.  Read from the batches that its checkpoint lists as done."""
    commits = f"{checkpoint}/commits"
    if not dataset_exists(spark, commits):
        return 0
    found = F.get_json_object("value", "$.nextBatchWatermarkMs").cast("long")
    return spark.read.text(commits).agg(F.max(found)).first()[0] or 0


class OneReadJob:
    """Archive, late orders and statistics of one feed below ``root``.

    ``positions`` are the source's columns archived beside each order; their types
    are looked up in ``records``, the layout of the source's records.  ``prices``, for
    unpriced orders, returns a dated price list; it is asked for in each round, so a
    running job uses a changed list.
    """

    def __init__(self, spark: SparkSession, root: str, kind: str = PRICED, payload: str = "value",
                 positions: tuple[str, ...] = TOPIC_POSITION, records: T.StructType = KAFKA_RECORD_SCHEMA,
                 watermark: str = WATERMARK_DELAY, window: str = WINDOW_SIZE,
                 prices: Callable[[], DataFrame] | None = None):
        use_utc(spark)
        self.spark, self.root = spark, root.rstrip("/")
        self.feed = Feed(kind, payload, positions)
        self.watermark, self.window, self.prices = watermark, window, prices
        orders = PRICED_ARCHIVE_SCHEMA if kind == PRICED else ENRICHED_ARCHIVE_SCHEMA
        self.archive_schema = T.StructType([records[c] for c in positions] + orders.fields)
        self.archive_path = f"{self.root}/archive"
        self.late_path = f"{self.root}/late-orders"
        self.stats_path = f"{self.root}/window-stats"
        if dataset_exists(spark, self.archive_path):
            self.follow()

    def run(self, messages: DataFrame) -> None:
        """One round: take in all that the stream ``messages`` has gained."""
        self.archive(messages)
        self.follow()

    def archive(self, messages: DataFrame) -> None:
        rows = self.feed.archive_rows(messages, strict=False)
        if self.prices is not None:
            rows = with_dated_prices(rows, self.prices())
        self._write(in_few_files(rows), self.archive_path, *ARCHIVE_PARTITIONS)

    def follow(self) -> None:
        """Bring late orders and statistics up to what is archived."""
        closed_to = F.timestamp_millis(F.lit(next_watermark(self.spark, self._checkpoint(self.stats_path))))
        time = F.col("event_time").cast("timestamp")
        # The statistics run last: until then their watermark is that of earlier rounds.
        late = self._archived().withColumn("window_end", F.window(time, self.window).end)
        self._write(late.filter(F.col("window_end") <= closed_to)
                    .withColumn("window_end", F.col("window_end").cast("timestamp_ntz")), self.late_path)
        orders = self._archived().withColumn("event_time", time)
        stats = window_stats(orders, self.feed.key, F.col("total_amount"), size=self.window,
                             watermark=self.watermark)
        self._write(ds.stats_rows(stats, self.feed.key), self.stats_path, self.feed.key)

    def read_archive(self) -> DataFrame:
        return self.spark.read.schema(self.archive_schema).parquet(self.archive_path)

    def read_late(self) -> DataFrame:
        schema = T.StructType(self.archive_schema.fields + [T.StructField("window_end", T.TimestampNTZType())])
        return self.spark.read.schema(schema).parquet(self.late_path)

    def read_stats(self) -> DataFrame:
        return ds.read_stats(self.spark, self.stats_path, self.feed.key)

    def read_open_windows(self) -> DataFrame:
        """Windows that the stopped job has yet to close, with their statistics so far,
        read from its saved state.  Together with ``read_stats`` they hold every order
        that wasn't late."""
        state = self.spark.read.format("statestore").load(self._checkpoint(self.stats_path))
        value = F.col("value")
        deviation = F.when(value["n"] > 0, F.sqrt(value["m2"] / value["n"]))
        so_far = (value["min"], value["max"], value["sum"], deviation)
        return ds.conform(state.select(
            F.col("key.window.start").alias("window_start"), F.col("key.window.end").alias("window_end"),
            F.col("key")[self.feed.key].alias(self.feed.key),
            *(c.alias(name) for c, name in zip(so_far, STAT_COLUMNS))), stats_schema(self.feed.key))

    def _archived(self) -> DataFrame:
        return self.spark.readStream.schema(self.archive_schema).parquet(self.archive_path)

    def _checkpoint(self, path: str) -> str:
        return f"{self.root}/_checkpoints/{path.rpartition('/')[2]}"

    def _write(self, rows: DataFrame, path: str, *by: str) -> None:
        (rows.writeStream.format("parquet").partitionBy(*by).option("path", path)
         .option("checkpointLocation", self._checkpoint(path)).outputMode("append")
         .trigger(availableNow=True).start().awaitTermination())


def account_for_records(records: DataFrame, job: OneReadJob) -> DataFrame:
    """Where the topic's records went, per day of arrival and partition.

    ``records`` of the topic equal those ``archived``, and these are ``counted`` in
    the statistics, ``late``, or ``untimed`` (without a readable event time).
    """
    def tally(rows: DataFrame, output: str, timed=F.lit(None)) -> DataFrame:
        return rows.select(F.to_date("timestamp").alias("round_day"), "partition",
                           F.lit(output).alias("output"), timed.cast("boolean").alias("timed"))

    seen = (tally(records, "topic").union(tally(job.read_archive(), "archive", F.col("event_time").isNotNull()))
            .union(tally(job.read_late(), "late")))
    output = F.col("output")
    archived, late = F.count_if(output == "archive"), F.count_if(output == "late")
    return seen.groupBy("round_day", "partition").agg(
        F.count_if(output == "topic").alias("records"), archived.alias("archived"),
        (F.count_if(F.col("timed")) - late).alias("counted"), late.alias("late"),
        F.count_if(~F.col("timed")).alias("untimed"))
