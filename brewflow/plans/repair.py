"""Add orders that a job missed to its archive and its statistics.

A job that is deployed anew at the latest position leaves out what arrived since the
old one stopped.  The repair appends those records to the enriched archive, and
writes the statistics of each window they belong to once more, as a new revision.
Nothing is deleted: readers take a window's newest revision.

The repair can run again, also after it broke off half-way.  It appends only records
whose position the archive lacks, and adds a revision only where a window's
statistics differ from the current ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewflow.operators.windows import assign_window
from brewflow.plans.archive import archive_stats
from brewflow.schemas import (ARCHIVE_PARTITIONS, ENRICHED_ARCHIVE_SCHEMA, KINESIS_RECORD_SCHEMA,
                              STAT_COLUMNS, stats_schema)
from brewflow.session import shared_dir, use_utc
from brewflow.sinks import datasets as ds
from brewflow.streaming.pipeline import UNPRICED, Feed

KEY = "coffee"
POSITION = ("shard_id", "sequence_number")
FEED = Feed(UNPRICED, "data", POSITION)
REVISION = "revision"


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """An enriched archive that also holds each record's position."""
    position = [KINESIS_RECORD_SCHEMA[c] for c in POSITION]
    return spark.read.schema(T.StructType(position + ENRICHED_ARCHIVE_SCHEMA.fields)).parquet(path)


def _revisions(spark: SparkSession, path: str) -> DataFrame:
    text = KEY + ds.KEY_TEXT_SUFFIX
    stored = T.StructType([f for f in stats_schema(KEY).fields if f.name != KEY]
                          + [T.StructField(c, T.StringType()) for c in (text, KEY)]
                          + [T.StructField(REVISION, T.LongType())])
    rows = spark.read.schema(stored).parquet(path)
    return rows.select("window_start", "window_end", F.coalesce(text, KEY).alias(KEY), *STAT_COLUMNS,
                       F.coalesce(REVISION, F.lit(0)).alias(REVISION))


def _newest(revisions: DataFrame) -> DataFrame:
    return (revisions.groupBy("window_start", "window_end", KEY)
            .agg(F.max(F.struct(REVISION, *STAT_COLUMNS)).alias("newest"))
            .select("window_start", "window_end", KEY, "newest.*"))


def read_current_stats(spark: SparkSession, path: str) -> DataFrame:
    """Each window's statistics as last repaired; the others as they were written."""
    return _newest(_revisions(spark, path)).drop(REVISION)


def _differs() -> Column:
    """Whether recomputed statistics are others than the current ones, beyond the last
    digits of a deviation, which depend on the order that rows are added in."""
    differs = F.col(REVISION).isNull()
    for name in STAT_COLUMNS:
        old, new = F.col(f"old_{name}"), F.col(name)
        near = F.abs(old - new) <= 1e-9 * F.greatest(F.abs(old), F.abs(new))
        differs |= ~F.coalesce(near, old.isNull() & new.isNull())
    return differs


def repair_gap(spark: SparkSession, missed: DataFrame, archive_path: str, stats_path: str) -> DataFrame:
    """Add the ``missed`` stream records to both datasets.

    Returns each window and coffee with missed records, how many, and its statistics
    over all records.  Records without an event time are archived and in no window.
    """
    use_utc(spark)
    shared_dir(spark)
    # Read and parsed once; the archive is read below while it is written to.
    orders = FEED.archive_rows(missed, strict=False).checkpoint()
    # One row per event day, so small enough to broadcast.
    day = F.concat_ws("-", *ARCHIVE_PARTITIONS)
    days = F.broadcast(orders.select(day.alias("touched_day")).distinct())

    def touched_days() -> DataFrame:
        return read_archive(spark, archive_path).join(days, day == F.col("touched_day"), "left_semi")

    ds.write_archive(orders.join(touched_days().select(*POSITION), [*POSITION], "left_anti")
                     .select(*orders.columns), archive_path)

    window = ["window_start", "window_end", KEY]
    gaps = (assign_window(orders.withColumn("event_time", F.col("event_time").cast("timestamp")))
            .groupBy(*(F.col(c).cast(stats_schema(KEY)[c].dataType).alias(f"gap_{c}") for c in window))
            .agg(F.count("*").alias("missed_orders")))
    stats = archive_stats(touched_days(), KEY)
    same_window = [F.col(c).eqNullSafe(F.col(f"gap_{c}")) for c in window]
    repaired = stats.join(gaps, same_window).select(*window, "missed_orders", *STAT_COLUMNS).checkpoint()

    current = _newest(_revisions(spark, stats_path)).select(
        *(F.col(c).alias(f"old_{c}") for c in (*window, *STAT_COLUMNS)), REVISION)
    same_window = [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in window]
    changed = repaired.join(current, same_window, "left").filter(_differs())
    rows = changed.select(*window, *STAT_COLUMNS, (F.coalesce(REVISION, F.lit(0)) + 1).alias(REVISION))
    # Computed before the dataset it is read from gains files.
    rows = rows.withColumn(KEY + ds.KEY_TEXT_SUFFIX, F.col(KEY)).checkpoint()
    ds.write_stats(rows, KEY, stats_path)
    return repaired
