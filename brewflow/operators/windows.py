"""Event-time tumbling windows and their amount statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewflow.schemas import STAT_COLUMNS

WINDOW_SIZE = "1 minute"
WATERMARK_DELAY = "5 seconds"


def assign_window(orders: DataFrame, time_col: str = "event_time",
                  size: str = WINDOW_SIZE) -> DataFrame:
    """Add ``window_start``/``window_end`` of the half-open, epoch-aligned
    window holding each row; rows without a time are left out."""
    w = F.window(F.col(time_col), size)
    return (orders.filter(F.col(time_col).isNotNull())
            .withColumn("_window", w)
            .withColumn("window_start", F.col("_window.start"))
            .withColumn("window_end", F.col("_window.end"))
            .drop("_window"))


def window_stats(orders: DataFrame, key: str, amount: Column, time_col: str = "event_time",
                 size: str = WINDOW_SIZE, watermark: str | None = None) -> DataFrame:
    """Min, max, sum and population standard deviation of ``amount`` per
    window and ``key`` (exact text, NULL its own group), as doubles.

    Aggregates skip NULL amounts; a group with none gives NULLs.  The plan is
    a partial aggregate, a shuffle on (window, key) and a final aggregate, so
    a hot product only ever ships one partial state per task.  With a
    ``watermark`` delay the same plan runs as a streaming append: a window is
    emitted once the watermark passes its end, and rows for closed windows
    are dropped from the statistics.
    """
    rows = orders.select(F.col(time_col).alias("_t"), F.col(key).alias(key),
                         amount.alias("_amount"))
    rows = rows.filter(F.col("_t").isNotNull())
    if watermark:
        rows = rows.withWatermark("_t", watermark)
    stats = rows.groupBy(F.window("_t", size).alias("_w"), F.col(key)).agg(
        F.min("_amount").alias(STAT_COLUMNS[0]),
        F.max("_amount").alias(STAT_COLUMNS[1]),
        F.sum("_amount").alias(STAT_COLUMNS[2]),
        F.stddev_pop("_amount").alias(STAT_COLUMNS[3]))
    return stats.select(
        F.col("_w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("_w.end").cast("timestamp_ntz").alias("window_end"),
        F.col(key),
        *[F.col(c).cast("double").alias(c) for c in STAT_COLUMNS])
