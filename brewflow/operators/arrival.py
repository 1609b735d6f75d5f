"""The watermark each record met on arrival, and the records it made late.

A streaming job's watermark trails the newest event time seen so far.  For
an audit over recorded arrivals, the watermark a record met is the largest
event time among records strictly earlier in arrival order, minus the
delay.  That is an exclusive running maximum over a total order, computed
here without funnelling the data through one task:

1. range-partition the records on the arrival order (balanced by sampling,
   whatever the skew of any one key) and write that layout to the shared
   checkpoint folder, so both uses below see the same partitions;
2. inside each range partition, a running maximum over the earlier rows;
3. per partition, its maximum; a prefix maximum over those few rows gives
   the maximum of all earlier partitions, broadcast back (one row per
   partition, so its size is fixed by the partition count).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewflow.session import shared_dir

_PART = "_range_part"


def prior_max(records: DataFrame, order: list[Column], value: str, out: str,
              partitions: int | None = None) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over rows strictly earlier in
    ``order`` (NULL for the first); rows with equal keys do not see each other."""
    spark = records.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (records.repartitionByRange(n, *order)
              .withColumn(_PART, F.spark_partition_id())
              .checkpoint(eager=True))
    # Rows with equal keys (copies) are not earlier than each other: rank the
    # keys densely and take the maximum over strictly smaller ranks.
    ordered = Window.partitionBy(_PART).orderBy(*order)
    ranked = ranged.withColumn("_rank", F.dense_rank().over(ordered))
    within = Window.partitionBy(_PART).orderBy("_rank").rangeBetween(Window.unboundedPreceding, -1)
    local = ranked.withColumn("_local_prior", F.max(value).over(within)).drop("_rank")
    parts = ranged.groupBy(_PART).agg(F.max(value).alias("_part_max"))
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(_PART, F.max("_part_max").over(earlier).alias("_parts_prior"))
    joined = local.join(F.broadcast(parts), _PART, "left")
    return (joined.withColumn(out, F.greatest("_local_prior", "_parts_prior"))
            .drop(_PART, "_local_prior", "_parts_prior"))


def late_arrivals(records: DataFrame, order: list[Column], time_col: str = "event_time",
                  delay_seconds: int = 5, window: str = "1 minute") -> DataFrame:
    """Records whose window had closed when they arrived.

    Adds ``window_end`` (end of the record's tumbling window) and
    ``watermark`` (prior maximum event time minus the delay) and keeps the
    rows with a time whose ``window_end <= watermark``.
    """
    with_prior = prior_max(records, order, time_col, "_prior_time")
    return (with_prior
            .withColumn("watermark",
                        F.col("_prior_time") - F.make_dt_interval(secs=F.lit(delay_seconds)))
            .withColumn("window_end", F.window(F.col(time_col), window).end)
            .filter(F.col(time_col).isNotNull() & (F.col("window_end") <= F.col("watermark")))
            .drop("_prior_time"))


def sequence_order(seq: Column) -> Column:
    """Kinesis sequence numbers (decimal text up to 128 digits) in numeric order."""
    return F.lpad(seq, 128, "0")
