"""How much the minute statistics would leave out under several watermark delays.

A longer delay loses fewer late orders and keeps windows open longer.  The report
shows the price of each delay before it is set.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewflow.functions.pricing import line_total
from brewflow.operators import decode as dec
from brewflow.operators.arrival import prior_max, sequence_order
from brewflow.operators.windows import WINDOW_SIZE
from brewflow.plans import sqlparts
from brewflow.schemas import PRICED_STREAM, UNPRICED_STREAM
from brewflow.session import use_utc
from brewflow.sources.tables import stream_messages, topic_messages

DELAYS = (5, 60, 600, 3600, 14400, 86400, 259200)


def left_out(orders: DataFrame, arrival: list[Column], key: str, amount: Column, delays=DELAYS,
             window: str = WINDOW_SIZE) -> DataFrame:
    """Per delay in seconds: orders with a time, late ones, their amount, and how many
    windows of ``key`` they are missing from.  All delays share one pass."""
    met = prior_max(orders.withColumn("_amount", amount), arrival, "event_time", "_newest")
    timed = met.filter(F.col("event_time").isNotNull()).withColumn("_end", F.window("event_time", window).end)

    def late(delay: int) -> Column:
        return F.coalesce(F.col("_end") <= F.col("_newest") - F.make_dt_interval(secs=F.lit(delay)), F.lit(False))

    # First per window and key, combined before the shuffle, then over all windows.
    windows = timed.groupBy("_end", key).agg(
        F.count("*").alias("orders"),
        *(F.count_if(late(d)).alias(f"late_{d}") for d in delays),
        *(F.sum(F.when(late(d), F.col("_amount"))).alias(f"amount_{d}") for d in delays))
    zero = F.lit(0)
    totals = windows.agg(F.array(*(F.struct(
        F.lit(d).cast("long").alias("delay_seconds"),
        F.coalesce(F.sum("orders"), zero).alias("orders"),
        F.coalesce(F.sum(f"late_{d}"), zero).alias("late_orders"),
        F.coalesce(F.sum(f"amount_{d}"), zero).cast("double").alias("late_amount"),
        F.count_if(F.col(f"late_{d}") > 0).alias("wrong_windows")) for d in delays)).alias("delays"))
    return totals.select(F.inline("delays"))


def watermark_delay_choice(spark: SparkSession, tables_dir: str, delays=DELAYS) -> DataFrame:
    """The report for each of the three recorded feeds."""
    use_utc(spark)
    in_topic, in_shard = ["timestamp", "partition", "offset"], ["arrival_time", "shard_id", "sequence_number"]
    by_shard = [F.col("arrival_time"), F.col("shard_id"), sequence_order(F.col("sequence_number"))]
    priced, unpriced = ["event_time", "product", "total_amount"], ["event_time", "coffee", "num_ordered"]
    total = F.col("total_amount")
    feeds = {
        "kafka-priced": left_out(dec.decode_priced(topic_messages(spark, tables_dir), "value", in_topic, priced),
                                 [F.col(c) for c in in_topic], "product", total, delays),
        "kinesis-priced": left_out(
            dec.decode_priced(stream_messages(spark, tables_dir, PRICED_STREAM), "data", in_shard, priced),
            by_shard, "product", total, delays),
        "kinesis-unpriced": left_out(
            dec.decode_unpriced(stream_messages(spark, tables_dir, UNPRICED_STREAM), "data", in_shard, unpriced),
            by_shard, "coffee", line_total(F.col("coffee"), F.col("num_ordered")), delays)}
    return reduce(DataFrame.union, (rows.select(F.lit(feed).alias("feed"), "*") for feed, rows in feeds.items()))


def _feed_sql(feed: str, ctes: str, arrival: str, key: str, amount: str) -> str:
    return f"""SELECT '{feed}' AS feed, delay_seconds, count(event_time) AS orders,
       count(*) FILTER (is_late) AS late_orders,
       CAST(coalesce(sum(amount) FILTER (is_late), 0) AS DOUBLE) AS late_amount,
       count(DISTINCT (window_end, key)) FILTER (is_late) AS wrong_windows
FROM (WITH {ctes}, seen AS (
  SELECT event_time, {key} AS key, {amount} AS amount,
         date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
         max(event_time) OVER (ORDER BY {arrival} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM orders
)
SELECT *, coalesce(window_end <= newest - to_seconds(delay_seconds), false) AS is_late
FROM seen, (SELECT unnest({list(DELAYS)}) AS delay_seconds))
GROUP BY delay_seconds"""


_BY_SHARD = "arrival_time, shard_id, lpad(sequence_number, 128, '0')"
WATERMARK_DELAY_CHOICE_SQL = "\nUNION ALL\n".join((
    _feed_sql("kafka-priced", sqlparts.priced_topic_ctes(), '"timestamp", partition, "offset"', "product", "total_amount"),
    _feed_sql("kinesis-priced", sqlparts.priced_stream_ctes(), _BY_SHARD, "product", "total_amount"),
    _feed_sql("kinesis-unpriced", sqlparts.unpriced_ctes(), _BY_SHARD, "coffee",
              sqlparts.line_total_sql("coffee", "num_ordered"))))
