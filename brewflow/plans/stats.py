"""Window statistics and late-arrival audits over recorded orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewflow.functions.pricing import line_total
from brewflow.operators import decode as dec
from brewflow.plans import sqlparts
from brewflow.operators.arrival import late_arrivals, sequence_order
from brewflow.operators.windows import WINDOW_SIZE, window_stats
from brewflow.schemas import PRICED_STREAM, UNPRICED_STREAM
from brewflow.session import use_utc
from brewflow.sources.tables import stream_messages, topic_messages


def priced_stats(records: DataFrame, payload: str = "value", size: str = WINDOW_SIZE,
                 watermark: str | None = None) -> DataFrame:
    """Per window and product: statistics of the supplied (truncated) amount.

    Only the three fields the statistics need are decoded.
    """
    orders = dec.decode_priced(records, payload,
                               only=["event_time", "product", "total_amount"])
    return window_stats(orders, "product", F.col("total_amount"), size=size,
                        watermark=watermark)


def unpriced_stats(records: DataFrame, payload: str = "data", size: str = WINDOW_SIZE,
                   watermark: str | None = None) -> DataFrame:
    """Per window and coffee: statistics of the exact line total (unknown
    coffees cost 0.00 and keep their own group; currency is ignored)."""
    orders = dec.decode_unpriced(records, payload,
                                 only=["event_time", "coffee", "num_ordered"])
    amount = line_total(F.col("coffee"), F.col("num_ordered"))
    return window_stats(orders, "coffee", amount, size=size, watermark=watermark)


def window_stats_priced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch one-minute statistics of supplied amounts per product."""
    use_utc(spark)
    return priced_stats(topic_messages(spark, tables_dir))


def window_stats_unpriced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch one-minute statistics of line totals per coffee."""
    use_utc(spark)
    return unpriced_stats(stream_messages(spark, tables_dir, UNPRICED_STREAM))


def daily_product_stats(spark: SparkSession, tables_dir: str, size: str = "1 day") -> DataFrame:
    """The per-coffee statistics over one-day windows: daily revenue."""
    use_utc(spark)
    return unpriced_stats(stream_messages(spark, tables_dir, UNPRICED_STREAM), size=size)


def daily_revenue_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day and currency: orders and line-total revenue.

    The window statistics add amounts up whatever their currency; this
    splits the same line totals by the currency each order names (NULL its
    own group), so revenue in different currencies is not mixed up.
    """
    use_utc(spark)
    orders = dec.decode_unpriced(stream_messages(spark, tables_dir, UNPRICED_STREAM), "data",
                                 only=["event_time", "coffee", "currency", "num_ordered"])
    return (orders.filter(F.col("event_time").isNotNull())
            .groupBy(F.to_date("event_time").alias("day"), "currency")
            .agg(F.count("*").alias("orders"),
                 F.sum(line_total(F.col("coffee"), F.col("num_ordered")))
                 .cast("double").alias("revenue")))


def kinesis_priced_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch one-minute per-product statistics of every priced Kinesis record."""
    use_utc(spark)
    return priced_stats(stream_messages(spark, tables_dir, PRICED_STREAM), "data")


def late_order_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records that arrived after the watermark closed their window."""
    use_utc(spark)
    records = topic_messages(spark, tables_dir)
    orders = dec.decode_priced(records, "value", keep=["partition", "offset", "timestamp"],
                               only=["event_time"])
    late = late_arrivals(orders, [F.col("timestamp"), F.col("partition"), F.col("offset")])
    return late.select("partition", "offset", "event_time", "window_end", "watermark")


def late_order_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window and product: the late orders the streaming statistics
    leave out, and their total amount (what a backfill would add back)."""
    use_utc(spark)
    records = topic_messages(spark, tables_dir)
    orders = dec.decode_priced(records, "value", keep=["partition", "offset", "timestamp"],
                               only=["event_time", "product", "total_amount"])
    late = late_arrivals(orders, [F.col("timestamp"), F.col("partition"), F.col("offset")])
    return (late.groupBy("window_end", "product")
            .agg(F.count("*").alias("late_orders"),
                 F.sum("total_amount").cast("double").alias("late_amount"))
            .select((F.col("window_end") - F.expr("INTERVAL 1 MINUTE"))
                    .cast("timestamp_ntz").alias("window_start"),
                    F.col("window_end").cast("timestamp_ntz").alias("window_end"),
                    "product", "late_orders", "late_amount"))


def unpriced_late_order_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpriced stream records that arrived after their window closed."""
    use_utc(spark)
    records = stream_messages(spark, tables_dir, UNPRICED_STREAM)
    orders = dec.decode_unpriced(records, "data",
                                 keep=["shard_id", "sequence_number", "arrival_time"],
                                 only=["event_time"])
    order = [F.col("arrival_time"), F.col("shard_id"), sequence_order(F.col("sequence_number"))]
    late = late_arrivals(orders, order)
    return late.select("shard_id", "sequence_number", "event_time", "window_end", "watermark")


# Reference statements in DuckDB SQL over the recorded tables.
WINDOW_STATS_PRICED_SQL = (
    "WITH " + sqlparts.priced_topic_ctes() + "\n"
    + sqlparts.stats_select("product", "total_amount"))

WINDOW_STATS_UNPRICED_SQL = (
    "WITH " + sqlparts.unpriced_ctes() + """, priced AS (
  SELECT event_time, coffee, """ + sqlparts.line_total_sql("coffee", "num_ordered")
    + """ AS amount FROM orders
)
""" + sqlparts.stats_select("coffee", "amount", source="priced"))

DAILY_PRODUCT_STATS_SQL = (
    "WITH " + sqlparts.unpriced_ctes() + """, priced AS (
  SELECT event_time, coffee, """ + sqlparts.line_total_sql("coffee", "num_ordered")
    + """ AS amount FROM orders
)
""" + sqlparts.stats_select("coffee", "amount", bucket="INTERVAL 1 DAY", source="priced"))

KINESIS_PRICED_WINDOW_STATS_SQL = (
    "WITH " + sqlparts.priced_stream_ctes() + "\n"
    + sqlparts.stats_select("product", "total_amount"))

# The watermark a record met is the largest earlier event time minus 5 s.
LATE_ORDER_AUDIT_SQL = "WITH " + sqlparts.priced_topic_ctes() + """, seen AS (
  SELECT partition, "offset", event_time,
         max(event_time) OVER (ORDER BY "timestamp", partition, "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 5 SECOND AS watermark
  FROM orders
)
SELECT partition, "offset", event_time,
       date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end, watermark
FROM seen
WHERE event_time IS NOT NULL
  AND date_trunc('minute', event_time) + INTERVAL 1 MINUTE <= watermark"""

UNPRICED_LATE_ORDER_AUDIT_SQL = "WITH " + sqlparts.unpriced_ctes() + """, seen AS (
  SELECT shard_id, sequence_number, event_time,
         max(event_time) OVER (ORDER BY arrival_time, shard_id,
                                        lpad(sequence_number, 128, '0')
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 5 SECOND AS watermark
  FROM orders
)
SELECT shard_id, sequence_number, event_time,
       date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end, watermark
FROM seen
WHERE event_time IS NOT NULL
  AND date_trunc('minute', event_time) + INTERVAL 1 MINUTE <= watermark"""

LATE_ORDER_MINUTES_SQL = "WITH " + sqlparts.priced_topic_ctes() + """, seen AS (
  SELECT event_time, product, total_amount,
         max(event_time) OVER (ORDER BY "timestamp", partition, "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 5 SECOND AS watermark
  FROM orders
)
SELECT date_trunc('minute', event_time) AS window_start,
       date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
       product, count(*) AS late_orders, CAST(sum(total_amount) AS DOUBLE) AS late_amount
FROM seen
WHERE event_time IS NOT NULL
  AND date_trunc('minute', event_time) + INTERVAL 1 MINUTE <= watermark
GROUP BY ALL"""

DAILY_REVENUE_BY_CURRENCY_SQL = "WITH " + sqlparts.unpriced_ctes() + f"""
SELECT CAST(event_time AS DATE) AS day, currency, count(*) AS orders,
       CAST(sum({sqlparts.line_total_sql('coffee', 'num_ordered')}) AS DOUBLE) AS revenue
FROM orders WHERE event_time IS NOT NULL
GROUP BY ALL"""
