"""Pricing and calendar enrichment of decoded orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewflow.functions.dates import date_parts, days_before
from brewflow.functions.pricing import line_total, unit_price
from brewflow.schemas import UNPRICED_COLUMNS


def enrich_orders(orders: DataFrame, beside=()) -> DataFrame:
    """The 24-column enriched order: unit price and line total after
    ``coffee``, event year/month/day/hour appended as unpadded text.
    Payment fields pass through unchanged, as received.  The columns
    ``beside`` lead, unchanged."""
    cut = UNPRICED_COLUMNS.index("coffee") + 1
    coffee, qty = F.col("coffee"), F.col("num_ordered")
    return orders.select(
        *beside, *UNPRICED_COLUMNS[:cut],
        unit_price(coffee).cast("double").alias("unit_price"),
        line_total(coffee, qty).cast("double").alias("total_amount"),
        *UNPRICED_COLUMNS[cut:],
        *date_parts(F.col("event_time")))


def with_line_total(orders: DataFrame, product: str, quantity: str,
                    name: str = "total_amount") -> DataFrame:
    """Add the exact decimal line total of each order."""
    return orders.withColumn(name, line_total(F.col(product), F.col(quantity)))


def price_lines(orders: DataFrame, product: str, quantity: str) -> DataFrame:
    """Unit price and line total as doubles, beside the product and quantity."""
    return orders.select(
        "*",
        unit_price(F.col(product)).cast("double").alias("unit_price"),
        line_total(F.col(product), F.col(quantity)).cast("double").alias("total_amount"))


def stamp_received_date(orders: DataFrame, time_col: str = "event_time",
                        lag_col: str = "lag_days") -> DataFrame:
    """``datereceived`` = the event time ``lag`` calendar days earlier, with
    its year, month and day as integers, as the priced feed carries them."""
    received = days_before(F.col(time_col), F.col(lag_col))
    return (orders.withColumn("datereceived", received)
            .withColumn("r_year", F.year("datereceived"))
            .withColumn("r_month", F.month("datereceived"))
            .withColumn("r_day", F.dayofmonth("datereceived")))


def mismatched_totals(orders: DataFrame, supplied: str, expected: str) -> DataFrame:
    """Rows where exactly one amount is NULL, or both are set and differ."""
    s, e = F.col(supplied), F.col(expected)
    return orders.filter((s.isNull() != e.isNull()) | (s.isNotNull() & e.isNotNull() & (s != e)))
