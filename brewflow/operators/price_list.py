"""Prices that change: a list of coffee, ``valid_from`` and ``price``.

A price holds from its ``valid_from`` until the next one of the same coffee, so an
order that arrives late keeps the price of its own time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewflow.functions.pricing import NO_PRICE


def with_dated_prices(orders: DataFrame, prices: DataFrame) -> DataFrame:
    """Set ``unit_price`` and ``total_amount`` by the price at each order's event time.

    Coffees match on their exact text.  Without a price both are 0.00; a listed coffee
    without a quantity has no total; an order without an event time has neither.  Of two
    prices from the same time on, the higher one holds.  ``orders`` may be a stream.
    """
    # One row per coffee with its price changes in order.  Orders are joined by coffee
    # alone, and Spark splits or broadcasts this join by the sizes that it finds.
    start, price = F.col("valid_from").cast("timestamp").alias("start"), F.col("price").cast("decimal(10,2)").alias("price")
    changes = (prices.filter(F.col("coffee").isNotNull() & F.col("valid_from").isNotNull())
               .groupBy(F.col("coffee").alias("_listed"))
               .agg(F.sort_array(F.collect_set(F.struct(start, price))).alias("_changes")))
    time = F.col("event_time").cast("timestamp")
    past = F.filter("_changes", lambda change: change["start"] <= time)
    holds = F.try_element_at(past, F.lit(-1))["price"]
    joined = orders.join(changes, F.col("coffee") == F.col("_listed"), "left").withColumn("_price", holds)
    price, timed = F.col("_price"), F.col("event_time").isNotNull()
    total = F.when(price.isNull(), F.lit(NO_PRICE)).otherwise(price * F.col("num_ordered"))
    return (joined
            .withColumn("unit_price", F.when(timed, F.coalesce(price, F.lit(NO_PRICE))).cast("double"))
            .withColumn("total_amount", F.when(timed, total).cast("double"))
            .drop("_listed", "_changes", "_price"))
