"""Pricing, window edges and statistics on hand-made orders."""

import datetime as dt
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brewflow.functions.pricing import line_total, unit_price
from brewflow.operators.enrich import enrich_orders, mismatched_totals, stamp_received_date
from brewflow.operators.windows import assign_window, window_stats
from brewflow.schemas import UNPRICED_COLUMNS


@pytest.mark.parametrize("coffee,qty,price,total", [
    ("pour", 3, 2.5, 7.5), ("latte", 10, 4.5, 45.0), ("mocha", 1, 5.0, 5.0),
    ("pour", None, 2.5, None), ("tea", None, 0.0, 0.0), ("Pour", 1, 0.0, 0.0),
    (None, 2, 0.0, 0.0), (" pour", 2, 0.0, 0.0)])
def test_price_list(spark, coffee, qty, price, total):
    df = spark.createDataFrame([(coffee, qty)], "coffee string, q int")
    row = df.select(unit_price(F.col("coffee")).cast("double").alias("p"),
                    line_total(F.col("coffee"), F.col("q")).cast("double").alias("t")).first()
    assert row["p"] == price and row["t"] == total


def _orders(spark, rows):
    return spark.createDataFrame(
        [(dt.datetime.fromisoformat(t) if t else None, k, a) for t, k, a in rows],
        "event_time timestamp, coffee string, amount double")


def test_window_edges_and_stats(spark):
    rows = [("2024-01-01 00:00:10", "pour", 2.5), ("2024-01-01 00:00:59.999", "pour", 7.5),
            ("2024-01-01 00:01:00", "pour", 5.0), ("2024-01-01 00:00:20", "pour", 5.0),
            ("2024-01-01 00:00:30", None, 1.0), ("2024-01-01 00:00:31", None, None),
            ("2024-01-01 00:00:40", "tea", None), (None, "pour", 100.0)]
    stats = window_stats(_orders(spark, rows), "coffee", F.col("amount"))
    got = {(r["window_start"].minute, r["coffee"]): r for r in stats.collect()}
    assert set(got) == {(0, "pour"), (1, "pour"), (0, None), (0, "tea")}
    first = got[(0, "pour")]
    assert (first["min_total_amount"], first["max_total_amount"], first["sum_total_amount"]) == \
        (2.5, 7.5, 15.0)
    assert math.isclose(first["stddev_total_amount"], 2.041241, abs_tol=1e-6)
    assert got[(1, "pour")]["stddev_total_amount"] == 0.0
    assert got[(0, None)]["sum_total_amount"] == 1.0
    assert got[(0, "tea")]["sum_total_amount"] is None
    assert first["window_end"] - first["window_start"] == dt.timedelta(minutes=1)


def test_assign_window_half_open(spark):
    rows = [("2024-01-01 00:00:59.999", "a", 1.0), ("2024-01-01 00:01:00", "b", 1.0),
            (None, "c", 1.0)]
    got = {r["coffee"]: r["window_start"] for r in assign_window(_orders(spark, rows)).collect()}
    assert got == {"a": dt.datetime(2024, 1, 1, 0, 0), "b": dt.datetime(2024, 1, 1, 0, 1)}


def test_daily_windows(spark):
    rows = [("2024-01-01 23:59:59", "pour", 1.0), ("2024-01-02 00:00:00", "pour", 2.0)]
    stats = window_stats(_orders(spark, rows), "coffee", F.col("amount"), size="1 day")
    assert sorted(r["window_start"].day for r in stats.collect()) == [1, 2]


def test_enriched_columns_and_parts(spark):
    df = spark.createDataFrame(
        [tuple(dt.datetime(2024, 2, 9, 7, 5) if c == "event_time" else
               (2 if c == "num_ordered" else ("latte" if c == "coffee" else c))
               for c in UNPRICED_COLUMNS)],
        ", ".join(f"{c} {'timestamp' if c == 'event_time' else 'int' if c == 'num_ordered' else 'string'}"
                  for c in UNPRICED_COLUMNS))
    row = enrich_orders(df).first()
    assert list(row.asDict())[:12] == list(UNPRICED_COLUMNS[:10]) + ["unit_price", "total_amount"]
    assert (row["unit_price"], row["total_amount"]) == (4.5, 9.0)
    assert (row["r_year"], row["r_month"], row["r_day"], row["r_hour"]) == ("2024", "2", "9", "7")
    assert row["ccnum"] == "ccnum"


def test_received_date_across_leap_day(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 10, 30), 1),
                                (dt.datetime(2024, 3, 2, 0, 0, 5), 5)],
                               "event_time timestamp, lag_days int")
    rows = stamp_received_date(df).collect()
    assert rows[0]["datereceived"] == dt.datetime(2024, 2, 29, 10, 30)
    assert (rows[0]["r_year"], rows[0]["r_month"], rows[0]["r_day"]) == (2024, 2, 29)
    assert rows[1]["datereceived"] == dt.datetime(2024, 2, 26, 0, 0, 5)


def test_mismatched_totals(spark):
    df = spark.createDataFrame([(1, 7.5, 7.5), (2, None, 7.5), (3, 7.0, None), (4, None, None),
                                (5, 7.0, 7.5)], "i int, s double, e double")
    assert sorted(r["i"] for r in mismatched_totals(df, "s", "e").collect()) == [2, 3, 5]


PRICES = {"pour": 2.5, "latte": 4.5, "mocha": 5.0}


@settings(max_examples=20, deadline=None)
@given(rows=st.lists(st.tuples(
    st.one_of(st.none(), st.sampled_from(["pour", "latte", "mocha", "Pour", " pour", "tea", ""]),
              st.text(max_size=6)),
    st.one_of(st.none(), st.integers(-5, 1000))), min_size=1, max_size=30))
def test_line_totals_follow_the_price_list(spark, rows):
    df = spark.createDataFrame(rows, "coffee string, q int")
    got = [(r["p"], r["t"]) for r in df.select(
        unit_price(F.col("coffee")).cast("double").alias("p"),
        line_total(F.col("coffee"), F.col("q")).cast("double").alias("t")).collect()]
    want = []
    for coffee, q in rows:
        price = PRICES.get(coffee) if coffee is not None else None
        if price is None:
            want.append((0.0, 0.0))
        else:
            want.append((price, None if q is None else price * q))
    assert got == want
