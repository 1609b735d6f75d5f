"""Rounds of the one-read job, dated prices and gap repair over made-up orders."""

import datetime as dt
import json

from brewflow.operators.price_list import with_dated_prices
from brewflow.plans import repair
from brewflow.schemas import KAFKA_RECORD_SCHEMA, KINESIS_RECORD_SCHEMA
from brewflow.sinks import datasets as ds

NOON = dt.datetime(2024, 3, 1, 12)


def _minute(n):
    return NOON + dt.timedelta(minutes=n)


def _order(number, minute, coffee="latte", quantity=2):
    # Made-up orders for the test.
    return json.dumps({"myuuid": f"o{number}", "coffee": coffee, "num_ordered": quantity,
                       "event_time": str(_minute(minute)), "uuid": f"o{number}", "product": coffee,
                       "total_amount": quantity}).encode()


def _land_topic(spark, folder, day, first, values):
    rows = [(None, v, "t", 0, first + i, NOON + dt.timedelta(days=day), 0) for i, v in enumerate(values)]
    spark.createDataFrame(rows, KAFKA_RECORD_SCHEMA).write.mode("append").parquet(folder)


def test_dated_prices_of_odd_orders(spark):
    rows = [("a", NOON, "tea", 2), ("b", NOON, "Tea", None), ("c", None, "tea", 2), ("d", NOON, "tea", None),
            ("e", dt.datetime(2023, 1, 1), "tea", 1), ("f", NOON, None, 1)]
    orders = spark.createDataFrame(rows, "id string, event_time timestamp_ntz, coffee string, num_ordered int")
    prices = [("tea", NOON, 3.0), ("tea", dt.datetime(2024, 1, 1), 2.0), ("tea", NOON, 3.0), (None, NOON, 1.0)]
    priced = with_dated_prices(orders, spark.createDataFrame(
        prices, "coffee string, valid_from timestamp_ntz, price double"))
    assert {r.id: (r.unit_price, r.total_amount) for r in priced.collect()} == {
        "a": (3, 6), "b": (0, 0), "c": (None, None), "d": (3, None), "e": (0, 0), "f": (0, 0)}


def test_repair_finishes_what_broke_off_and_changes_nothing_twice(spark, tmp_path):
    archive, stats = str(tmp_path / "archive"), str(tmp_path / "stats")
    values = [_order(0, 0), _order(1, 0, quantity=4), _order(2, 1, None), b"", _order(4, 9)]
    records = spark.createDataFrame([("s", "shard", str(i), "k", v, NOON) for i, v in enumerate(values)],
                                    KINESIS_RECORD_SCHEMA)
    seen, missed = records.filter("sequence_number in ('0', '4')"), records.filter("sequence_number in ('1', '2', '3')")
    ds.write_archive(repair.FEED.archive_rows(seen, strict=False), archive)
    written = repair.archive_stats(repair.read_archive(spark, archive), "coffee")
    ds.write_stats(ds.stats_rows(written, "coffee"), "coffee", stats)
    # A first repair that only got as far as one of the archive's records.
    ds.write_archive(repair.FEED.archive_rows(missed.filter("sequence_number = '1'"), strict=False), archive)
    for _ in range(2):
        rows = repair.repair_gap(spark, missed, archive, stats).collect()
        assert {(r.window_start, r.coffee): (r.missed_orders, r.sum_total_amount) for r in rows} == {
            (_minute(0), "latte"): (1, 27), (_minute(1), None): (1, 0)}
        assert sorted(r[0] for r in repair.read_archive(spark, archive).select("sequence_number").collect()) == list("01234")
        current = {(r.window_start, r.coffee): r.sum_total_amount
                   for r in repair.read_current_stats(spark, stats).collect()}
        assert current == {(_minute(0), "latte"): 27, (_minute(1), None): 0, (_minute(9), "latte"): 9}
        assert ds.read_stats(spark, stats, "coffee").count() == 4
