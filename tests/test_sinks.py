"""Archive and statistics datasets: layout and exact read-back."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from brewflow.operators import decode as dec
from brewflow.plans.archive import archive_priced, write_and_read_stats
from brewflow.sinks.datasets import read_archive_day
from brewflow.operators.windows import window_stats


def test_priced_archive_layout_and_types(spark, tmp_path):
    base = {"uuid": "u", "event_time": "2024-02-29 10:00:00.250", "datereceived":
            "2024-02-27 10:00:00", "r_year": 2024, "r_month": 2, "r_day": 27, "total_amount": 7.5}
    msgs = [json.dumps(base), json.dumps({**base, "r_month": None}), ""]
    orders = dec.decode_priced(spark.createDataFrame([(m,) for m in msgs], "value string"))
    root = str(tmp_path / "archive")
    back = archive_priced(spark, orders, root)
    assert os.path.isdir(os.path.join(root, "r_year=2024", "r_month=2", "r_day=27"))
    assert os.path.isdir(os.path.join(root, "r_year=2024", "r_month=__HIVE_DEFAULT_PARTITION__"))
    assert dict(back.dtypes)["r_month"] == "string"
    assert dict(back.dtypes)["event_time"] == "timestamp_ntz"
    rows = back.collect()
    assert len(rows) == 3
    good = [r for r in rows if r["r_month"] == "2"][0]
    assert good["event_time"] == dt.datetime(2024, 2, 29, 10, 0, 0, 250000)
    assert good["total_amount"] == 7
    # A corrupt file in another partition is never opened by a pruned read.
    other = os.path.join(root, "r_year=2024", "r_month=3", "r_day=1")
    os.makedirs(other)
    with open(os.path.join(other, "part-corrupt.parquet"), "wb") as f:
        f.write(b"not parquet")
    day = read_archive_day(spark, root, "2024", "2", "27")
    assert [r["uuid"] for r in day.collect()] == ["u"]


def test_stats_keys_round_trip(spark, tmp_path):
    keys = ["pour", " pour", "latte ", "", None, "a/b", "%20"]
    rows = [(dt.datetime(2024, 1, 1, 0, 0, 5), k, 1.0) for k in keys]
    orders = spark.createDataFrame(rows, "event_time timestamp, product string, amount double")
    stats = window_stats(orders, "product", F.col("amount"))
    back = write_and_read_stats(spark, stats, "product", str(tmp_path / "stats"))
    assert sorted(back.select("product").collect(), key=str) == \
        sorted(stats.select("product").collect(), key=str)
    assert back.columns == stats.columns
    assert {r["product"] for r in back.collect()} == set(keys)


def test_enriched_day_read_prunes(spark, tmp_path):
    from brewflow.plans.archive import archive_enriched, read_enriched_archive_day

    # Made-up orders for the test.
    msgs = [json.dumps({"myuuid": f"o{i}", "event_time": f"2024-03-0{d} 10:00:00",
                        "coffee": "latte", "num_ordered": 2}) for i, d in enumerate([1, 1, 2])]
    orders = dec.decode_unpriced(spark.createDataFrame([(m,) for m in msgs], "data string"))
    root = str(tmp_path / "enriched")
    archive_enriched(spark, orders, root)
    other = os.path.join(root, "r_year=2024", "r_month=3", "r_day=2", "part-corrupt.parquet")
    with open(other, "wb") as f:
        f.write(b"not parquet")
    day = read_enriched_archive_day(spark, root, "2024", "3", "1").collect()
    assert sorted(r["myuuid"] for r in day) == ["o0", "o1"]
    assert {r["r_hour"] for r in day} == {"10"} and {r["total_amount"] for r in day} == {9.0}


def test_a_backfill_needs_a_new_folder(spark, sf0001, tmp_path):
    from brewflow.plans.archive import kafka_priced_backfill

    root = str(tmp_path / "rebuilt")
    first = kafka_priced_backfill(spark, sf0001, root)
    count = first.count()
    with pytest.raises(ValueError, match="already holds"):
        kafka_priced_backfill(spark, sf0001, root)
    assert first.count() == count > 0


def test_recorded_partitions_get_their_markers_once(spark, sf0001, tmp_path):
    from brewflow.plans.operations import commit_partitions

    root = tmp_path / "out"
    due = {(r.dataset, r.partition) for r in commit_partitions(spark, sf0001, output_root=str(root)).collect()}
    made = {p: p.stat().st_mtime_ns for p in root.rglob("_SUCCESS")}
    assert len(made) == len(due) > 0
    commit_partitions(spark, sf0001, output_root=str(root))
    assert {p: p.stat().st_mtime_ns for p in root.rglob("_SUCCESS")} == made


def test_bad_messages_are_written_beside_the_archive(spark, sf0001, tmp_path):
    from brewflow.plans.orders import quarantine_priced_messages

    bad = quarantine_priced_messages(spark, sf0001, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == bad.count() > 0
