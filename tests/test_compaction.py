"""Compacting an archive of made-up orders."""

from pyspark.sql import functions as F

from brewflow.plans.compaction import PRICED, compact, compact_and_compare, compare_days
from brewflow.schemas import PRICED_ARCHIVE_SCHEMA
from brewflow.sinks.datasets import read_priced_archive, write_archive


def _archive(spark, path):
    rows = spark.range(60).select(*(
        {"uuid": F.col("id").cast("string"), "product": F.when(F.col("id") % 3 > 0, "pour"),
         "event_time": F.when(F.col("id") != 7, F.expr("timestamp_ntz'2024-03-01 00:00:00' + make_dt_interval(0, 0, 0, id * 7)")),
         "total_amount": F.when(F.col("id") % 5 > 0, F.col("id").cast("int")),
         "r_day": F.when(F.col("id") % 4 > 0, (F.col("id") % 4).cast("string"))}
        .get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in PRICED_ARCHIVE_SCHEMA))
    write_archive(rows.repartition(5), path, rebalance=False)
    write_archive(rows.limit(1).withColumn("r_day", F.lit("9")), path)


def test_compaction_changes_files_only(spark, tmp_path):
    old, new = str(tmp_path / "old"), str(tmp_path / "new")
    _archive(spark, old)
    report = {r.r_day: r for r in compact_and_compare(spark, PRICED, old, new).collect()}
    assert set(report) == {None, "1", "2", "3", "9"}
    assert {day: r.orders for day, r in report.items()} == {None: 15, "1": 15, "2": 15, "3": 15, "9": 1}
    assert all(r.changed_windows == 0 for r in report.values())
    assert all(r.files_after == 1 and (r.files_before > 1 or day == "9") for day, r in report.items())
    before, after = read_priced_archive(spark, old), read_priced_archive(spark, new)
    assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()


def test_large_days_keep_several_files_and_changes_are_found(spark, tmp_path):
    old, new = str(tmp_path / "old"), str(tmp_path / "new")
    _archive(spark, old)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")   # these files are tiny
    try:
        after = compact(spark, PRICED, old, new, file_bytes=10_000)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = {r.r_day: (r.files_before, r.files_after)
             for r in compare_days(read_priced_archive(spark, old), after, "product").collect()}
    assert all(1 <= now < before or before == 1 for before, now in files.values())
    assert max(now for _, now in files.values()) > 1
    fewer = read_priced_archive(spark, old).filter("uuid <> '10'")
    changed = compare_days(fewer, after, "product").agg(F.sum("changed_windows")).first()[0]
    assert changed == 1
