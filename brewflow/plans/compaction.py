"""Rewrite an archive into fewer files, and prove that nothing changed.

Streaming jobs add files to a day with every micro-batch.  The compacted copy
is a new dataset for readers to switch to; the old one is left as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewflow.schemas import ARCHIVE_PARTITIONS, STAT_COLUMNS
from brewflow.sinks import datasets as ds

FILE_BYTES = 256 * 1024 * 1024
PRICED, ENRICHED = "priced", "enriched"


def _read(spark: SparkSession, kind: str, path: str) -> DataFrame:
    return (ds.read_priced_archive if kind == PRICED else ds.read_enriched_archive)(spark, path)


def day_files(archive: DataFrame) -> DataFrame:
    """Data files and their bytes per archive day, from file metadata alone."""
    files = archive.select(*ARCHIVE_PARTITIONS, "_metadata.file_path", "_metadata.file_size").distinct()
    return files.groupBy(*ARCHIVE_PARTITIONS).agg(F.count("*").alias("files"),
                                                  F.sum("file_size").alias("bytes"))


def compact(spark: SparkSession, kind: str, path: str, new_path: str,
            file_bytes: int = FILE_BYTES) -> DataFrame:
    """Copy an archive to ``new_path`` in files of about ``file_bytes``, and fewer
    of them for each day that had several.  Returns the copy."""
    archive = _read(spark, kind, path)
    wanted = F.greatest(F.lit(1), F.least(F.ceil(F.col("bytes") / file_bytes), F.col("files") - 1))
    # One row per day, so small enough to broadcast whatever the archive's size.
    days = F.broadcast(day_files(archive).select(
        *(F.col(c).alias(f"_{c}") for c in ARCHIVE_PARTITIONS), wanted.alias("_wanted")))
    same_day = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ARCHIVE_PARTITIONS]
    share = F.pmod(F.xxhash64(*archive.columns), F.col("_wanted"))
    rows = archive.join(days, same_day).repartition(*ARCHIVE_PARTITIONS, share)
    ds.write_archive(rows.select(*archive.columns), new_path, rebalance=False)
    return _read(spark, kind, new_path)


def compare_days(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Per archive day: orders, minute windows by ``key`` and files of ``after``, and
    how many windows have other orders or statistics than in ``before``."""
    def orders(archive: DataFrame, is_new: bool) -> DataFrame:
        return archive.select(*ARCHIVE_PARTITIONS, F.date_trunc("minute", "event_time").alias("minute"),
                              F.col(key).alias("key"), F.col("total_amount").cast("double").alias("amount"),
                              F.lit(is_new).alias("is_new"))

    def stats(is_new: bool, prefix: str) -> list:
        amount = F.when(F.col("is_new") == is_new, F.col("amount"))
        found = (F.min(amount), F.max(amount), F.sum(amount), F.stddev_pop(amount))
        return [F.count_if(F.col("is_new") == is_new).alias(f"{prefix}_orders"),
                *(c.alias(f"{prefix}_{name}") for c, name in zip(found, STAT_COLUMNS))]

    windows = (orders(before, False).union(orders(after, True))
               .groupBy(*ARCHIVE_PARTITIONS, "minute", "key").agg(*stats(False, "old"), *stats(True, "new")))
    *exact, deviation = STAT_COLUMNS
    changed = F.col("old_orders") != F.col("new_orders")
    for name in exact:
        changed |= ~F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}"))
    old, new = F.col(f"old_{deviation}"), F.col(f"new_{deviation}")
    changed |= (old.isNull() != new.isNull()) | F.coalesce(
        F.abs(old - new) > 1e-9 * F.greatest(F.abs(old), F.abs(new)), F.lit(False))
    in_window = F.col("minute").isNotNull()
    days = windows.groupBy(*ARCHIVE_PARTITIONS).agg(
        F.sum("new_orders").alias("orders"),
        F.count_if(in_window & (F.col("new_orders") > 0)).alias("windows"),
        F.count_if(in_window & changed).alias("changed_windows"),
        F.sum(f"new_{exact[-1]}").alias("sum_total_amount"))
    for archive, name in ((before, "files_before"), (after, "files_after")):
        files = day_files(archive).select(*(F.col(c).alias(f"_{c}") for c in ARCHIVE_PARTITIONS),
                                          F.col("files").alias(name))
        same_day = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ARCHIVE_PARTITIONS]
        days = days.join(F.broadcast(files), same_day, "left").drop(*(f"_{c}" for c in ARCHIVE_PARTITIONS))
    return days


def compact_and_compare(spark: SparkSession, kind: str, path: str, new_path: str) -> DataFrame:
    """Compact an archive and compare the statistics rebuilt from both copies."""
    after = compact(spark, kind, path, new_path)
    report = compare_days(_read(spark, kind, path), after, "product" if kind == PRICED else "coffee")
    return report.select(F.lit(kind).alias("dataset"), "*")
