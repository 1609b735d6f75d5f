"""Batch archives, statistics datasets and backfills.

A backfill rebuilds both outputs of a streaming job from every recorded
record in one batch: no watermark, so the newest window is included and no
row is dropped as late.  It writes the same layout and types as the
streaming job, into a new folder: readers of a streaming job's folder see only
the files in that job's log, and a second backfill would repeat every order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewflow.functions.dates import date_parts
from brewflow.operators import decode as dec
from brewflow.operators.enrich import enrich_orders
from brewflow.operators.partitions import partition_sizes
from brewflow.operators.windows import window_stats
from brewflow.plans.orders import priced_orders, unpriced_orders
from brewflow.plans import sqlparts
from brewflow.plans.stats import (KINESIS_PRICED_WINDOW_STATS_SQL, WINDOW_STATS_PRICED_SQL,
                                   WINDOW_STATS_UNPRICED_SQL, priced_stats, unpriced_stats)
from brewflow.schemas import ENRICHED_COLUMNS, PRICED_COLUMNS, PRICED_STREAM, UNPRICED_STREAM
from brewflow.session import scratch_path, use_utc
from brewflow.sinks import datasets as ds
from brewflow.sinks.markers import dataset_exists
from brewflow.sources.tables import stream_messages, topic_messages


def _root(spark: SparkSession, output_root: str | None, name: str) -> str:
    return output_root.rstrip("/") if output_root else scratch_path(spark, name)


def archive_priced(spark: SparkSession, orders: DataFrame, path: str) -> DataFrame:
    ds.write_archive(ds.priced_archive_rows(orders), path)
    return ds.read_priced_archive(spark, path)


def archive_enriched(spark: SparkSession, orders: DataFrame, path: str) -> DataFrame:
    ds.write_archive(ds.enriched_archive_rows(enrich_orders(orders)), path)
    return ds.read_enriched_archive(spark, path)


def write_and_read_stats(spark: SparkSession, stats: DataFrame, key: str,
                         path: str) -> DataFrame:
    ds.write_stats(ds.stats_rows(stats, key), key, path)
    return ds.read_stats(spark, path, key)


def archive_priced_orders(spark: SparkSession, tables_dir: str,
                          output_root: str | None = None) -> DataFrame:
    """Archive every decoded topic order and read the archive back."""
    root = _root(spark, output_root, "priced-archive")
    return archive_priced(spark, priced_orders(spark, tables_dir), root)


def archive_enriched_orders(spark: SparkSession, tables_dir: str,
                            output_root: str | None = None) -> DataFrame:
    """Archive every enriched unpriced order and read the archive back."""
    root = _root(spark, output_root, "enriched-archive")
    return archive_enriched(spark, unpriced_orders(spark, tables_dir), root)


def write_priced_window_stats(spark: SparkSession, tables_dir: str,
                              output_root: str | None = None) -> DataFrame:
    """Write all priced windows by product and read them back."""
    use_utc(spark)
    root = _root(spark, output_root, "priced-window-stats")
    return write_and_read_stats(spark, priced_stats(topic_messages(spark, tables_dir)),
                                "product", root)


def write_unpriced_window_stats(spark: SparkSession, tables_dir: str,
                                output_root: str | None = None) -> DataFrame:
    """Write all unpriced windows by coffee and read them back."""
    use_utc(spark)
    root = _root(spark, output_root, "unpriced-window-stats")
    stats = unpriced_stats(stream_messages(spark, tables_dir, UNPRICED_STREAM))
    return write_and_read_stats(spark, stats, "coffee", root)


def archive_partition_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per archive day partition, for both archives."""
    use_utc(spark)
    priced = dec.decode_priced(topic_messages(spark, tables_dir), "value",
                               only=["r_year", "r_month", "r_day"])
    unpriced = dec.decode_unpriced(stream_messages(spark, tables_dir, UNPRICED_STREAM), "data",
                                   only=["event_time"])
    enriched = unpriced.select(*date_parts(F.col("event_time"), with_hour=False))
    return partition_sizes(priced, "priced").unionByName(partition_sizes(enriched, "enriched"))


def _backfill(spark, records, payload, feed, output_root, name) -> DataFrame:
    use_utc(spark)
    root = _root(spark, output_root, name)
    for dataset in ("archive", "window-stats"):
        if dataset_exists(spark, f"{root}/{dataset}"):
            raise ValueError(f"{root} already holds a dataset; rebuild into a new folder")
    # Messages are parsed once, for the archive; the statistics read three of its columns.
    if feed == "priced":
        archived = archive_priced(spark, dec.decode_priced(records, payload), f"{root}/archive")
        key = "product"
    else:
        archived = archive_enriched(spark, dec.decode_unpriced(records, payload), f"{root}/archive")
        key = "coffee"
    return write_and_read_stats(spark, archive_stats(archived, key), key, f"{root}/window-stats")


def archive_stats(archived: DataFrame, key: str) -> DataFrame:
    """Window statistics of an archive's amounts."""
    orders = archived.select(F.col("event_time").cast("timestamp").alias("event_time"), key,
                             "total_amount")
    return window_stats(orders, key, F.col("total_amount"))


def kafka_priced_backfill(spark: SparkSession, tables_dir: str,
                          output_root: str | None = None) -> DataFrame:
    """Rebuild the priced archive and statistics from the whole topic."""
    return _backfill(spark, topic_messages(spark, tables_dir), "value", "priced",
                     output_root, "kafka-priced-backfill")


def kinesis_priced_backfill(spark: SparkSession, tables_dir: str,
                            output_root: str | None = None) -> DataFrame:
    """Rebuild the priced archive and statistics from the priced stream."""
    return _backfill(spark, stream_messages(spark, tables_dir, PRICED_STREAM), "data", "priced",
                     output_root, "kinesis-priced-backfill")


def kinesis_unpriced_backfill(spark: SparkSession, tables_dir: str,
                              output_root: str | None = None) -> DataFrame:
    """Rebuild the enriched archive and per-coffee statistics."""
    return _backfill(spark, stream_messages(spark, tables_dir, UNPRICED_STREAM), "data",
                     "unpriced", output_root, "kinesis-unpriced-backfill")


def rebuild_stats_from_archive(spark: SparkSession, archive_root: str,
                               output_root: str | None = None) -> DataFrame:
    """Recompute per-coffee statistics from an enriched archive.

    The archive is read from its root (never a subdirectory, which would
    bypass a streaming sink's commit log) and its archived line totals are
    aggregated again; the result is written by coffee and read back.
    """
    use_utc(spark)
    stats = archive_stats(ds.read_enriched_archive(spark, archive_root), "coffee")
    root = _root(spark, output_root, "rebuilt-window-stats")
    return write_and_read_stats(spark, stats, "coffee", root)


def read_archive_day(spark: SparkSession, archive_root: str, year: str, month: str,
                     day: str) -> DataFrame:
    """One received day of a priced archive, pruned to its directory."""
    return ds.read_archive_day(spark, archive_root, year, month, day)


def read_enriched_archive_day(spark: SparkSession, archive_root: str, year: str, month: str,
                              day: str) -> DataFrame:
    """One event day of an enriched archive, pruned to its directory."""
    return ds.read_enriched_archive_day(spark, archive_root, year, month, day)


# Reference statements in DuckDB SQL over the recorded tables.
ARCHIVE_PARTITION_SIZES_SQL = (
    "WITH " + sqlparts.priced_topic_ctes() + """,
priced AS (SELECT r_year, r_month, r_day FROM orders),
unpriced_msg AS (
  SELECT CAST(decode(data) AS VARCHAR) AS t FROM coffee_shards
  WHERE stream_name = '""" + UNPRICED_STREAM + """'
), unpriced AS (
  SELECT """ + sqlparts.field_sql("event_time", "time", "j") + """ AS event_time
  FROM (SELECT CASE WHEN t IS NOT NULL AND json_valid(t) AND regexp_matches(t, '^\\s*\\{')
                    THEN t END AS j FROM unpriced_msg)
)
SELECT 'priced' AS dataset, r_year, r_month, r_day, count(*) AS orders
FROM priced GROUP BY ALL
UNION ALL
SELECT 'enriched', CAST(year(event_time) AS VARCHAR), CAST(month(event_time) AS VARCHAR),
       CAST(day(event_time) AS VARCHAR), count(*)
FROM unpriced GROUP BY ALL""")

ARCHIVE_PRICED_ORDERS_SQL = ("WITH " + sqlparts.priced_topic_ctes()
                             + "\nSELECT " + ", ".join(PRICED_COLUMNS) + " FROM orders")

_ENRICHED_SQL_COLUMNS = {
    "unit_price": f"CAST({sqlparts.unit_price_sql('coffee')} AS DOUBLE) AS unit_price",
    "total_amount": f"CAST({sqlparts.line_total_sql('coffee', 'num_ordered')} AS DOUBLE) "
                    "AS total_amount",
    "r_year": "CAST(year(event_time) AS VARCHAR) AS r_year",
    "r_month": "CAST(month(event_time) AS VARCHAR) AS r_month",
    "r_day": "CAST(day(event_time) AS VARCHAR) AS r_day",
    "r_hour": "CAST(hour(event_time) AS VARCHAR) AS r_hour",
}
ARCHIVE_ENRICHED_ORDERS_SQL = (
    "WITH " + sqlparts.unpriced_ctes() + "\nSELECT "
    + ", ".join(_ENRICHED_SQL_COLUMNS.get(c, c) for c in ENRICHED_COLUMNS) + " FROM orders")

KAFKA_PRICED_BACKFILL_SQL = WINDOW_STATS_PRICED_SQL
KINESIS_PRICED_BACKFILL_SQL = KINESIS_PRICED_WINDOW_STATS_SQL
KINESIS_UNPRICED_BACKFILL_SQL = WINDOW_STATS_UNPRICED_SQL
WRITE_PRICED_WINDOW_STATS_SQL = WINDOW_STATS_PRICED_SQL
WRITE_UNPRICED_WINDOW_STATS_SQL = WINDOW_STATS_UNPRICED_SQL
