"""The Parquet datasets the jobs write, and how to read them back.

All three are append-only and partitioned by ``column=value`` directories.
Partition values are text.  Spark stores a NULL (and an empty string) in its
default null directory and would infer numbers on read-back, so readers
always load the dataset root with the declared schema and reselect the
declared column order.  The statistics datasets keep the key's exact text in
a data column too, so an empty product reads back as ``''`` rather than NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewflow.functions.dates import to_wall_time
from brewflow.schemas import (ARCHIVE_PARTITIONS, ENRICHED_ARCHIVE_SCHEMA,
                              PRICED_ARCHIVE_SCHEMA, stats_schema)

KEY_TEXT_SUFFIX = "_text"


def conform(df: DataFrame, schema: T.StructType, beside=()) -> DataFrame:
    """Cast and order columns to a sink schema; session times become
    zoneless wall times.  The columns ``beside`` lead, unchanged."""
    cols = [F.col(name) for name in beside]
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampNTZType):
            c = to_wall_time(c)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def priced_archive_rows(orders: DataFrame, beside=()) -> DataFrame:
    return conform(orders, PRICED_ARCHIVE_SCHEMA, beside)


def enriched_archive_rows(enriched: DataFrame, beside=()) -> DataFrame:
    return conform(enriched, ENRICHED_ARCHIVE_SCHEMA, beside)


def stats_rows(stats: DataFrame, key: str) -> DataFrame:
    """Statistics rows as stored: declared columns plus the key's text."""
    rows = conform(stats, stats_schema(key))
    return rows.withColumn(key + KEY_TEXT_SUFFIX, F.col(key))


def _rebalanced(df: DataFrame, by) -> DataFrame:
    # Gather each output partition into few tasks so a day or a product gets
    # a few large files instead of one small file per input task.  The
    # rebalance is adaptive: a day holding a third of all orders is split
    # over several tasks and small days are packed together.
    return df.hint("rebalance", *by)


def write_archive(rows: DataFrame, path: str, rebalance: bool = True) -> None:
    """Append archive rows below ``path`` by received or event day."""
    if rebalance:
        rows = _rebalanced(rows, ARCHIVE_PARTITIONS)
    rows.write.mode("append").partitionBy(*ARCHIVE_PARTITIONS).parquet(path)


def write_stats(rows: DataFrame, key: str, path: str, rebalance: bool = True) -> None:
    """Append statistics rows below ``path`` by product."""
    if rebalance:
        rows = _rebalanced(rows, [key])
    rows.write.mode("append").partitionBy(key).parquet(path)


def read_priced_archive(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(PRICED_ARCHIVE_SCHEMA).parquet(path)
            .select(*PRICED_ARCHIVE_SCHEMA.fieldNames()))


def read_enriched_archive(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(ENRICHED_ARCHIVE_SCHEMA).parquet(path)
            .select(*ENRICHED_ARCHIVE_SCHEMA.fieldNames()))


def read_stats(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Statistics read back from the dataset root with their exact key text."""
    schema = stats_schema(key)
    stored = T.StructType(
        [f for f in schema.fields if f.name != key]
        + [T.StructField(key + KEY_TEXT_SUFFIX, T.StringType(), True),
           T.StructField(key, T.StringType(), True)])
    df = spark.read.schema(stored).parquet(path)
    df = df.withColumn(key, F.coalesce(F.col(key + KEY_TEXT_SUFFIX), F.col(key)))
    return df.select(*schema.fieldNames())


def read_archive_day(spark: SparkSession, path: str, year: str, month: str,
                     day: str) -> DataFrame:
    """One received day of the priced archive.  The equality filters on the
    partition columns prune the scan to that one directory."""
    df = read_priced_archive(spark, path)
    return df.filter((F.col("r_year") == F.lit(year)) & (F.col("r_month") == F.lit(month))
                     & (F.col("r_day") == F.lit(day)))


def read_enriched_archive_day(spark: SparkSession, path: str, year: str, month: str,
                              day: str) -> DataFrame:
    """One event day of the enriched archive, pruned to its directory."""
    df = read_enriched_archive(spark, path)
    return df.filter((F.col("r_year") == F.lit(year)) & (F.col("r_month") == F.lit(month))
                     & (F.col("r_day") == F.lit(day)))


def write_quarantine(bad: DataFrame, path: str) -> None:
    """Append quarantined messages (position, reason, raw text) as Parquet."""
    bad.write.mode("append").parquet(path)
