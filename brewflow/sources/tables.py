"""Recorded feed tables: a folder holding one Parquet dataset per table.

``coffee_topic`` holds Kafka records as Spark's Kafka source exposes them,
``coffee_shards`` holds Kinesis records of both streams, ``shard_map`` their
shard lineage, ``offset_log`` the offset log of stopped streaming queries and
``sink_files`` a listing of the files already in the output datasets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_TABLE = "coffee_topic"
SHARDS_TABLE = "coffee_shards"
SHARD_MAP_TABLE = "shard_map"
OFFSET_LOG_TABLE = "offset_log"
SINK_FILES_TABLE = "sink_files"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def decode_tasks(spark: SparkSession) -> int | None:
    """The session's ``brewflow.decodeTasks``: deal messages over so many tasks
    before they are decoded.  Set it for feeds that arrive in few splits, such as
    a recording in one small file or a stream whose records share a shard."""
    tasks = spark.conf.get("brewflow.decodeTasks", None)
    return int(tasks) if tasks else None


def spread(records: DataFrame) -> DataFrame:
    tasks = decode_tasks(records.sparkSession)
    return records.repartition(tasks) if tasks else records


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recorded record of the order topic."""
    return read_table(spark, tables_dir, TOPIC_TABLE)


def topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic's records laid out for decoding (see ``decode_tasks``)."""
    return spread(topic_records(spark, tables_dir))


def stream_records(spark: SparkSession, tables_dir: str, stream_name: str) -> DataFrame:
    """Every recorded record of one Kinesis stream (the filter reaches the scan)."""
    return (read_table(spark, tables_dir, SHARDS_TABLE)
            .filter(F.col("stream_name") == F.lit(stream_name)))


def stream_messages(spark: SparkSession, tables_dir: str, stream_name: str) -> DataFrame:
    """One stream's records laid out for decoding (see ``decode_tasks``)."""
    return spread(stream_records(spark, tables_dir, stream_name))
