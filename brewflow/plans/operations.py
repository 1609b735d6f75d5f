"""Operational views: raw feed reads, query progress, lag, lineage, markers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewflow.operators import offsets as off
from brewflow.operators.arrival import sequence_order
from brewflow.operators.partitions import MARKER, due_partitions, late_files
from brewflow.operators.shards import shard_generations, shard_read_order
from brewflow.schemas import KAFKA_RECORD_SCHEMA, KINESIS_RECORD_SCHEMA, PRICED_STREAM
from brewflow.session import scratch_path, use_utc
from brewflow.sinks.markers import write_markers
from brewflow.sources.tables import (OFFSET_LOG_TABLE, SHARD_MAP_TABLE, SHARDS_TABLE,
                                     SINK_FILES_TABLE, read_table, stream_records, topic_records)

# The commit time used when none is given: the end of the recorded span.
DEFAULT_NOW = dt.datetime(2024, 3, 10, 0, 0, 0)
DEFAULT_T0 = dt.datetime(2024, 3, 4, 0, 0, 0)


def kafka_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recorded topic record from offset 0, unchanged."""
    records = topic_records(spark, tables_dir)
    return records.select(*KAFKA_RECORD_SCHEMA.fieldNames())


def kinesis_source(spark: SparkSession, tables_dir: str, stream: str = PRICED_STREAM,
                   start: dt.datetime = DEFAULT_T0) -> DataFrame:
    """A Kinesis stream's records since ``start``, shard by shard.

    Parents come before their children, and a shard's records in their order.
    The sort splits by record, so one shard may hold the whole stream.
    """
    use_utc(spark)
    generations = shard_generations(read_table(spark, tables_dir, SHARD_MAP_TABLE))
    records = stream_records(spark, tables_dir, stream).filter(
        F.col("arrival_time") >= F.lit(start).cast("timestamp_ntz"))
    return (records.join(F.broadcast(generations.select("stream_name", "shard_id", "generation")),
                         ["stream_name", "shard_id"], "left")
            .orderBy("generation", "shard_id", sequence_order(F.col("sequence_number")))
            .select(*KINESIS_RECORD_SCHEMA.fieldNames()))


def checkpoint_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Progress of each stopped streaming query instance."""
    use_utc(spark)
    return off.instance_progress(read_table(spark, tables_dir, OFFSET_LOG_TABLE))


def kafka_consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unread topic records per stopped instance and partition."""
    return off.consumer_lag(read_table(spark, tables_dir, OFFSET_LOG_TABLE),
                            topic_records(spark, tables_dir))


def kafka_resume_backlog(spark: SparkSession, tables_dir: str,
                         query_name: str = "orders_archive") -> DataFrame:
    """The records that each stopped archive instance has yet to process."""
    return off.records_to_resume(read_table(spark, tables_dir, OFFSET_LOG_TABLE),
                                 topic_records(spark, tables_dir), query_name)


def kinesis_shard_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shards in lineage order with their recorded record counts."""
    return shard_read_order(read_table(spark, tables_dir, SHARD_MAP_TABLE),
                            read_table(spark, tables_dir, SHARDS_TABLE))


def commit_partitions(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_NOW,
                      output_root: str | None = None) -> DataFrame:
    """Mark the output partitions that are due at ``now`` with ``_SUCCESS`` files.

    The listing is a recorded one, whose datasets may be elsewhere by now: the
    markers are written below ``output_root``, as ``dataset/partition/_SUCCESS``.
    Returns the partitions that were due, with the marker's place in the listing.
    """
    due = due_partitions(read_table(spark, tables_dir, SINK_FILES_TABLE), now)
    root = (output_root or scratch_path(spark, "markers")).rstrip("/")
    write_markers(spark, due.withColumn(
        "marker_path", F.concat_ws("/", F.lit(root), "dataset", "partition", F.lit(MARKER))))
    return due


def files_after_marker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions that received files after they were marked as ready."""
    return late_files(read_table(spark, tables_dir, SINK_FILES_TABLE))


# Reference statements in DuckDB SQL over the recorded tables.
KAFKA_SOURCE_SQL = """SELECT key, value, topic, partition, "offset", "timestamp", timestampType
FROM coffee_topic"""

CHECKPOINT_STATUS_SQL = """WITH log AS (SELECT DISTINCT * FROM offset_log),
per AS (
  SELECT query_id, max(query_name) AS query_name, max(batch_id) AS last_batch_id,
         max(batch_id) FILTER (WHERE committed) AS last_committed_batch_id,
         count(DISTINCT batch_id) AS batches
  FROM log GROUP BY query_id
)
SELECT p.query_id, p.query_name, p.last_batch_id, p.last_committed_batch_id,
       (p.last_committed_batch_id IS NULL OR p.last_committed_batch_id < p.last_batch_id)
         AS pending,
       CAST(make_timestamp(CAST(l.watermark_ms AS BIGINT) * 1000) AS TIMESTAMP) AS watermark,
       p.batches
FROM per p
LEFT JOIN (SELECT DISTINCT query_id, batch_id, watermark_ms FROM log WHERE committed) l
  ON l.query_id = p.query_id AND l.batch_id = p.last_committed_batch_id"""

# Per instance: the offsets of its last committed batch, one row per partition.
_POSITIONS = """positions AS (
  SELECT l.query_id, l.query_name, e.key AS partition_text,
         CAST(json_extract(l.offsets, '$."coffee-orders"."' || e.key || '"') AS BIGINT)
           AS committed_offset
  FROM (SELECT DISTINCT * FROM offset_log) l
  JOIN (SELECT query_id, max(batch_id) AS b FROM offset_log WHERE committed GROUP BY query_id) m
    ON l.query_id = m.query_id AND l.batch_id = m.b
  CROSS JOIN LATERAL (SELECT unnest(json_keys(l.offsets, '$."coffee-orders"')) AS key) e
)"""

KAFKA_CONSUMER_LAG_SQL = "WITH " + _POSITIONS + """,
ends AS (SELECT partition, max("offset") + 1 AS end_offset FROM coffee_topic GROUP BY partition)
SELECT p.query_id, p.query_name, CAST(p.partition_text AS INTEGER) AS partition,
       p.committed_offset, coalesce(e.end_offset, 0) AS end_offset,
       greatest(coalesce(e.end_offset, 0) - p.committed_offset, 0) AS lag
FROM positions p LEFT JOIN ends e ON e.partition = CAST(p.partition_text AS INTEGER)"""

KAFKA_RESUME_BACKLOG_SQL = "WITH " + _POSITIONS + """
SELECT p.query_id, t.partition, t."offset"
FROM positions p
JOIN coffee_topic t ON t.partition = CAST(p.partition_text AS INTEGER)
                   AND t."offset" >= p.committed_offset
WHERE p.query_name = 'orders_archive'"""

KINESIS_SHARD_ORDER_SQL = """WITH RECURSIVE shards AS (SELECT DISTINCT * FROM shard_map),
gen(stream_name, shard_id, generation) AS (
  SELECT stream_name, shard_id, 0 FROM shards
  WHERE parent_shard_id IS NULL AND adjacent_parent_shard_id IS NULL
  UNION ALL
  SELECT s.stream_name, s.shard_id, g.generation + 1
  FROM shards s JOIN gen g
    ON s.stream_name = g.stream_name
   AND (s.parent_shard_id = g.shard_id OR s.adjacent_parent_shard_id = g.shard_id)
),
counts AS (SELECT stream_name, shard_id, count(*) AS records FROM coffee_shards GROUP BY ALL)
SELECT s.stream_name, s.shard_id, CAST(max(g.generation) AS INTEGER) AS generation,
       s.ending_sequence_number IS NULL AS is_open, coalesce(max(c.records), 0) AS records
FROM shards s JOIN gen g USING (stream_name, shard_id)
LEFT JOIN counts c USING (stream_name, shard_id)
GROUP BY s.stream_name, s.shard_id, s.ending_sequence_number"""

COMMIT_PARTITIONS_SQL = """WITH f AS (
  SELECT *, regexp_extract(path, '[^/]*$') AS name FROM sink_files
), per AS (
  SELECT dataset, partition,
         min(modification_time) FILTER (WHERE name <> '_SUCCESS') AS first_write,
         bool_or(name = '_SUCCESS') AS marked,
         min(left(path, length(path) - length(partition) - length(name) - 2))
           FILTER (WHERE name <> '_SUCCESS') AS root
  FROM f GROUP BY dataset, partition
)
SELECT dataset, partition, first_write, root || '/' || partition || '/_SUCCESS' AS marker_path
FROM per
WHERE NOT marked AND first_write <= TIMESTAMP '2024-03-10 00:00:00' - INTERVAL 1 HOUR"""

KINESIS_SOURCE_SQL = f"""SELECT stream_name, shard_id, sequence_number, partition_key, data,
       arrival_time
FROM coffee_shards
WHERE stream_name = '{PRICED_STREAM}' AND arrival_time >= TIMESTAMP '{DEFAULT_T0}'"""

FILES_AFTER_MARKER_SQL = """WITH f AS (
  SELECT *, regexp_extract(path, '[^/]*$') = '_SUCCESS' AS is_marker FROM sink_files
), m AS (
  SELECT dataset, partition, max(modification_time) AS marker_time FROM f WHERE is_marker GROUP BY ALL
)
SELECT dataset, partition, marker_time, count(*) AS late_files, sum(size_bytes) AS late_bytes,
       max(modification_time) AS last_file_time
FROM f JOIN m USING (dataset, partition)
WHERE NOT is_marker AND modification_time > marker_time
GROUP BY ALL"""
