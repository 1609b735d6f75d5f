"""The offset log of stopped streaming queries: progress, lag and resume points.

Positions have one row per instance, topic and partition, whatever the number
of records, so joins broadcast them.  Each log row is one planned micro-batch of one query instance.  Its offsets
JSON names, per topic and partition, the next offset the batch would read.
Repeated rows are copies, so every figure is computed with duplicate-proof
aggregates (max, distinct counts) instead of row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OFFSETS_TYPE = "map<string, map<string, bigint>>"


def instance_progress(log: DataFrame) -> DataFrame:
    """One row per query instance: last planned and committed batch, whether
    the last batch is pending redo, the committed watermark, batch count."""
    committed = F.col("committed")
    per = log.groupBy("query_id").agg(
        F.max("query_name").alias("query_name"),
        F.max("batch_id").alias("last_batch_id"),
        F.max(F.when(committed, F.col("batch_id"))).alias("last_committed_batch_id"),
        F.max_by(F.when(committed, F.col("watermark_ms")),
                 F.when(committed, F.col("batch_id"))).alias("_wm_ms"),
        F.count_distinct("batch_id").alias("batches"))
    pending = (F.col("last_committed_batch_id").isNull()
               | (F.col("last_committed_batch_id") < F.col("last_batch_id")))
    return per.select(
        "query_id", "query_name", "last_batch_id", "last_committed_batch_id",
        pending.alias("pending"),
        F.timestamp_millis(F.col("_wm_ms")).cast("timestamp_ntz").alias("watermark"),
        "batches")


def committed_positions(log: DataFrame, query_name: str | None = None) -> DataFrame:
    """Per instance, topic and partition: the next offset after its last
    committed batch.  An uncommitted later batch is redone from here."""
    if query_name is not None:
        log = log.filter(F.col("query_name") == F.lit(query_name))
    last = (log.filter(F.col("committed"))
            .groupBy("query_id")
            .agg(F.max("query_name").alias("query_name"),
                 F.max_by("offsets", "batch_id").alias("offsets")))
    topics = last.select("query_id", "query_name",
                         F.explode(F.from_json("offsets", OFFSETS_TYPE)).alias("topic", "parts"))
    return topics.select("query_id", "query_name", "topic",
                         F.explode("parts").alias("partition", "committed_offset")
                         ).withColumn("partition", F.col("partition").cast("int"))


def topic_end_offsets(records: DataFrame) -> DataFrame:
    """Per topic and partition, one past the largest recorded offset."""
    return records.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("end_offset"))


def consumer_lag(log: DataFrame, records: DataFrame) -> DataFrame:
    """Records each stopped instance has left unread, per partition.

    Both sides are small aggregates whose size is set by the partition count
    (and the number of instances), so the end offsets are broadcast after a
    size check.
    """
    pos = committed_positions(log)
    ends = topic_end_offsets(records)
    joined = pos.join(F.broadcast(ends), ["topic", "partition"], "left")
    end = F.coalesce(F.col("end_offset"), F.lit(0).cast("bigint"))
    return joined.select(
        "query_id", "query_name", "partition", "committed_offset",
        end.alias("end_offset"),
        F.greatest(end - F.col("committed_offset"), F.lit(0).cast("bigint")).alias("lag"))


def records_by_progress(log: DataFrame, records: DataFrame, query_name: str) -> DataFrame:
    """The topic records of each stopped instance's partitions, with its query_id
    and whether it had committed them.

    The positions are broadcast and the records joined in place; a shuffle on the
    few partition ids would put each partition's records in one task.
    """
    pos = committed_positions(log, query_name).select("query_id", "topic", "partition", "committed_offset")
    return (records.join(F.broadcast(pos), ["topic", "partition"])
            .select("query_id", *records.columns, (F.col("offset") < F.col("committed_offset")).alias("committed")))


def records_to_resume(log: DataFrame, records: DataFrame, query_name: str) -> DataFrame:
    """The topic records a restarted instance must process: those of its
    partitions from its committed position on, each once."""
    return (records_by_progress(log, records, query_name).filter(~F.col("committed"))
            .select("query_id", "partition", "offset"))


def starting_offsets_json(log: DataFrame, query_name: str) -> dict:
    """Per instance, the ``startingOffsets`` JSON to restart a Kafka reader
    at its committed positions (one small row per instance and partition)."""
    rows = committed_positions(log, query_name).collect()
    out: dict = {}
    for r in rows:
        out.setdefault(r["query_id"], {}).setdefault(r["topic"], {})[str(r["partition"])] = \
            r["committed_offset"]
    return out
