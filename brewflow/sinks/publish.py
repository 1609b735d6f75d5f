"""Publishing orders as JSON messages to Kafka or Kinesis.

Records are shaped as DataFrames (``key``/``value``/``topic`` for Kafka,
``stream_name``/``partition_key``/``data`` for Kinesis) and written by
Spark's Kafka sink or by the Kinesis data source in
``brewflow.sources.kinesis``.  Both deliver at least once: a retried task
may publish a record again, and a redelivered order is published again.
Orders without an id or an event time are not published.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewflow.functions import codec
from brewflow.functions.codec import encode_json
from brewflow.schemas import PRICED_FIELDS
from brewflow.sources.kafka import sink_options


def publishable(orders: DataFrame, id_col: str) -> DataFrame:
    return orders.filter(F.col(id_col).isNotNull() & F.col("event_time").isNotNull())


def kafka_records(orders: DataFrame, topic: str, id_col: str = "uuid",
                  wire_columns: list[Column] | None = None) -> DataFrame:
    """(key, value, topic): key = order id bytes, value = UTF-8 JSON."""
    if wire_columns is None:
        wire_columns = codec.wire_columns(PRICED_FIELDS)
    rows = publishable(orders, id_col)
    return rows.select(F.col(id_col).cast("binary").alias("key"),
                       encode_json(wire_columns).cast("binary").alias("value"),
                       F.lit(topic).alias("topic"))


def kinesis_records(orders: DataFrame, stream: str, id_col: str,
                    wire_columns: list[Column]) -> DataFrame:
    """(stream_name, partition_key, data): keyed by order id, so orders
    spread over all shards instead of one."""
    rows = publishable(orders, id_col)
    return rows.select(F.lit(stream).alias("stream_name"),
                       F.col(id_col).alias("partition_key"),
                       encode_json(wire_columns).cast("binary").alias("data"))


def write_kafka(records: DataFrame, bootstrap_servers: str, topic: str,
                checkpoint: str | None = None, iam: bool | None = None):
    """Write records with Spark's Kafka sink; a streaming input needs a
    checkpoint and returns the running query."""
    opts = sink_options(topic, bootstrap_servers, iam)
    if records.isStreaming:
        return (records.writeStream.format("kafka").options(**opts)
                .option("checkpointLocation", checkpoint).start())
    records.write.format("kafka").options(**opts).save()
    return None
