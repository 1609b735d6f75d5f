"""Decoding, quarantine, encoding and pricing of recorded orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewflow.functions.codec import (encode_json, field_path, field_value, is_json_number, is_object,
                                      json_kind, wire_columns)
from brewflow.functions.dates import date_parts
from brewflow.functions.pricing import line_total
from brewflow.operators import decode as dec
from brewflow.operators.enrich import enrich_orders as _enrich, mismatched_totals, price_lines
from brewflow.operators.windows import assign_window
from brewflow.plans import sqlparts
from brewflow.schemas import (PRICED_COLUMNS, PRICED_FIELDS, PRICED_STREAM, UNPRICED_COLUMNS,
                              UNPRICED_FIELDS,
                              UNPRICED_STREAM)
from brewflow.session import scratch_path, use_utc
from brewflow.sinks.datasets import write_quarantine
from brewflow.sinks.publish import kafka_records, kinesis_records, write_kafka
from brewflow.sources.kinesis import write_kinesis
from brewflow.sources.tables import stream_messages, topic_messages


def priced_orders(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    """Tolerant decode of every record of the order topic."""
    use_utc(spark)
    return dec.decode_priced(topic_messages(spark, tables_dir), "value", keep)


def unpriced_orders(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    """Tolerant decode of every record of the unpriced stream."""
    use_utc(spark)
    return dec.decode_unpriced(stream_messages(spark, tables_dir, UNPRICED_STREAM), "data", keep)


def decode_priced_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 typed priced columns, one row per topic record."""
    return priced_orders(spark, tables_dir)


def decode_unpriced_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 18 typed unpriced columns, one row per stream record."""
    return unpriced_orders(spark, tables_dir)


def _set_aside(bad: DataFrame, output_root: str | None) -> DataFrame:
    """Write bad messages to ``quarantine`` beside the archive; returns them as written."""
    spark = bad.sparkSession
    path = f"{(output_root or scratch_path(spark, 'bad-orders')).rstrip('/')}/quarantine"
    write_quarantine(bad, path)
    return spark.read.schema(bad.schema).parquet(path)


def quarantine_priced_messages(spark: SparkSession, tables_dir: str,
                               output_root: str | None = None) -> DataFrame:
    """Set topic records that cannot become an order aside, with the reason."""
    use_utc(spark)
    return _set_aside(dec.quarantine(topic_messages(spark, tables_dir), PRICED_FIELDS, "value",
                                     ["partition", "offset"]), output_root)


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad topic messages per partition, broker day and reason, to find the
    producer or partition that emits them."""
    use_utc(spark)
    bad = dec.quarantine(topic_messages(spark, tables_dir), PRICED_FIELDS, "value",
                         ["partition", "timestamp"])
    return (bad.groupBy("partition", F.to_date("timestamp").alias("day"), "reason")
            .agg(F.count("*").alias("messages")))


def quarantine_unpriced_records(spark: SparkSession, tables_dir: str,
                                output_root: str | None = None) -> DataFrame:
    """Set unpriced stream records that cannot become an order aside, with the reason."""
    use_utc(spark)
    return _set_aside(dec.quarantine(stream_messages(spark, tables_dir, UNPRICED_STREAM),
                                     UNPRICED_FIELDS, "data", ["shard_id", "sequence_number"]),
                      output_root)


def strict_decode_priced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the topic, stopping with an error if any message is bad.

    The check is part of the plan, so each message is parsed once, and nothing
    that the query writes is committed after a bad one.
    """
    use_utc(spark)
    records = topic_messages(spark, tables_dir)
    return dec.strict_decode(records, PRICED_FIELDS, "value")


def encode_priced_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded priced orders re-serialised in the feed's wire shape."""
    orders = priced_orders(spark, tables_dir)
    return orders.select("uuid", encode_json(wire_columns(PRICED_FIELDS)).alias("json"))


def encode_unpriced_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded unpriced orders re-serialised in the unpriced wire shape."""
    orders = unpriced_orders(spark, tables_dir)
    return orders.select("myuuid", encode_json(wire_columns(UNPRICED_FIELDS)).alias("json"))


def repeated_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids carried by two or more topic records.

    Distinct payloads are counted by their SHA-256 digest, so the shuffle
    carries 32 bytes per record rather than the whole message.
    """
    records = topic_messages(spark, tables_dir)
    with_id = dec.decode_priced(records, "value", keep=["value", "timestamp"], only=["uuid"])
    return (with_id.filter(F.col("uuid").isNotNull())
            .groupBy("uuid")
            .agg(F.count("*").alias("deliveries"),
                 F.count_distinct(F.sha2(F.coalesce("value", F.lit(b"")), 256)).alias("payloads"),
                 F.min("timestamp").alias("first_offset_time"),
                 F.max("timestamp").alias("last_offset_time"))
            .filter(F.col("deliveries") >= 2))


def enrich_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpriced orders with unit price, line total and event date parts."""
    enriched = _enrich(unpriced_orders(spark, tables_dir))
    return enriched.select("myuuid", "event_time", "coffee", "unit_price", "total_amount",
                           "num_ordered", "currency", "r_year", "r_month", "r_day", "r_hour")


def line_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit price and line total of each unpriced order line."""
    priced = price_lines(unpriced_orders(spark, tables_dir), "coffee", "num_ordered")
    return priced.select("myuuid", "coffee", "num_ordered", "unit_price", "total_amount")


def price_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The priced feed's amount recomputed from product and quantity."""
    orders = priced_orders(spark, tables_dir)
    return orders.select("uuid", "product", "number",
                         line_total(F.col("product"), F.col("number")).cast("double")
                         .alias("total_amount"))


def verify_supplied_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced orders whose supplied amount disagrees with price x quantity.

    The supplied amount is read leniently here: a quoted number counts as
    its number, so producer-side formatting errors are told apart from
    wrong amounts.
    """
    use_utc(spark)
    records = topic_messages(spark, tables_dir)
    msg = dec.with_message(records, "value", ["partition", "offset"])
    fields = {f.name: f for f in PRICED_FIELDS}
    kind = json_kind(F.col(dec.MESSAGE), "total_amount")
    supplied = (F.when(is_json_number(kind), F.try_variant_get(dec.MESSAGE, field_path("total_amount"), "double"))
                .when(kind == "STRING",
                      F.try_variant_get(dec.MESSAGE, field_path("total_amount"), "string").try_cast("double")))
    rows = msg.select(
        "partition", "offset",
        is_object(F.col(dec.TEXT), F.col(dec.MESSAGE)).alias("_object"),
        field_value(F.col(dec.MESSAGE), fields["uuid"]).alias("uuid"),
        field_value(F.col(dec.MESSAGE), fields["product"]).alias("product"),
        field_value(F.col(dec.MESSAGE), fields["number"]).alias("number"),
        supplied.alias("supplied"))
    rows = (dec.fence(rows).filter(F.col("_object")).drop("_object")
            .withColumn("expected",
                        line_total(F.col("product"), F.col("number")).cast("double")))
    return mismatched_totals(rows, "supplied", "expected")


def event_date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpadded year, month, day and hour text of each unpriced event time."""
    orders = unpriced_orders(spark, tables_dir)
    return orders.select("myuuid", "event_time", *date_parts(F.col("event_time")))


def window_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-minute event-time window of each unpriced order."""
    orders = unpriced_orders(spark, tables_dir)
    return assign_window(orders.select("myuuid", "event_time")).select(
        "myuuid", "event_time", "window_start", "window_end")


def publish_orders_kafka(spark: SparkSession, tables_dir: str, topic: str = "coffee-orders",
                         bootstrap_servers: str | None = None) -> DataFrame:
    """Re-publish the Kinesis priced stream's orders to a Kafka topic, keyed by order id.

    Returns the records (key, value, topic).  Without ``bootstrap_servers``
    they are not sent.
    """
    use_utc(spark)
    orders = dec.decode_priced(stream_messages(spark, tables_dir, PRICED_STREAM), "data")
    records = kafka_records(orders, topic)
    if bootstrap_servers:
        write_kafka(records, bootstrap_servers, topic)
    return records


def _publish_kinesis(orders, stream, id_col, fields, region) -> DataFrame:
    records = kinesis_records(orders, stream, id_col, wire_columns(fields))
    if region:
        write_kinesis(records, region)
    return records


def publish_orders_kinesis(spark: SparkSession, tables_dir: str, stream: str = PRICED_STREAM,
                           region: str | None = None) -> DataFrame:
    """Re-publish the topic's priced orders to a Kinesis stream, partitioned by
    order id.  Returns the records; without ``region`` they are not sent."""
    return _publish_kinesis(priced_orders(spark, tables_dir), stream, "uuid", PRICED_FIELDS, region)


def publish_unpriced_kinesis(spark: SparkSession, tables_dir: str, stream: str = UNPRICED_STREAM,
                             region: str | None = None) -> DataFrame:
    """Re-publish decoded unpriced orders by order id.  Returns the records;
    without ``region`` they are not sent."""
    return _publish_kinesis(unpriced_orders(spark, tables_dir), stream, "myuuid", UNPRICED_FIELDS,
                            region)


# Reference statements in DuckDB SQL over the recorded tables.
DECODE_PRICED_ORDERS_SQL = ("WITH " + sqlparts.priced_topic_ctes()
                            + "\nSELECT " + ", ".join(PRICED_COLUMNS) + " FROM orders")

DECODE_UNPRICED_ORDERS_SQL = ("WITH " + sqlparts.unpriced_ctes()
                              + "\nSELECT " + ", ".join(UNPRICED_COLUMNS) + " FROM orders")

_BAD_REASON = """CASE WHEN t IS NULL OR regexp_matches(t, '^\\s*$') THEN 'empty'
            WHEN j IS NULL THEN 'malformed'
            WHEN event_time IS NULL THEN 'no_event_time' END"""

QUARANTINE_PRICED_MESSAGES_SQL = "WITH " + sqlparts.priced_topic_ctes() + f"""
SELECT partition, "offset", {_BAD_REASON} AS reason, t AS raw
FROM orders WHERE {_BAD_REASON} IS NOT NULL"""

QUARANTINE_UNPRICED_RECORDS_SQL = "WITH " + sqlparts.unpriced_ctes() + f"""
SELECT shard_id, sequence_number, {_BAD_REASON} AS reason, t AS raw
FROM orders WHERE {_BAD_REASON} IS NOT NULL"""

REPEATED_DELIVERIES_SQL = "WITH " + sqlparts.priced_topic_ctes() + """
SELECT uuid, count(*) AS deliveries, count(DISTINCT coalesce(value, ''::BLOB)) AS payloads,
       min("timestamp") AS first_offset_time, max("timestamp") AS last_offset_time
FROM orders WHERE uuid IS NOT NULL
GROUP BY uuid HAVING count(*) >= 2"""

LINE_TOTALS_SQL = "WITH " + sqlparts.unpriced_ctes() + f"""
SELECT myuuid, coffee, num_ordered,
       CAST({sqlparts.unit_price_sql('coffee')} AS DOUBLE) AS unit_price,
       CAST({sqlparts.line_total_sql('coffee', 'num_ordered')} AS DOUBLE) AS total_amount
FROM orders"""

PRICE_ORDERS_SQL = "WITH " + sqlparts.priced_topic_ctes() + f"""
SELECT uuid, product, number,
       CAST({sqlparts.line_total_sql('product', 'number')} AS DOUBLE) AS total_amount
FROM orders"""

ENRICH_ORDERS_SQL = "WITH " + sqlparts.unpriced_ctes() + f"""
SELECT myuuid, event_time, coffee,
       CAST({sqlparts.unit_price_sql('coffee')} AS DOUBLE) AS unit_price,
       CAST({sqlparts.line_total_sql('coffee', 'num_ordered')} AS DOUBLE) AS total_amount,
       num_ordered, currency,
       CAST(year(event_time) AS VARCHAR) AS r_year, CAST(month(event_time) AS VARCHAR) AS r_month,
       CAST(day(event_time) AS VARCHAR) AS r_day, CAST(hour(event_time) AS VARCHAR) AS r_hour
FROM orders"""

EVENT_DATE_PARTS_SQL = "WITH " + sqlparts.unpriced_ctes() + """
SELECT myuuid, event_time,
       CAST(year(event_time) AS VARCHAR) AS r_year, CAST(month(event_time) AS VARCHAR) AS r_month,
       CAST(day(event_time) AS VARCHAR) AS r_day, CAST(hour(event_time) AS VARCHAR) AS r_hour
FROM orders"""

WINDOW_ASSIGNMENT_SQL = "WITH " + sqlparts.unpriced_ctes() + """
SELECT myuuid, event_time, date_trunc('minute', event_time) AS window_start,
       date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end
FROM orders WHERE event_time IS NOT NULL"""

VERIFY_SUPPLIED_TOTALS_SQL = "WITH " + sqlparts.priced_topic_ctes() + f""", checked AS (
  SELECT partition, "offset", uuid, product, number,
         CASE WHEN json_type(j, '$.total_amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN CAST(json_extract_string(j, '$.total_amount') AS DOUBLE)
              WHEN json_type(j, '$.total_amount') = 'VARCHAR'
                THEN TRY_CAST(json_extract_string(j, '$.total_amount') AS DOUBLE) END AS supplied,
         CAST({sqlparts.line_total_sql('product', 'number')} AS DOUBLE) AS expected
  FROM orders WHERE j IS NOT NULL
)
SELECT * FROM checked
WHERE (supplied IS NULL) <> (expected IS NULL) OR supplied <> expected"""

QUARANTINE_SUMMARY_SQL = "WITH " + sqlparts.priced_topic_ctes() + f"""
SELECT partition, CAST("timestamp" AS DATE) AS day, {_BAD_REASON} AS reason,
       count(*) AS messages
FROM orders WHERE {_BAD_REASON} IS NOT NULL
GROUP BY ALL"""
