"""Tables made for readers outside the order jobs: all feeds in one, a copy
without personal data, and what the producers really send."""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewflow.functions.codec import is_json_number, is_object
from brewflow.functions.dates import to_wall_time
from brewflow.functions.pricing import line_total
from brewflow.operators import decode as dec
from brewflow.operators.enrich import enrich_orders
from brewflow.plans import sqlparts
from brewflow.plans.orders import unpriced_orders
from brewflow.schemas import (ARCHIVE_PARTITIONS, PRICED_FIELDS, PRICED_STREAM, UNPRICED_FIELDS,
                              UNPRICED_STREAM)
from brewflow.session import scratch_path, use_utc
from brewflow.sinks import datasets as ds
from brewflow.sources.tables import stream_messages, topic_messages

SHARED_COLUMNS = ("myuuid", "event_time", "city", "country", "coffee", "unit_price",
                  "total_amount", "currency", "num_ordered", "browser")


def unified_orders(spark: SparkSession, tables_dir: str,
                   output_root: str | None = None) -> DataFrame:
    """The orders of all three feeds, each once, as it first arrived.

    Orders without id or event time are left out.  Of records that arrived at
    the same time, the topic's come first, then the lowest position.  The table
    is written to ``output_root`` and read back.
    """
    use_utc(spark)
    nothing = F.lit(None).cast("string")

    def feed(name, records, payload, fields, arrived, place, order_id, product, quantity, currency):
        orders = dec.decode(records, fields, payload, keep=[arrived, *place],
                            only=[f.name for f in fields
                                  if f.name in (order_id, "event_time", product, quantity, "currency")])
        place = [F.col(c) for c in place]
        topic_place = place if len(place) == 2 else [F.lit(None).cast("int"), F.lit(None).cast("long")]
        stream_place = place if len(place) == 3 else [nothing] * 3
        return orders.filter(F.col(order_id).isNotNull() & F.col("event_time").isNotNull()).select(
            F.col(order_id).alias("order_id"),
            F.struct(F.col(arrived).alias("arrived"), F.lit(len(place)).alias("kind"),
                     *(c.alias(f"at_{i}") for i, c in enumerate(topic_place + stream_place))).alias("first"),
            F.struct(F.lit(name).alias("feed"), to_wall_time(F.col("event_time")).alias("event_time"),
                     F.col(product).alias("product"), F.col(quantity).alias("quantity"),
                     line_total(F.col(product), F.col(quantity)).cast("double").alias("amount"),
                     currency.alias("currency")).alias("order"))

    priced = ("uuid", "product", "number", nothing)
    shard = ("arrival_time", ["stream_name", "shard_id", "sequence_number"])
    orders = (feed("kafka-priced", topic_messages(spark, tables_dir), "value", PRICED_FIELDS,
                   "timestamp", ["partition", "offset"], *priced)
              .union(feed("kinesis-priced", stream_messages(spark, tables_dir, PRICED_STREAM), "data",
                          PRICED_FIELDS, *shard, *priced))
              .union(feed("kinesis-unpriced", stream_messages(spark, tables_dir, UNPRICED_STREAM),
                          "data", UNPRICED_FIELDS, *shard, "myuuid", "coffee", "num_ordered",
                          F.col("currency"))))
    once = (orders.groupBy("order_id")
            .agg(F.min_by("order", "first").alias("order"), F.count("*").alias("deliveries"))
            .select("order_id", "order.*", "deliveries"))
    path = output_root or scratch_path(spark, "unified-orders")
    once.write.parquet(path)
    return spark.read.schema(once.schema).parquet(path)


def keyed_token(value: Column, key: bytes) -> Column:
    """HMAC-SHA-256 of a text as hex digits; NULL stays NULL.

    Python computes it because a key inside an expression would show in the
    query plans that Spark logs.
    """
    @F.arrow_udf("string")
    def token(values: pa.Array) -> pa.Array:
        return pa.array([None if v is None else hmac.new(key, v.encode(), hashlib.sha256).hexdigest()
                         for v in values.to_pylist()], pa.string())

    return token(value)


def shareable_enriched_archive(spark: SparkSession, tables_dir: str, key: bytes | None = None,
                               output_root: str | None = None) -> DataFrame:
    """A copy of the enriched archive in which customers and cards can be told
    apart but not identified.

    Tokens stand for email and card number; copies made with the same secret
    ``key`` have the same tokens.  Without a key, a random one is used once.
    """
    key = key or secrets.token_bytes(32)
    orders = ds.enriched_archive_rows(enrich_orders(unpriced_orders(spark, tables_dir)))
    rows = orders.select(*SHARED_COLUMNS, keyed_token(F.col("email"), key).alias("customer_token"),
                         keyed_token(F.col("ccnum"), key).alias("card_token"),
                         *ARCHIVE_PARTITIONS, "r_hour")
    path = output_root or scratch_path(spark, "shareable-archive")
    ds.write_archive(rows, path)
    return (spark.read.schema(rows.schema).parquet(path)
            .select(*SHARED_COLUMNS, "customer_token", "card_token", *ARCHIVE_PARTITIONS, "r_hour"))


def sent_fields(messages: DataFrame, payload: str, seen: str, fields) -> DataFrame:
    """Per top-level field and JSON type: how many messages sent it, and when.

    A declared field that a message lacks counts as ``missing``.  A field that
    a message repeats counts once for each type.  Messages that are not one
    JSON object are left out.
    """
    declared = F.array(*(F.lit(f.name) for f in fields))
    objects = dec.fence(dec.with_message(messages, payload, [seen]).select(
        F.col(seen).alias("seen"), F.col(dec.TEXT).alias("text"),
        is_object(F.col(dec.TEXT), F.col(dec.MESSAGE)).alias("is_object"))).filter("is_object")
    # Unlike a VARIANT object, the map keeps both values of a repeated field.
    sent = F.from_json("text", "map<string, variant>")

    def json_type(value: Column) -> Column:
        kind = F.schema_of_variant(value)
        return (F.when(kind.isNull() | (kind == "VOID"), "null").when(kind == "STRING", "string")
                .when(kind == "BOOLEAN", "boolean").when(kind.startswith("OBJECT"), "object")
                .when(kind.startswith("ARRAY"), "array").when(is_json_number(kind), "number"))

    found = F.transform(F.map_entries("sent"), lambda e: F.struct(
        e["key"].alias("field"), json_type(e["value"]).alias("json_type")))
    missing = F.transform(F.array_except(declared, F.map_keys("sent")), lambda name: F.struct(
        name.alias("field"), F.lit("missing").alias("json_type")))
    each = F.explode(F.array_distinct(F.concat(found, missing)))
    return (objects.select("seen", sent.alias("sent")).select("seen", each.alias("f"))
            .groupBy("f.field", "f.json_type")
            .agg(F.count("*").alias("messages"), F.min("seen").alias("first_seen"),
                 F.max("seen").alias("last_seen"))
            .select("field", "json_type", F.array_contains(declared, F.col("field")).alias("declared"),
                    "messages", "first_seen", "last_seen"))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and JSON types that each feed's producers send, to find new, missing
    or mistyped ones before they turn into NULLs."""
    use_utc(spark)
    feeds = [("kafka-priced", topic_messages(spark, tables_dir), "value", "timestamp", PRICED_FIELDS)]
    feeds += [(name, stream_messages(spark, tables_dir, stream), "data", "arrival_time", fields)
              for name, stream, fields in (("kinesis-priced", PRICED_STREAM, PRICED_FIELDS),
                                           ("kinesis-unpriced", UNPRICED_STREAM, UNPRICED_FIELDS))]
    report = None
    for name, *feed in feeds:
        rows = sent_fields(*feed).select(F.lit(name).alias("feed"), "*")
        report = rows if report is None else report.union(rows)
    return report


# Reference statements in DuckDB SQL over the recorded tables.
def _orders_sql(feed, ctes, order_id, product, quantity, currency, arrived, place):
    return f"""SELECT * FROM (WITH {ctes}
  SELECT {order_id} AS order_id, '{feed}' AS feed, event_time, {product} AS product,
         {quantity} AS quantity,
         CAST({sqlparts.line_total_sql(product, quantity)} AS DOUBLE) AS amount,
         {currency} AS currency, {arrived} AS arrived, {place}
  FROM orders WHERE {order_id} IS NOT NULL AND event_time IS NOT NULL)"""


_SHARD_PLACE = "NULL::INT AS p, NULL::BIGINT AS o, shard_id AS h, sequence_number AS s"
UNIFIED_ORDERS_SQL = "WITH each_order AS (" + "\nUNION ALL\n".join([
    _orders_sql("kafka-priced", sqlparts.priced_topic_ctes(), "uuid", "product", "number",
                "NULL::VARCHAR", '"timestamp"', 'partition AS p, "offset" AS o, NULL AS h, NULL AS s'),
    _orders_sql("kinesis-priced", sqlparts.priced_stream_ctes(), "uuid", "product", "number",
                "NULL::VARCHAR", "arrival_time", _SHARD_PLACE),
    _orders_sql("kinesis-unpriced", sqlparts.unpriced_ctes(), "myuuid", "coffee", "num_ordered",
                "currency", "arrival_time", _SHARD_PLACE)]) + """)
SELECT order_id, feed, event_time, product, quantity, amount, currency,
       count(*) OVER (PARTITION BY order_id) AS deliveries
FROM each_order
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrived, feed, p, o, h, s) = 1"""


def _drift_sql(feed, ctes, seen, fields):
    names = ", ".join(f"'{f.name}'" for f in fields)
    return f"""SELECT '{feed}' AS feed, field, json_type, list_contains([{names}], field) AS declared,
       count(*) AS messages, min(seen) AS first_seen, max(seen) AS last_seen
FROM (WITH {ctes}, objects AS (SELECT row_number() OVER () AS n, j, {seen} AS seen FROM obj WHERE j IS NOT NULL)
  SELECT DISTINCT n, seen, e.key AS field,
         CASE e.type WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean'
                     WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type
  FROM objects, json_each(j) e
  UNION ALL
  SELECT n, seen, name, 'missing' FROM objects, (SELECT unnest([{names}]) AS name)
  WHERE NOT list_contains(json_keys(j), name))
GROUP BY ALL"""


SCHEMA_DRIFT_REPORT_SQL = "\nUNION ALL\n".join([
    _drift_sql("kafka-priced", sqlparts.message_ctes("coffee_topic", "value", sqlparts.TOPIC_KEEP), '"timestamp"',
               PRICED_FIELDS)] + [
    _drift_sql(feed, sqlparts.message_ctes(f"(SELECT * FROM coffee_shards WHERE stream_name = '{stream}')", "data",
                                sqlparts.SHARD_KEEP), "arrival_time", fields)
    for feed, stream, fields in (("kinesis-priced", PRICED_STREAM, PRICED_FIELDS),
                                 ("kinesis-unpriced", UNPRICED_STREAM, UNPRICED_FIELDS))])
