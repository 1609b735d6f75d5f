"""DuckDB SQL fragments that state the decoding rules a second way.

The reference queries beside each job are written in DuckDB SQL over the
recorded tables registered as views under their table names.  They restate
the rules independently of the Spark code (JSON kinds via ``json_type``,
times via ``strptime``), so the tests compare two implementations.
"""

from __future__ import annotations

from brewflow.schemas import (AMOUNT, INTEGER, NUMBER_TEXT, PRICED_FIELDS, PRICED_STREAM, TEXT,
                              TIME, UNPRICED_FIELDS, UNPRICED_STREAM)

_INTS = "('UBIGINT', 'BIGINT')"
_NUMS = "('UBIGINT', 'BIGINT', 'DOUBLE')"


def field_sql(name: str, kind: str, j: str = "j") -> str:
    """One declared field read from JSON text ``j`` (NULL unless its kind matches)."""
    path = f"'$.{name}'"
    jt = f"json_type({j}, {path})"
    if kind == TEXT:
        return f"CASE WHEN {jt} = 'VARCHAR' THEN json_extract_string({j}, {path}) END"
    if kind == TIME:
        return (f"date_trunc('millisecond', CASE WHEN {jt} = 'VARCHAR' THEN try_strptime("
                f"json_extract_string({j}, {path}), ['%Y-%m-%d %H:%M:%S.%f', "
                f"'%Y-%m-%d %H:%M:%S']) END)")
    if kind == NUMBER_TEXT:
        return f"CASE WHEN {jt} IN {_NUMS} THEN json_extract_string({j}, {path}) END"
    if kind == INTEGER:
        return f"CASE WHEN {jt} IN {_INTS} THEN TRY_CAST(json_extract_string({j}, {path}) AS INTEGER) END"
    if kind == AMOUNT:
        return (f"CASE WHEN {jt} IN {_NUMS} THEN TRY_CAST(trunc(CAST(json_extract_string({j}, "
                f"{path}) AS DOUBLE)) AS INTEGER) END")
    raise ValueError(kind)


def decoded_select(fields, j: str = "j") -> str:
    return ",\n       ".join(f"{field_sql(f.name, f.kind, j)} AS {f.name}" for f in fields)


def message_ctes(source: str, payload: str, keep: str) -> str:
    """CTEs ``msg`` (payload text ``t``) and ``obj`` (``j``: the text when it
    is one JSON object, else NULL)."""
    return f"""msg AS (
  SELECT {keep}, CAST(decode({payload}) AS VARCHAR) AS t FROM {source}
), obj AS (
  SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) AND regexp_matches(t, '^\\s*\\{{')
                 THEN t END AS j
  FROM msg
)"""


TOPIC_KEEP = 'partition, "offset", "timestamp", value'
SHARD_KEEP = "shard_id, sequence_number, arrival_time, data"


def priced_topic_ctes() -> str:
    return (message_ctes("coffee_topic", "value", TOPIC_KEEP)
            + f""", orders AS (
  SELECT partition, "offset", "timestamp", value, t, j,
       {decoded_select(PRICED_FIELDS)}
  FROM obj
)""")


def stream_ctes(stream: str, fields) -> str:
    source = f"(SELECT * FROM coffee_shards WHERE stream_name = '{stream}')"
    return (message_ctes(source, "data", SHARD_KEEP)
            + f""", orders AS (
  SELECT shard_id, sequence_number, arrival_time, data, t, j,
       {decoded_select(fields)}
  FROM obj
)""")


def unpriced_ctes() -> str:
    return stream_ctes(UNPRICED_STREAM, UNPRICED_FIELDS)


def priced_stream_ctes() -> str:
    return stream_ctes(PRICED_STREAM, PRICED_FIELDS)


def line_total_sql(product: str, qty: str) -> str:
    """Exact decimal line total by the fixed price list."""
    return (f"CASE WHEN {product} = 'pour' THEN 2.50 * {qty} "
            f"WHEN {product} = 'latte' THEN 4.50 * {qty} "
            f"WHEN {product} = 'mocha' THEN 5.00 * {qty} ELSE 0.00 END")


def unit_price_sql(product: str) -> str:
    return (f"CASE WHEN {product} = 'pour' THEN 2.50 WHEN {product} = 'latte' THEN 4.50 "
            f"WHEN {product} = 'mocha' THEN 5.00 ELSE 0.00 END")


def stats_select(key: str, amount: str, bucket: str = "INTERVAL 1 MINUTE",
                 source: str = "orders") -> str:
    """Window statistics in SQL: epoch-aligned buckets of ``event_time``."""
    return f"""SELECT CAST(time_bucket({bucket}, event_time) AS TIMESTAMP) AS window_start,
       CAST(time_bucket({bucket}, event_time) + {bucket} AS TIMESTAMP) AS window_end,
       {key},
       CAST(min({amount}) AS DOUBLE) AS min_total_amount,
       CAST(max({amount}) AS DOUBLE) AS max_total_amount,
       CAST(sum({amount}) AS DOUBLE) AS sum_total_amount,
       stddev_pop({amount}) AS stddev_total_amount
FROM {source}
WHERE event_time IS NOT NULL
GROUP BY ALL"""
