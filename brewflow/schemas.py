"""Declared schemas of the two order feeds and of the datasets the jobs write.

Each feed field carries the JSON kind it must have on the wire.  Decoding
binds fields by exact name and gives NULL for a field whose JSON value has
another kind, so a quoted amount or a numeric product name never leaks
through as text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Wire kinds.
TEXT = "text"          # JSON string, kept exactly
TIME = "time"          # JSON string 'yyyy-MM-dd HH:mm:ss[.fraction]', cut to milliseconds
NUMBER_TEXT = "number_text"  # JSON number, kept as its unpadded decimal text
INTEGER = "integer"    # JSON integer
AMOUNT = "amount"      # JSON number, truncated toward zero to an int


@dataclass(frozen=True)
class Field:
    name: str
    kind: str
    #: Where the message holds the field, such as ``device.os``, if not under its name.
    path: str | None = None

    @property
    def spark_type(self) -> T.DataType:
        return {
            TEXT: T.StringType(),
            TIME: T.TimestampType(),
            NUMBER_TEXT: T.StringType(),
            INTEGER: T.IntegerType(),
            AMOUNT: T.IntegerType(),
        }[self.kind]


# The priced feed: 15 fields, as its producer sends them.  The received date
# parts are JSON numbers but are declared as text; the amount is a JSON float
# declared as an integer.
PRICED_FIELDS = (
    Field("uuid", TEXT),
    Field("event_time", TIME),
    Field("name", TEXT),
    Field("address", TEXT),
    Field("tel", TEXT),
    Field("aba", TEXT),
    Field("bankaccount", TEXT),
    Field("creditcardinfo", TEXT),
    Field("datereceived", TIME),
    Field("r_year", NUMBER_TEXT),
    Field("r_month", NUMBER_TEXT),
    Field("r_day", NUMBER_TEXT),
    Field("product", TEXT),
    Field("number", INTEGER),
    Field("total_amount", AMOUNT),
)

# The unpriced feed: 18 fields; num_ordered is the only JSON number.
UNPRICED_FIELDS = (
    Field("myuuid", TEXT),
    Field("event_time", TIME),
    Field("name", TEXT),
    Field("address", TEXT),
    Field("city", TEXT),
    Field("zipcode", TEXT),
    Field("country", TEXT),
    Field("email", TEXT),
    Field("phone", TEXT),
    Field("coffee", TEXT),
    Field("account", TEXT),
    Field("currency", TEXT),
    Field("num_ordered", INTEGER),
    Field("ccnum", TEXT),
    Field("ccexpiry", TEXT),
    Field("ccsecurecode", TEXT),
    Field("ip", TEXT),
    Field("browser", TEXT),
)

PRICED_COLUMNS = tuple(f.name for f in PRICED_FIELDS)
UNPRICED_COLUMNS = tuple(f.name for f in UNPRICED_FIELDS)


def feed_schema(fields) -> T.StructType:
    """The decoded (in-flight) schema: times as session timestamps."""
    return T.StructType([T.StructField(f.name, f.spark_type, True) for f in fields])


def _at_rest(dtype: T.DataType) -> T.DataType:
    return T.TimestampNTZType() if isinstance(dtype, T.TimestampType) else dtype


ARCHIVE_PARTITIONS = ("r_year", "r_month", "r_day")

# Priced archive: the 15 feed columns, times zoneless, partitioned by the
# received date parts.
PRICED_ARCHIVE_SCHEMA = T.StructType(
    [T.StructField(f.name, _at_rest(f.spark_type), True) for f in PRICED_FIELDS])

# Enriched archive: the unpriced columns up to coffee, then unit price and
# line total, the rest of the feed, then the event date parts.  It is
# partitioned by year, month and day; the hour stays a data column.
ENRICHED_COLUMNS = (
    UNPRICED_COLUMNS[:UNPRICED_COLUMNS.index("coffee") + 1]
    + ("unit_price", "total_amount")
    + UNPRICED_COLUMNS[UNPRICED_COLUMNS.index("coffee") + 1:]
    + ("r_year", "r_month", "r_day", "r_hour")
)


def _enriched_type(name: str) -> T.DataType:
    if name in ("unit_price", "total_amount"):
        return T.DoubleType()
    if name.startswith("r_"):
        return T.StringType()
    return _at_rest(next(f for f in UNPRICED_FIELDS if f.name == name).spark_type)


ENRICHED_ARCHIVE_SCHEMA = T.StructType(
    [T.StructField(c, _enriched_type(c), True) for c in ENRICHED_COLUMNS])

STAT_COLUMNS = ("min_total_amount", "max_total_amount", "sum_total_amount",
                "stddev_total_amount")


def stats_schema(key: str) -> T.StructType:
    """Window statistics: zoneless bounds, the group key, four doubles."""
    return T.StructType(
        [T.StructField("window_start", T.TimestampNTZType(), True),
         T.StructField("window_end", T.TimestampNTZType(), True),
         T.StructField(key, T.StringType(), True)]
        + [T.StructField(c, T.DoubleType(), True) for c in STAT_COLUMNS])


# The record layout of a Kafka topic as Spark's Kafka source exposes it.
KAFKA_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampNTZType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

# The record layout of a Kinesis stream.
KINESIS_RECORD_SCHEMA = T.StructType([
    T.StructField("stream_name", T.StringType(), True),
    T.StructField("shard_id", T.StringType(), True),
    T.StructField("sequence_number", T.StringType(), True),
    T.StructField("partition_key", T.StringType(), True),
    T.StructField("data", T.BinaryType(), True),
    T.StructField("arrival_time", T.TimestampNTZType(), True),
])

PRICED_STREAM = "coffee-priced-stream"
UNPRICED_STREAM = "coffee-unpriced-stream"
