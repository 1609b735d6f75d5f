"""Keep fields that producers newly send in the enriched archive.

New files get a column for each new field; old files stay as they are and read as
NULL there.  Readers that ask for the usual 24 columns see no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from brewflow.operators import decode as dec
from brewflow.operators.enrich import enrich_orders
from brewflow.schemas import (ENRICHED_ARCHIVE_SCHEMA, INTEGER, TEXT, UNPRICED_FIELDS, Field,
                              feed_schema)
from brewflow.session import use_utc
from brewflow.sinks import datasets as ds

#: The device an order was placed on.
DEVICE = (Field("device_os", TEXT, "device.os"), Field("device_v", INTEGER, "device.v"))


def append_orders(records: DataFrame, path: str, fields: tuple[Field, ...], payload: str = "data") -> None:
    """Append unpriced messages to the archive with the new ``fields`` beside each
    order; a field that is missing or of another type is NULL."""
    use_utc(records.sparkSession)
    names = [f.name for f in fields]
    orders = dec.decode(records, UNPRICED_FIELDS + fields, payload)
    ds.write_archive(ds.enriched_archive_rows(enrich_orders(orders, names), names), path)


def read_archive(spark: SparkSession, path: str, fields: tuple[Field, ...]) -> DataFrame:
    """The whole archive, old files and new, with the new ``fields`` as last columns."""
    schema = T.StructType(ENRICHED_ARCHIVE_SCHEMA.fields + feed_schema(fields).fields)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
