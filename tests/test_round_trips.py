"""Encoders and publishers over the recorded tables: decoding what they
write gives back the decoded orders (times to the second)."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from brewflow.operators import decode as dec
from brewflow.plans import orders


def _rows(df, time_cols=("event_time", "datereceived")):
    out = Counter()
    for r in df.collect():
        d = r.asDict()
        for c in time_cols:
            if d.get(c) is not None:
                d[c] = d[c].replace(microsecond=0)
        out[tuple(sorted(d.items()))] += 1
    return out


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_encoded_priced_orders_decode_back(spark, request, tables):
    d = request.getfixturevalue(tables)
    encoded = orders.encode_priced_orders(spark, d)
    back = dec.decode_priced(encoded.select(F.col("json").alias("value")))
    assert _rows(back) == _rows(orders.decode_priced_orders(spark, d))
    assert encoded.count() == orders.decode_priced_orders(spark, d).count()


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_encoded_unpriced_orders_decode_back(spark, request, tables):
    d = request.getfixturevalue(tables)
    encoded = orders.encode_unpriced_orders(spark, d)
    back = dec.decode_unpriced(encoded.select(F.col("json").alias("data")), "data")
    assert _rows(back, ("event_time",)) == \
        _rows(orders.decode_unpriced_orders(spark, d), ("event_time",))


def test_kafka_publish_keys_and_values(spark, sf001):
    published = orders.publish_orders_kafka(spark, sf001, topic="t-out")
    back = dec.decode_priced(published, "value", keep=["key", "topic"])
    rows = back.collect()
    assert rows and all(r["topic"] == "t-out" and bytes(r["key"]).decode() == r["uuid"]
                        for r in rows)
    expected = (dec.decode_priced(
        spark.read.parquet(f"{sf001}/coffee_shards.parquet")
        .filter("stream_name = 'coffee-priced-stream'"), "data")
        .filter("uuid IS NOT NULL AND event_time IS NOT NULL"))
    assert _rows(back.drop("key", "topic")) == _rows(expected)


@pytest.mark.parametrize("fn,key,decoder", [
    (orders.publish_orders_kinesis, "uuid", dec.decode_priced),
    (orders.publish_unpriced_kinesis, "myuuid", dec.decode_unpriced),
])
def test_kinesis_publish_partition_keys(spark, sf001, fn, key, decoder):
    published = fn(spark, sf001, stream="s-out")
    back = decoder(published, "data", keep=["stream_name", "partition_key"])
    rows = back.collect()
    assert rows and all(r["stream_name"] == "s-out" and r["partition_key"] == r[key]
                        and r["event_time"] is not None for r in rows)
