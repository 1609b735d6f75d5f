"""Offset-log analysis, shard lineage, partition markers and Kafka options."""

import datetime as dt
import os

import pytest

from brewflow.operators import offsets as off
from brewflow.operators.shards import shard_generations
from brewflow.sources import kafka

LOG = "query_id string, query_name string, batch_id bigint, batch_time timestamp_ntz, " \
      "watermark_ms bigint, committed boolean, offsets string"
T = dt.datetime(2024, 3, 1)


def _log(spark):
    rows = [
        ("a", "orders_archive", 0, T, 0, True, '{"t": {"1": 5, "0": 3}}'),
        ("a", "orders_archive", 1, T, 1000, True, '{"t": {"0": 7, "1": 9}}'),
        ("a", "orders_archive", 1, T, 1000, True, '{"t": {"0": 7, "1": 9}}'),   # logged twice
        ("a", "orders_archive", 2, T, 2000, False, '{"t": {"0": 8, "1": 12}}'),  # pending redo
        ("b", "orders_window_stats", 0, T, 0, False, '{"t": {"2": 4}}'),
    ]
    return spark.createDataFrame(rows, LOG)


def _topic(spark):
    rows = [("t", p, o) for p, n in ((0, 10), (1, 9), (2, 6)) for o in range(n)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint")


def test_instance_progress(spark):
    got = {r["query_id"]: r for r in off.instance_progress(_log(spark)).collect()}
    a, b = got["a"], got["b"]
    assert (a["last_batch_id"], a["last_committed_batch_id"], a["pending"], a["batches"]) == \
        (2, 1, True, 3)
    assert a["watermark"] == dt.datetime(1970, 1, 1, 0, 0, 1)
    assert (b["last_committed_batch_id"], b["pending"], b["watermark"]) == (None, True, None)


def test_lag_and_resume(spark):
    lag = {(r["query_id"], r["partition"]): (r["committed_offset"], r["end_offset"], r["lag"])
           for r in off.consumer_lag(_log(spark), _topic(spark)).collect()}
    assert lag == {("a", 0): (7, 10, 3), ("a", 1): (9, 9, 0)}
    resume = sorted((r["partition"], r["offset"]) for r in
                    off.records_to_resume(_log(spark), _topic(spark), "orders_archive").collect())
    assert resume == [(0, 7), (0, 8), (0, 9)]
    assert off.starting_offsets_json(_log(spark), "orders_archive") == {"a": {"t": {"0": 7, "1": 9}}}


def test_shard_generations(spark):
    rows = [("s", "0", None, None, None), ("s", "1", None, None, "99"),
            ("s", "2", None, None, "99"), ("s", "3", None, None, "99"),
            ("s", "4", "1", None, None), ("s", "5", "1", None, "98"),
            ("s", "6", "2", "3", None), ("s", "7", "5", "6", None)]
    df = spark.createDataFrame(rows, "stream_name string, shard_id string, parent_shard_id string, "
                                     "adjacent_parent_shard_id string, ending_sequence_number string")
    got = {r["shard_id"]: (r["generation"], r["is_open"]) for r in shard_generations(df).collect()}
    assert got == {"0": (0, True), "1": (0, False), "2": (0, False), "3": (0, False),
                   "4": (1, True), "5": (1, False), "6": (1, True), "7": (2, True)}


def test_kafka_options():
    plain = kafka.source_options("coffee-orders", "b1:9092,b2:9092")
    assert plain["startingOffsets"] == "earliest" and plain["groupIdPrefix"] == "source-group"
    assert "kafka.security.protocol" not in plain
    iam = kafka.source_options("coffee-orders", "b-1.x:9098,b-2.x:9098")
    assert iam["kafka.security.protocol"] == "SASL_SSL"
    assert iam["kafka.sasl.mechanism"] == "AWS_MSK_IAM"
    assert "kafka.security.protocol" not in kafka.source_options("t", "b:19098")
    assert kafka.source_options("t", "b:9092", iam=True)["kafka.sasl.mechanism"] == "AWS_MSK_IAM"
    assert kafka.source_options("t", "b:9092", extra={"fetch.min.bytes": "1"})[
        "kafka.fetch.min.bytes"] == "1"


def test_command_line_requires_its_arguments(capsys):
    from brewflow.__main__ import main

    assert main(["kafka", "--output", "/nowhere"]) == 1
    assert "--broker" in capsys.readouterr().err
    assert main(["kinesis"]) == 1
    assert main([]) == 1


def test_command_line_backfill_writes_both_datasets(spark, sf0001, tmp_path):
    from brewflow.__main__ import main

    out = str(tmp_path / "rebuilt")
    assert main(["backfill", "--tables", sf0001, "--output", out, "--feed", "kafka"]) == 0
    assert os.path.isdir(os.path.join(out, "archive")) and \
        os.path.isdir(os.path.join(out, "window-stats"))


def test_deep_shard_lineage_with_an_expired_parent(spark):
    rows = [("s", f"shard-{i}", f"shard-{i - 1}", None, None) for i in range(70)]
    kind = "stream_name string, shard_id string, parent_shard_id string, adjacent_parent_shard_id string, ending_sequence_number string"
    got = {r.shard_id: r.generation for r in shard_generations(spark.createDataFrame(rows, kind)).collect()}
    assert got == {f"shard-{i}": i for i in range(70)}
    loop = spark.createDataFrame([("s", "a", "b", None, None), ("s", "b", "a", None, None)], kind)
    with pytest.raises(ValueError, match="ancestors"):
        shard_generations(loop)
