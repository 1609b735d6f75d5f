"""The arrival-order watermark scan against a brute-force reference."""

import datetime as dt
import random

from pyspark.sql import functions as F

from brewflow.operators.arrival import late_arrivals, prior_max, sequence_order


def _rows(seed, n=400):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        arrival = base + dt.timedelta(seconds=i // 3)          # ties on arrival time
        skew = rnd.choice([0, 0, 0, -90, -3, 30])               # late and early events
        et = None if rnd.random() < 0.05 else arrival + dt.timedelta(seconds=skew)
        rows.append((arrival, i % 3, i, et))
    rows += rows[:10]                                           # exact copies
    return rows


def _brute(rows):
    out = {}
    for a, p, o, et in rows:
        earlier = [r[3] for r in rows if (r[0], r[1], r[2]) < (a, p, o) and r[3] is not None]
        out[(p, o)] = max(earlier) if earlier else None
    return out


def test_prior_max_matches_brute_force(spark):
    rows = _rows(1)
    df = spark.createDataFrame(rows, "arrival timestamp, part int, off bigint, et timestamp")
    got = prior_max(df, [F.col("arrival"), F.col("part"), F.col("off")], "et", "prior",
                    partitions=7).collect()
    want = _brute(rows)
    assert len(got) == len(rows)
    for r in got:
        assert r["prior"] == want[(r["part"], r["off"])]


def test_late_arrivals_rule(spark):
    rows = _rows(2)
    df = spark.createDataFrame(rows, "arrival timestamp, part int, off bigint, event_time timestamp")
    late = late_arrivals(df, [F.col("arrival"), F.col("part"), F.col("off")]).collect()
    want = set()
    for (a, p, o, et), prior in zip(rows, [_brute(rows)[(r[1], r[2])] for r in rows]):
        if et is None or prior is None:
            continue
        end = et.replace(second=0, microsecond=0) + dt.timedelta(minutes=1)
        if end <= prior - dt.timedelta(seconds=5):
            want.add((p, o))
    assert {(r["part"], r["off"]) for r in late} == want
    assert want


def test_sequence_numbers_order_numerically(spark):
    df = spark.createDataFrame([("9",), ("10",), ("49000000170631360000000000000000000000000000000000000001",)],
                               "s string")
    got = [r["s"] for r in df.orderBy(sequence_order(F.col("s"))).collect()]
    assert got == ["9", "10", "49000000170631360000000000000000000000000000000000000001"]
