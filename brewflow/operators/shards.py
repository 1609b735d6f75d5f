"""Kinesis shard lineage: read parents before children.

A shard opened by a split has one parent; one opened by a merge has two.
Its generation is one more than the largest generation of its parents, so
reading in generation order never reads a child before its parents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewflow.session import shared_dir

KEY = ["stream_name", "shard_id"]


def shard_generations(shard_map: DataFrame) -> DataFrame:
    """One row per shard with ``generation``, by repeated parent joins.

    The map holds one row per shard ever opened, a small table that does not
    grow with the data; each round resolves one more generation.  A parent
    that the map doesn't list has expired and counts as none.  Shards that are
    their own ancestors are an error.
    """
    shared_dir(shard_map.sparkSession)
    shards = shard_map.select(*KEY, "parent_shard_id", "adjacent_parent_shard_id",
                              "ending_sequence_number").dropDuplicates(KEY).checkpoint()
    links = (shards.select(*KEY, F.explode(F.array("parent_shard_id", "adjacent_parent_shard_id"))
                           .alias("parent"))
             .join(shards.select("stream_name", F.col("shard_id").alias("parent")),
                   ["stream_name", "parent"], "left_semi").checkpoint())
    known = (shards.join(links, KEY, "left_anti")
             .select(*KEY, F.lit(0).alias("generation")).checkpoint())
    total, done = shards.count(), known.count()
    while done < total:
        parent_gen = known.select("stream_name", F.col("shard_id").alias("parent"),
                                  F.col("generation").alias("parent_generation"))
        resolved = (links.join(parent_gen, ["stream_name", "parent"], "left")
                    .groupBy(*KEY)
                    .agg(F.count("*").alias("n"), F.count("parent_generation").alias("k"),
                         F.max("parent_generation").alias("g"))
                    .filter(F.col("n") == F.col("k"))
                    .select(*KEY, (F.col("g") + 1).alias("generation")))
        known = known.unionByName(resolved.join(known.select(*KEY), KEY, "left_anti")).checkpoint()
        before, done = done, known.count()
        if done == before:
            raise ValueError("the shard map lists shards that are their own ancestors")
    return shards.join(known, KEY, "left").select(
        *KEY, "parent_shard_id", "adjacent_parent_shard_id",
        F.col("generation").cast("int").alias("generation"),
        F.col("ending_sequence_number").isNull().alias("is_open"))


def shard_read_order(shard_map: DataFrame, records: DataFrame) -> DataFrame:
    """Shards with generation, open flag and recorded record count.

    The per-shard counts are a partial aggregate over the records; the
    lineage table is tiny, so joining it to that result is cheap.
    """
    gens = shard_generations(shard_map)
    counts = records.groupBy(*KEY).agg(F.count("*").alias("records"))
    return (gens.join(counts, KEY, "left")
            .select(*KEY, "generation", "is_open",
                    F.coalesce(F.col("records"), F.lit(0).cast("bigint")).alias("records")))
