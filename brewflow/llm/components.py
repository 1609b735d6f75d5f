"""Connected components of a graph given as a table of edges.

Alternates two steps until no edge changes: every node links its larger
neighbours to its smallest one, then its smaller neighbours and itself to the
smallest one.  The graph becomes a star around the smallest node of each
component in a number of rounds that grows with the logarithm of its size
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewflow.session import shared_dir


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Point neighbours ``v`` of each ``u`` at the smallest of ``u`` and its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    least = least.select("u", F.least("u", "least").alias("least"))
    joined = edges.join(least, "u")
    return joined.filter(F.col("v") > F.col("u")) if larger_only else joined


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node with an edge to another one.

    ``component`` is the smallest node that can be reached.  Edges may repeat
    and point either way; those with a NULL end or equal ends are ignored.
    """
    shared_dir(edges.sparkSession)
    edges = (edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
             .distinct().checkpoint())
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_to_smallest(both, larger_only=True)
                 .select(F.col("v").alias("u"), F.col("least").alias("v")).distinct())
        small = _to_smallest(large, larger_only=False)
        edges = (small.select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v"))
                 .filter(F.col("u") != F.col("v")).distinct().checkpoint())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
