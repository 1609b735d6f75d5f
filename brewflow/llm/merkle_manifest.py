"""A Merkle manifest of a dataset: one digest that vouches for every row.

Rows are leaves.  Those of a group form a tree, in order; the roots of the groups
form another above them.  The built levels are stored as node rows that point to
their parent and carry the siblings on the way there, so one climb from a leaf
collects its proof and recomputes the root from what the row holds now.

A parent lies up to ten levels up.  Storing each of the levels between as a step
of its own would make the climb ten times as long, and every step keeps a row per
leaf.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewflow.session import scratch_path

#: Levels between a stored node and its parent.
STEP = 10
#: Rows in a range that one task numbers.
RANGE_ROWS = 1 << 18
#: The tree above all groups' roots.  A group's key begins with ``=`` or is empty.
TOP = "top"
NODES = "node string, parent string, place int, siblings array<binary>"
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

#: Every leaf's way to the root.  Bit ``level`` of a node's place says on which side
#: of its sibling it lies.  Spark can't tell how large the climb grows, so the join is named.
CLIMB = """
WITH RECURSIVE climb (doc_id, leaf, subroot, node, folded, proof) AS (
  SELECT doc_id, leaf, subroot, node, claimed, CAST('' AS BINARY) FROM {leaves}
  UNION ALL
  SELECT /*+ MERGE(n) */ c.doc_id, c.leaf, c.subroot, n.parent,
         aggregate(sequence(0, size(n.siblings) - 1), c.folded, (hash, level) -> unhex(sha2(
           CASE WHEN (shiftright(n.place, level) & 1) = 1
                THEN concat(lower(hex(n.siblings[level])), lower(hex(hash)))
                ELSE concat(lower(hex(hash)), coalesce(lower(hex(n.siblings[level])), '')) END, 256))),
         aggregate(filter(n.siblings, x -> x IS NOT NULL), c.proof, (all, x) -> concat(all, x))
  FROM climb c JOIN {nodes} n ON c.node = n.node
)
SELECT doc_id, leaf, subroot, folded, proof FROM climb WHERE node IS NULL
"""


def hex_text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values: ``-`` for NULL, else the UTF-8 length, ``:`` and the value."""
    texts = [value.cast("string") for value in values]
    return F.unhex(F.sha2(F.concat(*(F.coalesce(
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts)), 256))


def numbered(rows: DataFrame, by: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, their number from 0 in ``order`` among those with the
    same ``by``, and ``places``, how many there are.

    A group of any size is spread over tasks: rows are dealt by ranges, numbered in
    each range, and moved on by what the ranges before it hold.
    """
    ranges = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows.count() // RANGE_ROWS)
    path = scratch_path(rows.sparkSession, "ranges")
    rows.repartitionByRange(ranges, by, *order).withColumn("range", F.spark_partition_id()).write.parquet(path)
    dealt = rows.sparkSession.read.parquet(path)
    group = Window.partitionBy(by)
    sizes = (dealt.groupBy(by, "range").agg(F.count("*").alias("size"))
             .select(by, "range", F.sum("size").over(group).alias("places"),
                     (F.sum("size").over(group.orderBy("range")) - F.col("size")).alias("before")))
    within = F.row_number().over(Window.partitionBy(by, "range").orderBy(*order))
    return (dealt.withColumn("place", within).join(sizes, [by, "range"])
            .withColumn("place", F.col("before") + F.col("place") - 1).drop("range", "before"))


def _paired(level: Column) -> Column:
    """The level above: digests of every two neighbours, or of a lone last one."""
    return F.transform(F.sequence(F.lit(0), F.size(level) - 1, F.lit(2)), lambda i: F.unhex(F.sha2(F.concat(
        hex_text(F.get(level, i)), F.coalesce(hex_text(F.get(level, i + 1)), F.lit(""))), 256)))


def _node(tree: Column, storey: int, place: Column) -> Column:
    return F.concat_ws(".", tree, F.lit(storey), place)


def _build(digests: DataFrame, above: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """The roots (tree, digest) and nodes of all trees in ``digests`` (tree, place,
    places, digest); ``above`` (tree, above) names the roots' own nodes."""
    spark = digests.sparkSession
    roots = digests.filter("places = 1").select("tree", "digest")
    nodes, storey = spark.createDataFrame([], NODES), 0
    while not (digests := digests.filter("places > 1")).isEmpty():
        # At most 2**STEP digests in a block.
        blocks = (digests.groupBy("tree", "places", F.call_function("shiftright", "place", F.lit(STEP)).alias("block"))
                  .agg(F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("listed")))
        height = F.least(F.lit(STEP), F.length(F.bin(F.col("places") - 1)))
        levels = F.aggregate(F.sequence(F.lit(1), height), F.array(F.col("listed.digest")),
                             lambda built, _: F.concat(built, F.array(_paired(F.element_at(built, -1)))))
        (blocks.select("tree", "block", F.ceil(F.col("places") / 2 ** STEP).alias("places"), levels.alias("levels"))
         .write.parquet(f"{path}/levels-{storey}"))
        built = spark.read.parquet(f"{path}/levels-{storey}")
        parent = F.when(F.col("places") == 1, F.col("above")).otherwise(_node(F.col("tree"), storey + 1, F.col("block")))

        def siblings(place: Column) -> Column:
            return F.transform(F.slice("levels", F.lit(1), F.size("levels") - 1), lambda level, up: F.get(
                level, F.call_function("shiftright", place, up).bitwiseXOR(F.lit(1))))

        (built.join(above, "tree").select("tree", "block", parent.alias("parent"), F.posexplode(F.transform(
            F.sequence(F.lit(0), F.size(F.col("levels")[0]) - 1), siblings)).alias("place", "siblings"))
         .select(_node(F.col("tree"), storey, F.col("block") * 2 ** STEP + F.col("place")).alias("node"),
                 "parent", "place", "siblings").write.parquet(f"{path}/nodes-{storey}"))
        nodes = nodes.unionByName(spark.read.parquet(f"{path}/nodes-{storey}"))
        digests = built.select("tree", F.col("block").alias("place"), "places",
                               F.element_at("levels", -1)[0].alias("digest"))
        roots = roots.unionByName(digests.filter("places = 1").select("tree", "digest"))
        storey += 1
    return roots, nodes


@dataclass
class Manifest:
    """``leaves`` (the rows given, with ``node`` and ``subroot``), ``nodes`` and the
    dataset's ``root``, None for one without rows."""
    leaves: DataFrame
    nodes: DataFrame
    root: bytes | None

    def verify(self) -> DataFrame:
        """Climb from each leaf's ``claimed`` digest to the root.

        Returns a row per leaf: doc_id, leaf, subroot, root, proof_sha256 (of all
        siblings on the way), folded_root and verified, digests as text.
        """
        spark, path = self.leaves.sparkSession, scratch_path(self.leaves.sparkSession, "climb")
        limit = spark.conf.get(ROW_LIMIT, None)
        spark.conf.set(ROW_LIMIT, "-1")
        try:
            spark.sql(CLIMB, leaves=self.leaves, nodes=self.nodes).write.parquet(path)
        finally:
            if limit is None:
                spark.conf.unset(ROW_LIMIT)
            else:
                spark.conf.set(ROW_LIMIT, limit)
        root = F.lit(self.root)
        return spark.read.parquet(path).select(
            "doc_id", *(hex_text(F.col(name)).alias(name) for name in ("leaf", "subroot")), hex_text(root).alias("root"),
            F.sha2(hex_text(F.col("proof")), 256).alias("proof_sha256"),
            hex_text(F.col("folded")).alias("folded_root"), (F.col("folded") == root).alias("verified"))


def build(leaves: DataFrame, group: str) -> Manifest:
    """Build the trees of ``leaves`` (doc_id, leaf, claimed and the column ``group``).

    Leaves stand in the order of doc_id, NULL first; rows that share one are ordered
    by their digests.  Groups stand in the order of their names' bytes, NULL first.
    """
    spark, path = leaves.sparkSession, scratch_path(leaves.sparkSession, "manifest")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = leaves.select("doc_id", "leaf", "claimed", tree.alias("tree"))
    numbered(leaves.checkpoint(), "tree", ["doc_id", "leaf", "claimed"]).write.parquet(f"{path}/leaves")
    leaves = spark.read.parquet(f"{path}/leaves")
    trees = numbered(leaves.filter("place = 0").select("tree", F.lit(TOP).alias("top")), "top", ["tree"])
    # A lone group's root is the dataset's.
    trees = trees.select("tree", "place", "places",
                         F.when(F.col("places") > 1, _node(F.lit(TOP), 0, F.col("place"))).alias("above"))
    subroots, nodes = _build(leaves.select("tree", "place", "places", F.col("leaf").alias("digest")),
                             trees.select("tree", "above"), f"{path}/groups")
    trees = trees.join(subroots, "tree").checkpoint()
    top = trees.select(F.lit(TOP).alias("tree"), "place", "places", "digest")
    roots, top_nodes = _build(top, spark.createDataFrame([(TOP, None)], "tree string, above string"), f"{path}/top")
    root = roots.first()
    known = trees.select("tree", "above", F.col("digest").alias("subroot"))
    node = F.when(F.col("places") > 1, _node(F.col("tree"), 0, F.col("place"))).otherwise(F.col("above"))
    return Manifest(leaves.join(known, "tree").select("doc_id", "leaf", "claimed", "subroot", node.alias("node")),
                    nodes.unionByName(top_nodes), root and bytes(root.digest))
