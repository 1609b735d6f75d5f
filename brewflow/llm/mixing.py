"""A training mixture in which each source has its target share of the words.

Every source's documents stand in a random but fixed order and are cut into
blocks of equal word counts; a source that should give more than it has starts
over.  Its target fixes how many blocks it gives.  A splitting tree deals these
quotas to output shards: at each node the blocks of all sources are split
between the two halves of its shards as if drawn from one urn without
replacement (a multivariate hypergeometric draw).  Each shard so gets whole
blocks that no other shard has, in about the same mixture, and no task ever
sees more than counts.  Within a shard, documents are ordered at random.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewflow.llm.row_keys import free_name, with_row_keys

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
PERCENT = 150
MOST_TIMES = 2
SHARDS = 64
BLOCKS_PER_SHARD = 16
#: Slices of a source's random order that are summed and ordered on their own.
SLICES = 4096


def fill_targets(sources: DataFrame, percent: float = PERCENT, most: float = MOST_TIMES) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size, weight).

    The sources share ``percent`` per cent of all words by weight.  None gives
    more than ``most`` times what it has; what is over is shared among the
    others by weight.  A source's level is the total at which it becomes full
    if all shared alike, so sources fill up in the order of size / weight.
    """
    room = F.col("source_size") * F.lit(float(most))
    order = Window.orderBy(room / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    total = F.least(F.sum("source_size").over(everything) * (percent / 100.0), F.sum(room).over(everything))
    left = total - F.coalesce(F.sum(room).over(order), F.lit(0.0))
    weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(order), F.lit(0.0))
    # What each unit of weight would get if only the sources before this one were full.
    # From the first source that isn't full on, it only falls, so the largest one counts.
    level = (sources.withColumn("level", left / weight)
             .withColumn("full", room <= F.col("level") * F.col("weight")))
    final = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return (level.withColumn("target", F.when(F.col("full"), room).otherwise(final * F.col("weight")))
            .drop("level", "full"))


def source_weights(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, name: str = "source") -> DataFrame:
    """Give the sources, by code point with NULL last, these weights in turn.

    Rows with the same ``name`` are parts of one source and share its weight alike.
    """
    nth = F.dense_rank().over(Window.orderBy(F.col(name).asc_nulls_last())) - 1
    parts = F.count("*").over(Window.partitionBy(name))
    cycle = F.array(*map(F.lit, weights))
    return sizes.withColumn("weight", F.get(cycle, (nth % len(weights)).cast("int")) / parts)


def _draw(node: Column) -> Column:
    """Split a node's quotas: how many blocks of each source go left.

    Blocks are drawn one by one.  The next block goes left with the chance
    (places left on that side) / (blocks not yet dealt), which gives every
    exact split its hypergeometric probability.
    """
    def chance(rest: Column) -> Column:
        return F.pmod(F.xxhash64(node["seed"], rest), F.lit(1 << 40)) / float(1 << 40)

    def one_source(state: Column, quota: Column) -> Column:
        def one_block(inner: Column, _: Column) -> Column:
            goes = (chance(inner["rest"]) * inner["rest"] < inner["places"]).cast("long")
            return F.struct((inner["rest"] - 1).alias("rest"), (inner["places"] - goes).alias("places"),
                            (inner["taken"] + goes).alias("taken"))

        start = F.struct(state["rest"].alias("rest"), state["places"].alias("places"),
                         F.lit(0).cast("long").alias("taken"))
        blocks = F.when(quota > 0, F.sequence(F.lit(1).cast("long"), quota)).otherwise(
            F.array().cast("array<long>"))
        end = F.aggregate(blocks, start, one_block)
        return F.struct(end["rest"].alias("rest"), end["places"].alias("places"),
                        F.concat(state["left"], F.array(end["taken"])).alias("left"))

    total = F.aggregate(node["quotas"], F.lit(0).cast("long"), lambda a, b: a + b)
    places = F.ceil(total * F.floor(node["shards"] / 2) / node["shards"]).cast("long")
    return F.aggregate(node["quotas"], F.struct(total.alias("rest"), places.alias("places"),
                                                F.array().cast("array<long>").alias("left")),
                       one_source)["left"]


def deal_blocks(quotas: DataFrame, shards: int = SHARDS, seed: int = 1) -> DataFrame:
    """Deal each source's blocks to shards: (source, shard, first_block, end_block).

    ``quotas`` has one row per source (source, blocks).  The ranges of a
    source's blocks are disjoint and cover its quota.
    """
    listed = quotas.agg(F.sort_array(F.collect_list(F.struct(
        F.col("source").isNull().alias("last"), "source", "blocks"))).alias("all"))
    nodes = listed.select(F.col("all.source").alias("sources"), F.struct(
        F.lit(0).alias("first"), F.lit(shards).alias("shards"), F.lit(seed).cast("long").alias("seed"),
        F.col("all.blocks").alias("quotas")).alias("node"))
    for _ in range((shards - 1).bit_length()):
        node = F.col("node")
        half = F.floor(node["shards"] / 2).cast("int")
        split = nodes.withColumn("left", F.when(node["shards"] > 1, _draw(node)))
        left = F.struct(node["first"].alias("first"), half.alias("shards"),
                        F.xxhash64(node["seed"], F.lit(0)).alias("seed"), F.col("left").alias("quotas"))
        right = F.struct((node["first"] + half).alias("first"), (node["shards"] - half).alias("shards"),
                         F.xxhash64(node["seed"], F.lit(1)).alias("seed"),
                         F.zip_with(node["quotas"], "left", lambda q, x: q - x).alias("quotas"))
        nodes = split.select("sources", F.explode(
            F.when(node["shards"] > 1, F.array(left, right)).otherwise(F.array(node))).alias("node"))
    dealt = nodes.select(F.col("node.first").alias("shard"), F.explode(
        F.arrays_zip("sources", F.col("node.quotas").alias("quotas"))).alias("x"))
    before = Window.partitionBy("x.sources").orderBy("shard")
    end = F.sum("x.quotas").over(before)
    return (dealt.select(F.col("x.sources").alias("source"), "shard",
                         (end - F.col("x.quotas")).alias("first_block"), end.alias("end_block"))
            .filter("end_block > first_block"))


def _with_source_facts(rows: DataFrame, facts: DataFrame, *also: str) -> DataFrame:
    """Join on the source, NULL included, and further columns."""
    renamed = facts.withColumnsRenamed({name: f"of_{name}" for name in ("source", *also)})
    same = F.col("source").eqNullSafe(F.col("of_source"))
    for name in also:
        same &= F.col(name) == F.col(f"of_{name}")
    return rows.join(renamed, same, "left").drop("of_source", *(f"of_{name}" for name in also))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, percent: float = PERCENT,
        most: int = MOST_TIMES, shards: int = SHARDS, seed: int = 1, also: tuple[str, ...] = (),
        part: str | None = None) -> DataFrame:
    """Plan the mixture of ``docs`` (doc_id, source, text).

    Returns a row per document: doc_id, source, size (words), source_size,
    target (words wanted of its source) and ``places``, an array with the
    ``shard`` and ``order`` of each time the mixture takes it, empty if it
    doesn't.  A document is taken whole, so a source misses its target by half
    a document at most.  NULL is a source like any other.  A text that is NULL
    or empty has size 0 and is never taken.  Rows that repeat a doc_id count as
    documents of their own, and rows without one are told apart by their texts.
    The same rows and seed give the same plan.  ``also`` names further columns
    of ``docs`` to return.

    ``part`` names a column, such as the language, that divides each source: its
    parts have targets of their own, equal ones as far as they have the words.  The
    source returned is then a struct of both, and size and target are the part's.
    """
    source = F.struct("source", part).alias("source") if part else F.col("source")
    sized = docs.select(F.col("doc_id").cast("long"), source, *also, F.xxhash64("text").alias("content"), F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    name = F.coalesce("doc_id", "content")
    sized = (sized.withColumn("order", F.xxhash64(F.lit(seed), name, "size"))
             .withColumn("slice", F.pmod("order", F.lit(SLICES)).cast("int")).checkpoint())
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")).checkpoint()
    before = Window.partitionBy("source").orderBy("slice")
    offsets = slices.select("source", "slice",
                            (F.sum("slice_size").over(before) - F.col("slice_size")).alias("offset"))
    sources = fill_targets(source_weights(
        slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights,
        "source.source" if part else "source"), percent, most)
    block = F.greatest(F.sum("target").over(Window.partitionBy()) / (shards * BLOCKS_PER_SHARD), F.lit(1.0))
    sources = sources.withColumn("block", block).checkpoint()
    ranges = deal_blocks(sources.select("source", F.ceil(F.col("target") / F.col("block")).alias("blocks")),
                         shards, seed)
    by_source = ranges.groupBy("source").agg(F.sort_array(F.collect_list(
        F.struct("end_block", "shard"))).alias("deal"))
    facts = _with_source_facts(_with_source_facts(offsets, sources), by_source)
    placed = _with_source_facts(sized, facts, "slice")
    within = Window.partitionBy("source", "slice").orderBy("order", "doc_id", "content").rowsBetween(
        Window.unboundedPreceding, -1)
    start = F.col("offset") + F.coalesce(F.sum("size").over(within), F.lit(0))

    def place(nth: Column) -> Column:
        # Where the document's middle lies if the source's order is repeated end to end.
        middle = F.col("start") + nth * F.col("source_size") + F.col("size") / 2
        number = F.floor(middle / F.col("block"))
        shard = F.filter("deal", lambda d: d["end_block"] > number)[0]["shard"]
        return F.when((middle < F.col("target")) & (F.col("size") > 0), F.struct(
            shard.alias("shard"), F.xxhash64(F.lit(seed), name, nth).alias("order")))

    times = F.sequence(F.lit(0), F.lit(most - 1))
    places = F.filter(F.transform(times, place), lambda x: x.isNotNull())
    return (placed.withColumn("start", start)
            .select("doc_id", "source", "size", "source_size", "target", places.alias("places"), *also))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixture itself: the columns of ``docs``, once for each time a document
    is taken, with ``shard`` and ``shard_order`` (replaced if ``docs`` has them).
    To write it shard by shard, repartition by ``shard`` and sort within
    partitions by ``shard_order``."""
    rows, row = with_row_keys(docs)
    places, place = free_name(docs, "_places"), free_name(docs, "_place")
    plan = (mix(rows, **options, also=(row,)).filter(F.size("places") > 0)
            .select(row, F.col("places").alias(places)))
    return (rows.join(plan, row)
            .withColumn(place, F.explode(places))
            .withColumns({"shard": F.col(f"{place}.shard"), "shard_order": F.col(f"{place}.order")})
            .drop(row, places, place))
