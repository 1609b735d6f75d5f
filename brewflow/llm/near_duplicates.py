"""Near-duplicate documents by MinHash.

A document's set is its distinct runs of ``width`` words.  One permutation
of the hash range, cut into bins, gives its signature: the smallest hash of
each bin, an empty bin borrowing from a filled one by a fixed random order
("optimal densification").  Documents that agree in a whole band of the
signature share a bucket.

A bucket of n documents gives n - 1 candidate pairs, a star around one of its
documents, never all pairs.  The centre is the document that meets the most
others over all its buckets: of a family of edited copies, the one closest to
the original, which the others are most likely to be linked with.  Joined
neighbouring bands make further, finer buckets with centres of their own, so
that edited copies of an edited copy find each other too.  Candidates become
links only if their full sets are similar enough.  Documents with equal sets
are handled as one from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewflow.llm.components import connected_components
from brewflow.llm.row_keys import with_row_keys
from brewflow.llm.word_hashes import BASE, SPACES, WordHasher, list_column, mix, text_blocks
from brewflow.session import shared_dir

WIDTH = 5
PERCENT = 80
BINS = 128
ROWS = 4
#: Bands joined to make a bucket's key, from coarse to fine.
DEPTHS = (1, 2, 4)


def text_shingles(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct hashes of runs of ``width`` words; fewer words are one run."""
    hasher = WordHasher(SPACES)
    for _, data, offsets in text_blocks(column):
        words, at = hasher.words(data, offsets)
        runs = run_hashes(words, width)
        for first, last in pairwise(at.tolist()):
            if last - first >= width:
                yield np.unique(runs[first:last - width + 1])
            else:
                yield run_hashes(words[first:last], last - first)


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` consecutive words."""
    if not 0 < width <= len(words):
        return np.empty(0, np.uint64)
    runs = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        runs = runs * np.uint64(BASE) + words[k:len(words) - width + 1 + k]
    return mix(runs)


class Signer:
    """Signatures of sorted hash sets, as one key for each band."""

    def __init__(self, bins: int = BINS, rows: int = ROWS):
        self.rows, self.bins = rows, bins
        self.edges = np.arange(bins, dtype=np.uint64) * np.uint64(2 ** 64 // bins)
        self.order = np.random.default_rng(7).random((bins, bins))
        self.weights = mix(np.arange(rows, dtype=np.uint64)) | np.uint64(1)

    def bands(self, hashes: np.ndarray) -> np.ndarray:
        # The set is sorted, so each bin's smallest hash is the first at or after its edge.
        at = np.searchsorted(hashes, self.edges)
        filled = np.append(at[1:], len(hashes)) > at
        least = hashes[np.minimum(at, len(hashes) - 1)]
        if not filled.all():
            lenders = np.flatnonzero(filled)
            empty = np.flatnonzero(~filled)
            least[empty] = least[lenders[self.order[np.ix_(empty, lenders)].argmin(1)]]
        return mix((least.reshape(-1, self.rows) * self.weights).sum(1, dtype=np.uint64))


def fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, size of the set, 128 bits that name the set, and its band keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signer = Signer()
        for batch in batches:
            sizes, names, others, bands = [], [], [], []
            for found in text_shingles(batch.column(1), width):
                sizes.append(len(found))
                names.append(found.sum(dtype=np.uint64))
                others.append(np.bitwise_xor.reduce(found))
                bands.append(signer.bands(found) if len(found) else found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()),
                 pa.array(np.array(names, np.uint64).view(np.int64)),
                 pa.array(np.array(others, np.uint64).view(np.int64)),
                 list_column([b.view(np.int64) for b in bands], pa.int64())],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """doc_id and the hashes of the document's set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [found.view(np.int64) for found in text_shingles(batch.column(1), width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), list_column(sets, pa.int64())],
                                             ["doc_id", "shingles"])

    return docs.mapInArrow(run, "doc_id long, shingles array<long>")


def candidate_pairs(signed: DataFrame, percent: int) -> DataFrame:
    """Stars over the buckets of (doc_id, n_shingles, bands): distinct pairs (a, b)."""
    def buckets(rows: DataFrame, depth: int) -> DataFrame:
        n = F.size("bands")
        key = F.transform("bands", lambda _, i: F.xxhash64(
            F.lit(depth), i, *(F.get("bands", (i + k) % n) for k in range(depth))))
        return rows.withColumn("bucket", F.explode(key)).drop("bands")

    coarse = buckets(signed.select("doc_id", "bands"), 1)
    shared = coarse.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    met = (coarse.join(shared, "bucket").groupBy("doc_id")
           .agg(F.sum("members").alias("met")))
    active = signed.join(met, "doc_id").checkpoint()
    rows = None
    for depth in DEPTHS:
        more = buckets(active, depth)
        rows = more if rows is None else rows.union(more)
    centre = rows.groupBy("bucket").agg(
        F.max(F.struct("met", F.xxhash64("bucket", "doc_id"), "doc_id", "n_shingles")).alias("c"),
        F.count("*").alias("members")).filter("members > 1")
    small = F.least("n_shingles", "c.n_shingles")
    large = F.greatest("n_shingles", "c.n_shingles")
    return (rows.join(centre.select("bucket", "c"), "bucket")
            .filter((F.col("doc_id") != F.col("c.doc_id")) & (small * 100 >= large * percent))
            .select(F.greatest("doc_id", "c.doc_id").alias("a"), F.least("doc_id", "c.doc_id").alias("b"))
            .distinct())


def similar_pairs(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full sets overlap in at least ``percent`` of their union."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id")
    sets = shingle_sets(texts, width).checkpoint()
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b")), "b")
            .filter(both * 100 >= (F.size("of_a") + F.size("of_b") - both) * percent)
            .select("a", "b"))


def near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for each row of ``docs`` (doc_id, text).

    Documents are linked if the intersection of their sets is at least
    ``percent`` per cent of the union.  ``component_id`` is the smallest
    doc_id that links lead to, and ``kept`` is true for that document alone.
    Texts that are NULL or without words are linked with nothing and kept.
    Rows that repeat a doc_id count as one document and share its result.  A
    row without doc_id can't be linked: it is kept unless an identifiable
    document has the same set.
    """
    shared_dir(docs.sparkSession)
    name = ["set_a", "set_b", "n_shingles"]
    marked = fingerprints(docs, width).checkpoint()
    classes = (marked.filter("n_shingles > 0 AND doc_id IS NOT NULL")
               .groupBy(*name).agg(F.min("doc_id").alias("first_id")).checkpoint())
    signed = marked.join(classes.select(F.col("first_id").alias("doc_id"), *name),
                         ["doc_id", *name], "left_semi")
    pairs = candidate_pairs(signed.select("doc_id", "n_shingles", "bands"), percent).checkpoint()
    groups = connected_components(similar_pairs(docs, pairs, width, percent))
    classes = (classes.join(groups, classes.first_id == groups.node, "left")
               .select(*name, F.coalesce("component", "first_id").alias("component_id")))
    component = F.coalesce("component_id", "doc_id")
    return (marked.drop("bands").join(classes, name, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept")))


def drop_near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the
    smallest doc_id, or any if none has one.

    Each row counts by itself, whether its doc_id is missing, repeated or neither.
    """
    rows, row = with_row_keys(docs)
    groups = (near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), width, percent)
              .select(F.col("doc_id").alias(row), "component_id").checkpoint())
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))
    stay = (groups.join(rows.select(row, "doc_id"), row).groupBy("component_id")
            .agg(first.alias("first")).select(f"first.{row}"))
    gone = groups.select(row).join(stay, row, "left_anti")
    return rows.join(gone, row, "left_anti").drop(row)
