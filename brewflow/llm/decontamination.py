"""Passages of benchmark items in documents, changed words included.

Spaced seeds find them: each mask looks at some of the words in a span and
ignores the others, so a changed word hides a passage only from the masks that
look at it.  The seeds of documents are joined with those of the items; where
they meet, the words around the hit are laid beside the item in every way and
compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewflow.llm.word_hashes import ASCII_MARKS, BASE, WordHasher, list_column, mix, text_blocks
from brewflow.session import scratch_path

#: 1 looks at a word, 0 ignores it.
MASKS = ("111111", "1101011001", "11001010011", "1010110111")
#: An equal word counts 1, a changed one takes 2 away; a passage reaches this sum,
#: or that of its whole item where the item is shorter.
LEAST = 8
CHANGED = -2
#: Every seed of the benchmark sets this many bits of a table, which turns most words
#: of the documents away before the join.  It has ``ROOM`` bits a seed or more, up to
#: 16 MB.  A benchmark of many million words makes it let more through, but never lose any.
PROBES = 4
ROOM = 64
TABLE_BITS = 1 << 27
LEAST_BITS = 1 << 20
#: A passage that many documents share is joined in so many parts.
SALTS = 16
#: Texts with passages are told from others by this many hash values first.
TEXT_BUCKETS = 1 << 20
#: Alignments compared at a time, so that their sums stay in the processor's cache.
SHIFTS = 1 << 15


def spaced_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """A hash of the words that the mask looks at, for every position."""
    if len(words) < len(mask):
        return np.empty(0, np.uint64)
    found = np.zeros(len(words) - len(mask) + 1, np.uint64)
    for k, looks in enumerate(mask):
        if looks == "1":
            found = found * np.uint64(BASE) + words[k:len(words) - len(mask) + 1 + k]
    return mix(found)


def table_bit(seeds: np.ndarray, probe: int) -> np.ndarray:
    return mix(seeds + np.uint64(probe)) % np.uint64(TABLE_BITS)


def prepared_items(text: Column) -> Column:
    """Word hashes, distinct seeds and their table bits of a benchmark item."""
    @F.arrow_udf("struct<words:array<long>,seeds:array<long>,bits:array<long>>")
    def prepare(texts: pa.Array) -> pa.Array:
        hasher, rows = WordHasher(ASCII_MARKS), ([], [], [])
        for _, data, offsets in text_blocks(texts):
            every, at = hasher.words(data, offsets)
            for words in np.split(every, at[1:-1]):
                seeds = np.unique(np.concatenate([spaced_hashes(words, mask) for mask in MASKS]))
                bits = np.unique(np.concatenate([table_bit(seeds, probe) for probe in range(PROBES)]))
                for column, values in zip(rows, (words, seeds, bits), strict=True):
                    column.append(values.view(np.int64))
        return pa.StructArray.from_arrays([list_column(x, pa.int64()) for x in rows], ["words", "seeds", "bits"])

    return prepare(text)


def seed_table(items: DataFrame, seeds: int) -> np.ndarray:
    """The bits that the items' so many seeds set, gathered by Spark into ``TABLE_BITS`` at most."""
    size = min(max(1 << (ROOM * seeds).bit_length(), LEAST_BITS), TABLE_BITS)
    # Counted from 1, as Spark's bitmap functions do.
    parts = (items.select(F.explode("bits").alias("bit")).select((F.col("bit") % size + 1).alias("bit"))
             .groupBy(F.bitmap_bucket_number("bit").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")))
    table = np.zeros(size // 8, np.uint8)
    for row in parts.toLocalIterator():
        table[(row.part - 1) * len(row.bits):row.part * len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return table


def segments(text: Column, table: np.ndarray, reach: int) -> Column:
    """Where seeds in a text may be the benchmark's: its words from ``reach`` before
    to ``reach`` after them, as an array of at, words and the seeds among them."""
    shared, size = table, np.uint64(8 * len(table))

    @F.arrow_udf("array<struct<at:long,words:array<long>,seeds:array<long>>>")
    def find(texts: pa.Array) -> pa.Array:
        hasher, counts, at_words, parts, seeds = WordHasher(ASCII_MARKS), np.zeros(len(texts), np.int64), [], [], []
        for row, data, offsets in text_blocks(texts):
            words, at = hasher.words(data, offsets)
            places, hashes = [], []
            for mask in MASKS:
                found = spaced_hashes(words, mask)
                here = np.arange(len(found))
                for probe in range(PROBES):
                    bit = table_bit(found[here], probe) % size
                    here = here[shared[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1]
                here = here[here + len(mask) <= at[np.searchsorted(at, here, "right")]]
                places.append(here)
                hashes.append(found[here])
            places, hashes = np.concatenate(places), np.concatenate(hashes)
            order = np.argsort(places, kind="stable")
            places, hashes = places[order], hashes[order]
            text = np.searchsorted(at, places, "right") - 1
            apart = (np.diff(places) > 2 * reach) | (np.diff(text) > 0)
            for group in np.split(np.arange(len(places)), np.flatnonzero(apart) + 1) if len(places) else []:
                own = text[group[0]]
                first = max(at[own], places[group[0]] - reach)
                counts[row + own] += 1
                at_words.append(first - at[own])
                parts.append(words[first:min(at[own + 1], places[group[-1]] + reach)].view(np.int64))
                seeds.append(np.unique(hashes[group]).view(np.int64))
        ends = pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32())
        return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(
            [pa.array(at_words, pa.int64()), list_column(parts, pa.int64()), list_column(seeds, pa.int64())],
            ["at", "words", "seeds"]))

    return find(text)


def passages(words: np.ndarray, item: np.ndarray) -> list[tuple[int, int, int]]:
    """(first word, number of words, equal words) of the item's passages in ``words``.

    Each way to lay the item beside the words has one best stretch.  Of stretches
    that overlap, the best is taken; of equally good ones, the first.
    """
    size = len(item)
    known, own = np.unique(item, return_inverse=True)
    near = np.searchsorted(known, words).clip(max=len(known) - 1)
    beside = np.full(len(words) + 2 * size - 2, -1, np.int32)
    beside[size - 1:size - 1 + len(words)] = np.where(known[near] == words, near, -1)
    found = []
    for low in range(0, len(words) + size - 1, SHIFTS):
        n = min(SHIFTS, len(words) + size - 1 - low)
        total, start, best, first, last = np.zeros((5, n), np.int32)
        for k, word in enumerate(own.tolist()):
            np.copyto(start, k, where=total == 0)
            total += np.where(beside[low + k:low + k + n] == word, np.int32(1), np.int32(CHANGED))
            np.maximum(total, 0, out=total)
            better = total > best
            if better.any():
                np.copyto(best, total, where=better)
                np.copyto(first, start, where=better)
                np.copyto(last, k + 1, where=better)
        good = np.flatnonzero(best >= min(LEAST, size))
        shift = good + low - size + 1
        found.append(np.stack([shift + first[good], shift + last[good], best[good]], 1))
    left, taken = np.concatenate(found), []
    left = left[np.lexsort((left[:, 0], -left[:, 2]))]
    while len(left):
        first, last, total = left[0].tolist()
        taken.append((first, last - first, (total - CHANGED * (last - first)) // (1 - CHANGED)))
        left = left[(left[:, 1] <= first) | (left[:, 0] >= last)]
    return sorted(taken)


def compared(words: Column, item: Column) -> Column:
    """The item's passages as an array of first_word, n_words and n_equal."""
    names = ("first_word", "n_words", "n_equal")

    @F.arrow_udf("array<struct<first_word:long,n_words:long,n_equal:long>>")
    def compare(texts: pa.Array, items: pa.Array) -> pa.Array:
        rows = [[dict(zip(names, x, strict=True)) for x in passages(text.values.to_numpy(), own.values.to_numpy())]
                for text, own in zip(texts, items, strict=True)]
        return pa.array(rows, pa.list_(pa.struct([(name, pa.int64()) for name in names])))

    return compare(words, item)


def text_passages(docs: DataFrame, benchmark: DataFrame, key: Column) -> DataFrame:
    """``key`` of each document with a passage, item_id, first_word, n_words, n_equal."""
    spark = docs.sparkSession
    path = scratch_path(spark, "benchmark-items")
    (benchmark.select(F.col("item_id").cast("long"), "text").filter("item_id IS NOT NULL").distinct()
     .select("item_id", prepared_items(F.col("text")).alias("x")).select("item_id", "x.*")
     .filter(F.size("seeds") > 0).withColumn("item", F.monotonically_increasing_id()).write.parquet(path))
    items = spark.read.parquet(path)
    longest, seeds = (n or 0 for n in items.agg(F.max(F.size("words")), F.sum(F.size("seeds"))).first())

    # Written, so that the numbers of the parts stay whatever is computed again.
    path = scratch_path(spark, "benchmark-hits")
    (docs.select("doc_id", "text", segments(F.col("text"), seed_table(items, seeds), longest).alias("found"))
     .filter(F.size("found") > 0).select(key.alias("key"), F.explode("found").alias("x")).select("key", "x.*")
     .withColumn("part", F.monotonically_increasing_id()).write.parquet(path))
    parts = spark.read.parquet(path).withColumn("salt", F.pmod(F.xxhash64("part"), F.lit(SALTS)))
    salted = items.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    pairs = (parts.select("part", "salt", F.explode("seeds").alias("seed"))
             .join(salted.select("item", "salt", F.explode("seeds").alias("seed")), ["seed", "salt"])
             .select("part", "salt", "item").distinct())
    return (pairs.join(parts.select("part", "key", "at", "words"), "part")
            .join(salted.select("item", "salt", "item_id", F.col("words").alias("item_words")), ["item", "salt"])
            .select("key", "item_id", "at", F.explode(compared(F.col("words"), F.col("item_words"))).alias("x"))
            .select("key", "item_id", (F.col("at") + F.col("x.first_word")).alias("first_word"),
                    "x.n_words", "x.n_equal"))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per passage: doc_id, item_id, first_word, n_words and n_equal.

    Items and documents without text match nothing, nor do items without an id or
    shorter than six words, which ordinary texts hold by chance; items of six or
    seven words have to stand there whole.  An item that stands twice in a text is
    listed twice, but of its passages that overlap only the best.  Repeated rows of
    the benchmark count once, those of the documents each.
    """
    return text_passages(docs, benchmark, F.col("doc_id")).withColumnRenamed("key", "doc_id")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without a benchmark passage.

    Texts decide, not ids, so missing or repeated ids do no harm.  Only documents
    whose text falls into the same bucket as one with a passage are shuffled.
    """
    bucket = lambda text: F.pmod(F.xxhash64(text), F.lit(TEXT_BUCKETS))
    path = scratch_path(docs.sparkSession, "leaking-texts")
    text = F.col("text")
    key = F.named_struct(F.lit("bucket"), bucket(text), F.lit("digest"), F.sha2(text, 256))
    text_passages(docs, benchmark, key).select("key.*").distinct().write.parquet(path)
    leaking = docs.sparkSession.read.parquet(path)
    buckets = F.broadcast(leaking.select("bucket").distinct())
    near = bucket(docs["text"]) == buckets["bucket"]
    return (docs.join(buckets, near, "left_anti")
            .unionAll(docs.join(buckets, near, "left_semi")
                      .join(leaking, F.sha2(docs["text"], 256) == leaking["digest"], "left_anti")))
