"""Language identification with string kernels.

A text is the set of the 1- to 4-byte sequences that occur in it (a blended
spectrum, presence only); two texts are as alike as their sets overlap.
Kernel ridge regression learns one score per language from a bounded sample
of labelled texts, seen through Nystroem landmarks.  Because the kernel is a
product of presence vectors, landmarks and coefficients multiply out into one
matrix, and a batch of texts is scored with one matrix product.

The scores only tell the languages apart: one of them is always the best, also
for a text in none of them.  Whether a text is in a known language at all is
told by how many of its letter triples are usual in the sample of one.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from brewflow.llm.word_hashes import BASE, text_blocks

LONGEST = 4
#: Examples of one language at most.
PER_LANGUAGE = 500
BUCKETS = 1 << 13
TRIPLES = 1 << 16
#: Triples in this share of a language's sample texts are usual in it; the odd
#: text with a wrong label so teaches nothing.
USUAL = 0.01
#: Triples that every text is granted, as a few letters prove nothing.
GRANTED = 10
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    #: One row per bucket of sequences, one column per language.
    weights: np.ndarray
    bias: np.ndarray
    #: One row per language, one column per bucket of triples: is it usual?
    usual: np.ndarray


def folded() -> np.ndarray:
    """The value of each byte: A-Z count as a-z; whatever else ASCII has beside
    letters counts as a space."""
    fold = np.full(256, 32, np.uint32)
    fold[97:123] = fold[65:91] = np.arange(97, 123)
    fold[128:] = np.arange(128, 256)
    return fold


def presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of 0 and 1 per text: which sequences occur in it."""
    found = np.zeros((len(offsets) - 1, BUCKETS), np.uint8)
    letters = folded()[data]
    run = np.zeros(len(data), np.uint32)
    for n in range(1, LONGEST + 1):
        run = (run[:len(data) - n + 1] + letters[n - 1:]) * np.uint32(BASE & 0xFFFFFFFF)
        bucket = (run ^ (run >> np.uint32(15))) % np.uint32(BUCKETS)
        for k, row in enumerate(found):
            row[bucket[offsets[k]:max(offsets[k], offsets[k + 1] - n + 1)]] = 1
    return found


def scaled(found: np.ndarray) -> np.ndarray:
    """Presence rows of length 1, so that long texts don't outweigh short ones."""
    size = np.maximum(found.sum(1, dtype=np.float32), 1)
    return found.astype(np.float32) / np.sqrt(size)[:, None]


@F.arrow_udf(BinaryType())
def packed_presence(text: pa.Array) -> pa.Array:
    rows = [np.packbits(row).tobytes() for _, data, offsets in text_blocks(text)
            for row in presence(data, offsets)]
    return pa.array(rows, pa.binary())


def triples(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the 3-byte sequences around each letter of all texts in order, and
    the index of each text's first one (one more entry closes the last text)."""
    letters = folded()[data]
    letter = letters != 32
    # What lies beside a text's ends counts as a space.
    before = np.concatenate(([32], letters[:-1]))[:len(data)].astype(np.uint32)
    after = np.concatenate((letters[1:], [32]))[:len(data)].astype(np.uint32)
    before[offsets[:-1][offsets[:-1] < len(data)]] = 32
    after[offsets[1:][offsets[1:] > 0] - 1] = 32
    run = ((before << np.uint32(16)) | (letters << np.uint32(8)) | after)[letter] * np.uint32(BASE & 0xFFFFFFFF)
    return run >> np.uint32(16), np.concatenate(([0], np.cumsum(letter)))[offsets]


@F.arrow_udf(BinaryType())
def packed_triples(text: pa.Array) -> pa.Array:
    rows = []
    for _, data, offsets in text_blocks(text):
        buckets, at = triples(data, offsets)
        for first, last in pairwise(at.tolist()):
            found = np.zeros(TRIPLES, np.uint8)
            found[buckets[first:last]] = 1
            rows.append(np.packbits(found).tobytes())
    return pa.array(rows, pa.binary())


def sample_texts(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> DataFrame:
    """Distinct texts (text, lang, order, nth) of each language, at random but
    the same each time; ``nth`` counts from 1 to ``per_language`` at most.

    A text's rarity is the number of zeros its hash begins with, so each step up
    halves what is left.  Counts by language and rarity, 64 of each language at
    most, tell from where on there are just enough texts.  Only those are
    shuffled, about twice as many as are wanted, whatever the size of the corpus.
    """
    order = F.xxhash64("text")
    rarity = F.when(order < 0, 0).otherwise(64 - F.length(F.bin(order)))
    usable = (labelled.select("text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
              .withColumns({"order": order, "rarity": rarity}))
    rarer = Window.partitionBy("lang").orderBy(F.desc("rarity"))
    least = (usable.groupBy("lang", "rarity").agg(F.approx_count_distinct("order", 0.02).alias("n"))
             .withColumn("rarer", F.sum("n").over(rarer) - F.col("n"))
             # The estimate may be a few per cent too high.
             .filter(F.col("rarer") < 1.1 * per_language)
             .groupBy("lang").agg(F.min("rarity").alias("least")))
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("order"))
    return (usable.join(F.broadcast(least), "lang").filter("rarity >= least")
            .groupBy("lang", "order").agg(F.min("text").alias("text"))
            .withColumn("nth", nth).filter(F.col("nth") <= per_language))


def learn(labelled: DataFrame, sample: int = 2000, landmarks: int = 300,
          ridge: float = 0.1) -> LanguageModel:
    """Fit on at most ``sample`` distinct texts of (text, lang), as even over
    languages as can be, and at most ``PER_LANGUAGE`` of each.

    Rows without text or language teach nothing.  Only the sample's presence
    bits (9 KB a text) reach the driver.
    """
    chosen = sample_texts(labelled).orderBy("nth", "order", "lang").limit(sample)
    rows = chosen.select("lang", packed_presence("text").alias("bits"),
                         packed_triples("text").alias("triples")).collect()
    languages = sorted({r.lang for r in rows})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.float32),
                             np.zeros((0, TRIPLES), bool))
    x = np.array([np.frombuffer(r.bits, np.uint8) for r in rows])
    # A few texts at a time, as numbers take up to 64 times the room of bits.
    blocks = (scaled(np.unpackbits(x[at:at + 200], axis=1)) for at in range(0, len(x), 200))
    texts_with = np.zeros((len(languages), TRIPLES), np.int64)
    for row in rows:
        texts_with[languages.index(row.lang)] += np.unpackbits(np.frombuffer(row.triples, np.uint8))
    texts_of = np.array([[sum(row.lang == name for row in rows)] for name in languages])
    usual = texts_with >= np.maximum(texts_of * USUAL, 1)
    y = np.array([[1.0 if r.lang == name else -1.0 for name in languages] for r in rows])
    marks = scaled(np.unpackbits(x[:landmarks], axis=1))
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    firm = values > 1e-6 * values.max()
    to_features = marks.T @ (vectors[:, firm] / np.sqrt(values[firm]))
    seen = np.concatenate([block @ to_features for block in blocks])
    middle, mean = seen.mean(0), y.mean(0)
    centred = seen - middle
    weights = np.linalg.solve(centred.T @ centred + ridge * np.eye(centred.shape[1]),
                              centred.T @ (y - mean))
    return LanguageModel(languages, (to_features @ weights).astype(np.float32),
                         (mean - middle @ weights).astype(np.float32), usual)


def language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred`` and ``score`` (0 to 1) for a whole text.

    A text that is NULL or has no letter is ``und`` with score 0, as is every
    text if the model knows no language.  Of equal scores, the language that
    sorts first wins.
    """
    names = pa.array(model.languages or [UNKNOWN])

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        best, scores = [np.empty(0, np.int64)], [np.empty(0)]
        for _, data, offsets in text_blocks(texts):
            found = scaled(presence(data, offsets)) @ model.weights + model.bias
            best.append(found.argmax(1))
            scores.append(np.clip((found.max(1) + 1.0) / 2, 0, 1))
        return pa.StructArray.from_arrays(
            [names.take(pa.array(np.concatenate(best))), pa.array(np.concatenate(scores), pa.float64())],
            ["lang_pred", "score"])

    nothing = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not model.languages:
        return nothing
    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(nothing)


def likeness(text: Column, model: LanguageModel) -> Column:
    """The share (0 to 1) of a text's letter triples that are usual in one
    language's sample, for the language where it is largest.

    It depends neither on how many languages there are nor on the text's length.
    """
    @F.arrow_udf("double")
    def largest_share(texts: pa.Array) -> pa.Array:
        shares = [np.empty(0)]
        for _, data, offsets in text_blocks(texts):
            buckets, at = triples(data, offsets)
            most = np.zeros(len(at) - 1, np.int64)
            for usual in model.usual:
                most = np.maximum(most, np.diff(np.concatenate(([0], np.cumsum(usual[buckets])))[at]))
            shares.append((most + GRANTED) / (np.diff(at) + GRANTED))
        return pa.array(np.concatenate(shares), pa.float64())

    return largest_share(text) if model.languages else F.lit(0.0)


def keep_known_languages(docs: DataFrame, model: LanguageModel, least: float = 0.6) -> DataFrame:
    """The documents whose text has letters and a ``likeness`` of ``least`` to some language.

    Their ``lang`` becomes what the text is in, as labels may be missing or wrong.
    """
    text = F.col("text")
    known = docs.filter(text.rlike(r"\p{L}") & (likeness(text, model) >= least))
    return known.withColumn("lang", language(text, model)["lang_pred"])
