"""Which tokens of two tokenizers cover the same text, and how usual each pairing is.

Tokenizer A is byte-level BPE, B a sentencepiece model.  Both split the same bytes.
A token of one is linked with each token of the other that it shares bytes with,
and where tokens of both end at once, the text is cut into groups.

All documents of a block are walked at the same time: one vector holds where each
of them stands in A and in B, and every step moves all of them on, emits a link
for each and a cut where both tokens end.  Long documents are walked in several
stretches side by side, so the number of steps doesn't grow with them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewflow.llm.byte_tokens import TokenBytes, WordEncoder, bytes_of_characters, list_array, spans
from brewflow.session import scratch_path

#: Texts are aligned in blocks of about so many characters.
BLOCK = 1 << 21
#: Tokens of A in a stretch.
STRETCH = 256
#: Ids of A and B in one number: B's takes the lower bits.
B_BITS = 32


@dataclass
class Tokens:
    """Tokens of many documents in order: ids, the bytes up to each one's end, and
    where each document's tokens end."""
    ids: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def walk(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links as places in A and in B, and cuts as the last places before them, both in order."""
    starts = np.concatenate(([0], a.rows[:-1]))
    counts = -(-(a.rows - starts) // STRETCH)
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at_a = np.repeat(starts, counts) + nth * STRETCH
    stop = np.minimum(at_a + STRETCH, np.repeat(a.rows, counts))
    begins = np.concatenate(([0], a.ends))[at_a]
    at_b = np.searchsorted(b.ends, begins, "right")
    links_a, links_b, cuts_a, cuts_b = [], [], [], []
    while len(at_a):
        links_a.append(at_a)
        links_b.append(at_b)
        end_a, end_b = a.ends[at_a], b.ends[at_b]
        cut = end_a == end_b
        cuts_a.append(at_a[cut])
        cuts_b.append(at_b[cut])
        at_a, at_b = at_a + (end_a <= end_b), at_b + (end_b <= end_a)
        going = at_a < stop
        if not going.all():
            at_a, at_b, stop = at_a[going], at_b[going], stop[going]
    joined = [np.concatenate([*x, np.empty(0, np.int64)]) for x in (links_a, links_b, cuts_a, cuts_b)]
    order = np.argsort(joined[0] + joined[1])
    return joined[0][order], joined[1][order], np.sort(joined[2]), np.sort(joined[3])


class Aligner:
    """Encodes texts by both tokenizers; a space is put before each text, as B does."""

    def __init__(self, definition: str, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.a, self.a_bytes = WordEncoder(definition), bytes_of_characters(definition)
        self.b = SentencePieceProcessor(model_proto=model)
        pieces = {i: self.b.id_to_piece(i) for i in range(self.b.get_piece_size())}
        self.b_bytes = TokenBytes({
            i: bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in pieces.items()})
        self.written = [[np.array([f"{i}{mark}" for i in range(len(table.lengths))], object) for mark in marks]
                        for table, marks in ((self.a_bytes, ",|"), (self.b_bytes, ",;"))]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of A and B; none if the text is empty or either doesn't give its bytes back."""
        nothing = np.empty(0, np.int32)
        if not text:
            return nothing, nothing
        spaced = f" {text}"
        a = self.a.encode(spaced)
        # Every span begins with a space, which B adds by itself.
        b = np.concatenate([np.array(self.b.encode(span[1:]), np.int32) for span in spans(spaced)])
        data = spaced.encode()
        same = self.a_bytes.join(a).tobytes() == data and self.b_bytes.join(b).tobytes() == data
        return (a, b) if same else (nothing, nothing)

    def block(self, texts: list[str | None]) -> tuple[Tokens, Tokens]:
        encoded = [self.encode(text or "") for text in texts]
        tokens = []
        for side, table in enumerate((self.a_bytes, self.b_bytes)):
            ids = np.concatenate([x[side] for x in encoded])
            tokens.append(Tokens(ids, np.cumsum(table.lengths[ids]), np.cumsum([len(x[side]) for x in encoded])))
        return tokens[0], tokens[1]


def written_groups(a: Tokens, b: Tokens, cuts_a: np.ndarray, cuts_b: np.ndarray,
                   written: list[list[np.ndarray]]) -> list[str]:
    """Each document's groups as ``a1,a2|b1;a3|b2,b3`` in decimal ids.  ``written``
    has every id of A and of B as text, with a comma and with the mark that ends a group."""
    ends_a, ends_b = cuts_a + 1, cuts_b + 1
    sizes_a, sizes_b = np.diff(ends_a, prepend=0), np.diff(ends_b, prepend=0)
    parts = np.empty(len(a.ids) + len(b.ids), object)
    for tokens, before, sizes, ends, (inside, last) in ((a, ends_b - sizes_b, sizes_a, ends_a, written[0]),
                                                        (b, ends_a, sizes_b, ends_b, written[1])):
        at = np.arange(len(tokens.ids)) + np.repeat(before, sizes)
        parts[at] = inside[tokens.ids]
        parts[at[ends - 1]] = last[tokens.ids[ends - 1]]
    ends = a.rows + b.rows
    return ["".join(parts[first:last])[:-1] for first, last in zip(np.concatenate(([0], ends)), ends)]


def text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches with a ``text`` column in slices of about ``BLOCK`` characters."""
    for batch in batches:
        lengths = pa.compute.utf8_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False)
        number = np.cumsum(lengths, dtype=np.int64) // BLOCK
        edges = [0, *(np.flatnonzero(np.diff(number)) + 1), len(batch)]
        for first, last in zip(edges, edges[1:]):
            if last > first:
                yield batch.slice(first, last - first)


def _on_blocks(docs: DataFrame, tokenizer_file: str, model_file: str, returned: str,
               columns: Callable[[pa.Array, Tokens, Tokens, int, Aligner], list]) -> DataFrame:
    """Columns ``returned``, made from each block's doc_ids, tokens and number."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    with open(model_file, "rb") as file:
        model = file.read()
    names = [column.split()[0] for column in returned.split(", ")]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        aligner = Aligner(definition, model)
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(text_blocks(batches), first):
            a, b = aligner.block(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays(columns(batch["doc_id"], a, b, number, aligner), names)

    rows = docs.select(F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text"))
    return rows.mapInArrow(blocks, returned)


def align(docs: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """The tokens of every document (doc_id, text) and where they can be cut.

    Returns doc_id, ``a`` and ``b`` (ids), ``a_ends`` and ``b_ends`` (per group,
    how many tokens of A and of B lie before its end).  All are empty where the
    text is NULL or empty, or where a tokenizer changes it.  Both files need to be
    readable on the driver only.
    """
    def columns(doc_ids, a, b, number, aligner):
        _, _, cuts_a, cuts_b = walk(a, b)
        groups = np.searchsorted(cuts_a, a.rows)
        sizes = np.diff(groups, prepend=0)
        ends = [cuts + 1 - np.repeat(np.concatenate(([0], tokens.rows[:-1])), sizes)
                for tokens, cuts in ((a, cuts_a), (b, cuts_b))]
        return [doc_ids, *(list_array(tokens.ids, tokens.rows, pa.int32()) for tokens in (a, b)),
                *(list_array(x, groups, pa.int32()) for x in ends)]

    return _on_blocks(docs, tokenizer_file, model_file,
                      "doc_id long, a array<int>, b array<int>, a_ends array<int>, b_ends array<int>", columns)


def _linked_block(doc_ids: pa.Array, a: Tokens, b: Tokens, number: int, aligner: Aligner) -> list:
    """A block's documents with their links; its first row also holds the block's id
    pairs and how many documents have each."""
    links_a, links_b, cuts_a, cuts_b = walk(a, b)
    pairs, of_link = np.unique((a.ids[links_a].astype(np.int64) << B_BITS) | b.ids[links_b], return_inverse=True)
    row = np.searchsorted(a.rows, links_a, "right")
    in_row, times = np.unique(row * max(len(pairs), 1) + of_link, return_counts=True)
    row, pair = np.divmod(in_row, max(len(pairs), 1))
    per_row = np.bincount(row, minlength=len(doc_ids))
    holders = np.bincount(pair, minlength=len(pairs))
    once = np.full(len(doc_ids), len(pairs))
    counts = [np.diff(x, prepend=0) for x in (a.rows, b.rows, np.searchsorted(cuts_a, a.rows),
                                              np.searchsorted(links_a, a.rows))]
    digests = [hashlib.sha256(text.encode()).hexdigest() if text else ""
               for text in written_groups(a, b, cuts_a, cuts_b, aligner.written)]
    return [doc_ids, pa.array(np.full(len(doc_ids), number)), *map(pa.array, counts), pa.array(digests, pa.string()),
            list_array(pair, np.cumsum(per_row), pa.int32()), list_array(times, np.cumsum(per_row), pa.int32()),
            list_array(pairs, once, pa.int64()), list_array(holders, once, pa.int32())]


def link_statistics(docs: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """How each document's tokens are linked, and how usual its links are in the corpus.

    The count of an id pair is the number of documents in which it is linked.
    Returns a row per document (doc_id, text): doc_id, n_a and n_b (tokens),
    n_groups, n_links, n_best (links whose pair has its A id's highest count),
    count_sum (counts of all links) and groups_sha256.  Rows that repeat a doc_id
    count as documents of their own.

    Pairs are looked up once for a block of documents, not for each: a pair that
    every document holds is then no hot key, and few rows are shuffled.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "token-links")
    _on_blocks(docs, tokenizer_file, model_file,
               "doc_id long, block long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
               "pair array<int>, times array<int>, pairs array<long>, holders array<int>",
               _linked_block).write.parquet(path)
    rows = spark.read.parquet(path)
    held = (rows.filter(F.size("pairs") > 0)
            .select("block", F.posexplode(F.arrays_zip("pairs", "holders")).alias("pair", "x"))
            .select("block", "pair", F.col("x.pairs").alias("ids"), F.col("x.holders").alias("holders")))
    counts = held.groupBy("ids").agg(F.sum("holders").alias("count")).withColumn("a", F.shiftright("ids", B_BITS))
    # One row for each id of A at most, so its size is bounded by the vocabulary.
    best = counts.groupBy("a").agg(F.max("count").alias("highest"))
    counts = counts.join(F.broadcast(best), "a").select("ids", "count", (F.col("count") == F.col("highest")).alias("best"))
    known = held.join(counts, "ids").select(F.col("block").alias("of_block"), "pair", "count", "best")

    def add_counts(documents: pa.Table, pairs: pa.Table) -> pa.Table:
        order = np.argsort(pairs["pair"].to_numpy())
        count, is_best = pairs["count"].to_numpy()[order], pairs["best"].to_numpy()[order]
        linked, times = (documents[name].combine_chunks() for name in ("pair", "times"))
        ends = np.cumsum(linked.value_lengths().to_numpy())
        linked, times = linked.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        columns = documents.drop_columns(["block", "pair", "times"])
        for name, value in (("n_best", is_best), ("count_sum", count)):
            sums = np.concatenate(([0], np.cumsum(times * value[linked])))[np.concatenate(([0], ends))]
            columns = columns.append_column(name, pa.array(np.diff(sums), pa.int64()))
        return columns

    numbers = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    with_links = (rows.filter("n_links > 0").select("block", *numbers, "pair", "times").groupBy("block")
                  .cogroup(known.groupBy("of_block"))
                  .applyInArrow(add_counts, "doc_id long, n_a long, n_b long, n_groups long, n_links long, "
                                            "groups_sha256 string, n_best long, count_sum long"))
    nothing = F.lit(0).cast("long")
    without = rows.filter("n_links = 0").select(*numbers, nothing.alias("n_best"), nothing.alias("count_sum"))
    return with_links.unionByName(without)
