"""Byte-level BPE: whole texts to token ids and places, and ids back to bytes.

The rank file lists byte strings.  The tokenizers library merges characters, so
each byte gets a printable character of its own, in the vocabulary and in the
texts.  A pattern cuts texts into words, and no merge crosses one, so a word that
a task has met before needn't be merged again.  Decoding turns the characters back
into bytes and joins them before anything is read as UTF-8, since a character may
be split over several tokens.
"""

from __future__ import annotations

import base64
import json
import re
from array import array
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from brewflow.llm.token_counts import PATTERN

#: Longer texts are encoded a span at a time, so that memory stays bounded.
SPAN = 1 << 19
#: Where a token always ends: after a character that is no space, before one that is.
SPAN_END = re.compile(r"[^\s](?= )")
#: Words whose ids a task remembers; with more, it starts anew.
REMEMBERED = 1 << 18
#: Tokens whose bytes are gathered at a time.
GATHERED = 1 << 16


def byte_characters() -> list[str]:
    """A printable character for each byte: itself where it is one, else the next from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


def spans(text: str, size: int = SPAN) -> Iterator[str]:
    """``text`` in pieces of about ``size`` characters, cut only between tokens."""
    start = 0
    while len(text) - start > size and (cut := SPAN_END.search(text, start + size)):
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:]


def tokenizer_of_ranks(lines: bytes) -> str:
    """A tiktoken rank file as a definition for the tokenizers library.

    Ranks order tokens, not pairs: any two neighbours merge whose bytes joined are
    a token.  So each way to split a token into two others is a merge.
    """
    from tokenizers import Tokenizer, models

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
    to_text = byte_characters()
    written = {token: "".join(map(to_text.__getitem__, token)) for token in ranks}
    merges = [(written[token[:i]], written[token[i:]]) for token in sorted(ranks, key=ranks.get)
              for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
    return Tokenizer(models.BPE({written[token]: rank for token, rank in ranks.items()}, merges,
                                ignore_merges=True)).to_str()


class WordEncoder:
    """Encodes texts by a byte-level model of the tokenizers library, given as its JSON."""

    def __init__(self, definition: str):
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.words = regex.compile(PATTERN).findall
        self.to_text = str.maketrans(dict(enumerate(byte_characters())))
        # Packed, since a text's ids are then joined without handling each.
        self.ids: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; special tokens' strings are plain text."""
        parts = []
        for span in spans(text):
            words = self.words(span)
            if len(self.ids) > REMEMBERED:
                self.ids.clear()
            for word in {*words}:
                if word not in self.ids:
                    written = word.encode().decode("latin-1").translate(self.to_text)
                    self.ids[word] = array("i", [token.id for token in self.tokenizer.model.tokenize(written)]).tobytes()
            parts += map(self.ids.__getitem__, words)
        return np.frombuffer(b"".join(parts), np.intc)


class TokenBytes:
    """The bytes of every token, one after the other, for gathering many at once."""

    def __init__(self, tokens: dict[int, bytes]):
        listed = [tokens.get(i, b"") for i in range(max(tokens, default=-1) + 2)]
        self.lengths = np.array([len(x) for x in listed], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(listed), np.uint8)

    def known(self, ids: np.ndarray) -> np.ndarray:
        """Ids outside the vocabulary become one that has no bytes."""
        last = len(self.lengths) - 1
        return np.where((ids < 0) | (ids > last), last, ids)

    def join(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of these tokens in order, gathered some tokens at a time."""
        parts = [self.data[:0]]
        for first in range(0, len(ids), GATHERED):
            part = self.known(ids[first:first + GATHERED])
            lengths = self.lengths[part]
            shift = self.starts[part] - (np.cumsum(lengths) - lengths)
            parts.append(self.data[np.arange(lengths.sum()) + np.repeat(shift, lengths)])
        return np.concatenate(parts)


def bytes_of_characters(definition: str) -> TokenBytes:
    """The token bytes of a byte-level tokenizer in the tokenizers library's JSON."""
    to_byte = {character: byte for byte, character in enumerate(byte_characters())}
    vocabulary = json.loads(definition)["model"]["vocab"]
    return TokenBytes({i: bytes(map(to_byte.__getitem__, token)) for token, i in vocabulary.items()})


def list_array(values: np.ndarray, ends: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column from all values in order and where each row's end."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(values, kind))


def rows_of(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column in order and where each row's end; NULL reads as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False), np.cumsum(lengths, dtype=np.int64)


class ByteTokenizer:
    """Column functions for one rank file, which only the driver needs to read."""

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as file:
            self.definition = tokenizer_of_ranks(file.read())
        self.token_bytes = bytes_of_characters(self.definition)

    def encode(self, text: Column) -> Column:
        """Token ids of a whole text, special tokens' strings being plain text.

        A NULL or empty text has none, and bytes that aren't UTF-8 count as U+FFFD.
        The column counts as non-deterministic, so that Spark computes it once
        however often it is used.
        """
        definition, ready = self.definition, []

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            if not ready:
                ready.append(WordEncoder(definition))
            ids = [ready[0].encode(text.as_py() or "") for text in texts]
            return list_array(np.concatenate([*ids, np.empty(0, np.int32)]), np.cumsum([*map(len, ids)]), pa.int32())

        return encode.asNondeterministic()(F.make_valid_utf8(text))

    def decode(self, ids: Column) -> Column:
        """The bytes of a list of ids; NULL gives none, nor do ids without a token."""
        table = self.token_bytes

        @F.arrow_udf("binary")
        def decode(lists: pa.Array) -> pa.Array:
            values, ends = rows_of(lists)
            sizes = np.concatenate(([0], np.cumsum(table.lengths[table.known(values)])))
            offsets = np.concatenate(([0], sizes[ends]))
            return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lists), [
                None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(table.join(values))]).cast(pa.binary())

        return decode(ids)

    def decode_text(self, ids: Column) -> Column:
        """The text of a list of ids.  Characters split between tokens come back
        whole; one whose other part isn't in the list becomes U+FFFD."""
        return F.make_valid_utf8(self.decode(ids).cast("string"))

    def fingerprints(self, text: Column) -> Column:
        """Encode a whole text and decode it again: how many tokens it has, and the
        SHA-256 of their ids (little-endian 32-bit numbers) and of the decoded bytes."""
        definition, table, ready = self.definition, self.token_bytes, []

        @F.arrow_udf("struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>")
        def fingerprints(texts: pa.Array) -> pa.Array:
            if not ready:
                ready.append(WordEncoder(definition))
            rows = []
            for text in texts:
                ids = ready[0].encode(text.as_py() or "")
                rows.append((len(ids), sha256(ids.astype("<u4")).hexdigest(), sha256(table.join(ids)).hexdigest()))
            columns = [*zip(*rows)] or [[], [], []]
            return pa.StructArray.from_arrays([pa.array(columns[0], pa.int64()), *(
                pa.array(column, pa.string()) for column in columns[1:])], ["n_tokens", "ids_sha256", "decoded_sha256"])

        return fingerprints.asNondeterministic()(F.make_valid_utf8(text))

    def places(self, text: Column, ids: Column) -> Column:
        """Where each token of ``encode(text)`` stands, in characters from 0.

        A token that holds part of a character covers all of it, so that tokens
        which share a character overlap.
        """
        table = self.token_bytes

        @F.arrow_udf("array<struct<start:int,end:int>>")
        def places(texts: pa.Array, lists: pa.Array) -> pa.Array:
            values, ends = rows_of(lists)
            starts_, ends_ = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for text, first, last in zip(texts, np.concatenate(([0], ends)), ends):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                character = np.cumsum((data & 0xC0) != 0x80) - 1
                end = np.cumsum(table.lengths[values[first:last]])
                starts_.append(character[end - table.lengths[values[first:last]]])
                ends_.append(character[end - 1] + 1)
            struct = pa.StructArray.from_arrays(
                [pa.array(np.concatenate(x), pa.int32()) for x in (starts_, ends_)], ["start", "end"])
            return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), struct)

        return places(F.make_valid_utf8(text), ids)
