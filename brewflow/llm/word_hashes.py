"""Hashes of every word of a text column, computed a block of texts at a time.

A word's hash is a polynomial over its bytes modulo 2**64.  With running sums
over the whole block, the hashes of all its words come from a few array
operations, whatever the number of words.  A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2 ** 64)
BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 1 << 10

SPACES = [0x20, *range(0x09, 0x0E)]
ASCII_MARKS = [*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a fixed bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """Splits texts at the bytes ``between`` and hashes what lies between them."""

    def __init__(self, between: list[int]):
        self.is_word = np.ones(256, bool)
        self.is_word[between] = False
        self.value = mix(np.arange(1, 257, dtype=np.uint64))
        self.value[65:91] = self.value[97:123]
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _tables(self, n: int) -> None:
        if len(self.powers) < n:
            self.powers = np.cumprod(np.full(n, BASE, np.uint64))
            self.inverses = np.cumprod(np.full(n, INVERSE, np.uint64))

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and the index of each text's first word
        (one more entry closes the last text)."""
        n = len(data)
        if not n:
            return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
        self._tables(n)
        word = self.is_word[data]
        before = np.concatenate(([False], word[:-1]))
        after = np.concatenate((word[1:], [False]))
        before[offsets[:-1][offsets[:-1] < n]] = False
        after[offsets[1:][offsets[1:] > 0] - 1] = False
        starts = np.flatnonzero(word & ~before)
        ends = np.flatnonzero(word & ~after) + 1
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.value[data] * self.powers[:n], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.inverses[starts]), np.searchsorted(starts, offsets)


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A string column as (first row, bytes, offsets), about ``BLOCK_BYTES`` at a
    time; a longer text is a block of its own.  NULL reads as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), first + BLOCK_ROWS, len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def list_column(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """Arrays of numbers as one list column."""
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    values = np.concatenate(rows) if rows else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind))
