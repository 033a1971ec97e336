"""Words of whole text columns as NumPy arrays of 64-bit hashes.

Python code in a Spark task gets texts as Arrow columns.  These functions cut
them into words with array operations over their UTF-8 bytes, so no Python
object is made for each word.  Equal words have equal hashes; two different
words share one with a chance of about 1 in 2**64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; the arrays below take about 30 bytes for each.
BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240301).integers(1, 1 << 63, 256, dtype=np.uint64)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, true for the bytes in the ranges (ends included)."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))
NOT_SPACE = ~SPACE
# ASCII letters and digits and every byte above ASCII; all else separates
LETTERS = ~byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
LOWER = np.arange(256)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a text column into runs of whole texts of about ``limit`` bytes.

    Yields (first row, bytes, offsets of the run's texts in the bytes).  A
    longer text is a run of its own.  Null texts are empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    _, where, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    at = np.frombuffer(where, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield first, data[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


class _Powers:
    """Powers of the hash base and of its inverse, grown as needed."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            up, down = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
            up[0] = down[0] = 1
            up, down = np.cumprod(up), np.cumprod(down)
            if size > BLOCK_BYTES * 2:  # a single very long text; don't keep
                return up, down
            cls.up, cls.down = up, down
        return cls.up, cls.down


def span_hasher(data: np.ndarray, lower: bool = True) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from byte ranges (starts, ends) to hashes; equal bytes have equal hashes wherever they stand."""
    up, down = _Powers.get(len(data) + 1)
    values = _BYTE_VALUES[LOWER] if lower else _BYTE_VALUES
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:len(data)], out=sums[1:])
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * down[starts])


class Words(NamedTuple):
    """Words in text order: row of each in its column, byte range in ``data``, hash."""

    first_row: int
    rows: int
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray
    first_word: np.ndarray  # of each row, and the number of words at the end

    def text(self, k: int) -> str:
        return self.data[self.start[k]:self.end[k]].tobytes().decode()


def words(texts: pa.Array, letters: np.ndarray = NOT_SPACE, lower: bool = True) -> Iterator[Words]:
    """The words of a text column: the longest runs of the given bytes, A-Z lower-cased for the hash."""
    for first, data, at in text_blocks(texts):
        inside = letters[data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edge = at[:-1][at[1:] > at[:-1]]
        opens[edge] = inside[edge]
        last = at[1:][at[1:] > at[:-1]] - 1
        closes[last] = inside[last]
        start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        first_word = np.searchsorted(start, at)
        row = np.repeat(np.arange(len(at) - 1), np.diff(first_word))
        yield Words(first, len(at) - 1, row, start, end, span_hasher(data, lower)(start, end), data, first_word)


def word_hash(word: str) -> int:
    """The hash of one word, as ``words`` gives it."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(span_hasher(data)(np.array([0]), np.array([len(data)]))[0])


class HashIndex:
    """Finds which hashes are among given ones; a small bit table rules most others out first."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(np.asarray(hashes, np.uint64))
        self.mask = np.uint64((1 << max(16, 4 + int(len(self.hashes)).bit_length())) - 1)
        self.maybe = np.zeros(int(self.mask) + 1, bool)
        self.maybe[self.hashes & self.mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` that hold a known one, and its number in ``self.hashes``."""
        at = np.flatnonzero(self.maybe[hashes & self.mask])
        if not len(at):
            return at, at
        number = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        same = self.hashes[number] == hashes[at]
        return at[same], number[same]


def distinct(values: np.ndarray) -> np.ndarray:
    """Each value once, in order; several times faster than np.unique for short arrays."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def shingles(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of each run of ``length`` neighbouring word hashes, by its first word."""
    n = max(0, len(hashes) - length + 1)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * np.uint64(_BASE) + hashes[k:k + n]
    return mix(total)
