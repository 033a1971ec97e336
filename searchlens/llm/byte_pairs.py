"""Byte-level BPE: texts to token ids and back, from a file of merge ranks.

Merging needs the pairs of lowest rank again and again.  A queue over the
ranks finds them: each rank has a bucket of places in a linked list of
tokens, and bitmaps tell which buckets hold any.  One queue merges all new
pieces of many texts together, each rank's places at once with array
operations, so a piece of a million letters without a space takes no more
time per letter than words do.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How texts are cut before merging: contractions, words, numbers, marks and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same for texts of ASCII alone, which Python's own expressions cut in less time.
ASCII_PATTERN = r"""'(?:s|t|re|ve|m|ll|d)| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"""
# Pieces whose ids a task's process keeps, about 150 bytes each.
PIECES = 600_000
# Characters of text cut into pieces at once; a longer text stands alone.
BLOCK_CHARS = 1 << 22
# Bytes of ids or text in a batch of results.
BATCH_BYTES = 1 << 22
WORD = 256


class RankQueue:
    """Places by rank, lowest rank first.

    One bitmap has a bit for each rank with places, in words of 256 bits, and
    a second one a bit for each word that isn't empty: two searches for the
    lowest set bit find the next rank.
    """

    def __init__(self, ranks: int):
        self.words, self.summary = [0] * (ranks // WORD + 1), 0
        self.buckets: dict[int, list[np.ndarray]] = {}

    def push(self, ranks: np.ndarray, places: np.ndarray) -> None:
        """Add each place to its rank's bucket."""
        if not len(ranks):
            return
        order = np.argsort(ranks, kind="stable")
        ranks, places = ranks[order], places[order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, end in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]):
            if rank in self.buckets:
                self.buckets[rank].append(places[start:end])
            else:
                self.buckets[rank] = [places[start:end]]
                self.words[rank // WORD] |= 1 << rank % WORD
                self.summary |= 1 << rank // WORD

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank and its places in order, some perhaps twice; the queue must not be empty."""
        word = (self.summary & -self.summary).bit_length() - 1
        bits = self.words[word]
        self.words[word] = bits & (bits - 1)
        if not self.words[word]:
            self.summary &= self.summary - 1
        rank = word * WORD + (bits & -bits).bit_length() - 1
        places = np.concatenate(self.buckets.pop(rank))
        places.sort()
        return rank, places


class BytePairs:
    """Encodes texts; ids are little-endian unsigned 32-bit integers."""

    opened: dict[str, BytePairs] = {}

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.byte = np.array([self.ranks[bytes([b])] for b in range(256)])
        # every way to join two tokens to a third: both ranks in one key, in order, and the third's rank
        joins = sorted((left << 32 | right, rank) for token, rank in self.ranks.items() for k in range(1, len(token))
                       if (left := self.ranks.get(token[:k])) is not None and (right := self.ranks.get(token[k:])) is not None)
        self.pairs, self.joined = np.array(joins, np.int64).reshape(-1, 2).T.copy()
        self.pieces: dict[str, bytes] = {}  # the ids of each
        self.cut, self.cut_ascii = regex.compile(PATTERN).findall, re.compile(ASCII_PATTERN, re.ASCII).findall

    @classmethod
    def open(cls, path: str) -> BytePairs:
        """This process's pairs for a file, so that its tasks share the merged pieces."""
        if path not in cls.opened:
            cls.opened[path] = cls(path)
        return cls.opened[path]

    def join_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each two tokens joined; -1 where they make no token."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.joined[at], -1)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and where each piece's ids end.

        Neighbouring tokens are joined, lowest rank first and leftmost first, until none can be.
        """
        ends = np.cumsum([len(piece) for piece in pieces])
        token = np.append(self.byte[np.frombuffer(b"".join(pieces), np.uint8)], 0)
        n = len(token) - 1
        # tokens are known by the place of their first byte; place n stands for the end
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        last, alive = np.zeros(n + 1, bool), np.ones(n + 1, bool)
        last[ends - 1] = True
        rank = np.where(last[:-1], -1, self.join_ranks(token[:-1], token[1:]))  # of joining each token to the next one
        queue, places = RankQueue(max(self.tokens)), np.flatnonzero(rank >= 0)
        queue.push(rank[places], places)
        while queue.summary:
            lowest, places = queue.pop()
            places = places[rank[places] == lowest]  # the other entries are stale: a token of theirs has been joined since
            if len(places) > 1:
                places = places[np.append(True, places[1:] != places[:-1])]
                touches = np.append(False, after[places[:-1]] == places[1:])
                if touches.any():  # places in a row share tokens: every second one is joined
                    number = np.arange(len(places))
                    places = places[(number - np.maximum.accumulate(np.where(touches, 0, number))) % 2 == 0]
            gone = after[places]
            token[places], alive[gone], rank[gone] = lowest, False, -1
            last[places] = last[gone]
            after[places] = after[gone]
            before[after[places]] = places
            look = np.concatenate((places, before[places[places > 0]]))
            rank[look] = -1
            look = look[~last[look]]
            found = self.join_ranks(token[look], token[after[look]])
            rank[look] = found
            look, found = look[found >= 0], found[found >= 0]
            if len(found) and found.min() <= lowest:
                raise ValueError("the ranks are not in the order in which their tokens were merged")
            queue.push(found, look)
        return token[alive][:-1], np.cumsum(alive)[ends - 1]

    def learn(self, texts: list[list[str]]) -> None:
        """Merge the pieces of these texts that aren't known yet."""
        found = set(chain.from_iterable(texts))
        new = found - self.pieces.keys()
        if len(self.pieces) + len(new) > PIECES:
            self.pieces, new = {}, found
        if not new:
            return
        raw = [piece.encode() for piece in new]
        ids, ends = self.merge(raw)
        ids = ids.astype("<u4").tobytes()
        start = 0
        for piece, end in zip(new, (4 * ends).tolist()):
            self.pieces[piece] = ids[start:end]
            start = end

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each whole text."""
        block, size = [], 0
        for text in texts:
            if block and size + len(text) > BLOCK_CHARS:
                yield from self._joined(block)
                block, size = [], 0
            block.append((self.cut_ascii if text.isascii() else self.cut)(text))
            size += len(text)
        yield from self._joined(block)

    def _joined(self, texts: list[list[str]]) -> Iterator[bytes]:
        self.learn(texts)
        for pieces in texts:
            yield b"".join(map(self.pieces.__getitem__, pieces))


def _batches(batch: pa.RecordBatch, values: Iterable[bytes], name: str, column: Callable[[list[bytes]], pa.Array]) -> Iterator[pa.RecordBatch]:
    """The batch with its last column replaced, cut where the new values exceed a bounded size."""
    first, held, size = 0, [], 0
    for value in values:
        held.append(value)
        size += len(value)
        if size > BATCH_BYTES or first + len(held) == len(batch):
            rows = batch.slice(first, len(held))
            yield pa.record_batch([*rows.columns[:-1], column(held)], names=[*batch.schema.names[:-1], name])
            first, held, size = first + len(held), [], 0


def encode_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """doc_id and ids (array of int) of each row's whole text; a null text has no ids, like an empty one.

    ``ranks`` is the path of a file with a token in base 64 and its rank on
    each line.  Strings of special tokens are ordinary text.  Every row gives
    one, repeated ones too.  Columns other than doc_id and text are left out.
    """
    def column(values):
        ends = np.cumsum([0, *(len(v) // 4 for v in values)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(values), "<i4")))

    def encode(batches):
        pairs = BytePairs.open(ranks)
        for batch in batches:
            yield from _batches(batch, pairs.encode(t.as_py() or "" for t in batch.column(1)), "ids", column)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """The rows with ``decoded``, the bytes that their ids stand for, instead of ids; null and no ids give no bytes.

    The ids of a part of a text can end within a character, so the result is
    binary.  An id that the file doesn't have raises an error.
    """
    def decode(batches):
        token = BytePairs.open(ranks).tokens.__getitem__
        for batch in batches:
            lists = (ids.values for ids in batch.column(batch.num_columns - 1))
            texts = (b"" if ids is None else b"".join(map(token, ids.to_numpy(zero_copy_only=False).tolist())) for ids in lists)
            yield from _batches(batch, texts, "decoded", lambda values: pa.array(values, pa.binary()))

    rows = encoded.drop("decoded", "ids")
    return encoded.select(*rows.columns, "ids").mapInArrow(
        decode, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema), "decoded binary"]))
