"""Token ids of whole text columns, made inside Spark tasks.

The tokenizer files cut a text into pieces before they look up ids, and the
ids of a text are those of its pieces in order.  Pieces repeat, so each task's
process has the tokenizers library encode every distinct piece once and
gathers the stored ids with array operations.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from searchlens.llm.words import SPACE, byte_set, span_hasher, text_blocks

END_ID = 0
ALNUM = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A))
# ASCII marks that no pattern joins to a letter or digit (an apostrophe can be)
MARKS = byte_set((0x21, 0x26), (0x28, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
# white space beyond ASCII, and characters that regular-expression engines class differently
OTHER_SPACE = re.compile("[\x00-\x08\x0e-\x1f\x7f\x85\xa0 ᠎ -‏    ⁠　﻿]")
MAYBE_OTHER = byte_set((0x00, 0x08), (0x0E, 0x1F), (0x7F, 0x7F), (0xC2, 0xC2), (0xE1, 0xE3), (0xEF, 0xEF))
# Distinct pieces kept by a task's process, about 40 bytes each.
PIECES = 1_500_000


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes text columns; the strings of special tokens are ordinary text."""

    opened: dict[str, TextEncoder] = {}

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.forget()

    @classmethod
    def open(cls, path: str) -> TextEncoder:
        """This process's encoder for a file, so that its tasks share the stored pieces."""
        if path not in cls.opened:
            cls.opened[path] = cls(path)
        return cls.opened[path]

    def forget(self) -> None:
        """Begin anew with no stored pieces: hashes in order, the place of each one's ids, and the ids."""
        self.hashes, self.start = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.length, self.pool = np.zeros(0, np.int64), np.zeros(1 << 20, np.uint32)
        self.used = 0

    def _store(self, hashes: np.ndarray, pieces: list[str]) -> None:
        """Encode new pieces, given in order of their hashes."""
        lengths = np.zeros(len(pieces), np.int64)
        begin = self.used
        for at in range(0, len(pieces), 4096):
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(pieces[at:at + 4096], add_special_tokens=False)]
            lengths[at:at + len(ids)] = [len(x) for x in ids]
            flat = np.fromiter(chain.from_iterable(ids), np.uint32)
            if self.used + len(flat) > len(self.pool):
                self.pool = np.concatenate((self.pool, np.zeros(len(self.pool) // 2 + len(flat), np.uint32)))
            self.pool[self.used:self.used + len(flat)] = flat
            self.used += len(flat)
        where = np.searchsorted(self.hashes, hashes)
        self.start = np.insert(self.start, where, begin + np.cumsum(lengths) - lengths)
        self.length = np.insert(self.length, where, lengths)
        self.hashes = np.insert(self.hashes, where, hashes)

    def _block(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a block of texts, and where each text's ids begin."""
        n = len(data)
        space = SPACE[data]
        alnum, marks = ALNUM[data], MARKS[data]
        cut = np.zeros(n + 1, bool)
        cut[1:n] = (alnum[:-1] & marks[1:]) | (marks[:-1] & alnum[1:]) | (space[1:] & ~space[:-1]) \
            | (space[:-1] & ~space[1:] & (data[:-1] != 32))
        # the last of several white-space characters goes with what follows it
        ends = np.zeros(n + 1, bool)
        ends[at] = True
        cut[:n - 1] |= space[:-1] & ~space[1:] & ~ends[1:n]
        cut |= ends
        cut[n] = False
        start = np.flatnonzero(cut)
        end = np.append(start[1:], n)
        coded = pa.array(span_hasher(data, lower=False)(start, end)).dictionary_encode()
        inverse = coded.indices.to_numpy()
        distinct = coded.dictionary.to_numpy()
        first = np.empty(len(distinct), np.int64)
        first[inverse[::-1]] = np.arange(len(inverse) - 1, -1, -1)
        if len(self.hashes) + len(distinct) > PIECES:
            self.forget()
        number = np.searchsorted(self.hashes, distinct)
        known = number < len(self.hashes)
        known[known] = self.hashes[number[known]] == distinct[known]
        if not known.all():
            new = np.flatnonzero(~known)
            new = new[np.argsort(distinct[new])]
            raw = data.tobytes()
            self._store(distinct[new], [raw[a:b].decode() for a, b in zip(start[first[new]].tolist(), end[first[new]].tolist())])
            number = np.searchsorted(self.hashes, distinct)
        number = number[inverse]
        length = self.length[number]
        total = np.concatenate(([0], np.cumsum(length)))
        ids = self.pool[np.repeat(self.start[number] - total[:-1], length) + np.arange(total[-1])]
        return ids, total[np.searchsorted(start, at)]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order, as unsigned 32-bit integers; null texts are empty."""
        for first, data, at in text_blocks(texts):
            if not len(data):
                yield from (np.zeros(0, np.uint32) for _ in at[1:])
                continue
            ids, where = self._block(data, at)
            odd = MAYBE_OTHER[data].any()
            for k in range(len(at) - 1):
                if odd and OTHER_SPACE.search(text := data[at[k]:at[k + 1]].tobytes().decode()):
                    yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
                else:
                    yield ids[where[k]:where[k + 1]]


def encode_documents(docs: DataFrame, tokenizer: str, then: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                     schema: str) -> DataFrame:
    """Encode all documents and hand them on to ``then`` in the same task.

    ``then`` gets batches of (doc_id, ids) in the order of the input and
    returns batches of ``schema``.  ``ids`` holds all ids of the whole text
    and then the end id 0, as little-endian unsigned 32-bit integers.  A null
    text has the end id alone.  Other columns are left out, whatever their names.
    """
    def encoded(batches):
        end = np.array([END_ID], "<u4").tobytes()
        encoder = TextEncoder.open(tokenizer)
        for batch in batches:
            rows, size, first = [], 0, 0
            for ids in encoder.encode(batch.column(1)):
                rows.append(ids.astype("<u4").tobytes() + end)
                size += len(rows[-1])
                if size > 1 << 22 or first + len(rows) == len(batch):
                    yield pa.record_batch([batch.column(0).slice(first, len(rows)), pa.array(rows, pa.binary())],
                                          names=["doc_id", "ids"])
                    rows, size, first = [], 0, first + len(rows)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        lambda batches: then(encoded(batches)), schema)
