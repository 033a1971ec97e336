"""Benchmark contamination: word windows of benchmark items that occur in documents.

A window can only occur in a text that holds all of its words, so the word
that is rarest in the documents is enough to look for it.  Each place of such
a word is a candidate; it must leave room for the window inside the text, and
then all words are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.llm.storage import stored
from searchlens.llm.words import LETTERS, HashIndex, words

WINDOW = 13
# Benchmark text handled in one pass over the documents; larger benchmarks take several.
PART_BYTES = 16 << 20
MATCHES = "array<struct<item_id:string,start:int,end:int>>"


class WindowIndex:
    """The windows of some benchmark items by their rarest word."""

    def __init__(self, item_ids: list[str], texts: list[str], window: int):
        self.item_ids, self.windows = item_ids, {}
        found: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for block in words(pa.array(texts, pa.large_string()), LETTERS):
            for row in range(block.rows):
                item = block.hash[block.first_word[row]:block.first_word[row + 1]]
                if size := min(window, len(item)):
                    rows = np.lib.stride_tricks.sliding_window_view(item, size)
                    found.setdefault(size, []).append((np.full(len(rows), block.first_row + row), rows))
        for size, parts in found.items():
            self.windows[size] = tuple(np.concatenate(x) for x in zip(*parts))
        self.words = HashIndex(np.concatenate([w.ravel() for _, w in self.windows.values()] or [np.zeros(0, np.uint64)]))

    def order(self, counts: np.ndarray) -> None:
        """Choose each window's anchor, its rarest word by these counts of ``self.words``."""
        self.anchors = []
        for size, (item, window) in self.windows.items():
            number = np.searchsorted(self.words.hashes, window)
            # equal counts: the same word for all windows that hold it
            place = np.lexsort((number, counts[number]), axis=1)[:, 0]
            anchor = window[np.arange(len(window)), place]
            by_anchor = np.argsort(anchor, kind="stable")
            index = HashIndex(anchor)
            first = np.searchsorted(anchor[by_anchor], index.hashes)
            self.anchors.append((size, index, np.append(first, len(anchor)), item[by_anchor], window[by_anchor], place[by_anchor]))

    def matches(self, block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, first word and word after the last, for each window found in a block of texts."""
        items, starts, ends = [], [], []
        for size, index, first, item, window, place in self.anchors:
            at, number = index.find(block.hash)
            n = first[number + 1] - first[number]
            candidate = np.repeat(first[number] - np.cumsum(n) + n, n) + np.arange(n.sum())
            start, row = np.repeat(at, n) - place[candidate], np.repeat(block.row[at], n)
            fits = (start >= block.first_word[row]) & (start + size <= block.first_word[row + 1])
            start, candidate = start[fits], candidate[fits]
            for k in range(size):  # most candidates differ in the first words compared
                same = block.hash[start + k] == window[candidate, k]
                start, candidate = start[same], candidate[same]
            items.append(item[candidate])
            starts.append(start)
            ends.append(start + size)
        return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in (items, starts, ends))


def _count(docs: DataFrame, known: HashIndex) -> np.ndarray:
    """How often each known word occurs in all documents."""
    def count(batches):
        total = np.zeros(len(known.hashes), np.int64)
        for batch in batches:
            for block in words(batch.column(0), LETTERS):
                total += np.bincount(known.find(block.hash)[1], minlength=len(total))
        yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], names=["word", "n"])

    counts = np.zeros(len(known.hashes), np.int64)
    for word, n in docs.select(F.col("text").cast("string")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect():
        counts[word] = n
    return counts


def find_matches(docs: DataFrame, items: DataFrame, keep: list[str], window: int = WINDOW) -> DataFrame:
    """Where windows of benchmark items occur in documents.

    ``docs`` has text, ``items`` has item_id and text.  Returns a row for each
    document: the columns in ``keep``, then n_words and matches, an array of
    (item_id, start, end) in words; overlapping windows of an item are one
    match.  An item of fewer words than the window is one window, an item or
    text without words matches nothing, and null texts have no words.  An
    input column named n_words or matches is replaced.
    """
    keep = [c for c in keep if c not in ("n_words", "matches")]
    items = items.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // PART_BYTES))
    marked = docs.select(*keep, F.col("text").cast("string").alias("_text"), F.lit(0).cast("long").alias("n_words"),
                         F.array().cast(MATCHES).alias("matches"))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        index = WindowIndex([r.item_id for r in rows], [r.text for r in rows], window)
        index.order(_count(docs, index.words))
        if part:
            marked = stored(marked, "contamination")
        marked = _mark(marked, index, last=part == parts - 1)
    return marked


def _mark(marked: DataFrame, index: WindowIndex, last: bool) -> DataFrame:
    """Add the matches with one part of the benchmark; the last pass leaves the text out."""
    text = len(marked.columns) - 3
    fields = [f for k, f in enumerate(marked.schema.fields) if not (last and k == text)]
    schema = type(marked.schema)(fields)
    kind = pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def mark(batches):
        for batch in batches:
            n_words, matches = np.zeros(len(batch), np.int64), batch.column(text + 2).to_pylist()
            for block in words(batch.column(text), LETTERS):
                n_words[block.first_row:block.first_row + block.rows] = np.diff(block.first_word)
                item, start, end = index.matches(block)
                order = np.lexsort((start, item, block.row[start]))
                open_match = None
                for i, s, e in zip(item[order].tolist(), start[order].tolist(), end[order].tolist()):
                    row = int(block.row[s])
                    s, e = s - int(block.first_word[row]), e - int(block.first_word[row])
                    if open_match and open_match[:2] == (row, i) and s <= open_match[2]["end"]:
                        open_match[2]["end"] = max(e, open_match[2]["end"])
                    else:
                        open_match = row, i, {"item_id": index.item_ids[i], "start": s, "end": e}
                        matches[block.first_row + row].append(open_match[2])
            columns = [*batch.columns[:text + 1 - last], pa.array(n_words), pa.array(matches, kind)]
            yield pa.record_batch(columns, names=[f.name for f in fields])

    return marked.mapInArrow(mark, schema)


def hit_words() -> Column:
    """How many words of a document lie in any of its matches."""
    return F.size(F.array_distinct(F.flatten(F.transform(
        "matches", lambda m: F.sequence(m["start"], m["end"] - 1))))).cast("long")


def is_contaminated() -> Column:
    """Whether matches cover a twentieth of the document's words or more."""
    return (hit_words() > 0) & (20 * hit_words() >= F.col("n_words"))
