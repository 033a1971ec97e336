"""Removal of lines that repeat, exactly or nearly, anywhere in a collection.

Lines are compared by their sets of character shingles: circulant MinHash
bands find candidates, exact comparison confirms them, and of each connected
component only the first line stays.  Short lines, such as those of menus and
footers, repeat if they are equal.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.llm.components import connected_components
from searchlens.llm.minhash import candidate_links, confirmed_links, short_name, with_clusters
from searchlens.llm.storage import may_have, stored
from searchlens.llm.words import NOT_SPACE, distinct, span_hasher, text_blocks

# Characters in a shingle, and in the shortest line that can be similar to
# others without being equal: one more character at the end of a shorter one
# makes more than a fifth of the shingles new.
SHINGLE, SHORTEST = 5, 8
# Lines that share 80 % are in no common band with a chance of 1 in 9,000.
# With fewer rows, chance meetings of unrelated lines chain most of them together.
BANDS, ROWS = 30, 6
# Lines with more shingles than this only find more candidates.
CIRCLE = 1 << 16
# Bytes of text cut into lines at once; the arrays for more leave the processor's cache.
BLOCK_BYTES = 1 << 16


def _characters_before(data: np.ndarray) -> np.ndarray:
    """How many characters of UTF-8 begin before each byte, and before the end."""
    return np.append(0, np.cumsum((data & 0xC0) != 0x80))


def _shingles(data: np.ndarray, hash_of: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Hashes of the shingles that begin at each character."""
    at = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    return hash_of(at[:-SHINGLE], at[SHINGLE:])


def _lines(texts: pa.Array, shortest: int = 1):
    """For each block of texts: its bytes; row, number in its text, key, first byte and end of each line that is long enough and not blank.

    Then follow the characters before each byte, and the function that hashes ranges of bytes.
    """
    for first_row, data, at in text_blocks(texts, BLOCK_BYTES):
        breaks = np.flatnonzero(data == 10)
        start = np.sort(np.concatenate((at[:-1], breaks + 1)))
        row = np.concatenate((np.arange(len(at) - 1), np.searchsorted(at, breaks, "right") - 1))
        row = np.sort(row)
        end = np.append(start[1:], len(data) + 1) - 1
        # the last line of a text ends where the text does, without a line break
        last = np.append(row[1:] != row[:-1], True)
        end[last] = at[row[last] + 1]
        number = np.arange(len(row)) - np.searchsorted(row, row)
        filled = np.append(0, np.cumsum(NOT_SPACE[data]))
        before = _characters_before(data)
        some = (before[end] - before[start] >= shortest) & (filled[end] > filled[start])
        start, end = start[some], end[some]
        hash_of = span_hasher(data)
        yield data, first_row + row[some], number[some], hash_of(start, end).view(np.int64), start, end, before, hash_of


def _line_shingles(texts: pa.Array):
    """(key, shingles) of each line; shingles can repeat."""
    for data, _, _, key, start, end, before, hash_of in _lines(texts, SHORTEST):
        runs = _shingles(data, hash_of)
        for k, a, b in zip(key.tolist(), before[start].tolist(), before[end].tolist()):
            yield k, runs[a:b - SHINGLE + 1]


def _shingle_set(line: bytes) -> np.ndarray:
    data = np.frombuffer(line, np.uint8)
    return distinct(_shingles(data, span_hasher(data)))


def remove_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """All documents and columns, with repeated lines taken out of ``text``, and n_lines_removed.

    Lines are similar if their shingle sets share ``percent`` % of their
    union; A-Z count as lower case.  The line that stays is the first by
    doc_id and place.  Lines under 8 characters are similar only if equal.  Blank
    lines always stay, and so do null and empty texts.  A text may become empty.  Rows that repeat both doc_id and
    text are treated as one document.  An input column n_lines_removed is replaced.
    """
    docs = docs.drop("n_lines_removed")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("version"))
    clusters = connected_components(candidate_links(texts, lambda batch: _line_shingles(batch.column(1)), BANDS, ROWS, percent, CIRCLE))
    clusters = stored(clusters.union(clusters.select("component", "component").distinct()), "clusters")
    has_candidates = may_have(clusters, "node")

    def candidates(batches):
        for batch in batches:
            found = {}
            for data, _, _, key, start, end, *_ in _lines(batch.column(1), SHORTEST):
                some = has_candidates(short_name(key))
                found.update((k, data[a:b].tobytes()) for k, a, b in zip(key[some].tolist(), start[some].tolist(), end[some].tolist()))
            yield pa.record_batch([pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.binary())],
                                  names=["node", "content"])

    sets = with_clusters(texts.mapInArrow(candidates, "node long, content binary"), clusters)
    groups = connected_components(confirmed_links(sets, percent, _shingle_set))

    def places(batches):
        for batch in batches:
            for _, row, number, key, *_ in _lines(batch.column(1)):
                yield pa.record_batch([batch.column(0).take(pa.array(row)), batch.column(2).take(pa.array(row)), pa.array(number),
                                       pa.array(key)], names=["doc_id", "version", "line", "node"])

    lines = stored(texts.mapInArrow(places, "doc_id long, version long, line long, node long").join(groups, "node", "left")
                   .select("doc_id", "version", "line", F.coalesce("component", "node").alias("group")), "lines")
    place = F.struct("doc_id", "version", "line")
    repeated = lines.groupBy("group").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    removed = (lines.join(repeated, "group").where(place != F.col("first")).groupBy("doc_id", "version")
               .agg(F.collect_set("line").alias("removed")).withColumnsRenamed({"doc_id": "of", "version": "of_version"}))
    kept = F.filter(F.split("text", "\n", -1), lambda line, k: ~F.array_contains("removed", k.cast("long")))
    columns = [c for c in docs.columns]
    return docs.join(removed, F.col("doc_id").eqNullSafe(F.col("of")) & (F.xxhash64("text") == F.col("of_version")), "left").select(
        *(F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text") if c == "text" else docs[c]
          for c in columns), F.greatest(F.size("removed"), F.lit(0)).alias("n_lines_removed"))
