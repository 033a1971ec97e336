"""Groups of near-duplicate documents.

Documents whose word shingles are the same set are one node.  Circulant
MinHash bands bring together nodes that may be similar, exact comparison of
their full sets confirms the links, and connected components make the groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.llm.components import connected_components
from searchlens.llm.minhash import candidate_links, confirmed_links, short_name, with_clusters
from searchlens.llm.storage import may_have, stored
from searchlens.llm.words import distinct, mix, shingles, words

# Two sets that share 80 % are in no common band with a chance of 5 in a million.
BANDS, ROWS = 40, 6


def shingle_sets(texts: pa.Array, length: int):
    """(row, node, distinct shingles) of each text with words; a text of fewer words is one shingle."""
    for block in words(texts):
        runs = shingles(block.hash, length)
        for row in np.flatnonzero(np.diff(block.first_word)).tolist():
            a, b = block.first_word[row], block.first_word[row + 1]
            own = distinct(runs[a:b - length + 1]) if b - a >= length else shingles(block.hash[a:b], b - a)
            yield block.first_row + row, int(mix(own + np.uint64(len(own))).sum().view(np.int64)), own


def group_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, version, n_shingles, component_id (the group's smallest doc_id) and kept for each document.

    Two documents are linked if their shingle sets share ``percent`` % of
    their union.  A-Z are lower-cased.  Texts without words, null ones too,
    are linked with nothing.  Reads doc_id and text; each row gives one row,
    and rows that repeat a doc_id belong to the groups of their own texts.
    ``version`` is the text's xxhash64; only rows of one doc_id and version
    are kept in a group.
    Nodes are 64-bit hashes of whole sets.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("version"))

    def members(batches):
        for batch in batches:
            n, node = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for row, number, own in shingle_sets(batch.column(1), shingle):
                n[row], node[row] = len(own), number
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(n), pa.array(node, mask=n == 0)],
                                  names=["doc_id", "version", "n_shingles", "node"])

    member = stored(texts.mapInArrow(members, "doc_id long, version long, n_shingles long, node long"), "members")
    clusters = connected_components(candidate_links(
        texts, lambda batch: ((node, own) for _, node, own in shingle_sets(batch.column(1), shingle)), BANDS, ROWS, percent))
    clusters = stored(clusters.union(clusters.select("component", "component").distinct()), "clusters")
    has_candidates = may_have(clusters, "node")

    def candidates(batches):
        for batch in batches:
            found = {node: row for row, node, _ in shingle_sets(batch.column(1), shingle)}
            node, row = np.fromiter(found, np.int64), np.fromiter(found.values(), np.int64)
            some = has_candidates(short_name(node))
            yield pa.record_batch([pa.array(node[some]), batch.column(1).take(pa.array(row[some]))], names=["node", "content"])

    # texts travel, not their shingles: they take half the space and can be compressed
    sets = with_clusters(texts.mapInArrow(candidates, "node long, content string"), clusters)
    groups = connected_components(confirmed_links(
        sets, percent, lambda content: next(own for *_, own in shingle_sets(pa.array([content]), shingle))))
    grouped = member.join(groups, "node", "left").select(
        "doc_id", "version", "n_shingles", F.coalesce("component", "node").alias("group"))
    grouped = stored(grouped, "grouped")
    least = grouped.where("group IS NOT NULL").groupBy("group").agg(F.min(
        F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "version"))).alias("least"))
    component = F.coalesce("least.doc_id", "doc_id")
    return grouped.join(least, "group", "left").select(
        "doc_id", "version", "n_shingles", component.alias("component_id"),
        (component.eqNullSafe(F.col("doc_id")) & (F.coalesce("least.version", "version") == F.col("version"))).alias("kept"))
