"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Finding them is a threshold join of anchors with all rows.  Rows lie in an
inverted index of their components, the strongest dimensions first.  The
index omits a row's last dimensions if these alone can't reach the threshold,
whatever the anchor.  Partial scores plus the norms of what is missing rule
most rows out, and only the others are scored in full.  Thresholds begin just
below the wanted scores and sink until every window is full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.llm.storage import stored

# Rows, and anchors, that a task compares: two tables of 256 MB at 256 components.
BLOCK_ROWS = 1 << 18
# Scores held at once.
SCORES = 1 << 20
# Dimensions added to the partial scores at once.
STEP = 8
# How far the first threshold lies below the wanted scores, as a share of the highest possible one; each turn doubles it.
DROP = 0.1


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """One row for each vector; shorter ones end in zeros."""
    length = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < length[:, None]] = vectors.flatten().to_numpy()
    return out


def _norms(vectors: np.ndarray) -> np.ndarray:
    """The norm of what follows before each step of dimensions, and of nothing at the end."""
    squares = np.add.reduceat(np.square(vectors, dtype=np.float64), np.arange(0, vectors.shape[1], STEP), axis=1)
    squares = np.append(squares, np.zeros((len(vectors), 1)), axis=1)
    # the factor makes up for rounding
    return np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]) * (1 + 1e-6)


def _join(anchors: np.ndarray, anchor_norms: np.ndarray, rows: np.ndarray, row_norms: np.ndarray,
          least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(anchor, row, score) of all inner products that reach the anchor's threshold."""
    steps = row_norms.shape[1] - 1
    needed = (least / np.maximum(anchor_norms[:, 0], 1e-9)).min()
    indexed = np.minimum((row_norms >= needed).sum(axis=1), steps)
    order = np.argsort(-indexed, kind="stable")
    indexed = indexed[order]
    index = [np.ascontiguousarray(rows[order[:np.searchsorted(-indexed, -k)], k * STEP:(k + 1) * STEP].T) for k in range(steps)]
    missing = row_norms[order, indexed].astype(rows.dtype)
    batch = max(1, SCORES // len(rows))
    for low in range(0, len(anchors), batch):
        own = anchors[low:low + batch]
        bound = anchor_norms[low:low + batch].astype(rows.dtype)[:, indexed] * missing
        for k, postings in enumerate(index):
            bound[:, :postings.shape[1]] += own[:, k * STEP:(k + 1) * STEP] @ postings
        # one unit less makes up for rounding
        left = order[(bound >= least[low:low + batch, None] - 1).any(axis=0)]
        score = own @ rows[left].T
        anchor, row = np.nonzero(score >= least[low:low + batch, None])
        yield low + anchor, left[row], score[anchor, row].astype(np.int64)


def _search(rows: pa.Table, wanted: pa.Table, k: int, same: bool) -> pa.Table:
    """The best k rows in each window of each anchor, among the rows and anchors of a block."""
    out = {"anchor_id": [], "window": [], "id": [], "score": []}
    if len(rows) and len(wanted):
        vectors, queries = (t["vector"].combine_chunks() for t in (rows, wanted))
        width = max(1, *(int(np.diff(v.offsets.to_numpy()).max()) for v in (vectors, queries)))
        y, a = _matrix(vectors, width), _matrix(queries, width)
        strongest = np.argsort(-np.square(y).sum(axis=0), kind="stable")
        y, a = y[:, strongest], a[:, strongest]
        y_norms, a_norms = _norms(y), _norms(a)
        top = a_norms[:, 0] * y_norms[:, 0].max() + 1
        if top.max() < 1 << 23:  # such whole numbers are exact in half the space
            y, a = y.astype(np.float32), a.astype(np.float32)
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        anchor_ids, anchor_labels = wanted["id"].to_numpy(), wanted["label"].to_numpy()
        lows, highs = wanted["lows"].combine_chunks(), wanted["highs"].combine_chunks()
        of = np.repeat(np.arange(len(a)), np.diff(lows.offsets.to_numpy()))
        number = np.arange(len(of)) - np.searchsorted(of, of)
        low = np.maximum(lows.flatten().to_numpy(), -top[of]).astype(np.int64)
        high = np.minimum(highs.flatten().to_numpy(), top[of]).astype(np.int64)
        span = 2 * int(top.max()) + 3
        first = np.full(len(a), np.inf)
        np.minimum.at(first, of, high)
        floor = np.full(len(a), np.inf)
        np.minimum.at(floor, of, low)
        pending, drop = np.unique(of), DROP
        while len(pending):
            least = np.maximum(first[pending] - drop * top[pending], floor[pending])
            anchor, row, score = (np.concatenate(x) for x in zip(*_join(a[pending], a_norms[pending], y, y_norms, least)))
            anchor = pending[anchor]
            fits = (labels[row] == anchor_labels[anchor]) == same
            fits &= ids[row] != anchor_ids[anchor]
            anchor, row, score = anchor[fits], row[fits], score[fits]
            order = np.lexsort((ids[row], -score, anchor))
            row, score = row[order], score[order]
            place = anchor[order] * span - score
            threshold = np.full(len(a), np.inf)
            threshold[pending] = least
            mine = np.flatnonzero(np.isin(of, pending))
            begin = np.searchsorted(place, of[mine] * span - high[mine])
            end = np.searchsorted(place, of[mine] * span - low[mine], "right")
            unfilled = np.unique(of[mine[(end - begin < k) & (threshold[of[mine]] > low[mine])]])
            done = ~np.isin(of[mine], unfilled)
            begin, size, done = begin[done], np.clip(end - begin, 0, k)[done], mine[done]
            taken = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
            for name, values in (("anchor_id", np.repeat(anchor_ids[of[done]], size)), ("window", np.repeat(number[done], size)),
                                 ("id", ids[row[taken]]), ("score", score[taken])):
                out[name].append(values)
            pending, drop = unfilled, 2 * drop
    return pa.table({name: pa.array(np.concatenate(values) if values else [], pa.int64()) for name, values in out.items()})


def best_in_windows(rows: DataFrame, anchors: DataFrame, k: int, same: bool) -> DataFrame:
    """The ``k`` rows with the highest scores in each of an anchor's windows.

    ``rows`` has id, label (both long) and vector (array of int), ``anchors``
    these and lows and highs: arrays with the lowest and highest score of each
    window, both included.  Only rows with the anchor's label count if
    ``same``, else only the others; an anchor doesn't find itself.  A score is
    the inner product, which must stay below 2 ** 53; missing components are 0.
    Ties go to the smaller id.  Returns anchor_id, window (its place in the
    arrays), rank from 1, id and score.
    """
    spark = rows.sparkSession
    row_blocks = max(spark.sparkContext.defaultParallelism, -(-rows.count() // BLOCK_ROWS))
    anchor_blocks = max(1, -(-anchors.count() // BLOCK_ROWS))

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return table.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    left = dealt(rows.select("id", "label", "vector"), "r", row_blocks, "a", anchor_blocks)
    right = dealt(anchors.select("id", "label", "vector", "lows", "highs"), "a", anchor_blocks, "r", row_blocks)
    found = left.groupBy("r", "a").cogroup(right.groupBy("r", "a")).applyInArrow(
        lambda rows, wanted: _search(rows, wanted, k, same), "anchor_id long, window long, id long, score long")
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("anchor_id", "window", "rank", "id", "score")


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score clearly lower.

    ``vectors`` has id, label and vector without nulls; ids don't repeat.
    Positives are the highest-scoring rows of the anchor's label.  Negatives
    score between ``least_percent`` and ``most_percent`` of the positive's
    score, so a positive with a score below 0 has none.  Returns anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score.
    """
    vectors = stored(vectors.select("id", F.col("label").cast("long"), "vector"), "vectors")
    anchors = stored(vectors.where(is_anchor), "anchors")
    everything = F.array(F.lit(-(1 << 53))), F.array(F.lit(1 << 53))
    near = stored(best_in_windows(vectors, anchors.select("*", everything[0].alias("lows"), everything[1].alias("highs")), positives, True)
                  .where("score >= 0").select("anchor_id", (F.col("rank") - 1).cast("long").alias("window"), F.col("id").alias("positive_id"),
                                              F.col("score").alias("positive_score")), "positives")
    scores = near.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(F.struct("window", "positive_score"))).alias("p"))
    windows = scores.select(
        "id", F.expr(f"transform(p, x -> (x.positive_score * {least_percent} + 99) div 100)").alias("lows"),
        F.expr(f"transform(p, x -> x.positive_score * {most_percent} div 100)").alias("highs"))
    found = best_in_windows(vectors, anchors.join(windows, "id"), negatives, False)
    return found.join(near, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
