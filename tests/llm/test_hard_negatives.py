"""Hard negatives against a full comparison in NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from searchlens.llm.hard_negatives import mine_hard_negatives

SCHEMA = "id long, label int, vector array<int>, score string"


def expected(rows, positives, negatives):
    width = max(len(v) for _, _, v, _ in rows)
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    vectors = np.array([list(v) + [0] * (width - len(v)) for _, _, v, _ in rows], np.int64)
    out = []
    for k in np.flatnonzero(ids % 10 == 0):
        score = vectors @ vectors[k]
        order = np.lexsort((ids, -score))
        for p in [j for j in order if labels[j] == labels[k] and j != k][:positives]:
            fits = [j for j in order if labels[j] != labels[k] and 30 * score[p] <= 100 * score[j] <= 90 * score[p]]
            out += [(ids[k], ids[p], rank, ids[j], score[p], score[j]) for rank, j in enumerate(fits[:negatives], 1)]
    return sorted(tuple(map(int, r)) for r in out)


@pytest.mark.parametrize("spread, width", [(3, 5), (200, 20), (100_000, 12)])
def test_equals_full_comparison(spark, spread, width):
    random = np.random.default_rng(spread)
    rows = [(k, int(random.integers(4)), random.integers(-spread, spread, width - k % 3).tolist(), "") for k in range(300)]
    rows += [(k + 300, k % 4, rows[10][2], "") for k in range(40)]  # one vector under all labels
    rows += [(990, 9, rows[0][2], ""), (1000, 1, [], ""), (1001, 1, [0] * width, "")]  # the only row of its label, and vectors of nothing
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") % 10 == 0, 3, 4)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == expected(rows, 3, 4)


def test_without_rows_or_anchors(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("id") % 10 == 0).collect() == []
    assert mine_hard_negatives(spark.createDataFrame([(1, 1, [1], ""), (2, 2, [1], "")], SCHEMA), F.col("id") % 10 == 0).collect() == []
