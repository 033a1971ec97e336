"""The manifest tree against one built step by step in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from searchlens.llm.merkle import leaf_digest, merkle_versions


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The top of a tree, and for each leaf what stands left and right of its way there."""
    beside, at, row = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(row) > 1:
        for leaf, k in enumerate(at):
            run = k // 8 * 8
            beside[leaf].append(("".join(row[run:k]), "".join(row[k + 1:run + 8])))
        row = [digest(*row[k:k + 8]) for k in range(0, len(row), 8)]
        at = [k // 8 for k in at]
    return row[0], beside


def expected(rows):
    groups = {}
    for group, key, leaf, changed in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1], r[2])):
        groups.setdefault(group, []).append((key, leaf, changed))
    tops = {g: tree([leaf for _, leaf, _ in own]) for g, own in groups.items()}
    root, above = tree([top for top, _ in tops.values()])
    out = []
    for (group, own), up in zip(groups.items(), above):
        subroot, beside = tops[group]
        for (key, leaf, changed), way in zip(own, beside):
            version = [changed]
            for left, right in way + up:
                version.append(digest(left, version[-1], right))
            out.append((group, key, leaf, subroot, root, [x for x, _ in way + up], [x for _, x in way + up], version))
    return out


@pytest.mark.parametrize("levels", [1, 4])
def test_versions_equal_a_plain_tree(spark, levels):
    sizes = {None: 3, "": 1, "é": 2, "a": 600, **{f"g{k}": 9 for k in range(12)}}
    rows = [(g, k, digest(str(g), str(k)), digest("new", str(k)) if k % 3 == 0 else digest(str(g), str(k)))
            for g, n in sizes.items() for k in range(n)]
    rows += [("a", 5, "0" * 64, "1" * 64)] * 2  # a repeated row, and a key with two leaves
    got = merkle_versions(spark.createDataFrame(rows, "group string, key long, leaf string, changed string"), levels)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, expected(rows)))


def test_without_rows(spark):
    empty = spark.createDataFrame([], "group string, key long, leaf string, changed string")
    assert merkle_versions(empty).collect() == []


def test_leaf_digest_tells_null_empty_and_neighbours_apart(spark):
    rows = [(1, "é", None), (1, None, "é"), (1, "", ""), (None, "1:", ""), (1, "x" * 300_000, "")]
    got = spark.createDataFrame(rows, "a int, b string, c string").select(leaf_digest(F.col("a"), F.col("b"), F.col("c")))
    text = ["1:12:é-", "1:1-2:é", "1:10:0:", "-2:1:0:", "1:1300000:" + "x" * 300_000 + "0:"]
    assert [r[0] for r in got.collect()] == [digest(t) for t in text]
