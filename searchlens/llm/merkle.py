"""Merkle manifests: digests that prove what each row of a table was.

The rows of a group are the leaves of a tree in which eight neighbouring
nodes have one parent; the tops of all groups are the leaves of one more
tree, whose top stands for the whole table.  A changed leaf makes a new
version of the tree.  It copies the nodes on the way from the leaf to the top
and shares all others with the first version.

Trees are cut into aligned blocks of 8 ** LEVELS nodes.  A task builds the
part of a tree above one block; the tops of blocks are the nodes of a smaller
table, and so on.  What stands beside the way to the top then travels down
again, once for each block.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.llm.storage import stored

FANOUT, LEVELS = 8, 4
PATH = "left array<string>, right array<string>"


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text, or '-' for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add each row's position in its group, from 0, and the group's size."""
    rows = stored(rows.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
                  .withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)), "numbered")
    runs = rows.groupBy("group", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    group = Window.partitionBy("group")
    runs = stored(runs.select("group", "part", (F.col("first") - F.sum("n").over(group.orderBy("part")) + F.col("n")).alias("shift"),
                              F.sum("n").over(group).alias("size")), "runs")
    return rows.join(runs, ["group", "part"]).withColumn("position", F.col("at") - F.col("shift")).drop("at", "part", "shift")


def _parent(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def _rise(nodes: list[str], size: int, levels: int) -> list[list[str]]:
    """A block's nodes, their parents and so on, up to the one that stands for the block in a tree of ``size`` leaves."""
    rows = [nodes]
    while len(rows[-1]) > 1 or (size > FANOUT ** levels and len(rows) <= levels):
        rows.append([_parent(rows[-1][k:k + FANOUT]) for k in range(0, len(rows[-1]), FANOUT)])
    return rows


def _in_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("position") / FANOUT ** levels))


def _tops(nodes: DataFrame, levels: int) -> DataFrame:
    """The table of the blocks' tops, whose positions are the numbers of the blocks."""
    def top(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        size = table["size"][0].as_py()
        digest = _rise(table["digest"].to_pylist(), size, levels)[-1][0]
        return pa.table({"group": table["group"][:1], "position": table["block"][:1], "size": [-(-size // FANOUT ** levels)], "digest": [digest]})

    return stored(_in_blocks(nodes.select("group", "position", "size", "digest"), levels).groupBy("group", "block")
                  .applyInArrow(top, "group string, position long, size long, digest string"), "tops")


def _siblings(rows: list[list[str]], k: int) -> tuple[list[str], list[str]]:
    """What stands left and right of leaf ``k`` and of each node above it in its block."""
    left, right = [], []
    for row in rows[:-1]:
        run = k - k % FANOUT
        left.append("".join(row[run:k]))
        right.append("".join(row[k + 1:run + FANOUT]))
        k //= FANOUT
    return left, right


def _paths(nodes: DataFrame, tops: DataFrame, levels: int, extra: str = "") -> DataFrame:
    """Add to each node what stands beside its way to the top, given the same for the tops of blocks.

    ``extra`` are columns of ``tops``, with types, that hold for all nodes below.
    """
    more = [c.split()[0] for c in extra.split(", ") if c]

    def down(nodes: pa.Table, top: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("position")
        rows = _rise(nodes["digest"].to_pylist(), nodes["size"][0].as_py(), levels)
        above = top["left"][0].as_py(), top["right"][0].as_py()
        found = [_siblings(rows, k) for k in range(len(nodes))]
        for side, name in enumerate(("left", "right")):
            nodes = nodes.append_column(name, pa.array([s[side] + above[side] for s in found], pa.list_(pa.string())))
        for name in more:
            nodes = nodes.append_column(name, pa.array([top[name][0].as_py()] * len(nodes), pa.string()))
        return nodes.drop_columns("block")

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema) + f", {PATH}" + (extra and ", " + extra)
    tops = tops.select("group", F.col("position").alias("block"), "left", "right", *more)
    return _in_blocks(nodes, levels).groupBy("group", "block").cogroup(tops.groupBy("group", "block")).applyInArrow(down, schema)


def _climb(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes, the tops of their blocks and so on, until each group has one."""
    tables, size = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while True:
        tables.append(_tops(tables[-1], levels))
        size = -(-size // FANOUT ** levels)
        if size <= 1:
            return tables


def merkle_versions(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """The tree over all leaves, as seen from each of them, and the version that its change makes.

    ``leaves`` has group (string), key (long), leaf and changed: the digests
    of a row as it was and as it is now.  Trees are ordered by key, then by
    leaf; groups by their bytes, null first.  Rows that repeat are leaves
    each.  Without rows there is no tree and no result.

    Returns group, key, leaf, and

    * subroot and root: the tops of the group's tree and of the whole one;
    * left, right: the digests beside the way from the leaf to the root, a
      string of them for each level;
    * version: the digests that the changed leaf's version has of its own,
      from the changed leaf to the new root; it shares all others with the
      first version.  For an unchanged row they equal those of the first.
    """
    # a null group is '', any other has a mark before its name, which keeps their order
    rows = leaves.select(F.coalesce(F.concat(F.lit("="), "group"), F.lit("")).alias("group"), "key", F.col("leaf").alias("digest"), "changed")
    trees = _climb(_numbered(rows, "key", "digest"), levels)
    one = trees[-1].select(F.lit("").alias("group"), F.col("group").alias("name"), "digest")
    whole = _climb(_numbered(one, "name"), levels)
    top = whole[-1].first()
    none = F.array().cast("array<string>")
    tops = whole[-1].select("group", "position", none.alias("left"), none.alias("right"))
    tops = reduce(lambda above, nodes: _paths(nodes, above, levels), reversed(whole[:-1]), tops)
    tops = tops.select(F.col("name").alias("group"), F.lit(0).cast("long").alias("position"), F.col("digest").alias("subroot"), "left", "right")
    found = reduce(lambda above, nodes: _paths(nodes, above, levels, "subroot string"), reversed(trees[:-1]), tops)
    # each level's node of the new version, from the one below it
    version = F.aggregate(F.arrays_zip("left", "right"), F.array("changed"), lambda nodes, beside: F.concat(nodes, F.array(F.sha2(
        F.concat(beside["left"], F.element_at(nodes, -1), beside["right"]), 256))))
    return found.select(F.expr("substring(nullif(group, ''), 2)").alias("group"), "key", F.col("digest").alias("leaf"), "subroot",
                        F.lit(top and top.digest).cast("string").alias("root"), "left", "right", version.alias("version"))
