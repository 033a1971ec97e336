"""Rows of many micro-batches in few folders.

Each batch has a folder of its own.  After every eighth batch its rows and
those of the seven before it are written together once more, after every
64th the last eight of these folds, and so on.  Readers take the largest
folds, so a stream of a million batches is read from at most 49 folders, and
each row is written once for each level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Batches, or folds of the level below, that are folded into one.
FOLD = 8


def folds(batches: int) -> list[tuple[int, int]]:
    """Level and last batch of the folds that hold the first ``batches`` batches, each once."""
    level, start, found = 0, 0, []
    while FOLD ** (level + 1) <= batches:
        level += 1
    while start < batches:
        if start + FOLD ** level <= batches:
            start += FOLD ** level
            found.append((level, start - 1))
        else:
            level -= 1
    return found


def _path(folder: str, level: int, last: int) -> str:
    return f"{folder}/level={level}/last={last}"


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write a batch's rows, and the folds that end with it; a repeated batch replaces its own."""
    df.write.mode("overwrite").parquet(_path(folder, 0, batch_id))
    level = 1
    while (batch_id + 1) % FOLD ** level == 0:
        parts = [_path(folder, level - 1, batch_id - k * FOLD ** (level - 1)) for k in range(FOLD)]
        together = df.sparkSession.read.schema(df.schema).parquet(*parts)
        together.hint("rebalance").write.mode("overwrite").parquet(_path(folder, level, batch_id))
        level += 1


def read_batches(spark: SparkSession, folder: str, schema: StructType | str, batches: int) -> DataFrame:
    """The rows of the first ``batches`` batches, at least one."""
    return spark.read.schema(schema).parquet(*(_path(folder, *fold) for fold in folds(batches)))
