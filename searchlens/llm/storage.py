"""New folders in the cluster's shared storage for tables that operators write and read again."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.session import checkpoint_root

# Has Spark remove a query's shuffle files when it ends, not when the driver next collects garbage.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Bits that tell which hashes a table may have: 8 MB, however large the table is.
FILTER_BITS = 1 << 26


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below spark.checkpoint.dir that no other run uses."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to shared storage and read it back: later steps don't repeat the work, even after executors are lost.

    They don't need the shuffle files either, which would fill the local disks over many steps.
    """
    spark, path = df.sparkSession, new_folder(df.sparkSession, name)
    before = spark.conf.get(REMOVE_SHUFFLES, None)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(REMOVE_SHUFFLES)
        else:
            spark.conf.set(REMOVE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def may_have(table: DataFrame, column: str) -> Callable[[np.ndarray], np.ndarray]:
    """A quick test for tasks that send rows to a join: false for hashes that ``column`` surely lacks.

    It is true for all that the column has, and for few others while the table
    has fewer hashes than the test has bits, so a join must still follow.
    """
    # these functions count from 1
    place = F.col(column).bitwiseAND(FILTER_BITS - 1) + 1
    pieces = table.groupBy(F.bitmap_bucket_number(place).alias("piece")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros((FILTER_BITS >> 15, 1 << 12), np.uint8)
    for piece, found in pieces.collect():
        bits[piece - 1] = np.frombuffer(found, np.uint8)
    bits = bits.ravel()

    def test(hashes: np.ndarray) -> np.ndarray:
        at = hashes & (FILTER_BITS - 1)
        return bits[at >> 3] >> (at & 7).astype(np.uint8) & 1 > 0

    return test
