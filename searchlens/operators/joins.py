"""Joins that keep NULL keys from piling up in one partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def left_join_spreading_nulls(left: DataFrame, right: DataFrame, key: str,
                              spread: Column, extra_keys: list[str] | None = None) -> DataFrame:
    """``left`` LEFT JOIN ``right`` on ``key`` (plus ``extra_keys``).

    A NULL key matches nothing, but in a shuffle join every NULL-key row
    hashes to the same partition.  Here such rows get a stand-in key taken
    from ``spread`` (a deterministic per-row value) and a flag that no right
    row carries, so they keep their place in the result with NULL right
    columns while spreading over all partitions.  The scan of ``left`` is not
    duplicated.
    """
    extra = extra_keys or []
    is_null = F.col(key).isNull()
    lhs = (left.withColumn("_jnull", is_null)
           .withColumn("_jk", F.when(is_null, spread.cast("string")).otherwise(F.col(key).cast("string"))))
    rhs = (right.withColumn("_jk", F.col(key).cast("string"))
           .withColumn("_jnull", F.lit(False)).drop(key))
    joined = lhs.join(rhs, ["_jk", "_jnull", *extra], "left")
    return joined.drop("_jk", "_jnull")
