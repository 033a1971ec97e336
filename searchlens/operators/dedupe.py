"""Keeping one row per key with an explicit tie-break."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_by_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """One whole row per key: the row with the smallest ``order_by`` values.

    Written as ``min`` over a struct that leads with the ordering columns, so
    it is an ordinary aggregation: rows of a hot key are reduced map-side
    before the shuffle instead of being sorted together in one task.  NULL
    ordering values sort first (Spark's struct ordering); ties beyond the
    ordering columns are broken by the remaining columns, so the choice is
    deterministic.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in rest])
    return (df.groupBy(*keys).agg(F.min(packed).alias("_row"))
            .select(*keys, *[F.col("_row")[c].alias(c) for c in order_by + rest])
            .select(*df.columns))


def preview_rows(df: DataFrame, n: int, order_by: list[str]) -> DataFrame:
    """The first n rows in a stated order, so a preview is repeatable."""
    return df.orderBy(*order_by).limit(n)
