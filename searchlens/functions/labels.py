"""Relevance grades and helper keys for learning-to-rank rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def relevance_label(is_good_fit: Column | str = "is_good_fit",
                    is_clicked: Column | str = "is_clicked") -> Column:
    """4 for a good fit, 1 for not a fit (even if clicked), 3 for a click, else 2."""
    g = _c(is_good_fit)
    return (F.when(g, F.lit(4)).when(~g, F.lit(1))
            .when(F.coalesce(_c(is_clicked), F.lit(False)), F.lit(3))
            .otherwise(F.lit(2)))


def shard_key(candidate_id: Column | str = "candidate_id") -> Column:
    """Last character of the candidate id; NULL for '' or NULL."""
    c = _c(candidate_id)
    return F.nullif(F.substring(c, -1, 1), F.lit(""))


def gain(label: Column | str) -> Column:
    """Graded gain 2^(label-1) - 1 used by discounted cumulative gain."""
    return F.pow(F.lit(2.0), _c(label) - 1) - 1
