"""The ranking model: held-out searches are scored better than a constant grade."""

from __future__ import annotations

from conftest import data_root
from pyspark.sql import functions as F

from searchlens import queries
from searchlens.plans import ranker


def test_ranker_beats_constant_grade_on_held_out_searches(spark):
    scored = queries.relevance_ranker(spark, data_root("sf0.01"))
    err = ranker.held_out_error(scored).first()
    assert err["test_examples"] > 100
    assert err["model_rmse"] < err["baseline_rmse"]
    # every example is scored, and no search is on both sides of the split
    assert scored.where(F.col("score").isNull()).count() == 0
    assert scored.groupBy("search_id").agg(F.count_distinct("split").alias("n")).where("n > 1").count() == 0
