"""Invariants of the metrics and label jobs on the stored tables."""

from __future__ import annotations

from conftest import assert_same_rows, data_root
from pyspark.sql import functions as F

from searchlens.plans import labels, metrics
from searchlens.sources import tables


def test_metric_counts_are_nested_and_ratios_bounded(spark):
    for scale in ("sf0.01", "odd"):
        m = metrics.search_metrics(tables.read_activity(spark, data_root(scale)))
        broken = m.where(~((F.col("gf25_cnt") <= F.col("gf50_cnt")) & (F.col("gf50_cnt") <= F.col("gf_cnt"))
                           & (F.col("gf_cnt") <= F.col("count"))
                           & F.col("gf25_cnt_ratio").between(0, 1) & F.col("gf50_cnt_ratio").between(0, 1)))
        assert broken.count() == 0


def test_results_do_not_depend_on_row_order_or_partitioning(spark):
    act = tables.read_activity(spark, data_root("sf0.01"))
    shuffled = act.orderBy(F.rand(seed=3)).repartition(5)
    for job in (metrics.search_metrics, metrics.search_metrics_summary, labels.training_labels):
        assert_same_rows([tuple(r) for r in job(shuffled).collect()],
                         [tuple(r) for r in job(act).collect()])


def test_labels_are_graded_consistently(spark):
    rows = labels.training_labels(tables.read_activity(spark, data_root("odd")))
    good = F.col("is_good_fit")
    bad = rows.where(~((F.coalesce(good, F.lit(False)) & (F.col("label") == 4))
                       | (F.coalesce(~good, F.lit(False)) & (F.col("label") == 1))
                       | (good.isNull() & F.col("label").isin(2, 3))))
    assert bad.count() == 0
