"""Physical-plan checks: no Python evaluation, pushed-down filters, one scan."""

from __future__ import annotations

import re

import pytest
from conftest import data_root

from searchlens import queries

BATCH_JOBS = [
    "classify_actions", "candidate_records_flat", "user_activity", "extract_impressions",
    "extract_clicks", "search_metrics", "search_metrics_summary", "search_metrics_from_events",
    "training_labels", "training_set", "quality_by_model_version", "search_ndcg_at_k",
    "good_fit_rate_by_title", "profile_cells_latest", "merged_log_count", "team_daily_usage",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation(spark, name):
    plan = _plan(getattr(queries, name)(spark, data_root("sf0.01")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_reach_the_scan(spark):
    plan = _plan(queries.extract_feedback(spark, data_root("sf0.01")))
    assert re.search(r"PushedFilters: \[[^\]]*In\(event_name", plan)
    day_plan = _plan(queries.merged_log_count(spark, data_root("sf0.01")))
    assert "EqualTo(year," in day_plan or "year" in day_plan.split("PushedFilters")[1][:200]


def test_metrics_scan_activity_once(spark):
    plan = _plan(queries.search_metrics(spark, data_root("sf0.01")))
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<search_id:string,project_id:string,ranking_position:int,action:string>" in plan


def test_history_is_shuffled_once_and_without_unused_columns(spark):
    df = queries.point_in_time_features(spark, data_root("sf0.01"))
    df.collect()
    final = _plan(df).split("Initial Plan")[0]
    assert "ReusedExchange" in final
    shuffled = re.findall(r"Exchange hashpartitioning\((.*?)\)", final)
    assert sum("candidate_id" in keys and "day" in keys for keys in shuffled) <= 2  # the rows, and the totals of earlier days
    assert not any("event_id" in keys for keys in shuffled)


ALL_JOBS = sorted(n for n, fn in vars(queries).items()
                  if callable(fn) and getattr(fn, "__module__", "") == queries.__name__
                  and n not in ("day_span", "latest_day", "activity_window", "most_common_title")
                  and not n.startswith("_"))


@pytest.mark.parametrize("name", ALL_JOBS)
def test_no_pairs_and_no_python_rows(spark, name):
    plan = _plan(getattr(queries, name)(spark, data_root("sf0.001")))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan, node


def test_day_range_prunes_partitions(spark, tmp_path):
    from searchlens.sources import tables
    act = tables.read_activity(spark, data_root("sf0.01"))
    act.write.partitionBy("year", "month", "day").parquet(str(tmp_path / "act"))
    stored = spark.read.parquet(str(tmp_path / "act"))
    df = tables.scan_days(stored, "2024-02-03", "2024-02-05").select("search_id")
    plan = _plan(df)
    filters = re.search(r"PartitionFilters: \[([^\]]*)\]", plan).group(1)
    assert "day" in filters and "month" in filters and "year" in filters
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    read = scan.metrics().get("numFiles").get().value()
    assert 0 < read <= 3
