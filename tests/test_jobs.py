"""Writing jobs: replacement, day partitions, idempotent re-runs, catalog sync."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from conftest import assert_same_rows, data_root
from pyspark.sql import functions as F

from searchlens.functions import dates
from searchlens.plans import activity, jobs, metrics, profiles
from searchlens.sources import sinks, tables


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _tmp():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_backfill_range_equals_single_days_and_is_idempotent(spark):
    events = tables.read_events(spark, data_root("sf0.01"))
    out_range, out_days = os.path.join(_tmp(), "a"), os.path.join(_tmp(), "b")
    start, end = dt.date(2024, 3, 3), dt.date(2024, 3, 6)
    ranged = _rows(jobs.activity_backfill(events, out_range, start, end))
    again = _rows(jobs.activity_backfill(events, out_range, start, end))
    singles = []
    for i in range((end - start).days + 1):
        d = start + dt.timedelta(days=i)
        singles += _rows(jobs.activity_backfill(events, out_days, d, d))
    assert_same_rows(ranged, singles)
    assert_same_rows(again, ranged)
    assert_same_rows(_rows(spark.read.parquet(out_range)), ranged)


def test_backfill_leaves_other_days_and_empties_days_without_rows(spark):
    events = tables.read_events(spark, data_root("sf0.01"))
    out = os.path.join(_tmp(), "activity")
    jobs.activity_backfill(events, out, "2024-03-01", "2024-03-10")
    before = spark.read.parquet(out).where(F.col("day") == 1).count()
    # a day whose events all fail classification: keep only unclassifiable rows of 2024-03-02
    junk = events.where(dates.day_filter(dt.date(2024, 3, 2))).withColumn("type", F.lit("hover")) \
        .withColumn("inner_text", F.lit("")).withColumn("module", F.lit("nav-bar"))
    assert jobs.activity_backfill(junk, out, "2024-03-02", "2024-03-02").count() == 0
    stored = spark.read.parquet(out)
    assert stored.where(F.col("day") == 2).count() == 0
    assert stored.where(F.col("day") == 1).count() == before > 0
    with pytest.raises(ValueError):
        jobs.activity_backfill(events, out, "2024-03-05", "2024-03-04")


@pytest.mark.parametrize("padded", [True, False])
def test_backfill_replaces_a_day_however_its_folder_is_named(spark, padded):
    events = tables.read_events(spark, data_root("sf0.001"))
    out, day = os.path.join(_tmp(), "activity"), dt.date(2024, 3, 4)
    old = activity.user_activity_by_day(events)
    (sinks.padded_days(old) if padded else old).write.partitionBy("year", "month", "day").parquet(out)
    new = _rows(jobs.activity_backfill(events, out, day, day))
    assert len(new) > 0
    assert_same_rows(new, _rows(old.where(dates.day_filter(day))))
    assert spark.read.parquet(out).count() == old.count()


def test_backfill_keeps_task_matches_within_a_day(spark):
    events = tables.read_events(spark, data_root("sf0.01"))
    by_day = activity.user_activity_by_day(events)
    day = dt.date(2024, 3, 4)
    alone = activity.user_activity(events.where(dates.day_filter(day)))
    assert_same_rows(_rows(by_day.where(dates.day_filter(day)).drop("year", "month", "day")), _rows(alone))


def test_metrics_for_range_replaces_output_and_handles_empty_ranges(spark):
    act = tables.read_activity(spark, data_root("sf0.01"))
    out = os.path.join(_tmp(), "metrics")
    got = jobs.metrics_for_range(act, out, "2024-02-01", "2024-02-10")
    expected = metrics.search_metrics(tables.scan_days(act, "2024-02-01", "2024-02-10"))
    assert_same_rows(_rows(got), _rows(expected))
    summary = spark.read.parquet(out + "_summary")
    assert_same_rows(_rows(summary), _rows(metrics.search_metrics_summary(
        tables.scan_days(act, "2024-02-01", "2024-02-10"))))
    empty = jobs.metrics_for_range(act, out, "2030-01-01", "2030-01-05")
    assert empty.count() == 0 and spark.read.parquet(out).count() == 0
    with pytest.raises(ValueError):
        jobs.metrics_for_range(act, out, "2024-02-05", "2024-02-01")


def test_snapshot_table_sync_and_upsert(spark):
    root = data_root("sf0.01")
    prof = tables.read_profiles(spark, root)
    cells = tables.read_profile_cells(spark, root)
    snap = os.path.join(_tmp(), "snap")
    jobs.profile_snapshot(prof.limit(5), snap)
    assert_same_rows(_rows(jobs.profile_snapshot(prof, snap)), _rows(prof))
    location = os.path.join(_tmp(), "table")
    table = "profiles_sync_test"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    jobs.profile_table_sync(prof.limit(3), table, location)
    synced = jobs.profile_table_sync(prof, table, location)
    assert_same_rows(_rows(synced), _rows(prof))
    assert "snappy" in " ".join(os.listdir(location))
    merged_once = jobs.profile_upsert_job(prof, cells, os.path.join(_tmp(), "m1"))
    batch = profiles.latest_profile_writes(cells)
    merged_twice = profiles.profile_upsert(merged_once, batch)
    assert_same_rows(_rows(merged_twice), _rows(merged_once))
    assert merged_once.select("uid").distinct().count() == merged_once.count()


def test_day_coverage_reports_missing_days(spark):
    events = tables.read_events(spark, data_root("sf0.01"))
    got = {r["day"]: (r["n_rows"], r["present"]) for r in
           tables.partition_coverage(events, "2024-02-27", "2024-03-02").collect()}
    assert got[dt.date(2024, 2, 27)] == (0, False)
    assert got[dt.date(2024, 3, 1)][1] is True
    assert len(got) == 5


def test_day_partitioned_layout_gives_the_same_results(spark):
    from searchlens import queries
    src = data_root("sf0.01")
    root = os.path.join(_tmp(), "root")
    os.makedirs(root)
    for t in ("tracking_events", "stored_activity", "api_log"):
        spark.read.parquet(f"{src}/{t}.parquet").write.partitionBy("year", "month", "day") \
            .parquet(f"{root}/{t}.parquet")
    for t in ("profiles", "profile_cells"):
        spark.read.parquet(f"{src}/{t}.parquet").write.parquet(f"{root}/{t}.parquet")
    for name in ("user_activity", "search_metrics_for_range", "merge_api_log", "user_activity_backfill",
                 "streaming_search_metrics"):
        flat = getattr(queries, name)(spark, src)
        parted = getattr(queries, name)(spark, root)
        assert_same_rows(_rows(parted), _rows(flat))


def test_quarantine_writers_round_trip(spark):
    from searchlens.plans import api_log, profiles as profile_plan
    root = data_root("sf0.01")
    out = _tmp()
    events = tables.read_events(spark, root)
    written = jobs.rank_info_quarantine_job(events, os.path.join(out, "rank_info"))
    assert_same_rows(_rows(written), _rows(jobs.rank_info_quarantine(events)))
    day_dirs = {d for d in os.listdir(os.path.join(out, "rank_info")) if d.startswith("year=")}
    assert day_dirs == {"year=2024"}
    log = tables.read_api_log(spark, root)
    day = dt.date(2024, 3, 10)
    halves = jobs.unmatched_api_halves_job(log, os.path.join(out, "api"), day)
    assert os.path.isdir(os.path.join(out, "api", "year=2024", "month=03", "day=10"))
    assert_same_rows(_rows(halves), _rows(api_log.unmatched_api_halves(log, day)))
    prof = tables.read_profiles(spark, root)
    flagged = jobs.profile_json_validation_job(prof, os.path.join(out, "profiles"))
    assert_same_rows(_rows(flagged), _rows(profile_plan.profile_json_validation(prof)))
    merged = jobs.merge_api_log_job(log, os.path.join(out, "merged"), day)
    assert_same_rows(_rows(merged), _rows(api_log.merge_api_log(log, day)))
