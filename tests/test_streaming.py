"""Streams fed in several steps, stopped and resumed, end equal to the batch jobs."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from conftest import assert_same_rows, data_root

from searchlens import schemas
from searchlens.plans import activity, api_log, metrics
from searchlens.sources import streams, tables
from searchlens.streaming import folds
from searchlens.streaming import jobs as stream_jobs


def _split(table_file: str, out_dir: str, sort_keys: list[str], parts: int) -> list[str]:
    """Write the table sorted by ``sort_keys`` as ``parts`` files; return their paths."""
    t = pq.read_table(table_file).sort_by([(k, "ascending") for k in sort_keys])
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), p)
        paths.append(p)
    return paths


def _staged(tmp: str, files: list[str]) -> tuple[str, list[str]]:
    staging = os.path.join(tmp, "staging")
    os.makedirs(staging)
    moved = []
    for f in files:
        target = os.path.join(staging, os.path.basename(f))
        os.replace(f, target)
        moved.append(target)
    return staging, moved


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _run_in_two_stops(spark, table: str, schema, sort_keys, start, read, parts=6):
    """Feed the first half, stop, feed the rest, resume; return the final result."""
    tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = os.path.join(tmp, "source")
    os.makedirs(source)
    files = _split(os.path.join(data_root("sf0.01"), f"{table}.parquet"), source, sort_keys, parts)
    staging, later = _staged(tmp, files[parts // 2:])
    paths = stream_jobs.StreamPaths(checkpoint=os.path.join(tmp, "checkpoint"),
                                    sink=os.path.join(tmp, "sink"))
    start(streams.stream_parquet(spark, source, schema, max_files_per_trigger=1), paths)
    partial = read(spark, paths).count()
    for f in later:
        os.replace(f, os.path.join(source, os.path.basename(f)))
    start(streams.stream_parquet(spark, source, schema, max_files_per_trigger=1), paths)
    return partial, read(spark, paths)


def test_search_metrics_stream_resumes(spark):
    partial, final = _run_in_two_stops(
        spark, "tracking_events", schemas.EVENT_SCHEMA, ["year", "month", "day", "timestamp"],
        stream_jobs.start_search_metrics, stream_jobs.read_search_metrics)
    batch = metrics.search_metrics(activity.user_activity(tables.read_events(spark, data_root("sf0.01"))))
    assert 0 < partial
    assert_same_rows(_rows(final), _rows(batch))


def test_folders_read_stay_few_and_hold_each_batch_once():
    for batches in (1, 7, 8, 9, 100, 512, 12_345, 1_000_000):
        found = folds.folds(batches)
        ends = [last + 1 for _, last in found]
        assert [last + 1 - folds.FOLD ** level for level, last in found] == [0, *ends[:-1]] and ends[-1] == batches
        assert len(found) <= 49


def test_user_activity_stream_resumes(spark, monkeypatch):
    monkeypatch.setattr(folds, "FOLD", 2)
    partial, final = _run_in_two_stops(
        spark, "tracking_events", schemas.EVENT_SCHEMA, ["year", "month", "day", "timestamp"],
        stream_jobs.start_user_activity, stream_jobs.read_user_activity)
    batch = activity.user_activity(tables.read_events(spark, data_root("sf0.01")))
    assert 0 < partial
    assert_same_rows(_rows(final), _rows(batch))


def test_api_merge_stream_resumes(spark):
    partial, final = _run_in_two_stops(
        spark, "api_log", schemas.API_LOG_SCHEMA, ["logged_at", "log_id"],
        stream_jobs.start_api_merge, stream_jobs.read_api_merge)
    batch = api_log.pair_halves(tables.read_api_log(spark, data_root("sf0.01")))
    assert 0 < partial
    assert_same_rows(_rows(final), _rows(batch))


def test_replaying_a_batch_does_not_double_count(spark):
    """Running the stream again over the same checkpoint adds nothing."""
    tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = os.path.join(tmp, "source")
    os.makedirs(source)
    _split(os.path.join(data_root("sf0.01"), "tracking_events.parquet"), source,
           ["year", "month", "day"], 3)
    paths = stream_jobs.StreamPaths(os.path.join(tmp, "ck"), os.path.join(tmp, "sink"))
    for _ in range(2):
        stream_jobs.start_search_metrics(
            streams.stream_parquet(spark, source, schemas.EVENT_SCHEMA, 1), paths)
    batch = metrics.search_metrics(activity.user_activity(tables.read_events(spark, data_root("sf0.01"))))
    assert_same_rows(_rows(stream_jobs.read_search_metrics(spark, paths)), _rows(batch))


def _event(event_id, name, type_, search, records, text="", module="app-candidate-card",
           url="/sourcing_new/pP1/search-result", sourcing_from=None, day=5):
    # a made-up event row in the stored event layout
    payload = {"candidate_records": records, "project": {"project_id": None},
               "sourcing": {"sourcing_search_id": search, "sourcing_from": sourcing_from,
                            "sourcing_filters": None},
               "impression": {"stay_time": None}}
    return {"event_id": event_id, "payload": payload, "team_id": "t1", "user_id": "u1",
            "inner_text": text, "event_name": name, "type": type_, "module": module, "url": url,
            "timestamp": 1709600000 + day, "year": 2024, "month": 3, "day": day}


def test_task_after_its_activity_tags_earlier_rows(spark):
    tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = os.path.join(tmp, "source")
    recs = [{"candidate_id": "c1", "candidate_rank_info": '{"searchSample": 1}'},
            {"candidate_id": "c2", "candidate_rank_info": '{"searchSample": 2}'}]
    first = [_event("e1", "candidate_impression", "impression", "s1", recs),
             _event("e2", "candidate_impression", "impression", "s2", recs),
             _event("e3", "ai_sourcing_task", "custom", "s2", None, sourcing_from="classic")]
    later = [_event("e4", "ai_sourcing_task", "custom", "s1", None, sourcing_from="guided", day=6),
             _event("e5", "ai_sourcing_task", "custom", "s1", None, sourcing_from="guided", day=6),
             _event("e6", "candidate_impression", "impression", "s1", recs[:1], day=6)]
    paths = stream_jobs.StreamPaths(os.path.join(tmp, "ck"), os.path.join(tmp, "sink"))
    spark.createDataFrame(first, schemas.EVENT_SCHEMA).write.parquet(os.path.join(source, "a"))

    def stream():
        return streams.stream_parquet(spark, os.path.join(source, "*"), schemas.EVENT_SCHEMA)

    stream_jobs.start_user_activity(stream(), paths)
    before = sorted((r["event_id"], r["search_version"])
                    for r in stream_jobs.read_user_activity(spark, paths).collect())
    assert before == [("e1", None), ("e1", None), ("e2", "classic"), ("e2", "classic")]
    spark.createDataFrame(later, schemas.EVENT_SCHEMA).write.parquet(os.path.join(source, "b"))
    stream_jobs.start_user_activity(stream(), paths)
    final = stream_jobs.read_user_activity(spark, paths)
    all_events = spark.createDataFrame(first + later, schemas.EVENT_SCHEMA)
    assert_same_rows(_rows(final), _rows(activity.user_activity(all_events)))
    # two task events for s1: every s1 row appears twice, none untagged
    assert sorted((r["event_id"], r["search_version"]) for r in final.where("search_id = 's1'").collect()) == \
        [("e1", "guided")] * 4 + [("e6", "guided")] * 2


def test_snapshots_fold_update_history(spark, monkeypatch):
    """With a snapshot every two batches the result still equals the batch job."""
    monkeypatch.setattr(stream_jobs, "SNAPSHOT_EVERY", 2)
    tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = os.path.join(tmp, "source")
    os.makedirs(source)
    _split(os.path.join(data_root("sf0.01"), "api_log.parquet"), source, ["logged_at", "log_id"], 5)
    paths = stream_jobs.StreamPaths(os.path.join(tmp, "ck"), os.path.join(tmp, "sink"))
    stream_jobs.start_api_merge(streams.stream_parquet(spark, source, schemas.API_LOG_SCHEMA, 1), paths)
    assert os.path.isdir(os.path.join(paths.sink, "snapshot"))
    batch = api_log.pair_halves(tables.read_api_log(spark, data_root("sf0.01")))
    assert_same_rows(_rows(stream_jobs.read_api_merge(spark, paths)), _rows(batch))
