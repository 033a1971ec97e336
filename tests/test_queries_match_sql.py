"""Every registered job against an independently written DuckDB statement of
the same result, on the regular tables and on the small table set with
nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest
from conftest import compare_with_sql, data_root

from searchlens import queries
from searchlens.operators import extract
from searchlens.plans import activity, api_log, event_store, experiments, history, jobs, labels, metrics, profiles, reports, sessions

CASES = {
    "search_sessions": sessions.SEARCH_SESSIONS_SQL,
    "point_in_time_features": history.POINT_IN_TIME_FEATURES_SQL,
    "experiment_readout": experiments.EXPERIMENT_READOUT_SQL,
    "event_store_rebuild": event_store.EVENT_STORE_REBUILD_SQL,
    "search_latency_quality": api_log.SEARCH_LATENCY_QUALITY_SQL,
    "classify_actions": activity.CLASSIFY_ACTIONS_SQL,
    "classify_pages": activity.CLASSIFY_PAGES_SQL,
    "candidate_records_flat": activity.CANDIDATE_RECORDS_FLAT_SQL,
    "user_activity": activity.USER_ACTIVITY_SQL,
    "user_activity_backfill": activity.USER_ACTIVITY_BY_DAY_SQL,
    "extract_impressions": extract.EXTRACT_IMPRESSIONS_SQL,
    "extract_clicks": extract.EXTRACT_CLICKS_SQL,
    "extract_feedback": extract.EXTRACT_FEEDBACK_SQL,
    "extract_selections": extract.EXTRACT_SELECTIONS_SQL,
    "extract_bulk_moves": extract.EXTRACT_BULK_MOVES_SQL,
    "search_tasks": extract.SEARCH_TASKS_SQL,
    "search_filters": extract.SEARCH_FILTERS_SQL,
    "rank_info_quarantine": jobs.RANK_INFO_QUARANTINE_SQL,
    "day_coverage": reports.DAY_COVERAGE_SQL,
    "duplicate_events": reports.DUPLICATE_EVENTS_SQL,
    "late_events": reports.LATE_EVENTS_SQL,
    "team_daily_usage": reports.TEAM_DAILY_USAGE_SQL,
    "impression_stay_time": reports.IMPRESSION_STAY_TIME_SQL,
    "search_metrics": metrics.SEARCH_METRICS_SQL,
    "search_metrics_for_range": metrics.SEARCH_METRICS_SQL,
    "search_metrics_from_events": metrics.search_metrics_sql("(" + activity.USER_ACTIVITY_SQL + ")"),
    "search_metrics_summary": metrics.SEARCH_METRICS_SUMMARY_SQL,
    "daily_search_quality": metrics.DAILY_SEARCH_QUALITY_SQL,
    "good_fits_at_k": metrics.good_fits_at_k_sql(queries.DEFAULT_K),
    "quality_by_model_version": metrics.QUALITY_BY_MODEL_VERSION_SQL,
    "quality_by_search_version": metrics.QUALITY_BY_SEARCH_VERSION_SQL,
    "quality_by_team": metrics.QUALITY_BY_TEAM_SQL,
    "candidate_profile_completeness": reports.CANDIDATE_PROFILE_COMPLETENESS_SQL,
    "search_ndcg_at_k": metrics.search_ndcg_at_k_sql(queries.DEFAULT_K),
    "recall_source_quality": reports.RECALL_SOURCE_QUALITY_SQL,
    "click_through_by_position": reports.CLICK_THROUGH_BY_POSITION_SQL,
    "user_engagement_funnel": reports.USER_ENGAGEMENT_FUNNEL_SQL,
    "candidate_exposure": reports.CANDIDATE_EXPOSURE_SQL,
    "good_fit_rate_by_title": reports.GOOD_FIT_RATE_BY_TITLE_SQL,
    "missing_profiles": reports.MISSING_PROFILES_SQL,
    "verdict_conflicts": reports.VERDICT_CONFLICTS_SQL,
    "search_verdicts": labels.SEARCH_VERDICTS_SQL,
    "training_labels": labels.TRAINING_LABELS_SQL,
    "training_labels_per_search": labels.TRAINING_LABELS_PER_SEARCH_SQL,
    "training_set": labels.TRAINING_SET_SQL,
    "profile_by_title": profiles.PROFILE_BY_TITLE_SQL,
    "profile_multi_get": profiles.PROFILE_MULTI_GET_SQL,
    "candidate_basic_profiles": profiles.CANDIDATE_BASIC_PROFILES_SQL,
    "seen_candidate_profiles": profiles.SEEN_CANDIDATE_PROFILES_SQL,
    "window_candidates": profiles.WINDOW_CANDIDATES_SQL,
    "window_candidate_profiles": profiles.WINDOW_CANDIDATE_PROFILES_SQL,
    "activity_profile_lookup": profiles.ACTIVITY_PROFILE_LOOKUP_SQL,
    "profile_cells_latest": profiles.PROFILE_CELLS_LATEST_SQL,
    "profile_upsert": profiles.PROFILE_UPSERT_SQL,
    "profile_snapshot": profiles.PROFILE_SNAPSHOT_SQL,
    "profile_table_sync": profiles.PROFILE_SNAPSHOT_SQL,
    "profile_json_validation": profiles.PROFILE_JSON_VALIDATION_SQL,
    "profile_title_counts": profiles.PROFILE_TITLE_COUNTS_SQL,
    "merge_api_log": api_log.MERGE_API_LOG_SQL,
    "merge_api_log_by_trace": api_log.MERGE_API_LOG_BY_TRACE_SQL,
    "merged_log_count": api_log.MERGED_LOG_COUNT_SQL,
    "unmatched_api_halves": api_log.UNMATCHED_API_HALVES_SQL,
    "streaming_search_metrics": metrics.search_metrics_sql("(" + activity.USER_ACTIVITY_SQL + ")"),
    "streaming_user_activity": activity.USER_ACTIVITY_SQL,
    "streaming_api_merge": api_log.MERGE_API_LOG_ALL_DAYS_SQL,
}

ORDERED = {"event_type_counts": reports.EVENT_TYPE_COUNTS_SQL}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    root = data_root(scale)
    compare_with_sql(getattr(queries, name)(spark, root), CASES[name], root, tol=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORDERED))
def test_matches_sql_in_order(spark, name, scale):
    root = data_root(scale)
    compare_with_sql(getattr(queries, name)(spark, root), ORDERED[name], root, ordered=True)
