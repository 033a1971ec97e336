"""The registered jobs, each a function of (session, table root).

A table root is a folder holding ``tracking_events.parquet``,
``stored_activity.parquet``, ``profiles.parquet``, ``profile_cells.parquet``,
``api_log.parquet``, ``search_calls.parquet`` and ``ranking_log.parquet``.  Jobs with parameters (a day, a range, a cut-off,
a window) choose them here from the data itself - the latest stored day,
the full stored range - so each run covers what the tables hold.  Jobs that
write put their output below :func:`searchlens.session.output_root`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.functions import dates
from searchlens.operators import extract
from searchlens.plans import activity, api_log, event_store, experiments, history, jobs, labels, metrics, profiles, ranking_log, reports, sessions
from searchlens.session import folder_tag, output_root
from searchlens.sources import tables

# Cut-off used by the registered top-k quality jobs.
DEFAULT_K = 10
# Width of the activity window used by the registered window jobs.
WINDOW_SECONDS = 7 * 86400


def _out(spark: SparkSession, root: str, name: str) -> str:
    return f"{output_root(spark)}/{folder_tag(root)}/{name}"


def day_span(df: DataFrame) -> tuple[dt.date, dt.date] | None:
    """First and last storage day of a table (one tiny aggregate over partition columns)."""
    row = df.agg(F.min(dates.storage_day()).alias("lo"), F.max(dates.storage_day()).alias("hi")).first()
    return None if row["lo"] is None else (row["lo"], row["hi"])


def latest_day(df: DataFrame) -> dt.date:
    span = day_span(df)
    return span[1] if span else dates.default_run_day()


def activity_window(activity_df: DataFrame) -> tuple[int, int]:
    """The last week of activity: [max timestamp - 7 days + 1 s, max timestamp]."""
    hi = activity_df.agg(F.max("timestamp")).first()[0] or 0
    return hi - WINDOW_SECONDS + 1, hi


def most_common_title(profile_df: DataFrame) -> str:
    row = (profile_df.select(profiles.profile_json.position_title_text().alias("t"))
           .where(F.col("t").isNotNull()).groupBy("t").count()
           .orderBy(F.col("count").desc(), F.col("t")).first())
    return row["t"] if row else ""


# ---- events -------------------------------------------------------------------

def classify_actions(spark: SparkSession, root: str) -> DataFrame:
    return activity.classify_actions(tables.read_events(spark, root))


def classify_pages(spark: SparkSession, root: str) -> DataFrame:
    return activity.classify_pages(tables.read_events(spark, root))


def candidate_records_flat(spark: SparkSession, root: str) -> DataFrame:
    return activity.candidate_records_flat(tables.read_events(spark, root))


def user_activity(spark: SparkSession, root: str) -> DataFrame:
    return activity.user_activity(tables.read_events(spark, root))


def user_activity_backfill(spark: SparkSession, root: str) -> DataFrame:
    events = tables.read_events(spark, root)
    span = day_span(events) or (dates.default_run_day(),) * 2
    return jobs.activity_backfill(events, _out(spark, root, "user_activity"), *span)


def day_coverage(spark: SparkSession, root: str) -> DataFrame:
    events = tables.read_events(spark, root)
    span = day_span(events) or (dates.default_run_day(),) * 2
    return reports.day_coverage(events, *span)


def event_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.event_type_counts(tables.read_events(spark, root))


def extract_impressions(spark: SparkSession, root: str) -> DataFrame:
    return extract.extract_impressions(tables.read_events(spark, root))


def extract_clicks(spark: SparkSession, root: str) -> DataFrame:
    return extract.extract_clicks(tables.read_events(spark, root))


def extract_feedback(spark: SparkSession, root: str) -> DataFrame:
    return extract.extract_feedback(tables.read_events(spark, root))


def extract_selections(spark: SparkSession, root: str) -> DataFrame:
    return extract.extract_selections(tables.read_events(spark, root))


def extract_bulk_moves(spark: SparkSession, root: str) -> DataFrame:
    return extract.extract_bulk_moves(tables.read_events(spark, root))


def search_tasks(spark: SparkSession, root: str) -> DataFrame:
    return extract.search_tasks(tables.read_events(spark, root))


def search_filters(spark: SparkSession, root: str) -> DataFrame:
    return extract.search_filters(tables.read_events(spark, root))


def rank_info_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return jobs.rank_info_quarantine_job(tables.read_events(spark, root),
                                         _out(spark, root, "quarantine/rank_info"))


def late_events(spark: SparkSession, root: str) -> DataFrame:
    return reports.late_events(tables.read_events(spark, root))


def duplicate_events(spark: SparkSession, root: str) -> DataFrame:
    return reports.duplicate_events(tables.read_events(spark, root))


def team_daily_usage(spark: SparkSession, root: str) -> DataFrame:
    return reports.team_daily_usage(tables.read_events(spark, root))


def impression_stay_time(spark: SparkSession, root: str) -> DataFrame:
    return reports.impression_stay_time(tables.read_events(spark, root))


def approx_distinct_candidates(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_distinct_candidates(tables.read_events(spark, root))


def search_metrics_from_events(spark: SparkSession, root: str) -> DataFrame:
    return metrics.search_metrics_from_events(tables.read_events(spark, root))


def training_set(spark: SparkSession, root: str) -> DataFrame:
    # labels read only distinct sets and flags of the activity, which repeated
    # task events cannot change, so the untagged rows give the same labels
    act = activity.classified_rows(tables.read_events(spark, root))
    return labels.attach_profiles(labels.training_labels(act), tables.read_profiles(spark, root))


def candidate_basic_profiles(spark: SparkSession, root: str) -> DataFrame:
    return profiles.candidate_basic_profiles(tables.read_events(spark, root),
                                             tables.read_profiles(spark, root))


# ---- stored activity ------------------------------------------------------------

def search_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.search_metrics(tables.read_activity(spark, root))


def search_metrics_summary(spark: SparkSession, root: str) -> DataFrame:
    return metrics.search_metrics_summary(tables.read_activity(spark, root))


def search_metrics_for_range(spark: SparkSession, root: str) -> DataFrame:
    act = tables.read_activity(spark, root)
    span = day_span(act) or (dates.default_run_day(),) * 2
    return jobs.metrics_for_range(act, _out(spark, root, "search_metrics"), *span)


def good_fits_at_k(spark: SparkSession, root: str) -> DataFrame:
    return metrics.good_fits_at_k(tables.read_activity(spark, root), DEFAULT_K)


def daily_search_quality(spark: SparkSession, root: str) -> DataFrame:
    return metrics.daily_search_quality(tables.read_activity(spark, root))


def quality_by_model_version(spark: SparkSession, root: str) -> DataFrame:
    return metrics.quality_by(tables.read_activity(spark, root), "model_version")


def quality_by_search_version(spark: SparkSession, root: str) -> DataFrame:
    return metrics.quality_by(tables.read_activity(spark, root), "search_version")


def search_ndcg_at_k(spark: SparkSession, root: str) -> DataFrame:
    return metrics.search_ndcg_at_k(tables.read_activity(spark, root), DEFAULT_K)


def recall_source_quality(spark: SparkSession, root: str) -> DataFrame:
    return reports.recall_source_quality(tables.read_activity(spark, root))


def click_through_by_position(spark: SparkSession, root: str) -> DataFrame:
    return reports.click_through_by_position(tables.read_activity(spark, root))


def user_engagement_funnel(spark: SparkSession, root: str) -> DataFrame:
    return reports.user_engagement_funnel(tables.read_activity(spark, root))


def candidate_exposure(spark: SparkSession, root: str) -> DataFrame:
    return reports.candidate_exposure(tables.read_activity(spark, root))


def approx_position_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_position_quantiles(tables.read_activity(spark, root))


def search_verdicts(spark: SparkSession, root: str) -> DataFrame:
    return labels.search_verdicts(tables.read_activity(spark, root))


def training_labels(spark: SparkSession, root: str) -> DataFrame:
    return labels.training_labels(tables.read_activity(spark, root))


def training_labels_per_search(spark: SparkSession, root: str) -> DataFrame:
    return labels.training_labels_per_search(tables.read_activity(spark, root))


def verdict_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return reports.verdict_conflicts(tables.read_activity(spark, root))


def window_candidates(spark: SparkSession, root: str) -> DataFrame:
    act = tables.read_activity(spark, root)
    return profiles.window_candidates(act, *activity_window(act))


def window_candidate_profiles(spark: SparkSession, root: str) -> DataFrame:
    act = tables.read_activity(spark, root)
    return profiles.window_candidate_profiles(act, tables.read_profiles(spark, root),
                                              *activity_window(act))


def activity_profile_lookup(spark: SparkSession, root: str) -> DataFrame:
    return profiles.activity_profile_lookup(tables.read_activity(spark, root),
                                            tables.read_profiles(spark, root))


def seen_candidate_profiles(spark: SparkSession, root: str) -> DataFrame:
    return profiles.seen_candidate_profiles(tables.read_activity(spark, root),
                                            tables.read_profiles(spark, root))


def missing_profiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.missing_profiles(tables.read_activity(spark, root),
                                    tables.read_profiles(spark, root))


def good_fit_rate_by_title(spark: SparkSession, root: str) -> DataFrame:
    return reports.good_fit_rate_by_title(tables.read_activity(spark, root),
                                          tables.read_profiles(spark, root))


# ---- profiles -------------------------------------------------------------------

def profile_by_title(spark: SparkSession, root: str) -> DataFrame:
    prof = tables.read_profiles(spark, root)
    return profiles.profile_by_title(prof, most_common_title(prof))


def profile_multi_get(spark: SparkSession, root: str) -> DataFrame:
    """Profiles of the candidates written to the cell store (ids as a DataFrame)."""
    ids = tables.read_profile_cells(spark, root).select(F.col("row_key").alias("uid"))
    return profiles.profile_multi_get(tables.read_profiles(spark, root), ids)


def profile_cells_latest(spark: SparkSession, root: str) -> DataFrame:
    return profiles.profile_cells_latest(tables.read_profile_cells(spark, root))


def profile_upsert(spark: SparkSession, root: str) -> DataFrame:
    return jobs.profile_upsert_job(tables.read_profiles(spark, root),
                                   tables.read_profile_cells(spark, root),
                                   _out(spark, root, "profiles_merged"))


def profile_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return jobs.profile_snapshot(tables.read_profiles(spark, root), _out(spark, root, "profile_snapshot"))


def profile_table_sync(spark: SparkSession, root: str) -> DataFrame:
    return jobs.profile_table_sync(tables.read_profiles(spark, root),
                                   f"profiles_{folder_tag(root)}", _out(spark, root, "profile_table"))


def profile_json_validation(spark: SparkSession, root: str) -> DataFrame:
    return jobs.profile_json_validation_job(tables.read_profiles(spark, root),
                                            _out(spark, root, "quarantine/profiles"))


def profile_title_counts(spark: SparkSession, root: str) -> DataFrame:
    return profiles.profile_title_counts(tables.read_profiles(spark, root))


# ---- API log --------------------------------------------------------------------

def merge_api_log(spark: SparkSession, root: str) -> DataFrame:
    log = tables.read_api_log(spark, root)
    return jobs.merge_api_log_job(log, _out(spark, root, "api_log_merged"), latest_day(log))


def merge_api_log_by_trace(spark: SparkSession, root: str) -> DataFrame:
    log = tables.read_api_log(spark, root)
    return jobs.merge_api_log_job(log, _out(spark, root, "api_log_merged_by_trace"),
                                  latest_day(log), key="ddTraceId")


def unmatched_api_halves(spark: SparkSession, root: str) -> DataFrame:
    log = tables.read_api_log(spark, root)
    return jobs.unmatched_api_halves_job(log, _out(spark, root, "quarantine/api_log"), latest_day(log))


def merged_log_count(spark: SparkSession, root: str) -> DataFrame:
    log = tables.read_api_log(spark, root)
    return api_log.merged_log_count(log, latest_day(log))


# ---- streams --------------------------------------------------------------------

def _stream_paths(spark: SparkSession, root: str, name: str):
    from searchlens.streaming import jobs as stream_jobs
    # progress and results share a folder: a new output folder starts the stream anew
    folder = f"{output_root(spark)}/{folder_tag(root)}/streams/{stream_jobs.LAYOUT_VERSION}/{name}"
    return stream_jobs.StreamPaths(checkpoint=f"{folder}/progress", sink=f"{folder}/results")


def streaming_search_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Run the metrics stream over the events until caught up, then read its result."""
    from searchlens import schemas
    from searchlens.sources import streams
    from searchlens.streaming import jobs as stream_jobs
    paths = _stream_paths(spark, root, "search_metrics")
    events = streams.stream_table(spark, root, "tracking_events", schemas.EVENT_SCHEMA)
    stream_jobs.start_search_metrics(events, paths)
    return stream_jobs.read_search_metrics(spark, paths)


def streaming_user_activity(spark: SparkSession, root: str) -> DataFrame:
    """Run the activity stream over the events until caught up, then read its result."""
    from searchlens import schemas
    from searchlens.sources import streams
    from searchlens.streaming import jobs as stream_jobs
    paths = _stream_paths(spark, root, "user_activity")
    events = streams.stream_table(spark, root, "tracking_events", schemas.EVENT_SCHEMA)
    stream_jobs.start_user_activity(events, paths)
    return stream_jobs.read_user_activity(spark, paths)


def streaming_api_merge(spark: SparkSession, root: str) -> DataFrame:
    """Run the API merge stream over the log until caught up, then read its result."""
    from searchlens import schemas
    from searchlens.sources import streams
    from searchlens.streaming import jobs as stream_jobs
    paths = _stream_paths(spark, root, "api_merge")
    log = streams.stream_table(spark, root, "api_log", schemas.API_LOG_SCHEMA)
    stream_jobs.start_api_merge(log, paths)
    return stream_jobs.read_api_merge(spark, paths)


def relevance_ranker(spark: SparkSession, root: str) -> DataFrame:
    """Train the ranking model on activity built from the events and score all examples."""
    from searchlens.plans import ranker
    act = activity.classified_rows(tables.read_events(spark, root))
    return ranker.relevance_ranker(act, tables.read_profiles(spark, root))


def api_latency_by_endpoint(spark: SparkSession, root: str) -> DataFrame:
    """Latency percentiles and error rates per service, endpoint and day of merged calls."""
    return api_log.api_latency_by_endpoint(tables.read_api_log(spark, root))


def quality_by_team(spark: SparkSession, root: str) -> DataFrame:
    """Impressions, good fits and good-fit rate per team over valid searches."""
    return metrics.quality_by(tables.read_activity(spark, root), "team_id")


def candidate_profile_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per team and week: shown candidates and how many have title, skills and experience."""
    return reports.candidate_profile_completeness(tables.read_activity(spark, root),
                                                  tables.read_profiles(spark, root))


def search_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each recruiter's searches in sessions, with how many were reformulated and whether the last was abandoned."""
    return sessions.search_sessions(tables.read_events(spark, root))


def point_in_time_features(spark: SparkSession, root: str) -> DataFrame:
    """For each search and candidate, the candidate's history before the search began, and the label."""
    return history.point_in_time_features(tables.read_activity(spark, root))


def experiment_readout(spark: SparkSession, root: str) -> DataFrame:
    """Difference in search quality between each two experiment types."""
    return experiments.experiment_readout(tables.read_activity(spark, root))


def event_store_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Write every event once, under the day it happened, and list what was written."""
    return event_store.rebuild_event_store(tables.read_events(spark, root), _out(spark, root, "event_store"))


def search_latency_quality(spark: SparkSession, root: str) -> DataFrame:
    """Latency and failures of each search's API calls next to its good fits."""
    return api_log.search_latency_quality(tables.read_events(spark, root), tables.read_search_calls(spark, root),
                                          tables.read_api_log(spark, root))


def ranking_model_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """NDCG of a newly trained model's order and of the logged one, on the last week's searches."""
    return ranking_log.evaluate_ranking_model(tables.read_ranking_log(spark, root), _out(spark, root, "ranking_model_summary"), DEFAULT_K)


def position_bias_weights(spark: SparkSession, root: str) -> DataFrame:
    """Training labels of the ranking log with weights that undo the pull of high ranks."""
    return ranking_log.unbiased_labels(tables.read_ranking_log(spark, root))
