"""From raw nested events to the flat, classified activity table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens import schemas
from searchlens.functions import classify, rank_info
from searchlens.operators.extract import TASK_EVENT, explode_candidates
from searchlens.operators.joins import left_join_spreading_nulls


def classify_actions(events: DataFrame) -> DataFrame:
    """Each event with its action and the page surface it happened on."""
    return events.select("event_id", classify.action().alias("action"),
                         classify.action_page().alias("action_page"))


def classify_pages(events: DataFrame) -> DataFrame:
    """Each event with its page category and project id (URL fallback)."""
    return events.select("event_id", classify.page_category().alias("page_category"),
                         classify.project_id().alias("project_id"))


def candidate_records_flat(events: DataFrame) -> DataFrame:
    """One row per candidate record with rank, model version and recall-source code."""
    rows = explode_candidates(
        events, "event_id",
        F.col("payload.sourcing.sourcing_search_id").alias("search_id"))
    rows = rows.select("*", rank_info.parse_text(F.col("rec.candidate_rank_info")).alias("_ri"))
    v = F.col("_ri")
    return rows.select(
        "event_id", "search_id", F.col("rec.candidate_id").alias("candidate_id"),
        rank_info.rank_lenient(v).alias("ranking_position"),
        rank_info.model_version_text(v).alias("model_version"),
        rank_info.recall_source(v).alias("recall_source"))


def latest_task_versions(events: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One search mode per search: that of its latest task event.

    Latest is the highest timestamp, ties broken by the greater event id; the
    choice is a ``max`` over a struct, so it aggregates map-side.
    """
    keys = keys or []
    latest = F.max(F.struct("timestamp", "event_id", F.col("payload.sourcing.sourcing_from").alias("v")))
    return (events.where((F.col("event_name") == TASK_EVENT)
                         & F.col("payload.sourcing.sourcing_search_id").isNotNull())
            .groupBy(*keys, F.col("payload.sourcing.sourcing_search_id").alias("search_id"))
            .agg(latest["v"].alias("search_version"))
            .withColumn("n_tasks", F.lit(1).cast("bigint")))


def task_versions(events: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Search mode of each search's task events, with how many carry it.

    Repeated task events are kept as a multiplicity ``n_tasks`` instead of as
    rows, so the side that activity is joined to stays as small as the
    number of distinct (search, mode) pairs; the partial aggregation runs
    before the shuffle.
    """
    keys = keys or []
    return (events.where((F.col("event_name") == TASK_EVENT)
                         & F.col("payload.sourcing.sourcing_search_id").isNotNull())
            .groupBy(*keys,
                     F.col("payload.sourcing.sourcing_search_id").alias("search_id"),
                     F.col("payload.sourcing.sourcing_from").alias("search_version"))
            .agg(F.count(F.lit(1)).alias("n_tasks")))


def classified_rows(events: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Activity rows before the task join: classify, filter, then explode.

    Classification is evaluated on the event row and rows failing it are
    dropped before the candidate array is exploded.
    """
    keep = keep or []
    ev = events.select(
        F.col("payload.sourcing.sourcing_search_id").alias("search_id"),
        "team_id",
        classify.project_id().alias("project_id"),
        "user_id", "event_id",
        classify.action().alias("action"),
        classify.action_page().alias("action_page"),
        classify.page_category().alias("page_category"),
        "timestamp",
        F.col("payload.candidate_records").alias("records"),
        *keep,
    ).where(F.col("action").isNotNull() & F.col("action_page").isNotNull()
            & F.col("page_category").isNotNull())
    rows = ev.select("*", F.explode("records").alias("rec")).drop("records")
    rows = rows.select("*", rank_info.parse_text(F.col("rec.candidate_rank_info")).alias("_ri"))
    v = F.col("_ri")
    rank = rank_info.rank_lenient(v)
    model = rank_info.model_version_text(v)
    return rows.select(
        "search_id", "team_id", "project_id", "user_id", "event_id",
        F.col("rec.candidate_id").alias("candidate_id"),
        rank.alias("fe_position"), rank.alias("ranking_position"),
        "action", "action_page", "page_category",
        model.alias("model_version"),
        rank_info.recall_source(v).alias("recall_source"),
        model.alias("experiment_type"),
        "timestamp", *keep)


def qualifies() -> Column:
    """True for an event that yields at least one activity row.

    The task join is a left join and never drops rows, so a storage day has
    activity exactly when it has such an event; this needs only the
    classification columns, not the join.
    """
    return F.coalesce(classify.action().isNotNull() & classify.action_page().isNotNull()
                      & classify.page_category().isNotNull()
                      & (F.size("payload.candidate_records") > 0), F.lit(False))


def qualifying_events(events: DataFrame) -> DataFrame:
    """Events that yield at least one activity row."""
    return events.where(qualifies())


def tag_search_version(rows: DataFrame, tasks: DataFrame, keys: list[str]) -> DataFrame:
    """Attach each matching task's search mode; n matching tasks give n copies.

    Rows with no matching task (or a NULL search id) stay once with a NULL
    search_version.
    """
    spread = F.xxhash64("event_id", "candidate_id", "timestamp")
    joined = left_join_spreading_nulls(rows, tasks, "search_id", spread, keys)
    return (joined
            .withColumn("_copy", F.explode_outer(F.sequence(F.lit(1), F.col("n_tasks"))))
            .select(*schemas.ACTIVITY_COLUMNS, *keys))


def user_activity(events: DataFrame, dedupe_tasks: bool = False) -> DataFrame:
    """The flat activity table: one classified row per event and candidate.

    Task events are taken from the whole (unfiltered) input.  Nothing is
    deduplicated: repeated deliveries give repeated rows, and a search with n
    task events repeats its activity n times (the product's rule).  With
    ``dedupe_tasks=True`` each row is tagged once, with the search's latest
    task mode, so repeated task events no longer inflate the metrics.
    """
    tasks = latest_task_versions(events) if dedupe_tasks else task_versions(events)
    return tag_search_version(classified_rows(events), tasks, [])


def user_activity_by_day(events: DataFrame) -> DataFrame:
    """Activity per storage day: task matches only within the same stored day.

    Equivalent to running :func:`user_activity` on each day's rows alone and
    tagging the result with that day, but planned as one job over the range.
    """
    days = schemas.STORAGE_DAY_COLUMNS
    return tag_search_version(classified_rows(events, keep=days),
                              task_versions(events, keys=days), days)


# ---- The same results as DuckDB statements over the stored tables (for tests) ---

_RANK = rank_info
_J = {"j": "j"}

CLASSIFY_ACTIONS_SQL = f"""
SELECT event_id, {classify.ACTION_SQL} AS action, {classify.ACTION_PAGE_SQL} AS action_page
FROM tracking_events"""

CLASSIFY_PAGES_SQL = f"""
SELECT event_id, {classify.PAGE_CATEGORY_SQL} AS page_category, {classify.PROJECT_ID_SQL} AS project_id
FROM tracking_events"""

CANDIDATE_RECORDS_FLAT_SQL = f"""
WITH rec AS (
  SELECT event_id, payload.sourcing.sourcing_search_id AS search_id,
         unnest(payload.candidate_records) AS c
  FROM tracking_events),
p AS (
  SELECT event_id, search_id, c.candidate_id AS candidate_id,
         {_RANK.RANK_OBJECT_SQL.format(r="c.candidate_rank_info")} AS j
  FROM rec)
SELECT event_id, search_id, candidate_id,
       {_RANK.RANK_LENIENT_SQL.format(**_J)} AS ranking_position,
       {_RANK.MODEL_TEXT_SQL.format(**_J)} AS model_version,
       {_RANK.RECALL_SOURCE_SQL.format(**_J)} AS recall_source
FROM p"""

# Activity of the whole events table, optionally per storage day ({day_keys}
# is '' or ', year, month, day'; {day_join} adds the day to the task join).
_USER_ACTIVITY_TEMPLATE = f"""
WITH ev AS (
  SELECT *, {classify.ACTION_SQL} AS action, {classify.ACTION_PAGE_SQL} AS action_page,
         {classify.PAGE_CATEGORY_SQL} AS page_category, {classify.PROJECT_ID_SQL} AS project_id
  FROM tracking_events),
rows AS (
  SELECT payload.sourcing.sourcing_search_id AS search_id, team_id, project_id, user_id, event_id,
         unnest(payload.candidate_records) AS c, action, action_page, page_category, timestamp
         {{day_keys}}
  FROM ev
  WHERE action IS NOT NULL AND action_page IS NOT NULL AND page_category IS NOT NULL),
flat AS (
  SELECT *, {_RANK.RANK_OBJECT_SQL.format(r="c.candidate_rank_info")} AS j FROM rows),
tasks AS (
  SELECT payload.sourcing.sourcing_search_id AS search_id,
         payload.sourcing.sourcing_from AS search_version {{day_keys}}
  FROM tracking_events WHERE event_name = 'ai_sourcing_task')
SELECT f.search_id, team_id, project_id, user_id, event_id, c.candidate_id AS candidate_id,
       {_RANK.RANK_LENIENT_SQL.format(j="f.j")} AS fe_position,
       {_RANK.RANK_LENIENT_SQL.format(j="f.j")} AS ranking_position,
       action, action_page, page_category,
       {_RANK.MODEL_TEXT_SQL.format(j="f.j")} AS model_version,
       {_RANK.RECALL_SOURCE_SQL.format(j="f.j")} AS recall_source,
       {_RANK.MODEL_TEXT_SQL.format(j="f.j")} AS experiment_type,
       timestamp, t.search_version {{day_select}}
FROM flat f LEFT JOIN tasks t ON f.search_id = t.search_id {{day_join}}"""

USER_ACTIVITY_SQL = _USER_ACTIVITY_TEMPLATE.format(day_keys="", day_select="", day_join="")

USER_ACTIVITY_BY_DAY_SQL = _USER_ACTIVITY_TEMPLATE.format(
    day_keys=", year, month, day", day_select=", f.year, f.month, f.day",
    day_join="AND f.year = t.year AND f.month = t.month AND f.day = t.day")
