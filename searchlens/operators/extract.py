"""Result-page extractors: filter events, then one row per candidate record.

Every extractor applies its event-level predicate before the candidate array
is exploded, so the filter runs on the narrow event rows and the predicates
on plain columns reach the Parquet scan.  Matching is case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.functions import rank_info



def on_results() -> Column:
    """The event happened on a search-result page."""
    return F.col("url").endswith("search-result")


def explode_candidates(events: DataFrame, *keep: Column | str) -> DataFrame:
    """One row per element of payload.candidate_records; NULL or [] give none.

    The element is exposed as ``rec`` next to the kept columns.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in keep]
    # the per-record work after the explode (JSON parsing) is the heavy part;
    # make sure it runs on all cores even when the scan yields few splits
    return events.select(*cols, F.explode("payload.candidate_records").alias("rec"))


def _common(events: DataFrame, where: Column, **extra: Column) -> DataFrame:
    """Shared shape: candidate_id, user_id, sourcing_search_id, position, extras.

    The parsed rank info stays available as ``_rank_info`` for callers that
    read more fields from it.
    """
    rows = explode_candidates(
        events.where(where),
        "user_id",
        F.col("payload.sourcing.sourcing_search_id").alias("sourcing_search_id"),
        *[c.alias(n) for n, c in extra.items()])
    rows = rows.select("*", rank_info.parse(F.col("rec.candidate_rank_info")).alias("_rank_info"))
    return rows.select(
        F.col("rec.candidate_id").alias("candidate_id"),
        "user_id", "sourcing_search_id",
        rank_info.rank_strict(F.col("_rank_info")).alias("position"),
        *extra.keys(), "_rank_info")


def extract_impressions(events: DataFrame) -> DataFrame:
    """Impressions on search-result pages with dwell time, rank and model version."""
    where = ((F.col("type") == "impression") & on_results()
             & F.col("payload.impression.stay_time").isNotNull())
    rows = _common(events, where, stay_time=F.col("payload.impression.stay_time"))
    return rows.select(
        "stay_time", "candidate_id", "user_id", "sourcing_search_id", "position",
        rank_info.model_version_string(F.col("_rank_info")).alias("rank_version"))


# Exact click event names and the action each one reports.
EXACT_CLICKS = {
    "external_link_linkedin": "click_linkedin",
    "candidate_name": "click_candidate_name",
    "reveal_contact_info": "click_contact_info",
}


def extract_clicks(events: DataFrame, strict: bool = False, with_payload: bool = False) -> DataFrame:
    """Profile-interest clicks with their rank.

    By default only the external profile link is required to be a click on
    a results page (the product's rule); ``strict=True`` applies that page
    and type test to every kind of click.  ``with_payload=True`` returns the
    whole event payload in place of the rank.
    """
    name = F.col("event_name")
    on_page = on_results() & (F.col("type") == "click")
    kinds = (name.like("more_%") | (name == "reveal_contact_info") | (name == "candidate_name"))
    where = (kinds & on_page) | ((name == "external_link_linkedin") & on_page) if strict \
        else kinds | ((name == "external_link_linkedin") & on_page)
    act = F.when(name == "external_link_linkedin", F.lit(EXACT_CLICKS["external_link_linkedin"])) \
        .when(name == "candidate_name", F.lit(EXACT_CLICKS["candidate_name"])) \
        .when(name == "reveal_contact_info", F.lit(EXACT_CLICKS["reveal_contact_info"])) \
        .otherwise(F.replace(name, F.lit("more"), F.lit("click")))
    if with_payload:
        rows = _common(events, where, action=act, payload=F.col("payload"))
        return rows.select("candidate_id", "user_id", "sourcing_search_id", "payload", "action")
    rows = _common(events, where, action=act)
    return rows.select("candidate_id", "user_id", "sourcing_search_id", "position", "action")


FEEDBACK_EVENTS = ["good_fit", "not_a_fit"]


def extract_feedback(events: DataFrame) -> DataFrame:
    """Single-candidate verdict events (by event name) on any page."""
    rows = _common(events, F.col("event_name").isin(FEEDBACK_EVENTS),
                   feedback=F.col("event_name"))
    return rows.select("candidate_id", "user_id", "sourcing_search_id", "position", "feedback")


# Selection event names and the action each one reports.
SELECTION_ACTIONS = {
    "select_all_candidates": "bulk_select",
    "deselect_all_candidates": "bulk_cancel",
    "select_candidate_card": "single_select",
    "deselect_candidate_card": "single_cancel",
}


def extract_selections(events: DataFrame) -> DataFrame:
    """Single and select-all (de)selections on search-result pages."""
    name = F.col("event_name")
    act = None
    for event, label in SELECTION_ACTIONS.items():
        act = (F.when(name == event, F.lit(label)) if act is None
               else act.when(name == event, F.lit(label)))
    rows = _common(events, name.isin(list(SELECTION_ACTIONS)) & on_results(), action=act)
    return rows.select("candidate_id", "user_id", "sourcing_search_id", "position", "action")


def extract_bulk_moves(events: DataFrame, normalize: bool = False) -> DataFrame:
    """Bulk moves on search-result pages with the move label.

    The label is the raw UI text; ``normalize=True`` reports it lower-cased
    with the verdict spellings unified to good_fit / not_a_fit instead.
    """
    text = F.col("inner_text")
    if normalize:
        low = F.lower(text)
        text = (F.when(low.contains("good-fit") | low.contains("good_fit"), F.lit("good_fit"))
                .when(low.contains("not-a-fit") | low.contains("not_a_fit"), F.lit("not_a_fit"))
                .otherwise(low))
    rows = _common(events, (F.col("event_name") == "bulk_move") & on_results(),
                   bulk_move=text)
    return rows.select("candidate_id", "user_id", "sourcing_search_id", "position", "bulk_move")


TASK_EVENT = "ai_sourcing_task"


def extract_tasks(events: DataFrame) -> DataFrame:
    """The search-task events, all columns kept."""
    return events.where(F.col("event_name") == TASK_EVENT)


def search_tasks(events: DataFrame) -> DataFrame:
    """Search-task events with search id, search mode and the filter set as JSON."""
    return extract_tasks(events).select(
        "event_id", "user_id", "team_id",
        F.col("payload.sourcing.sourcing_search_id").alias("search_id"),
        F.col("payload.sourcing.sourcing_from").alias("sourcing_from"),
        F.to_json(F.col("payload.sourcing.sourcing_filters"),
                  {"ignoreNullFields": "false"}).alias("task_filter"),
        "timestamp")


def search_filters(events: DataFrame) -> DataFrame:
    """Distinct (filter text, search) pairs of the search-task events."""
    return extract_tasks(events).select(
        F.col("payload.sourcing.sourcing_filters.member0").alias("search_filter"),
        F.col("payload.sourcing.sourcing_search_id").alias("search_id"),
    ).distinct()


# ---- The same results as DuckDB statements over the stored tables (for tests) ---

def _extract_sql(where: str, extra: str, extra_first: bool = False) -> str:
    j = "j"
    lead = f"{extra}, " if extra_first else ""
    tail = "" if extra_first else f", {extra}"
    return f"""
WITH rec AS (
  SELECT *, unnest(payload.candidate_records) AS c FROM tracking_events WHERE {where}),
p AS (SELECT *, {rank_info.RANK_OBJECT_SQL.format(r="c.candidate_rank_info")} AS j FROM rec)
SELECT {lead}c.candidate_id AS candidate_id, user_id,
       payload.sourcing.sourcing_search_id AS sourcing_search_id,
       {rank_info.RANK_STRICT_SQL.format(j=j)} AS position{tail}
FROM p"""


EXTRACT_IMPRESSIONS_SQL = _extract_sql(
    "type = 'impression' AND suffix(url, 'search-result') "
    "AND payload.impression.stay_time IS NOT NULL",
    "payload.impression.stay_time AS stay_time", extra_first=True).replace(
    "AS position\nFROM p", "AS position, "
    + rank_info.MODEL_STRING_SQL.format(j="j") + " AS rank_version\nFROM p")

EXTRACT_CLICKS_SQL = _extract_sql(
    "(event_name LIKE 'more_%' OR event_name = 'reveal_contact_info' OR event_name = 'candidate_name') "
    "OR (event_name = 'external_link_linkedin' AND suffix(url, 'search-result') AND type = 'click')",
    "CASE WHEN event_name = 'external_link_linkedin' THEN 'click_linkedin' "
    "WHEN event_name = 'candidate_name' THEN 'click_candidate_name' "
    "WHEN event_name = 'reveal_contact_info' THEN 'click_contact_info' "
    "ELSE replace(event_name, 'more', 'click') END AS action")

EXTRACT_FEEDBACK_SQL = _extract_sql("event_name IN ('good_fit', 'not_a_fit')", "event_name AS feedback")

EXTRACT_SELECTIONS_SQL = _extract_sql(
    "suffix(url, 'search-result') AND event_name IN ('select_all_candidates', "
    "'deselect_all_candidates', 'select_candidate_card', 'deselect_candidate_card')",
    "CASE event_name WHEN 'select_all_candidates' THEN 'bulk_select' "
    "WHEN 'deselect_all_candidates' THEN 'bulk_cancel' WHEN 'select_candidate_card' THEN 'single_select' "
    "WHEN 'deselect_candidate_card' THEN 'single_cancel' END AS action")

EXTRACT_BULK_MOVES_SQL = _extract_sql(
    "event_name = 'bulk_move' AND suffix(url, 'search-result')", "inner_text AS bulk_move")

SEARCH_TASKS_SQL = """
SELECT event_id, user_id, team_id, payload.sourcing.sourcing_search_id AS search_id,
       payload.sourcing.sourcing_from AS sourcing_from,
       CASE WHEN payload.sourcing.sourcing_filters IS NOT NULL
            THEN to_json(payload.sourcing.sourcing_filters)::VARCHAR END AS task_filter,
       timestamp
FROM tracking_events WHERE event_name = 'ai_sourcing_task'"""

SEARCH_FILTERS_SQL = """
SELECT DISTINCT payload.sourcing.sourcing_filters.member0 AS search_filter,
       payload.sourcing.sourcing_search_id AS search_id
FROM tracking_events WHERE event_name = 'ai_sourcing_task'"""
