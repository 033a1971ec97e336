"""Usage, data-quality and ranking reports over events and activity.

Each report is one grouped aggregation.  Where a report joins activity to
profiles, the activity is first reduced to one row per candidate, so the
join sees one row per candidate rather than one per activity row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.functions import classify, dates, profile_json
from searchlens.operators import extract
from searchlens.sources import tables


def _rate(num: str, den: str) -> Column:
    return F.try_divide(F.col(num).cast("double"), F.col(den))


def event_type_counts(events: DataFrame) -> DataFrame:
    """Raw events per exact type value, most frequent first."""
    return (events.groupBy("type").agg(F.count(F.lit(1)).alias("n_events"))
            .orderBy(F.col("n_events").desc(), F.col("type").asc_nulls_first()))


def day_coverage(events: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Rows stored per calendar day of a range, and whether the day has data."""
    return tables.partition_coverage(events, start, end)


def duplicate_events(events: DataFrame) -> DataFrame:
    """Event ids delivered more than once, with copies and distinct storage days."""
    return (events.groupBy("event_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct(F.col("year"), F.col("month"), F.col("day")).alias("storage_days"))
            .where(F.col("copies") > 1))


def late_events(events: DataFrame) -> DataFrame:
    """Events stored on a later day than the UTC day they happened."""
    return (events.select("event_id", dates.event_day().alias("event_day"),
                          dates.storage_day().alias("stored_day"))
            .where(F.col("stored_day") > F.col("event_day"))
            .withColumn("days_late", F.datediff("stored_day", "event_day")))


def team_daily_usage(events: DataFrame) -> DataFrame:
    """Per team and UTC event day: distinct events, recruiters, searches and tasks."""
    is_task = F.col("event_name") == extract.TASK_EVENT
    return (events.groupBy("team_id", dates.event_day().alias("event_day"))
            .agg(F.count_distinct("event_id").alias("events"),
                 F.count_distinct("user_id").alias("users"),
                 F.count_distinct("payload.sourcing.sourcing_search_id").alias("searches"),
                 F.count_distinct(F.when(is_task, F.col("event_id"))).alias("tasks")))


def user_engagement_funnel(activity: DataFrame) -> DataFrame:
    """Per recruiter: searches, impressions, clicks, verdicts and contacts."""
    a = F.col("action")
    return (activity.groupBy("user_id")
            .agg(F.count_distinct("search_id").alias("searches"),
                 F.count_if(a == "impression").alias("impressions"),
                 F.count_if(a.startswith("click_")).alias("clicks"),
                 F.count_if(a.endswith("good_fit")).alias("good_fits"),
                 F.count_if(a.endswith("not_a_fit")).alias("not_fits"),
                 F.count_if(a == "contacted").alias("contacted")))


def candidate_exposure(activity: DataFrame) -> DataFrame:
    """Per candidate: impressions, distinct viewers, verdicts, first and last seen."""
    a = F.col("action")
    imp = a == "impression"
    return (activity.where(F.col("candidate_id").isNotNull() & (F.col("candidate_id") != ""))
            .groupBy("candidate_id")
            .agg(F.count_if(imp).alias("impressions"),
                 F.count_distinct(F.when(imp, F.col("user_id"))).alias("users"),
                 F.count_if(a.endswith("good_fit")).alias("good_fits"),
                 F.count_if(a.endswith("not_a_fit")).alias("not_fits"),
                 F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_seen")))


def click_through_by_position(activity: DataFrame) -> DataFrame:
    """Impressions, clicks and click-through rate per ranking position."""
    a = F.col("action")
    return (activity.where(F.col("search_id").isNotNull())
            .groupBy("ranking_position")
            .agg(F.count_if(a == "impression").alias("impressions"),
                 F.count_if(a.startswith("click_")).alias("clicks"))
            .withColumn("ctr", _rate("clicks", "impressions")))


def recall_source_quality(activity: DataFrame) -> DataFrame:
    """Impressions, clicks and good fits per retrieval-source code."""
    a = F.col("action")
    return (activity.where(F.col("search_id").isNotNull())
            .groupBy("recall_source")
            .agg(F.count_if(a == "impression").alias("impressions"),
                 F.count_if(a.startswith("click_")).alias("clicks"),
                 F.count_if(classify.is_good_fit()).alias("good_fits"))
            .withColumn("click_rate", _rate("clicks", "impressions"))
            .withColumn("good_fit_rate", _rate("good_fits", "impressions")))


def impression_stay_time(events: DataFrame) -> DataFrame:
    """Dwell time of search-result impressions per ranking model version."""
    return (extract.extract_impressions(events)
            .groupBy("rank_version")
            .agg(F.count(F.lit(1)).alias("impressions"),
                 F.sum("stay_time").alias("total_stay_time"),
                 F.max("stay_time").alias("max_stay_time"))
            .select("rank_version", "impressions", "total_stay_time",
                    _rate("total_stay_time", "impressions").alias("mean_stay_time"),
                    "max_stay_time"))


def approx_distinct_candidates(events: DataFrame, log_registers: int = 14) -> DataFrame:
    """Approximate distinct candidates per team and UTC event day (HyperLogLog).

    The sketch merges map-side, so a long range costs one small shuffle of
    sketches per (team, day) instead of a shuffle of every candidate id.  A
    group with few candidates has a sketch of a few bytes; the largest has
    2**log_registers registers and a standard error of 0.8 % at 14.
    """
    rows = extract.explode_candidates(events, "team_id", dates.event_day().alias("event_day"))
    cand = F.col("rec.candidate_id")
    return (rows.where(cand.isNotNull() & (cand != ""))
            .groupBy("team_id", "event_day")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(cand, log_registers)).cast("double").alias("approx_candidates")))


def approx_position_quantiles(activity: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile rank of good fits per model version."""
    q = F.percentile_approx("ranking_position", [0.5, 0.9], accuracy)
    return (activity.where(classify.is_good_fit() & F.col("ranking_position").isNotNull())
            .groupBy("model_version")
            .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
            .select("model_version", "n_rows", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90")))


def _per_candidate(activity: DataFrame, *aggs: Column) -> DataFrame:
    return activity.groupBy("candidate_id").agg(*aggs)


def good_fit_rate_by_title(activity: DataFrame, profiles: DataFrame) -> DataFrame:
    """Impressions, good fits and good-fit rate per normalised current title.

    Activity is first reduced to one row per candidate, then joined to the
    profile titles (a left join: candidates without a profile fall under a
    NULL title), then summed per title.
    """
    a = F.col("action")
    per_cand = _per_candidate(
        activity.where(F.col("search_id").isNotNull()),
        F.count_if(a == "impression").alias("impressions"),
        F.count_if(a.endswith("good_fit")).alias("good_fits"))
    titles = profiles.select(F.col("uid").alias("candidate_id"),
                             profile_json.normalized_title().alias("title"))
    return (per_cand.join(titles, "candidate_id", "left")
            .groupBy("title")
            .agg(F.sum("impressions").alias("impressions"), F.sum("good_fits").alias("good_fits"))
            .withColumn("good_fit_rate", _rate("good_fits", "impressions")))


def missing_profiles(activity: DataFrame, profiles: DataFrame) -> DataFrame:
    """Candidates with activity but no profile, with their activity volume."""
    per_cand = _per_candidate(
        activity.where(F.col("candidate_id").isNotNull() & (F.col("candidate_id") != "")),
        F.count(F.lit(1)).alias("activity_rows"), F.max("timestamp").alias("last_seen"))
    return per_cand.join(profiles.select(F.col("uid").alias("candidate_id")), "candidate_id", "left_anti")


def verdict_conflicts(activity: DataFrame) -> DataFrame:
    """(recruiter, candidate) pairs judged both good fit and not a fit."""
    a = F.col("action")
    good, bad = a.endswith("good_fit"), a.endswith("not_a_fit")
    return (activity.where(F.col("user_id").isNotNull() & F.col("candidate_id").isNotNull()
                           & (good | bad))
            .groupBy("user_id", "candidate_id")
            .agg(F.count_if(good).alias("good_rows"), F.count_if(bad).alias("bad_rows"),
                 F.count_distinct("search_id").alias("searches"))
            .where((F.col("good_rows") > 0) & (F.col("bad_rows") > 0)))


def candidate_profile_completeness(activity: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per team and week: distinct candidates shown, and how many have usable profiles.

    A candidate counts once per (team, week) in which it had an impression
    (UTC week starting Monday).  The shown set is reduced to distinct
    (team, week, candidate) before it meets the profiles, whose attributes are
    computed once per profile.
    """
    cand = F.col("candidate_id")
    shown = (activity.where((F.col("action") == "impression") & cand.isNotNull() & (cand != ""))
             .select("team_id",
                     dates.week_start(dates.event_day()).alias("week"),
                     "candidate_id")
             .where(F.col("week").isNotNull())
             .distinct())
    doc = F.col("oridata")
    attrs = profiles.select(
        F.col("uid").alias("candidate_id"),
        F.lit(True).alias("has_profile"),
        profile_json.normalized_title().isNotNull().alias("has_title"),
        (F.coalesce(F.json_array_length(F.get_json_object(doc, "$.basic.skills")), F.lit(0)) > 0)
        .alias("has_skills"),
        (F.coalesce(F.json_array_length(F.get_json_object(doc, "$.experience")), F.lit(0)) > 0)
        .alias("has_experience"))
    joined = shown.join(attrs, "candidate_id", "left")
    complete = F.coalesce(F.col("has_title") & F.col("has_skills") & F.col("has_experience"), F.lit(False))
    return (joined.groupBy("team_id", "week")
            .agg(F.count(F.lit(1)).alias("shown_candidates"),
                 F.count_if(F.col("has_profile")).alias("with_profile"),
                 F.count_if(F.col("has_title")).alias("with_title"),
                 F.count_if(F.col("has_skills")).alias("with_skills"),
                 F.count_if(F.col("has_experience")).alias("with_experience"),
                 F.count_if(complete).alias("complete"))
            .withColumn("complete_share", F.col("complete") / F.col("shown_candidates")))


# ---- The same results as DuckDB statements over the stored tables (for tests) ---

_GF = "action IN ('good_fit', 'bulk_move_good_fit')"
_EVENT_DAY = "(DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER))"
_STORED_DAY = "make_date(year, month, day)"

EVENT_TYPE_COUNTS_SQL = """
SELECT type, count(*) AS n_events FROM tracking_events
GROUP BY type ORDER BY n_events DESC, type ASC NULLS FIRST"""

DAY_COVERAGE_SQL = f"""
WITH b AS (SELECT min({_STORED_DAY}) AS lo, max({_STORED_DAY}) AS hi FROM tracking_events),
spine AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
c AS (SELECT {_STORED_DAY} AS day, count(*) AS n FROM tracking_events GROUP BY 1)
SELECT spine.day, CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows, coalesce(c.n, 0) > 0 AS present
FROM spine LEFT JOIN c USING (day)"""

DUPLICATE_EVENTS_SQL = f"""
SELECT event_id, count(*) AS copies, count(DISTINCT {_STORED_DAY}) AS storage_days
FROM tracking_events GROUP BY event_id HAVING count(*) > 1"""

LATE_EVENTS_SQL = f"""
SELECT event_id, {_EVENT_DAY} AS event_day, {_STORED_DAY} AS stored_day,
       CAST({_STORED_DAY} - {_EVENT_DAY} AS INTEGER) AS days_late
FROM tracking_events WHERE {_STORED_DAY} > {_EVENT_DAY}"""

TEAM_DAILY_USAGE_SQL = f"""
SELECT team_id, {_EVENT_DAY} AS event_day, count(DISTINCT event_id) AS events,
       count(DISTINCT user_id) AS users, count(DISTINCT payload.sourcing.sourcing_search_id) AS searches,
       count(DISTINCT event_id) FILTER (WHERE event_name = 'ai_sourcing_task') AS tasks
FROM tracking_events GROUP BY ALL"""

USER_ENGAGEMENT_FUNNEL_SQL = """
SELECT user_id, count(DISTINCT search_id) AS searches,
       count(*) FILTER (WHERE action = 'impression') AS impressions,
       count(*) FILTER (WHERE starts_with(action, 'click_')) AS clicks,
       count(*) FILTER (WHERE suffix(action, 'good_fit')) AS good_fits,
       count(*) FILTER (WHERE suffix(action, 'not_a_fit')) AS not_fits,
       count(*) FILTER (WHERE action = 'contacted') AS contacted
FROM stored_activity GROUP BY user_id"""

CANDIDATE_EXPOSURE_SQL = """
SELECT candidate_id, count(*) FILTER (WHERE action = 'impression') AS impressions,
       count(DISTINCT user_id) FILTER (WHERE action = 'impression') AS users,
       count(*) FILTER (WHERE suffix(action, 'good_fit')) AS good_fits,
       count(*) FILTER (WHERE suffix(action, 'not_a_fit')) AS not_fits,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM stored_activity WHERE candidate_id IS NOT NULL AND candidate_id <> '' GROUP BY candidate_id"""

CLICK_THROUGH_BY_POSITION_SQL = """
SELECT ranking_position, count(*) FILTER (WHERE action = 'impression') AS impressions,
       count(*) FILTER (WHERE starts_with(action, 'click_')) AS clicks,
       CASE WHEN count(*) FILTER (WHERE action = 'impression') > 0 THEN
         count(*) FILTER (WHERE starts_with(action, 'click_')) / count(*) FILTER (WHERE action = 'impression')
       END AS ctr
FROM stored_activity WHERE search_id IS NOT NULL GROUP BY ranking_position"""

RECALL_SOURCE_QUALITY_SQL = f"""
WITH g AS (
  SELECT recall_source, count(*) FILTER (WHERE action = 'impression') AS impressions,
         count(*) FILTER (WHERE starts_with(action, 'click_')) AS clicks,
         count(*) FILTER (WHERE {_GF}) AS good_fits
  FROM stored_activity WHERE search_id IS NOT NULL GROUP BY recall_source)
SELECT *, CASE WHEN impressions > 0 THEN clicks / impressions END AS click_rate,
       CASE WHEN impressions > 0 THEN good_fits / impressions END AS good_fit_rate FROM g"""

IMPRESSION_STAY_TIME_SQL = f"""
SELECT rank_version, count(*) AS impressions, CAST(sum(stay_time) AS BIGINT) AS total_stay_time,
       sum(stay_time) / count(*) AS mean_stay_time, max(stay_time) AS max_stay_time
FROM ({extract.EXTRACT_IMPRESSIONS_SQL}) GROUP BY rank_version"""

# Exact distinct counts; the approximate job must stay within its error bound of these.
EXACT_DISTINCT_CANDIDATES_SQL = f"""
SELECT team_id, event_day, CAST(count(DISTINCT cid) AS DOUBLE) AS approx_candidates FROM (
  SELECT team_id, {_EVENT_DAY} AS event_day, unnest(payload.candidate_records).candidate_id AS cid
  FROM tracking_events) WHERE cid IS NOT NULL AND cid <> '' GROUP BY ALL"""

GOOD_FIT_RATE_BY_TITLE_SQL = f"""
WITH t AS (SELECT uid, {profile_json.NORMALIZED_TITLE_SQL.format(d='oridata')} AS title FROM profiles),
g AS (
  SELECT t.title, count(*) FILTER (WHERE action = 'impression') AS impressions,
         count(*) FILTER (WHERE suffix(action, 'good_fit')) AS good_fits
  FROM stored_activity a LEFT JOIN t ON a.candidate_id = t.uid
  WHERE a.search_id IS NOT NULL GROUP BY t.title)
SELECT *, CASE WHEN impressions > 0 THEN good_fits / impressions END AS good_fit_rate FROM g"""

MISSING_PROFILES_SQL = """
SELECT candidate_id, count(*) AS activity_rows, max(timestamp) AS last_seen
FROM stored_activity
WHERE candidate_id IS NOT NULL AND candidate_id <> '' AND candidate_id NOT IN (SELECT uid FROM profiles)
GROUP BY candidate_id"""

VERDICT_CONFLICTS_SQL = """
SELECT user_id, candidate_id, count(*) FILTER (WHERE suffix(action, 'good_fit')) AS good_rows,
       count(*) FILTER (WHERE suffix(action, 'not_a_fit')) AS bad_rows,
       count(DISTINCT search_id) AS searches
FROM stored_activity
WHERE user_id IS NOT NULL AND candidate_id IS NOT NULL
  AND (suffix(action, 'good_fit') OR suffix(action, 'not_a_fit'))
GROUP BY user_id, candidate_id HAVING good_rows > 0 AND bad_rows > 0"""

CANDIDATE_PROFILE_COMPLETENESS_SQL = f"""
WITH shown AS (
  SELECT DISTINCT team_id, CAST(date_trunc('week', DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER))
         AS DATE) AS week, candidate_id
  FROM stored_activity
  WHERE action = 'impression' AND candidate_id IS NOT NULL AND candidate_id <> '' AND timestamp IS NOT NULL),
attrs AS (
  SELECT uid, {profile_json.NORMALIZED_TITLE_SQL.format(d='oridata')} IS NOT NULL AS has_title,
         coalesce(json_array_length(json_extract({profile_json.VALID_OBJECT_SQL.format(d='oridata')},
                  '$.basic.skills')), 0) > 0 AS has_skills,
         coalesce(json_array_length(json_extract({profile_json.VALID_OBJECT_SQL.format(d='oridata')},
                  '$.experience')), 0) > 0 AS has_experience
  FROM profiles)
SELECT team_id, week, count(*) AS shown_candidates, count(a.uid) AS with_profile,
       count(*) FILTER (WHERE has_title) AS with_title, count(*) FILTER (WHERE has_skills) AS with_skills,
       count(*) FILTER (WHERE has_experience) AS with_experience,
       count(*) FILTER (WHERE has_title AND has_skills AND has_experience) AS complete,
       count(*) FILTER (WHERE has_title AND has_skills AND has_experience) / count(*) AS complete_share
FROM shown LEFT JOIN attrs a ON a.uid = shown.candidate_id
GROUP BY team_id, week"""
