"""What was known about a candidate when a search began.

Each search looks up its candidates' history as it stood just before its own
start, so no later outcome can leak into a ranking model's features.  The
lookup is a running count over each candidate's history and searches in order
of time.  It is cut into days: a candidate whom everyone sees is counted day
by day on many tasks, and only the days' totals are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COUNTS = ["earlier_impressions", "earlier_clicks", "earlier_good_fits", "earlier_not_fits"]


def point_in_time_features(activity: DataFrame) -> DataFrame:
    """Features and label of each search and candidate, from rows strictly before the search's start.

    Rows without a candidate take no part, and equal rows count once.  The
    history holds rows without a search too.  A search without any timestamp
    has no start and finds no history.  The label comes from the pair's own
    rows: 4 for a good fit, 1 for not a fit, 3 for a click, else 2.

    Equal rows are found by a digest of their JSON text, so only the columns
    used here are shuffled.  Searches and history go to their candidate and
    day in one exchange, which the running counts and the days' totals both
    read.
    """
    a = F.col("action")
    kinds = [a == "impression", a.startswith("click"), a.endswith("good_fit"), a.endswith("not_a_fit")]
    good, bad, clicked = (F.bool_or(kinds[k]) for k in (2, 3, 1))
    rows = activity.where("candidate_id <> ''")
    starts = rows.groupBy("search_id").agg(F.min("timestamp").alias("at"))
    searched = rows.select("search_id", "candidate_id", "action").join(starts, "search_id")
    digest = F.unhex(F.sha2(F.to_json(F.struct(*activity.columns)), 256))
    history = rows.where("timestamp IS NOT NULL").select("candidate_id", "action", F.col("timestamp").alias("at"), digest.alias("digest"))

    # One row for each search and candidate (no digest) and for each different row of the history (no search).
    # first() of a text makes this a sorted aggregation, whose order the running counts need as well.
    seen = F.col("digest").isNotNull()
    line = (searched.unionByName(history, allowMissingColumns=True).withColumn("day", F.floor(F.col("at") / 86400))
            .repartition("candidate_id", "day").groupBy("candidate_id", "day", "at", "search_id", "digest")
            .agg(F.first("action").alias("action"), F.when(good, 4).when(bad, 1).when(clicked, 3).otherwise(2).alias("label"))
            .select("candidate_id", "day", "at", "search_id", "label", F.when(seen, F.col("at")).alias("seen_at"),
                    *(F.when(seen, kind.cast("int")).alias(name) for kind, name in zip(kinds, COUNTS))))

    # within the day, then all days before it
    earlier = Window.partitionBy("candidate_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    days_before = Window.partitionBy("candidate_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = line.groupBy("candidate_id", "day").agg(*(F.sum(c).alias(c) for c in COUNTS), F.max("seen_at").alias("seen_at"))
    before = days.select(
        "candidate_id", "day", *(F.sum(c).over(days_before).alias(f"{c}_before") for c in COUNTS),
        F.max("seen_at").over(days_before).alias("seen_before")).where("seen_before IS NOT NULL")
    found = line.select("*", *(F.sum(c).over(earlier).alias(f"{c}_today") for c in COUNTS), F.max("seen_at").over(earlier).alias("seen_today"))
    found = found.where("search_id IS NOT NULL").join(before, ["candidate_id", "day"], "left")
    return found.select(
        "search_id", "candidate_id", F.col("at").alias("started_at"),
        *((F.coalesce(f"{c}_today", F.lit(0)) + F.coalesce(f"{c}_before", F.lit(0))).alias(c) for c in COUNTS),
        (F.col("at") - F.coalesce("seen_today", "seen_before")).cast("long").alias("seconds_since_seen"), "label")


# ---- The same result as a DuckDB statement over the stored tables (for tests) ---

POINT_IN_TIME_FEATURES_SQL = """
WITH r AS (SELECT DISTINCT * FROM stored_activity WHERE candidate_id <> ''),
s AS (SELECT search_id, min(timestamp) AS started_at FROM r WHERE search_id IS NOT NULL GROUP BY search_id),
p AS (SELECT search_id, candidate_id,
             CASE WHEN bool_or(suffix(action, 'good_fit')) THEN 4 WHEN bool_or(suffix(action, 'not_a_fit')) THEN 1
                  WHEN bool_or(starts_with(action, 'click')) THEN 3 ELSE 2 END AS label
      FROM r WHERE search_id IS NOT NULL GROUP BY ALL)
SELECT p.search_id, p.candidate_id, s.started_at,
       count(*) FILTER (WHERE h.action = 'impression') AS earlier_impressions,
       count(*) FILTER (WHERE starts_with(h.action, 'click')) AS earlier_clicks,
       count(*) FILTER (WHERE suffix(h.action, 'good_fit')) AS earlier_good_fits,
       count(*) FILTER (WHERE suffix(h.action, 'not_a_fit')) AS earlier_not_fits,
       CAST(s.started_at - max(h.timestamp) AS BIGINT) AS seconds_since_seen, p.label
FROM p JOIN s USING (search_id) LEFT JOIN r h ON h.candidate_id = p.candidate_id AND h.timestamp < s.started_at
GROUP BY p.search_id, p.candidate_id, s.started_at, p.label"""
