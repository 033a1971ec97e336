"""Sessions of searches: how a recruiter's searches follow each other in time.

Time is cut into slices as long as the longest pause within a session.  Two
events in one slice are always close enough to belong together, so a session
is a run of slices, and only a slice's first and last moment matter.  However
busy a user is, their events are aggregated slice by slice on many tasks, and
what is put in order is a small row for each slice with any events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlens.functions import classify

PAUSE_SECONDS = 1800


def search_sessions(events: DataFrame, pause: int = PAUSE_SECONDS) -> DataFrame:
    """One row per session: a user's searches without a pause of more than ``pause`` seconds.

    A search is engaged if anything beyond an impression happened in it.
    Searches follow each other by their first event in the session, then by
    id.  One that isn't engaged was reformulated if another search follows,
    and abandoned if it is the last.  A search that goes on after a pause
    counts in both sessions.  Events without a user or search take no part.
    """
    action = classify.action()
    searches = (events.select("user_id", F.col("payload.sourcing.sourcing_search_id").alias("search_id"), "timestamp",
                              F.coalesce(action != "impression", F.lit(False)).alias("engaged"))
                .where(F.col("user_id").isNotNull() & F.col("search_id").isNotNull() & F.col("timestamp").isNotNull())
                .groupBy("user_id", F.floor(F.col("timestamp") / pause).alias("slice"), "search_id")
                .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.bool_or("engaged").alias("engaged")))
    by_time = Window.partitionBy("user_id").orderBy("slice")
    starts = F.when(F.coalesce(F.col("first") - F.lag("last").over(by_time) > pause, F.lit(True)), F.col("first"))
    sessions = (searches.groupBy("user_id", "slice").agg(F.min("first").alias("first"), F.max("last").alias("last"))
                .withColumn("starts", starts).select("user_id", "slice", F.max("starts").over(by_time).alias("started_at")))
    in_session = (searches.join(sessions, ["user_id", "slice"]).groupBy("user_id", "started_at", "search_id")
                  .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.bool_or("engaged").alias("engaged")))
    last = F.max(F.struct("first", "search_id", "engaged"))["engaged"]
    return (in_session.groupBy("user_id", "started_at")
            .agg(F.max("last").alias("ended_at"), F.count("*").alias("searches"), F.count_if("engaged").alias("engaged_searches"),
                 (~last).alias("abandoned"))
            .select("user_id", "started_at", "ended_at", "searches", "engaged_searches",
                    (F.col("searches") - F.col("engaged_searches") - F.col("abandoned").cast("long")).alias("reformulated_searches"), "abandoned"))


# ---- The same result as a DuckDB statement over the stored tables (for tests) ---

SEARCH_SESSIONS_SQL = f"""
WITH ev AS (
  SELECT user_id, payload.sourcing.sourcing_search_id AS search_id, timestamp AS ts,
         coalesce(({classify.ACTION_SQL}) <> 'impression', false) AS engaged
  FROM tracking_events WHERE user_id IS NOT NULL AND payload.sourcing.sourcing_search_id IS NOT NULL),
marked AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > {PAUSE_SECONDS}, true) AS new FROM ev),
numbered AS (SELECT *, sum(new::int) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS session FROM marked),
s AS (SELECT user_id, session, search_id, min(ts) AS a, max(ts) AS b, bool_or(engaged) AS engaged FROM numbered GROUP BY ALL),
o AS (SELECT *, lead(search_id) OVER (PARTITION BY user_id, session ORDER BY a, search_id) IS NULL AS is_last FROM s)
SELECT user_id, min(a) AS started_at, max(b) AS ended_at, count(*) AS searches, count(*) FILTER (WHERE engaged) AS engaged_searches,
       count(*) FILTER (WHERE NOT engaged AND NOT is_last) AS reformulated_searches, bool_or(is_last AND NOT engaged) AS abandoned
FROM o GROUP BY user_id, session"""
