"""Pairing the request and response halves of the API log.

Both halves of a call are matched in a single aggregation keyed by
(storage day, call key): each side keeps its row with the smallest log_id
via ``min`` over a struct that starts with the log id.  That aggregation
combines map-side, so retried requests or a hot key collapse before the
shuffle, and no self-join is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens import schemas
from searchlens.plans import metrics
from searchlens.plans.activity import USER_ACTIVITY_SQL
from searchlens.sources import tables

API_COLUMNS = [f.name for f in schemas.API_LOG_SCHEMA.fields]


def is_request():
    return F.col("requestResp") == ""


def is_response():
    return F.col("requestBody") == ""


def pair_halves(log: DataFrame, key: str = "requestId") -> DataFrame:
    """One row per paired call: the response half's columns, then the request's body and key.

    Requests have requestResp = '' and responses requestBody = '' (NULL is
    not ''); a row with both empty is on both sides.  Halves pair only
    within one storage day; NULL keys never pair.
    """
    resp = F.struct(*[F.col(c) for c in API_COLUMNS])
    req = F.struct(F.col("log_id"), F.col("requestBody"), F.col(key).alias("key"))
    per_key = (log.where(F.col(key).isNotNull() & (is_request() | is_response()))
               .groupBy(*schemas.STORAGE_DAY_COLUMNS, F.col(key).alias("_key"))
               .agg(F.min(F.when(is_response(), resp)).alias("resp"),
                    F.min(F.when(is_request(), req)).alias("req"))
               .where(F.col("resp").isNotNull() & F.col("req").isNotNull()))
    return per_key.select(*[F.col("resp")[c].alias(c) for c in API_COLUMNS],
                          F.col("req.requestBody").alias("requestBodyReq"),
                          F.col("req.key").alias(f"{key}Req"))


def merge_api_log(log: DataFrame, day: dt.date | str, key: str = "requestId") -> DataFrame:
    """Merged calls of one storage day."""
    return pair_halves(tables.scan_day(log, day), key)


def merged_log_count(log: DataFrame, day: dt.date | str, key: str = "requestId") -> DataFrame:
    """Number of merged calls of a day, as one row (0 when there are none)."""
    from searchlens.functions.dates import as_date
    halves = (tables.scan_day(log, day).where(F.col(key).isNotNull())
              .groupBy(key).agg(F.bool_or(is_response()).alias("answered"), F.bool_or(is_request()).alias("asked")))
    return halves.agg(F.count_if(F.col("answered") & F.col("asked")).alias("n_calls")).select(
        F.lit(as_date(day)).alias("day"), "n_calls")


def half_kind():
    return (F.when(is_request() & is_response(), F.lit("both"))
            .when(is_request(), F.lit("request"))
            .when(is_response(), F.lit("response"))
            .otherwise(F.lit("neither")))


def unmatched_api_halves(log: DataFrame, day: dt.date | str, key: str = "requestId") -> DataFrame:
    """Rows of a day that cannot be paired, with which half they are.

    Rows with a NULL key are unmatched by definition and are kept apart from
    the keyed path, so the many key-less health checks never meet in one
    join partition.
    """
    rows = tables.scan_day(log, day).select("log_id", key, half_kind().alias("half"), "logged_at")
    keyed = rows.where(F.col(key).isNotNull())
    sides = (keyed.groupBy(key)
             .agg(F.bool_or(F.col("half").isin("request", "both")).alias("has_request"),
                  F.bool_or(F.col("half").isin("response", "both")).alias("has_response")))
    unmatched_keyed = (keyed.join(sides, key, "inner")
                       .where((F.col("half") == "neither")
                              | ((F.col("half") == "request") & ~F.col("has_response"))
                              | ((F.col("half") == "response") & ~F.col("has_request")))
                       .select("log_id", key, "half", "logged_at"))
    return rows.where(F.col(key).isNull()).unionByName(unmatched_keyed)


def search_latency_quality(events: DataFrame, search_calls: DataFrame, log: DataFrame) -> DataFrame:
    """Latency and failures of each valid search's API calls next to its good fits.

    A call's response is the half with the smallest log id over all storage
    days.  Repeated tags count once; a call tagged with two searches belongs
    to both.  Only a call's id, status and latency are shuffled, never bodies.
    """
    responses = (log.where((F.col("requestBody") == "") & F.col("requestId").isNotNull()).groupBy("requestId")
                 .agg(F.min(F.struct("log_id", "status_code", "latency_ms")).alias("response")))
    calls = (search_calls.where("search_id IS NOT NULL").distinct().join(responses, "requestId").groupBy("search_id")
             .agg(F.count("*").alias("calls"), F.count_if(F.col("response.status_code") >= 500).alias("failed_calls"),
                  F.max("response.latency_ms").alias("slowest_ms"), F.avg("response.latency_ms").alias("mean_ms")))
    searches = metrics.search_metrics_from_events(events).select("search_id", "gf25_cnt", "gf_cnt").distinct()
    return searches.join(calls, "search_id", "left").select(
        "search_id", "gf25_cnt", "gf_cnt", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("calls", "failed_calls")), "slowest_ms", "mean_ms")


# ---- The same results as DuckDB statements over the stored tables (for tests) ---

# The day the registered daily jobs process: the latest stored day.
LATEST_DAY_SQL = "SELECT max(make_date(year, month, day)) FROM api_log"


def merge_api_log_sql(key: str = "requestId") -> str:
    return f"""
WITH l AS (SELECT * FROM api_log WHERE make_date(year, month, day) = ({LATEST_DAY_SQL})),
req AS (SELECT * FROM (
  SELECT {key} AS k, requestBody, row_number() OVER (PARTITION BY {key} ORDER BY log_id) AS rn
  FROM l WHERE requestResp = '' AND {key} IS NOT NULL) WHERE rn = 1),
resp AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY log_id) AS rn
  FROM l WHERE requestBody = '' AND {key} IS NOT NULL) WHERE rn = 1)
SELECT resp.*, req.requestBody AS requestBodyReq, req.k AS {key}Req
FROM resp JOIN req ON resp.{key} = req.k"""


MERGE_API_LOG_SQL = merge_api_log_sql("requestId")
MERGE_API_LOG_BY_TRACE_SQL = merge_api_log_sql("ddTraceId")

MERGED_LOG_COUNT_SQL = f"""
SELECT ({LATEST_DAY_SQL}) AS day, (SELECT count(*) FROM ({MERGE_API_LOG_SQL})) AS n_calls"""

UNMATCHED_API_HALVES_SQL = f"""
WITH l AS (
  SELECT *, CASE WHEN requestBody = '' AND requestResp = '' THEN 'both'
                 WHEN requestResp = '' THEN 'request' WHEN requestBody = '' THEN 'response'
                 ELSE 'neither' END AS half
  FROM api_log WHERE make_date(year, month, day) = ({LATEST_DAY_SQL}))
SELECT log_id, requestId, half, logged_at FROM l x
WHERE half = 'neither' OR requestId IS NULL
   OR (half = 'request' AND NOT EXISTS (
         SELECT 1 FROM l y WHERE y.requestId = x.requestId AND y.half IN ('response', 'both')))
   OR (half = 'response' AND NOT EXISTS (
         SELECT 1 FROM l y WHERE y.requestId = x.requestId AND y.half IN ('request', 'both')))"""

# Every storage day merged on its own (what the continuous merge converges to).
MERGE_API_LOG_ALL_DAYS_SQL = """
WITH l AS (SELECT * FROM api_log),
req AS (SELECT * FROM (
  SELECT year AS y, month AS m, day AS d, requestId AS k, requestBody,
         row_number() OVER (PARTITION BY year, month, day, requestId ORDER BY log_id) AS rn
  FROM l WHERE requestResp = '' AND requestId IS NOT NULL) WHERE rn = 1),
resp AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month, day, requestId ORDER BY log_id) AS rn
  FROM l WHERE requestBody = '' AND requestId IS NOT NULL) WHERE rn = 1)
SELECT resp.*, req.requestBody AS requestBodyReq, req.k AS requestIdReq
FROM resp JOIN req ON resp.requestId = req.k AND resp.year = req.y AND resp.month = req.m
  AND resp.day = req.d"""


def api_latency_by_endpoint(log: DataFrame, key: str = "requestId", accuracy: int = 10000) -> DataFrame:
    """Latency and error report per service, endpoint and storage day of the merged calls.

    Calls are the pairs of :func:`pair_halves` (each storage day on its own);
    status and latency come from the response half.  Percentiles are
    approximate (a bounded sketch per group), so a service carrying most of
    the traffic costs no more memory than a quiet one.
    """
    calls = pair_halves(log, key)
    q = F.percentile_approx("latency_ms", [0.5, 0.95], accuracy)
    return (calls.groupBy("service", "endpoint", *schemas.STORAGE_DAY_COLUMNS)
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.count_if(F.col("status_code") >= 500).alias("server_errors"),
                 q.alias("q"), F.max("latency_ms").alias("max_latency_ms"))
            .select("service", "endpoint", F.make_date("year", "month", "day").alias("day"), "calls",
                    "server_errors",
                    F.try_divide(F.col("server_errors").cast("double"), F.col("calls")).alias("error_rate"),
                    F.col("q")[0].alias("p50_latency_ms"), F.col("q")[1].alias("p95_latency_ms"),
                    "max_latency_ms"))

SEARCH_LATENCY_QUALITY_SQL = f"""
WITH m AS (SELECT DISTINCT search_id, gf25_cnt, gf_cnt FROM ({metrics.search_metrics_sql("(" + USER_ACTIVITY_SQL + ")")})),
r AS (SELECT requestId, status_code, latency_ms FROM api_log WHERE requestBody = ''
      QUALIFY row_number() OVER (PARTITION BY requestId ORDER BY log_id) = 1),
c AS (SELECT DISTINCT search_id, requestId FROM search_calls)
SELECT m.search_id, m.gf25_cnt, m.gf_cnt, count(r.requestId) AS calls, count(*) FILTER (WHERE r.status_code >= 500) AS failed_calls,
       max(r.latency_ms) AS slowest_ms, avg(r.latency_ms) AS mean_ms
FROM m LEFT JOIN c USING (search_id) LEFT JOIN r USING (requestId) GROUP BY ALL"""
