"""Declared schemas of the stored tables.

Reading with a declared schema keeps scans narrow (only these nested fields
are decoded), makes reads independent of Parquet footer inference and lets a
streaming source start without sampling files.
"""

from pyspark.sql import types as T

CANDIDATE_RECORD = T.StructType([
    T.StructField("candidate_id", T.StringType()),
    T.StructField("candidate_rank_info", T.StringType()),
])

PAYLOAD = T.StructType([
    T.StructField("candidate_records", T.ArrayType(CANDIDATE_RECORD)),
    T.StructField("project", T.StructType([T.StructField("project_id", T.StringType())])),
    T.StructField("sourcing", T.StructType([
        T.StructField("sourcing_search_id", T.StringType()),
        T.StructField("sourcing_from", T.StringType()),
        T.StructField("sourcing_filters", T.StructType([T.StructField("member0", T.StringType())])),
    ])),
    T.StructField("impression", T.StructType([T.StructField("stay_time", T.LongType())])),
])

# Raw UI events: one row per delivered event, stored by arrival day.
EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("payload", PAYLOAD),
    T.StructField("team_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("inner_text", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("module", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("timestamp", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
])

# The flat activity table, in stored column order.
ACTIVITY_COLUMNS = [
    "search_id", "team_id", "project_id", "user_id", "event_id", "candidate_id",
    "fe_position", "ranking_position", "action", "action_page", "page_category",
    "model_version", "recall_source", "experiment_type", "timestamp", "search_version",
]

ACTIVITY_SCHEMA = T.StructType([
    T.StructField(name, T.IntegerType() if name in (
        "fe_position", "ranking_position", "recall_source", "timestamp") else T.StringType())
    for name in ACTIVITY_COLUMNS
])

STORAGE_DAY_COLUMNS = ["year", "month", "day"]

STORED_ACTIVITY_SCHEMA = T.StructType(
    ACTIVITY_SCHEMA.fields + [T.StructField(c, T.IntegerType()) for c in STORAGE_DAY_COLUMNS])

PROFILE_SCHEMA = T.StructType([
    T.StructField("uid", T.StringType()),
    T.StructField("oridata", T.StringType()),
])

PROFILE_CELL_SCHEMA = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("version", T.LongType()),
])

API_LOG_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("requestId", T.StringType()),
    T.StructField("ddTraceId", T.StringType()),
    T.StructField("requestBody", T.StringType()),
    T.StructField("requestResp", T.StringType()),
    T.StructField("service", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("latency_ms", T.IntegerType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
])

# Which search an API call served.
SEARCH_CALL_SCHEMA = T.StructType([
    T.StructField("requestId", T.StringType()),
    T.StructField("search_id", T.StringType()),
])

# Candidates as ranked for a search, with the ranking model's features and the outcome.
RANKING_LOG_SCHEMA = T.StructType([
    T.StructField("search_id", T.StringType()),
    T.StructField("candidate_id", T.StringType()),
    T.StructField("served_at", T.IntegerType()),
    T.StructField("ranking_position", T.IntegerType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("title_match", T.DoubleType()),
    T.StructField("skill_overlap", T.DoubleType()),
    T.StructField("years_gap", T.IntegerType()),
    T.StructField("reply_rate", T.DoubleType()),
    T.StructField("profile_age_days", T.IntegerType()),
    T.StructField("is_clicked", T.BooleanType()),
    T.StructField("is_good_fit", T.BooleanType()),
])

# Search-quality table produced by the metrics job.
METRICS_COLUMNS = [
    "search_id", "project_id", "count", "gf25_cnt", "gf50_cnt", "gf_cnt",
    "gf25_cnt_valid", "gf25_cnt_ratio", "gf50_cnt_valid", "gf50_cnt_ratio", "gf_cnt_valid",
]
