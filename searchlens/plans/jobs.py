"""Batch jobs that write their results: backfills, day merges, snapshots, quarantines.

Each job plans its whole range as one Spark job and commits it with one
write, instead of looping over days on the driver.  Outputs are replaced
with Spark's overwrite commit (whole dataset, or dynamic per-partition), so
a re-run after a failure leaves exactly what a clean run leaves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens import schemas
from searchlens.functions import dates, rank_info
from searchlens.operators import extract
from searchlens.plans import activity as activity_plan
from searchlens.plans import api_log, metrics, profiles as profile_plan
from searchlens.session import checkpoint_root
from searchlens.sources import catalog, sinks, tables

DAY = schemas.STORAGE_DAY_COLUMNS


def _write_empty_days(spark: SparkSession, template: DataFrame, root: str,
                      days: list[dt.date]) -> None:
    """Replace the given day folders with an empty dataset of the output schema."""
    empty = spark.createDataFrame([], template.drop(*DAY).schema)
    for day in days:
        sinks.replace_day(empty, root, day)


def activity_backfill(events: DataFrame, out_path: str, start: dt.date | str | None = None,
                      end: dt.date | str | None = None) -> DataFrame:
    """Build activity for each stored day start..end and replace those day partitions.

    Without a start it processes yesterday (UTC), without an end the start alone.

    Task matches stay within one storage day.  Days without input are left
    alone; a day with input but no qualifying rows gets an empty partition.
    Returns the processed days' rows read back from the output.
    """
    start = dates.as_date(start or dates.default_run_day())
    end = dates.as_date(end or start)
    in_range = tables.scan_days(events, start, end)
    result = activity_plan.user_activity_by_day(in_range)
    # one small aggregate over the range: which days have input, and which of
    # those yield activity (bounded by the calendar, not by the data)
    day_flags = (in_range.groupBy(dates.storage_day().alias("day"))
                 .agg(F.bool_or(activity_plan.qualifies()).alias("active"))
                 .collect())
    input_days = sorted(r["day"] for r in day_flags)
    active = {r["day"] for r in day_flags if r["active"]}
    if active:
        sinks.write_day_partitions(result, out_path, sorted(active))
    _write_empty_days(events.sparkSession, result, out_path,
                      [d for d in input_days if d not in active])
    return read_days(events.sparkSession, out_path, input_days, result)


def read_days(spark: SparkSession, path: str, days: list[dt.date], template: DataFrame) -> DataFrame:
    """Rows of the given storage days from a day-partitioned output."""
    if not days:
        return spark.createDataFrame([], template.schema)
    lo, hi = min(days), max(days)
    return (spark.read.schema(template.schema).parquet(path)
            .where(dates.day_range_filter(lo, hi) & dates.storage_day().isin(days)))


def metrics_for_range(activity: DataFrame, out_path: str, start: dt.date | str,
                      end: dt.date | str, summary_path: str | None = None) -> DataFrame:
    """Search metrics over stored days start..end, replacing the metrics output.

    The summary of the same input is written next to it (``summary_path``,
    default ``<out_path>_summary``).  Returns the written table read back.
    """
    rows = tables.scan_days(activity, start, end)
    per_search = metrics.per_search(rows)
    # the per-search table feeds both outputs; checkpoint it into the shared
    # folder so the activity is scanned and shuffled once for both writes
    spark = activity.sparkSession
    checkpoint_root(spark)
    per_search = per_search.checkpoint(eager=True)
    table = metrics.metrics_from_per_search(per_search).select(*schemas.METRICS_COLUMNS)
    sinks.write_replace(table, out_path)
    sinks.write_replace(per_search.agg(*metrics._summary_aggs()), summary_path or out_path + "_summary")
    return spark.read.parquet(out_path)


def merge_api_log_job(log: DataFrame, out_path: str, day: dt.date | str | None = None,
                      key: str = "requestId") -> DataFrame:
    """Merge one storage day's API halves and replace that day's merged folder.

    Without a day it takes the UTC date of 23 hours ago.
    """
    day = dates.as_date(day or dates.default_run_day(hours_back=23))
    merged = api_log.merge_api_log(log, day, key)
    folder = sinks.replace_day(merged.drop(*DAY), out_path, day)
    back = log.sparkSession.read.parquet(folder)
    return back.select(*[F.lit(getattr(day, c)).cast("int").alias(c) if c in DAY else F.col(c)
                         for c in merged.columns])


def unmatched_api_halves_job(log: DataFrame, quarantine_path: str, day: dt.date | str,
                             key: str = "requestId") -> DataFrame:
    """Write a day's unpairable rows to the quarantine folder for that day."""
    day = dates.as_date(day)
    rows = api_log.unmatched_api_halves(log, day, key)
    folder = sinks.replace_day(rows, quarantine_path, day)
    return log.sparkSession.read.parquet(folder)


def rank_info_quarantine(events: DataFrame) -> DataFrame:
    """Candidate records whose rank info is missing, not a JSON object, or has no integer rank."""
    rows = extract.explode_candidates(events, "event_id", *DAY)
    rows = rows.select("*", rank_info.parse(F.col("rec.candidate_rank_info")).alias("_ri"))
    return (rows.select("event_id", F.col("rec.candidate_id").alias("candidate_id"),
                        F.col("rec.candidate_rank_info").alias("candidate_rank_info"),
                        rank_info.quarantine_reason(F.col("rec.candidate_rank_info"), F.col("_ri"))
                        .alias("reason"), *DAY)
            .where(F.col("reason").isNotNull()))


def rank_info_quarantine_job(events: DataFrame, quarantine_path: str) -> DataFrame:
    """Replace the quarantine with the records found now, partitioned by storage day."""
    found = rank_info_quarantine(events)
    sinks.write_replace(sinks.padded_days(found), quarantine_path, partition_by=DAY)
    return events.sparkSession.read.schema(found.schema).parquet(quarantine_path).select(
        "event_id", "candidate_id", "candidate_rank_info", "reason", *DAY)


def profile_json_validation_job(profiles: DataFrame, quarantine_path: str) -> DataFrame:
    """Write the profiles with a document problem to the quarantine location."""
    sinks.write_replace(profile_plan.profile_json_validation(profiles), quarantine_path)
    return profiles.sparkSession.read.parquet(quarantine_path)


def profile_snapshot(profiles: DataFrame, path: str) -> DataFrame:
    """Replace the snapshot location with all profiles; returns it read back."""
    sinks.write_replace(profiles.select("uid", "oridata"), path)
    return profiles.sparkSession.read.parquet(path)


def profile_table_sync(profiles: DataFrame, table: str, location: str) -> DataFrame:
    """Keep an external Snappy Parquet catalog table in step with the profiles.

    The table is created only if absent (an existing definition is kept),
    then its whole content is overwritten.  Returns the table read back.
    """
    spark = profiles.sparkSession
    catalog.ensure_external_parquet_table(spark, table, "uid STRING, oridata STRING", location)
    catalog.insert_overwrite(spark, table, profiles.select("uid", "oridata"))
    spark.catalog.refreshTable(table)
    return spark.table(table)


def profile_upsert_job(profiles: DataFrame, cells: DataFrame, out_path: str) -> DataFrame:
    """Merge the latest cell writes into the profiles, written to a new location."""
    merged = profile_plan.profile_upsert(profiles, profile_plan.latest_profile_writes(cells))
    sinks.write_replace(merged, out_path)
    return profiles.sparkSession.read.parquet(out_path)


# ---- The same results as DuckDB statements over the stored tables (for tests) ---

RANK_INFO_QUARANTINE_SQL = f"""
WITH rec AS (SELECT event_id, year, month, day, unnest(payload.candidate_records) AS c FROM tracking_events),
p AS (SELECT *, {rank_info.RANK_OBJECT_SQL.format(r='c.candidate_rank_info')} AS j FROM rec)
SELECT * FROM (
  SELECT event_id, c.candidate_id AS candidate_id, c.candidate_rank_info AS candidate_rank_info,
         CASE WHEN c.candidate_rank_info IS NULL THEN 'missing' WHEN j IS NULL THEN 'invalid_json'
              WHEN json_type(j, '$.searchSample') IN ('UBIGINT', 'BIGINT') THEN NULL ELSE 'bad_rank' END AS reason,
         year, month, day
  FROM p) WHERE reason IS NOT NULL"""
