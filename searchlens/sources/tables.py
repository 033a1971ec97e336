"""Scans of the stored tables.

A table root is a folder holding one Parquet dataset per table, named
``<table>.parquet`` (a file or a folder of part files, optionally
partitioned by ``year=/month=/day=``).  Readers take the root as an argument.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchlens import schemas
from searchlens.functions import dates


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet dataset; with a schema only those columns are decoded."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    return scan_parquet(spark, table_path(root, name), schema)


def read_events(spark: SparkSession, root: str) -> DataFrame:
    """Tracking events with the declared nested schema (merging off)."""
    return read_table(spark, root, "tracking_events", schemas.EVENT_SCHEMA)


def read_activity(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stored_activity", schemas.STORED_ACTIVITY_SCHEMA)


def read_profiles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "profiles", schemas.PROFILE_SCHEMA)


def read_profile_cells(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "profile_cells", schemas.PROFILE_CELL_SCHEMA)


def read_api_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_log", schemas.API_LOG_SCHEMA)


def read_search_calls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_calls", schemas.SEARCH_CALL_SCHEMA)


def read_ranking_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ranking_log", schemas.RANKING_LOG_SCHEMA)


def scan_days(df: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Rows stored on days start..end inclusive, read as one table.

    Days without data simply contribute nothing; a range with no data gives
    an empty DataFrame with the table's columns.  start after end raises.
    """
    return df.where(dates.day_range_filter(dates.as_date(start), dates.as_date(end)))


def scan_day(df: DataFrame, day: dt.date | str) -> DataFrame:
    return df.where(dates.day_filter(dates.as_date(day)))


def partition_coverage(df: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """For each calendar day start..end: rows stored under it and whether any exist.

    The day spine is generated by Spark (``sequence`` of dates), and the
    per-day counts come from an aggregate over the partition columns only,
    so the scan reads no data columns.
    """
    start, end = dates.as_date(start), dates.as_date(end)
    if start > end:
        raise ValueError(f"start day {start} is after end day {end}")
    spark = df.sparkSession
    spine = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("day"))
    counts = (scan_days(df, start, end)
              .groupBy(dates.storage_day().alias("day"))
              .agg(F.count(F.lit(1)).alias("n_rows")))
    return (spine.join(counts, "day", "left")
            .select("day", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))
            .withColumn("present", F.col("n_rows") > 0))


def stored_days(df: DataFrame) -> DataFrame:
    """Distinct storage days present in a table, as DATE column ``day``."""
    return df.select(dates.storage_day().alias("day")).distinct()


def scan_keyed(cells: DataFrame, mapping: dict[str, tuple[str, str]], key_name: str = "row_key") -> DataFrame:
    """A wide-column cell table exposed as columns.

    ``cells`` has ``row_key, family, qualifier, value, version``; ``mapping``
    names each output column's (family, qualifier).  Each column takes its
    latest cell (highest version; ties to the greatest value, NULL lowest).
    One row per row key, whatever cells it has.
    """
    def latest(family: str, qualifier: str, alias: str):
        hit = (F.col("family") == family) & (F.col("qualifier") == qualifier)
        return F.max(F.when(hit, F.struct("version", "value")))["value"].alias(alias)

    return cells.groupBy(F.col("row_key").alias(key_name)).agg(
        *[latest(fam, qual, col) for col, (fam, qual) in mapping.items()])


def sql_over_view(df: DataFrame, view: str, query: str, args: dict | None = None) -> DataFrame:
    """Register ``df`` as a temporary view and run parameterised SQL over it."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(query, args=args or {})
