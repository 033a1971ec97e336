"""Writers: whole-dataset replacement and day-partition replacement."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens import schemas


def write_replace(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  compression: str = "snappy") -> None:
    """Replace a whole Parquet dataset with ``df`` (Spark's overwrite commit)."""
    writer = (df.write.mode("overwrite").option("compression", compression)
              .option("partitionOverwriteMode", "static"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def padded_days(df: DataFrame) -> DataFrame:
    """Month and day as two digits, as their folders are named: ``month=03/day=05``."""
    return df.withColumns({c: F.lpad(F.col(c).cast("string"), 2, "0") for c in ("month", "day")})


def write_day_partitions(df: DataFrame, path: str, days: list[dt.date]) -> None:
    """Replace exactly the day partitions present in ``df``, which are among ``days``; other days stay.

    Uses dynamic partition overwrite, so a re-run after a failure rewrites
    the same partitions and leaves the output as a single clean run would.
    Rows are brought together by day first, large days in several tasks, so
    that the number of files follows the data.
    """
    (padded_days(df).hint("rebalance", *schemas.STORAGE_DAY_COLUMNS).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*schemas.STORAGE_DAY_COLUMNS)
       .parquet(path))
    for day in days:
        _empty_unpadded(df, path, day)


def replace_day(df: DataFrame, path: str, day: dt.date) -> str:
    """Replace one day's folder with ``df``, which has no day columns; returns the folder."""
    folder = f"{path.rstrip('/')}/year={day.year}/month={day.month:02d}/day={day.day:02d}"
    write_replace(df, folder)
    _empty_unpadded(df, path, day)
    return folder


def _empty_unpadded(df: DataFrame, path: str, day: dt.date) -> None:
    """Replace the day's rows in a folder named without zeros, if there is one, with none."""
    if day.month > 9 and day.day > 9:
        return
    spark, folder = df.sparkSession, f"{path.rstrip('/')}/year={day.year}/month={day.month}/day={day.day}"
    empty = spark.createDataFrame([], df.drop(*schemas.STORAGE_DAY_COLUMNS).schema)
    try:
        spark.read.schema(empty.schema).parquet(folder)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return
        raise
    write_replace(empty, folder)
