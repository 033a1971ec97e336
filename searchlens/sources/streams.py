"""Streaming scans of the stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from searchlens.sources.tables import table_path


def stream_parquet(spark: SparkSession, path: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder (or a single local Parquet file) read as a stream.

    A streaming file source watches a folder; a single file is served by
    watching its folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        folder, name = os.path.split(os.path.abspath(path))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def stream_table(spark: SparkSession, root: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_parquet(spark, table_path(root, name), schema, max_files_per_trigger)
