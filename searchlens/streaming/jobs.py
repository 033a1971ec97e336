"""Continuous versions of the activity, metrics and API-merge jobs.

All three keep their progress in a checkpoint folder and write through
``foreachBatch`` into folders named by micro-batch id, overwriting that
batch's folder.  A micro-batch that is replayed after a failure therefore
rewrites exactly its own output, so nothing is lost or counted twice, and
the result read from the sink always equals the batch job over every row
processed so far.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from searchlens import schemas
from searchlens.plans import activity, api_log, metrics
from searchlens.streaming import folds

BATCH = "batch_id"

# Version of the state and sink layout of these jobs.  It is part of the
# checkpoint and sink folders, so a release that changes the layout starts
# fresh folders instead of resuming from state it cannot read.
LAYOUT_VERSION = "v3"


@dataclass
class StreamPaths:
    """Where a streaming job keeps its progress and its output."""

    checkpoint: str
    sink: str


def _run(writer, trigger_once: bool) -> StreamingQuery:
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
    return query


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/{BATCH}={batch_id}")


def _committed(spark: SparkSession, folder: str) -> DataFrame | None:
    """The batches written so far, or None before the first commit."""
    try:
        return spark.read.parquet(folder)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


# Update-mode sinks fold a snapshot into ``<sink>/snapshot/upto=<batch>``
# every SNAPSHOT_EVERY micro-batches, so reading the current state costs the
# latest snapshot plus the batches after it, not the whole update history.
SNAPSHOT_EVERY = 32


def _snapshot_dir(sink: str) -> str:
    return f"{sink}/snapshot"


def _current_updates(spark: SparkSession, sink: str) -> DataFrame | None:
    """Latest snapshot (as a low batch id) plus the update batches written after it."""
    updates = _committed(spark, f"{sink}/updates")
    if updates is None:
        return None
    snaps = _committed(spark, _snapshot_dir(sink))
    if snaps is None:
        return updates
    upto = snaps.agg(F.max("upto")).first()[0]
    base = (snaps.where(F.col("upto") == upto).drop("upto")
            .withColumn(BATCH, F.lit(-1).cast("long")).select(*updates.columns))
    return base.unionByName(updates.where(F.col(BATCH) > upto))


def _write_update_batch(df: DataFrame, sink: str, batch_id: int, keys: list[str]) -> None:
    """Append one update batch; every SNAPSHOT_EVERY batches fold the state so far."""
    _write_batch(df, f"{sink}/updates", batch_id)
    if (batch_id + 1) % SNAPSHOT_EVERY == 0:
        spark = df.sparkSession
        state = _latest_per_key(_current_updates(spark, sink), keys)
        state.write.mode("overwrite").parquet(f"{_snapshot_dir(sink)}/upto={batch_id}")


def _latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key written by the highest batch (update-mode compaction).

    A ``max`` over a struct led by the batch id: an aggregation that combines
    map-side, so a key updated in many batches is reduced before the shuffle.
    """
    values = [c for c in df.columns if c not in keys and c != BATCH]
    latest = F.max(F.struct(F.col(BATCH), *[F.col(c) for c in values])).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, *[F.col("_latest")[c].alias(c) for c in values])


# ---- search metrics ----------------------------------------------------------------

def start_search_metrics(events: DataFrame, paths: StreamPaths, trigger_once: bool = True) -> StreamingQuery:
    """Maintain per-search state from an event stream (update mode)."""
    def sink(df: DataFrame, batch_id: int) -> None:
        _write_update_batch(df, paths.sink, batch_id, ["search_id"])

    writer = (metrics.search_state(events).writeStream.outputMode("update")
              .option("checkpointLocation", paths.checkpoint).foreachBatch(sink))
    return _run(writer, trigger_once)


def read_search_metrics(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The current metrics table from the state updates written so far."""
    updates = _current_updates(spark, paths.sink)
    if updates is None:
        updates = spark.createDataFrame([], StructType.fromDDL(metrics.SEARCH_STATE_DDL).add(BATCH, "long"))
    return metrics.metrics_from_state(_latest_per_key(updates, ["search_id"]))


# ---- API merge ------------------------------------------------------------------------

def api_pair_state(log: DataFrame, key: str = "requestId") -> DataFrame:
    """Per (storage day, key): the smallest-log_id response and request halves so far.

    Halves can arrive in any order and at any distance, so no watermark drops
    state; it grows with the number of calls and lives in the state store.
    """
    resp = F.struct(*[F.col(c) for c in api_log.API_COLUMNS])
    req = F.struct(F.col("log_id"), F.col("requestBody"), F.col(key).alias("key"))
    return (log.where(F.col(key).isNotNull() & (api_log.is_request() | api_log.is_response()))
            .groupBy(*schemas.STORAGE_DAY_COLUMNS, F.col(key).alias("_key"))
            .agg(F.min(F.when(api_log.is_response(), resp)).alias("resp"),
                 F.min(F.when(api_log.is_request(), req)).alias("req")))


def start_api_merge(log: DataFrame, paths: StreamPaths, key: str = "requestId",
                    trigger_once: bool = True) -> StreamingQuery:
    def sink(df: DataFrame, batch_id: int) -> None:
        _write_update_batch(df, paths.sink, batch_id, [*schemas.STORAGE_DAY_COLUMNS, "_key"])

    writer = (api_pair_state(log, key).writeStream.outputMode("update")
              .option("checkpointLocation", paths.checkpoint).foreachBatch(sink))
    return _run(writer, trigger_once)


def read_api_merge(spark: SparkSession, paths: StreamPaths, key: str = "requestId") -> DataFrame:
    """Merged calls so far: latest state per (day, key) where both halves are present."""
    updates = _current_updates(spark, paths.sink)
    if updates is None:
        return api_log.pair_halves(spark.createDataFrame([], schemas.API_LOG_SCHEMA), key)
    state = _latest_per_key(updates, [*schemas.STORAGE_DAY_COLUMNS, "_key"])
    return (state.where(F.col("resp").isNotNull() & F.col("req").isNotNull())
            .select(*[F.col("resp")[c].alias(c) for c in api_log.API_COLUMNS],
                    F.col("req.requestBody").alias("requestBodyReq"),
                    F.col("req.key").alias(f"{key}Req")))


# ---- user activity ---------------------------------------------------------------------

TASKS_SCHEMA = "search_id string, search_version string, n_tasks bigint"


def start_user_activity(events: DataFrame, paths: StreamPaths, trigger_once: bool = True) -> StreamingQuery:
    """Maintain the activity table from an event stream.

    Each micro-batch stores its classified rows and its task versions, and
    reads nothing of earlier ones.  Rows meet their search's tasks when the
    table is read, so a task that arrives after its activity still tags every
    row once.  The number of batches done is written last, in two places by
    turns, so readers always find a whole batch.
    """
    def sink(df: DataFrame, batch_id: int) -> None:
        folds.write_batch(activity.classified_rows(df), f"{paths.sink}/rows", batch_id)
        folds.write_batch(activity.task_versions(df), f"{paths.sink}/tasks", batch_id)
        done = df.sparkSession.range(1).select(F.lit(batch_id + 1).cast("long").alias("batches"))
        done.write.mode("overwrite").parquet(f"{paths.sink}/done/turn={batch_id % 2}")

    writer = events.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(sink)
    return _run(writer, trigger_once)


def read_user_activity(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Activity so far, tagged with the search modes of all tasks so far."""
    done = _committed(spark, f"{paths.sink}/done")
    batches = done and done.agg(F.max("batches")).first()[0]
    if not batches:
        return spark.createDataFrame([], schemas.ACTIVITY_SCHEMA)
    columns = [f for f in schemas.ACTIVITY_SCHEMA if f.name != "search_version"]
    rows = folds.read_batches(spark, f"{paths.sink}/rows", StructType(columns), batches)
    tasks = (folds.read_batches(spark, f"{paths.sink}/tasks", TASKS_SCHEMA, batches)
             .groupBy("search_id", "search_version").agg(F.sum("n_tasks").alias("n_tasks")))
    return activity.tag_search_version(rows, tasks, [])
