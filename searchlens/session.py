"""Session helpers: a tuned SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job relies on.  They are only applied when the cluster has
# not set them already, so a deployment keeps control of its own values.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.parquet.mergeSchema": "false",
    "spark.ui.enabled": "false",
    # streaming state lives in RocksDB (off-heap, spills to local disk) and is
    # checkpointed incrementally, so per-search state can outgrow memory
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(app_name: str = "searchlens", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return the active session, creating one with the defaults above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {} if SparkSession.getActiveSession() else DEFAULT_CONF  # a running session keeps its own values
    for key, value in {**defaults, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    # jobs that cut lineage use DataFrame.checkpoint, which needs the context's
    # checkpoint folder; take it from spark.checkpoint.dir when one is named
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(named)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, streaming progress and scratch tables.

    ``spark.checkpoint.dir`` names it on a cluster.  When a session names
    none, a folder below the session's warehouse location (the storage the
    deployment configured for tables) is used and registered as the
    context's checkpoint folder, so ``DataFrame.checkpoint`` works too.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        path = warehouse.rstrip("/") + "/_searchlens_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Where the registered jobs write their outputs.

    ``spark.searchlens.output.dir`` wins; otherwise a folder next to the
    checkpoints in the shared checkpoint folder is used.
    """
    path = spark.conf.get("spark.searchlens.output.dir", None)
    return (path or checkpoint_root(spark) + "/searchlens-output").rstrip("/")


def folder_tag(path: str) -> str:
    """A short stable tag for an input path, used to keep outputs apart."""
    import hashlib

    full = path if "://" in path else os.path.abspath(path)
    return hashlib.sha1(full.rstrip("/").encode()).hexdigest()[:10]
