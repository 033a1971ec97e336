"""Rebuilding the raw event store: each event once, under the day it happened."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens import schemas
from searchlens.functions import dates
from searchlens.sources import sinks

DAY = schemas.STORAGE_DAY_COLUMNS
NO_DAY = "__HIVE_DEFAULT_PARTITION__"  # how Spark names the folder of a NULL, and reads it back


def unique_events(events: DataFrame) -> DataFrame:
    """Each event once, with the folders of its UTC day as year, month and day, and ``copies``, the number of its deliveries.

    Deliveries are equal in every column but the storage day; NULLs are equal
    to each other.  Whole nested rows are told apart by a digest of their
    JSON text, so that only digests are compared.
    """
    own = [c for c in events.columns if c not in DAY]
    # no NULL in the folders' names: the writer would sort the rows again to replace it
    dated = sinks.padded_days(events.select(*own, *dates.epoch_parts()[:3])).fillna(NO_DAY, ["month", "day"])
    return (dated.groupBy(*DAY, "timestamp", "event_id", F.unhex(F.sha2(F.to_json(F.struct(*own)), 256)).alias("digest"))
            .agg(F.first(F.struct(*own)).alias("event"), F.count("*").alias("copies"))
            .select("event.*", "copies", *DAY))


def store_rows(events: DataFrame) -> DataFrame:
    """The unique events as they are written, each day's in few tasks and large days in several.

    The events are shuffled once, in order of time, and deliveries are merged
    where they meet.  If one event makes up more than a hundredth of the rows,
    its deliveries would crowd one task: then they are merged before the
    shuffle, and a second shuffle brings the days together.
    """
    slots = events.groupBy(F.pmod(F.xxhash64("timestamp", "event_id"), F.lit(1000))).count()
    largest, rows = slots.agg(F.max("count"), F.sum("count")).first()
    if rows and largest > rows / 100:
        return unique_events(events).hint("rebalance", *DAY)
    return unique_events(events.repartitionByRange("timestamp", "event_id"))


def rebuild_event_store(events: DataFrame, path: str) -> DataFrame:
    """Write the unique events to their own store, a folder for each UTC day, and list them.

    The store is replaced as a whole, so a second run leaves equal content.
    ``events`` must not be read from ``path``.  Returns event_id, event_time
    (UTC text), day_folder and copies, read from the new store.
    """
    store = store_rows(events)
    sinks.write_replace(store, path, partition_by=DAY)
    written = events.sparkSession.read.schema(store.schema).parquet(path)
    year, month, day, *clock = (part.cast("string") for part in dates.epoch_parts())
    month, day, *clock = (F.lpad(part, 2, "0") for part in (month, day, *clock))
    year = F.lpad(year, 4, "0")
    return written.select(
        "event_id", F.concat_ws(" ", F.concat_ws("-", year, month, day), F.concat_ws(":", *clock)).alias("event_time"),
        F.concat(F.lit("year="), "year", F.lit("/month="), "month", F.lit("/day="), "day").alias("day_folder"), "copies")


# ---- The same result as a DuckDB statement over the stored tables (for tests) ---

EVENT_STORE_REBUILD_SQL = """
SELECT event_id, strftime(make_timestamp(timestamp * 1000000::BIGINT), '%Y-%m-%d %H:%M:%S') AS event_time,
       strftime(make_timestamp(timestamp * 1000000::BIGINT), 'year=%Y/month=%m/day=%d') AS day_folder, count(*) AS copies
FROM tracking_events
GROUP BY event_id, payload, team_id, user_id, inner_text, event_name, type, module, url, timestamp"""
