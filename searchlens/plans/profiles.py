"""Profile store access: lookups, joins to activity, cell-store reads, merges.

The store is any DataFrame of ``(uid, oridata)`` with one row per uid; the
wide-column form is a DataFrame of cells ``(row_key, family, qualifier,
value, version)``.  Lookups for a set of ids are semi-joins, never an id list
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchlens.functions import profile_json
from searchlens.operators import extract
from searchlens.operators.joins import left_join_spreading_nulls
from searchlens.sources import tables


def profile_by_title(profiles: DataFrame, title: str) -> DataFrame:
    """Profiles whose current position title equals ``title`` exactly."""
    return (profiles.select("uid", profile_json.position_title_text().alias("position_title"), "oridata")
            .where(F.col("position_title") == F.lit(title)))


def profile_multi_get(profiles: DataFrame, ids: Iterable[str] | DataFrame) -> DataFrame:
    """Profiles of the given candidate ids, with their current position title.

    ``ids`` is either a DataFrame whose first column holds the ids or a
    driver-side list.  Spark plans the semi-join by size in both cases.
    """
    if isinstance(ids, DataFrame):
        keys = ids.select(F.col(ids.columns[0]).alias("uid"))
    else:
        spark = profiles.sparkSession
        schema = T.StructType([T.StructField("uid", T.StringType())])
        distinct = list(dict.fromkeys(ids))
        keys = spark.createDataFrame([(i,) for i in distinct], schema)
    return (profiles.join(keys, "uid", "left_semi")
            .select("uid", profile_json.position_title_text().alias("position_title"), "oridata"))


def candidate_basic_profiles(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """The ``basic`` section of every profile whose candidate appears in the events."""
    ids = (extract.explode_candidates(events)
           .select(F.col("rec.candidate_id").alias("uid"))
           .where(F.col("uid").isNotNull())
           .distinct())
    return (profiles.join(ids, "uid", "left_semi")
            .select(F.col("uid").alias("candidate_id"),
                    profile_json.basic_section().alias("profile")))


def seen_candidate_profiles(activity: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each seen candidate with a profile: smallest search id and the document."""
    seen = (activity.where(F.col("candidate_id").isNotNull())
            .groupBy("candidate_id").agg(F.min("search_id").alias("search_id")))
    prof = profiles.select(F.col("uid").alias("candidate_id"), "oridata")
    return seen.join(prof, "candidate_id", "inner").select("search_id", "candidate_id", "oridata")


def window_candidates(activity: DataFrame, lo: int, hi: int) -> DataFrame:
    """Distinct candidate ids with activity at lo <= timestamp <= hi (epoch seconds)."""
    return activity.where(F.col("timestamp").between(lo, hi)).select("candidate_id").distinct()


def window_candidate_profiles(activity: DataFrame, profiles: DataFrame, lo: int, hi: int) -> DataFrame:
    """Profile documents of the candidates active in the window (semi-join)."""
    active = (activity.where(F.col("timestamp").between(lo, hi) & F.col("candidate_id").isNotNull())
              .select(F.col("candidate_id").alias("uid")).distinct())
    return (profiles.join(active, "uid", "left_semi")
            .select(F.col("uid").alias("candidate_id"), "oridata"))


def activity_profile_lookup(activity: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every activity row's candidate with its profile document (NULL if none)."""
    prof = profiles.select(F.col("uid").alias("candidate_id"), "oridata")
    spread = F.xxhash64("event_id", "search_id", "user_id", "timestamp", "action")
    rows = activity.select("candidate_id", spread.alias("_spread"))
    return (left_join_spreading_nulls(rows, prof, "candidate_id", F.col("_spread"))
            .select("candidate_id", "oridata"))


def profile_cells_latest(cells: DataFrame, data_cell: tuple[str, str] = ("f1", "data"),
                         name_cell: tuple[str, str] = ("f1", "name")) -> DataFrame:
    """The wide-column store as columns: latest document and name per row key.

    Latest is the highest version; ties go to the greatest value, a NULL value
    ranking lowest.  ``max`` of a (version, value) struct encodes exactly that
    order and aggregates map-side, so a row key with many versions costs no
    more shuffle than one with a single cell.
    """
    return tables.scan_keyed(cells, {"oridata": data_cell, "name": name_cell}, key_name="uid")


def profile_upsert(profiles: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of (uid, oridata) into the store: batch rows win, others stay."""
    batch = batch.select("uid", "oridata")
    return (profiles.select("uid", "oridata").join(batch.select("uid"), "uid", "left_anti")
            .unionByName(batch))


def latest_profile_writes(cells: DataFrame) -> DataFrame:
    """Upsert batch from the cell store: latest non-NULL documents."""
    return profile_cells_latest(cells).where(F.col("oridata").isNotNull()).select("uid", "oridata")


def profile_json_validation(profiles: DataFrame) -> DataFrame:
    """Profiles whose document is NULL, not a JSON object, or lacks ``basic``."""
    return (profiles.select("uid", profile_json.problem().alias("reason"))
            .where(F.col("reason").isNotNull()))


def profile_title_counts(profiles: DataFrame) -> DataFrame:
    """Profiles per normalised current title (NULL title its own group)."""
    return (profiles.groupBy(profile_json.normalized_title().alias("title"))
            .agg(F.count(F.lit(1)).alias("n_profiles")))


# ---- The same results as DuckDB statements over the stored tables (for tests) ---

_TITLE = profile_json.TITLE_TEXT_SQL.format(d="oridata")
_NORM_TITLE = profile_json.NORMALIZED_TITLE_SQL.format(d="oridata")

# The title the registered title lookup searches for: the most frequent one.
MOST_COMMON_TITLE_SQL = f"""
SELECT t FROM (SELECT {_TITLE} AS t FROM profiles) WHERE t IS NOT NULL
GROUP BY t ORDER BY count(*) DESC, t ASC LIMIT 1"""

PROFILE_BY_TITLE_SQL = f"""
SELECT uid, {_TITLE} AS position_title, oridata FROM profiles
WHERE {_TITLE} = ({MOST_COMMON_TITLE_SQL})"""

PROFILE_MULTI_GET_SQL = f"""
SELECT uid, {_TITLE} AS position_title, oridata FROM profiles
WHERE uid IN (SELECT row_key FROM profile_cells)"""

CANDIDATE_BASIC_PROFILES_SQL = f"""
SELECT uid AS candidate_id, {profile_json.BASIC_SECTION_SQL.format(d='oridata')} AS profile
FROM profiles WHERE uid IN (
  SELECT c.candidate_id FROM (SELECT unnest(payload.candidate_records) AS c FROM tracking_events))"""

SEEN_CANDIDATE_PROFILES_SQL = """
SELECT min(a.search_id) AS search_id, a.candidate_id, p.oridata
FROM stored_activity a JOIN profiles p ON a.candidate_id = p.uid
GROUP BY a.candidate_id, p.oridata"""

# Window of the registered window jobs: the last 7 days of activity.
ACTIVITY_WINDOW_SQL = """
SELECT max(timestamp) - 7 * 86400 + 1 AS lo, max(timestamp) AS hi FROM stored_activity"""

WINDOW_CANDIDATES_SQL = f"""
SELECT DISTINCT candidate_id FROM stored_activity, ({ACTIVITY_WINDOW_SQL}) w
WHERE timestamp BETWEEN w.lo AND w.hi"""

WINDOW_CANDIDATE_PROFILES_SQL = f"""
SELECT DISTINCT p.uid AS candidate_id, p.oridata
FROM ({WINDOW_CANDIDATES_SQL}) c JOIN profiles p ON p.uid = c.candidate_id"""

ACTIVITY_PROFILE_LOOKUP_SQL = """
SELECT a.candidate_id, p.oridata FROM stored_activity a LEFT JOIN profiles p ON a.candidate_id = p.uid"""


def _latest_cell_sql(family: str, qualifier: str) -> str:
    return f"""SELECT row_key, value FROM (
  SELECT row_key, value, row_number() OVER (
    PARTITION BY row_key ORDER BY version DESC, value DESC NULLS LAST) AS rn
  FROM profile_cells WHERE family = '{family}' AND qualifier = '{qualifier}') WHERE rn = 1"""


PROFILE_CELLS_LATEST_SQL = f"""
SELECT k.row_key AS uid, d.value AS oridata, n.value AS name
FROM (SELECT DISTINCT row_key FROM profile_cells) k
LEFT JOIN ({_latest_cell_sql('f1', 'data')}) d ON d.row_key = k.row_key
LEFT JOIN ({_latest_cell_sql('f1', 'name')}) n ON n.row_key = k.row_key"""

PROFILE_UPSERT_SQL = f"""
WITH batch AS (SELECT uid, oridata FROM ({PROFILE_CELLS_LATEST_SQL}) WHERE oridata IS NOT NULL)
SELECT uid, oridata FROM profiles WHERE uid NOT IN (SELECT uid FROM batch)
UNION ALL SELECT uid, oridata FROM batch"""

PROFILE_SNAPSHOT_SQL = "SELECT uid, oridata FROM profiles"

PROFILE_JSON_VALIDATION_SQL = f"""
SELECT uid, reason FROM (SELECT uid, {profile_json.PROBLEM_SQL.format(d='oridata')} AS reason FROM profiles)
WHERE reason IS NOT NULL"""

PROFILE_TITLE_COUNTS_SQL = f"""
SELECT title, count(*) AS n_profiles FROM (SELECT {_NORM_TITLE} AS title FROM profiles) GROUP BY title"""
