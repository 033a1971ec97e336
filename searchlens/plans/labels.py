"""Graded learning-to-rank labels from verdicts, clicks and impressions.

Everything a (recruiter, candidate) pair contributes is gathered in one
grouped aggregation: whether it was impressed or clicked, its distinct
(search, verdict) values and its distinct (search, team) values.  The label
rows are then generated from those per-pair sets with ``explode``, so the
activity is shuffled once and no join back to it is needed.  The sets are
bounded by one recruiter's history with one candidate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.functions import labels as L
from searchlens.functions import profile_json

LABEL_COLUMNS = ["user_id", "candidate_id", "search_id", "team_id", "impressed",
                 "is_good_fit", "is_clicked", "label", "empty_id"]


def verdict(action: Column | str = "action") -> Column:
    """True for a good fit, false for not a fit (single or bulk), else NULL."""
    a = F.col(action) if isinstance(action, str) else action
    return F.when(a.endswith("good_fit"), F.lit(True)).when(a.endswith("not_a_fit"), F.lit(False))


def _impressed_row() -> Column:
    a = F.col("action")
    return a.isin("impression", "good_fit", "not_a_fit") | a.startswith("click")


def pair_history(activity: DataFrame) -> DataFrame:
    """One row per impressed (user, candidate) pair with its verdict and search sets."""
    v = verdict()
    return (activity.where(F.col("user_id").isNotNull() & F.col("candidate_id").isNotNull())
            .groupBy("user_id", "candidate_id")
            .agg(F.bool_or(_impressed_row()).alias("impressed"),
                 F.bool_or(F.col("action").startswith("click")).alias("clicked"),
                 F.collect_set(F.when(v.isNotNull(), F.struct(F.col("search_id"), v.alias("v"))))
                 .alias("verdicts"),
                 F.collect_set(F.when(F.col("search_id").isNotNull() & F.col("action").isNotNull(),
                                      F.struct("search_id", "team_id"))).alias("searches"))
            .where(F.col("impressed")))


def _label_rows(rows: DataFrame) -> DataFrame:
    clicked = F.when(F.col("clicked"), F.lit(True))
    return rows.select(
        "user_id", "candidate_id",
        F.col("s.search_id").alias("search_id"), F.col("s.team_id").alias("team_id"),
        F.lit(True).alias("impressed"),
        F.col("vd.v").alias("is_good_fit"),
        clicked.alias("is_clicked"),
        L.relevance_label(F.col("vd.v"), clicked).alias("label"),
        L.shard_key("candidate_id").alias("empty_id"))


def training_labels(activity: DataFrame) -> DataFrame:
    """Labels where each verdict of a pair labels every search the pair appears in."""
    rows = (pair_history(activity)
            .select("user_id", "candidate_id", "clicked", "verdicts", F.explode("searches").alias("s"))
            .select("*", F.explode_outer("verdicts").alias("vd")))
    return _label_rows(rows)


def training_labels_per_search(activity: DataFrame) -> DataFrame:
    """Labels where a verdict only labels the search it was given in."""
    rows = (pair_history(activity)
            .select("user_id", "candidate_id", "clicked", "verdicts", F.explode("searches").alias("s"))
            .select("*", F.explode_outer(F.filter(
                "verdicts", lambda x: x["search_id"] == F.col("s.search_id"))).alias("vd")))
    return _label_rows(rows)


def search_verdicts(activity: DataFrame) -> DataFrame:
    """Distinct (search, user, candidate, verdict) of good-fit and not-a-fit rows."""
    return (activity.select("search_id", "user_id", "candidate_id", verdict().alias("is_good_fit"))
            .where(F.col("is_good_fit").isNotNull())
            .distinct())


def attach_profiles(label_rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join label rows to the candidate's ``basic`` profile section.

    An inner join on the candidate id: rows without a profile are dropped,
    a profile without a usable ``basic`` keeps the row with a NULL profile.
    The profile side is projected to (uid, basic) before the join, and no id
    list is ever collected to the driver.
    """
    prof = profiles.select(F.col("uid").alias("candidate_id"),
                           profile_json.basic_section().alias("profile"))
    return (label_rows.join(prof, "candidate_id", "inner")
            .select("candidate_id", *[c for c in LABEL_COLUMNS if c != "candidate_id"], "profile"))


# ---- The same results as DuckDB statements over the stored tables (for tests) ---

def _labels_sql(source: str, per_search: bool) -> str:
    verdict_join = ("LEFT JOIN ver ON ver.user_id = s.user_id AND ver.candidate_id = s.candidate_id "
                    "AND ver.vsearch = s.search_id" if per_search else
                    "LEFT JOIN ver ON ver.user_id = s.user_id AND ver.candidate_id = s.candidate_id")
    return f"""
WITH a AS (SELECT * FROM {source} WHERE user_id IS NOT NULL AND candidate_id IS NOT NULL),
imp AS (SELECT DISTINCT user_id, candidate_id FROM a
        WHERE action IN ('impression', 'good_fit', 'not_a_fit') OR starts_with(action, 'click')),
clk AS (SELECT DISTINCT user_id, candidate_id FROM a WHERE starts_with(action, 'click')),
ver AS (SELECT DISTINCT user_id, candidate_id, search_id AS vsearch, suffix(action, 'good_fit') AS v
        FROM a WHERE suffix(action, 'good_fit') OR suffix(action, 'not_a_fit')),
srch AS (SELECT DISTINCT user_id, candidate_id, search_id, team_id FROM a
         WHERE search_id IS NOT NULL AND action IS NOT NULL),
s AS (SELECT srch.*, clk.user_id IS NOT NULL AS clicked FROM srch
      JOIN imp ON imp.user_id = srch.user_id AND imp.candidate_id = srch.candidate_id
      LEFT JOIN clk ON clk.user_id = srch.user_id AND clk.candidate_id = srch.candidate_id)
SELECT s.user_id, s.candidate_id, s.search_id, s.team_id, TRUE AS impressed, ver.v AS is_good_fit,
       CASE WHEN s.clicked THEN TRUE END AS is_clicked,
       CASE WHEN ver.v THEN 4 WHEN NOT ver.v THEN 1 WHEN s.clicked THEN 3 ELSE 2 END AS label,
       nullif(right(s.candidate_id, 1), '') AS empty_id
FROM s {verdict_join}"""


TRAINING_LABELS_SQL = _labels_sql("stored_activity", per_search=False)
TRAINING_LABELS_PER_SEARCH_SQL = _labels_sql("stored_activity", per_search=True)

SEARCH_VERDICTS_SQL = """
SELECT DISTINCT search_id, user_id, candidate_id, TRUE AS is_good_fit
FROM stored_activity WHERE suffix(action, 'good_fit')
UNION ALL
SELECT DISTINCT search_id, user_id, candidate_id, FALSE AS is_good_fit
FROM stored_activity WHERE suffix(action, 'not_a_fit')"""


def _training_set_sql() -> str:
    from searchlens.plans.activity import USER_ACTIVITY_SQL
    cols = ", ".join("l." + c for c in LABEL_COLUMNS if c != "candidate_id")
    return f"""
WITH l AS ({_labels_sql("(" + USER_ACTIVITY_SQL + ")", per_search=False)})
SELECT l.candidate_id, {cols}, {profile_json.BASIC_SECTION_SQL.format(d='p.oridata')} AS profile
FROM l JOIN profiles p ON p.uid = l.candidate_id"""


TRAINING_SET_SQL = _training_set_sql()
