"""Search-quality metrics over activity rows.

All metrics of a search come from one conditional aggregation grouped by
search (partial aggregation before the shuffle), instead of one aggregate
and one join per count.  The per-search table is small compared with the
activity it summarises, so everything after it is cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens import schemas
from searchlens.functions import classify, dates, rank_info
from searchlens.operators.extract import TASK_EVENT

VALID_MIN_IMPRESSIONS = 3
CUTOFFS = (25, 50)


def _flag(c: Column) -> Column:
    return F.when(c > 0, F.lit(1)).otherwise(F.lit(0))


def _capped(c: Column, k: int) -> Column:
    return F.least(F.coalesce(c, F.lit(0)).cast("double") / F.lit(float(k)), F.lit(1.0))


def per_search(activity: DataFrame, keys: list[str] | None = None,
               min_impressions: int = VALID_MIN_IMPRESSIONS) -> DataFrame:
    """One row per (keys, search): counts, validity and the set of its projects.

    Rows with a NULL search are dropped.  Counts are of rows, so repeated
    rows count each time.  The rows are first reduced to plain counts per
    project, so only that small table meets the project lists.  These wrap
    each id in a struct so that a NULL project is kept as a value.
    """
    keys = keys or []
    gf = classify.is_good_fit()
    rank = F.col("ranking_position")
    return (activity.where(F.col("search_id").isNotNull())
            .groupBy(*keys, "search_id", "project_id")
            .agg(F.count(F.lit(1)).alias("count"),
                 F.count_if(F.col("action") == "impression").alias("impressions"),
                 F.count_if(gf & (rank <= 25)).alias("gf25_cnt"),
                 F.count_if(gf & (rank <= 50)).alias("gf50_cnt"),
                 F.count_if(gf).alias("gf_cnt"))
            .groupBy(*keys, "search_id")
            .agg(*(F.sum(c).alias(c) for c in ("count", "impressions", "gf25_cnt", "gf50_cnt", "gf_cnt")),
                 F.collect_list(F.struct("project_id")).alias("projects"))
            .withColumn("valid", F.col("impressions") >= min_impressions))


def _metric_columns() -> list[Column]:
    return [
        "search_id", "project_id", "count", "gf25_cnt", "gf50_cnt", "gf_cnt",
        _flag(F.col("gf25_cnt")).alias("gf25_cnt_valid"),
        _capped(F.col("gf25_cnt"), 25).alias("gf25_cnt_ratio"),
        _flag(F.col("gf50_cnt")).alias("gf50_cnt_valid"),
        _capped(F.col("gf50_cnt"), 50).alias("gf50_cnt_ratio"),
        _flag(F.col("gf_cnt")).alias("gf_cnt_valid"),
    ]


def metrics_from_per_search(searches: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Expand valid searches to one row per (search, project) with flags and ratios."""
    keys = keys or []
    rows = searches.where("valid").select(
        *keys, "search_id", "count", "gf25_cnt", "gf50_cnt", "gf_cnt",
        F.explode("projects").alias("p"))
    return rows.select(*keys, *[F.col("p.project_id").alias("project_id")
                                if isinstance(c, str) and c == "project_id" else c
                                for c in _metric_columns()])


def search_metrics(activity: DataFrame) -> DataFrame:
    """Search-quality table: one row per valid search and project.

    The counts are per search and repeat on each of the search's project rows.
    """
    return metrics_from_per_search(per_search(activity)).select(*schemas.METRICS_COLUMNS)


def _summary_aggs(grain: str = "project") -> list[Column]:
    if grain not in ("project", "search"):
        raise ValueError("grain must be 'project' or 'search'")
    valid = F.col("valid")
    n_proj = F.when(valid, F.size("projects") if grain == "project" else F.lit(1))
    valid_cnt = F.count_if(valid)

    def hit_rate(cnt: str) -> Column:
        hits = F.coalesce(F.sum(F.when(F.col(cnt) > 0, n_proj)), F.lit(0))
        return F.try_divide(hits.cast("double"), valid_cnt)

    def mean_ratio(cnt: str, k: int) -> Column:
        return F.try_divide(F.sum(n_proj * _capped(F.col(cnt), k)), F.sum(n_proj).cast("double"))

    return [
        F.count(F.lit(1)).alias("search_total_cnt"),
        valid_cnt.alias("search_valid_cnt"),
        hit_rate("gf_cnt").alias("gf_ratio"),
        hit_rate("gf25_cnt").alias("gf25_ratio"),
        hit_rate("gf50_cnt").alias("gf50_ratio"),
        mean_ratio("gf25_cnt", 25).alias("gf25_cnt_ratio_avg"),
        mean_ratio("gf50_cnt", 50).alias("gf50_cnt_ratio_avg"),
    ]


SUMMARY_COLUMNS = ["search_total_cnt", "search_valid_cnt", "gf_ratio", "gf25_ratio",
                   "gf50_ratio", "gf25_cnt_ratio_avg", "gf50_cnt_ratio_avg"]


def search_metrics_summary(activity: DataFrame, grain: str = "project") -> DataFrame:
    """The seven headline numbers, in one row.

    Hit rates count metric rows (one per valid search and project) and divide
    by valid searches, so a search with several projects counts once per
    project and a rate can exceed 1 (the product's definition).  With
    ``grain="search"`` every valid search counts once, so rates stay within
    [0, 1].  With no valid search the ratios are NULL.
    """
    return per_search(activity).agg(*_summary_aggs(grain))


def daily_search_quality(activity: DataFrame) -> DataFrame:
    """The headline numbers per storage day, each day judged on its own rows."""
    with_day = activity.withColumn("_day", dates.storage_day())
    judged = per_search(with_day, keys=["_day"]).groupBy("_day").agg(*_summary_aggs())
    # a day whose rows all lack a search id still has a row
    days = with_day.select(F.col("_day").alias("day")).distinct()
    counts = ["search_total_cnt", "search_valid_cnt"]
    return (days.join(judged, F.col("day").eqNullSafe(F.col("_day")), "left")
            .select("day", *[F.coalesce(c, F.lit(0)).alias(c) if c in counts else c for c in SUMMARY_COLUMNS]))


def good_fits_at_k(activity: DataFrame, k: int) -> DataFrame:
    """Good fits per valid search within the top k ranks; k <= 0 means no cut-off."""
    gf = classify.is_good_fit()
    in_top = gf & (F.col("ranking_position") <= k) if k > 0 else gf
    searches = (activity.where(F.col("search_id").isNotNull())
                .groupBy("search_id")
                .agg(F.count_if(F.col("action") == "impression").alias("impressions"),
                     F.count_if(in_top).alias("gf_cnt"))
                .where(F.col("impressions") >= VALID_MIN_IMPRESSIONS))
    ratio = _capped(F.col("gf_cnt"), k) if k > 0 else F.lit(None).cast("double")
    return searches.select("search_id", "gf_cnt", _flag(F.col("gf_cnt")).alias("gf_cnt_valid"),
                           ratio.alias("gf_cnt_ratio"))


def quality_by(activity: DataFrame, dimension: str) -> DataFrame:
    """Impressions, good fits and good-fit rate per value of ``dimension``.

    Only rows of valid searches (judged over the whole input) count.  The
    rows are first reduced to one per (search, value) with partial
    aggregation; validity is then a window over that small table, so the
    activity itself is shuffled once.
    """
    gf = classify.is_good_fit()
    pre = (activity.where(F.col("search_id").isNotNull())
           .groupBy("search_id", dimension)
           .agg(F.count_if(F.col("action") == "impression").alias("impressions"),
                F.count_if(gf).alias("good_fits"),
                F.count_if(gf & (F.col("ranking_position") <= 25)).alias("good_fits_at_25")))
    search_imps = F.sum("impressions").over(Window.partitionBy("search_id"))
    valid = (pre.withColumn("_search_imps", search_imps)
             .where(F.col("_search_imps") >= VALID_MIN_IMPRESSIONS))
    return (valid.groupBy(dimension)
            .agg(F.count(F.lit(1)).alias("searches"),
                 F.sum("impressions").alias("impressions"),
                 F.sum("good_fits").alias("good_fits"),
                 F.sum("good_fits_at_25").alias("good_fits_at_25"))
            .withColumn("good_fit_rate",
                        F.try_divide(F.col("good_fits").cast("double"), F.col("impressions"))))


def search_ndcg_at_k(activity: DataFrame, k: int) -> DataFrame:
    """Normalised discounted cumulative gain at k per search, grades 1..4.

    Each (search, candidate) gets its best rank (>= 1) and a grade; the ideal
    DCG needs the gains sorted, but grades take only four values, so it is
    computed from the per-grade counts with a k-bounded sum instead of a
    sort of the search's candidates.
    """
    if k <= 0:
        raise ValueError("k must be a positive integer")
    a = F.col("action")
    pairs = (activity.where(F.col("search_id").isNotNull() & F.col("candidate_id").isNotNull())
             .groupBy("search_id", "candidate_id")
             .agg(F.min(F.when(F.col("ranking_position") >= 1, F.col("ranking_position"))).alias("rank"),
                  F.bool_or(a.endswith("good_fit")).alias("good"),
                  F.bool_or(a.endswith("not_a_fit")).alias("bad"),
                  F.bool_or(a.startswith("click")).alias("click"))
             .where(F.col("rank").isNotNull())
             .withColumn("label", F.when(F.col("good"), 4).when(F.col("bad"), 1)
                         .when(F.col("click"), 3).otherwise(2)))
    gain = F.pow(F.lit(2.0), F.col("label") - 1) - 1
    per = (pairs.groupBy("search_id")
           .agg(F.count(F.lit(1)).alias("ranked_candidates"),
                F.coalesce(F.sum(F.when(F.col("rank") <= k, gain / F.log2(F.col("rank") + 1))),
                           F.lit(0.0)).alias("dcg"),
                F.count_if(F.col("label") == 4).alias("c4"),
                F.count_if(F.col("label") == 3).alias("c3"),
                F.count_if(F.col("label") == 2).alias("c2")))
    ideal_gain = F.expr(
        "aggregate(sequence(1, least({k}, ranked_candidates)), 0D, (acc, i) -> acc + "
        "(CASE WHEN i <= c4 THEN 7D WHEN i <= c4 + c3 THEN 3D WHEN i <= c4 + c3 + c2 THEN 1D "
        "ELSE 0D END) / log2(i + 1))".format(k=int(k)))
    return per.select("search_id", "ranked_candidates", "dcg",
                      F.try_divide(F.col("dcg"), F.when(ideal_gain > 0, ideal_gain)).alias("ndcg"))


# ---- metrics straight from events -------------------------------------------------
#
# Tagging activity with its search's task events repeats each row once per
# task (once when there is none) and changes nothing else a metric reads, so
# every count of a search is its untagged count times max(n_tasks, 1), and
# its project set is unchanged.  Aggregating untagged rows per search and
# joining per-search task counts therefore gives exactly the metrics of the
# tagged table without materialising or joining the row-level copies.  The
# same per-search state is what the continuous metrics job keeps.

def _metric_items(events: DataFrame) -> DataFrame:
    """Per event: one item per activity row it yields, plus one if it is a search task."""
    ev = events.select(
        F.col("payload.sourcing.sourcing_search_id").alias("search_id"),
        classify.project_id().alias("project_id"),
        classify.action().alias("action"),
        classify.action_page().alias("action_page"),
        classify.page_category().alias("page_category"),
        (F.col("event_name") == TASK_EVENT).alias("is_task"),
        F.col("payload.candidate_records").alias("records"))
    item = "struct<is_row:int,rank_info:string>"
    none = F.array_repeat(F.lit(None).cast(item), 0)
    rows = F.when(F.col("action").isNotNull() & F.col("action_page").isNotNull()
                  & F.col("page_category").isNotNull(),
                  F.transform("records", lambda r: F.struct(F.lit(1).alias("is_row"),
                                                            r["candidate_rank_info"].alias("rank_info"))))
    task = F.when(F.col("is_task"), F.array(F.struct(F.lit(0).alias("is_row"),
                                                     F.lit(None).cast("string").alias("rank_info"))))
    items = ev.where(F.col("search_id").isNotNull()).select(
        "search_id", "project_id", "action",
        F.explode(F.concat(F.coalesce(rows, none), F.coalesce(task, none))).alias("it"))
    items = items.select("*", rank_info.parse_text(F.col("it.rank_info")).alias("_ri"))
    return items.select("search_id", "project_id", "action", F.col("it.is_row").alias("is_row"),
                        rank_info.rank_lenient(F.col("_ri")).alias("ranking_position"))


SEARCH_STATE_DDL = ("search_id string, rows bigint, imps bigint, gf25 bigint, gf50 bigint, gf bigint, "
                    "tasks bigint, projects array<struct<project_id:string>>")


def search_metrics_from_events(events: DataFrame) -> DataFrame:
    """Search metrics of the activity built from raw events (see the note above)."""
    return metrics_from_state(search_state(events))


def search_state(events: DataFrame) -> DataFrame:
    """Running per-search state: row counts before task multiplication, task count, projects."""
    items = _metric_items(events)
    is_row = F.col("is_row") == 1
    gf = is_row & classify.is_good_fit()
    rank = F.col("ranking_position")
    return items.groupBy("search_id").agg(
        F.count_if(is_row).alias("rows"),
        F.count_if(is_row & (F.col("action") == "impression")).alias("imps"),
        F.count_if(gf & (rank <= 25)).alias("gf25"),
        F.count_if(gf & (rank <= 50)).alias("gf50"),
        F.count_if(gf).alias("gf"),
        F.count_if(~is_row).alias("tasks"),
        F.collect_set(F.when(is_row, F.struct("project_id"))).alias("projects"))


def metrics_from_state(state: DataFrame) -> DataFrame:
    """Search metrics from per-search state.

    Joining activity to its search's n task events repeats every row n times
    (once when there is none), so every count is the state count times
    max(n, 1); the project set is unchanged by the repetition.
    """
    copies = F.greatest(F.col("tasks"), F.lit(1))
    per = state.where(F.col("rows") > 0).select(
        "search_id", "projects",
        (F.col("rows") * copies).alias("count"),
        (F.col("imps") * copies).alias("impressions"),
        (F.col("gf25") * copies).alias("gf25_cnt"),
        (F.col("gf50") * copies).alias("gf50_cnt"),
        (F.col("gf") * copies).alias("gf_cnt"),
    ).withColumn("valid", F.col("impressions") >= VALID_MIN_IMPRESSIONS)
    return metrics_from_per_search(per).select(*schemas.METRICS_COLUMNS)


# ---- The same results as DuckDB statements over the stored tables (for tests) ---

def _per_search_sql(source: str, keys: str = "") -> str:
    """Per-search counts of ``source`` (a table name or a parenthesised query)."""
    return f"""
SELECT {keys} search_id,
       count(*) AS cnt,
       count(*) FILTER (WHERE action = 'impression') AS imps,
       count(*) FILTER (WHERE action IN ('good_fit', 'bulk_move_good_fit') AND ranking_position <= 25) AS gf25,
       count(*) FILTER (WHERE action IN ('good_fit', 'bulk_move_good_fit') AND ranking_position <= 50) AS gf50,
       count(*) FILTER (WHERE action IN ('good_fit', 'bulk_move_good_fit')) AS gf
FROM {source} WHERE search_id IS NOT NULL GROUP BY ALL"""


def search_metrics_sql(source: str = "stored_activity", keys: str = "") -> str:
    """One row per valid (search, project) of ``source``; ``keys`` like 'year, month, '."""
    join_keys = "".join(f"s.{k.strip()} = sp.{k.strip()} AND " for k in keys.split(",") if k.strip())
    key_sel = "".join(f"sp.{k.strip()}, " for k in keys.split(",") if k.strip())
    return f"""
WITH s AS ({_per_search_sql(source, keys)}),
sp AS (SELECT DISTINCT {keys} search_id, project_id FROM {source} WHERE search_id IS NOT NULL)
SELECT {key_sel}sp.search_id, sp.project_id, s.cnt AS count, s.gf25 AS gf25_cnt, s.gf50 AS gf50_cnt,
       s.gf AS gf_cnt,
       CASE WHEN s.gf25 > 0 THEN 1 ELSE 0 END AS gf25_cnt_valid, least(s.gf25 / 25.0, 1.0) AS gf25_cnt_ratio,
       CASE WHEN s.gf50 > 0 THEN 1 ELSE 0 END AS gf50_cnt_valid, least(s.gf50 / 50.0, 1.0) AS gf50_cnt_ratio,
       CASE WHEN s.gf > 0 THEN 1 ELSE 0 END AS gf_cnt_valid
FROM sp JOIN s ON {join_keys}s.search_id = sp.search_id
WHERE s.imps >= 3"""


SEARCH_METRICS_SQL = search_metrics_sql()


def _summary_select(m: str, totals: str, group: str = "") -> str:
    on = f"USING ({group})" if group else "ON TRUE"
    g_sel = f"t.{group}, " if group else ""
    g_by = f"GROUP BY {group}" if group else ""
    return f"""
WITH m AS ({m}),
t AS ({totals}),
agg AS (SELECT {group + ',' if group else ''}
           count(*) FILTER (WHERE gf_cnt_valid = 1) AS h, count(*) FILTER (WHERE gf25_cnt_valid = 1) AS h25,
           count(*) FILTER (WHERE gf50_cnt_valid = 1) AS h50, avg(gf25_cnt_ratio) AS a25,
           avg(gf50_cnt_ratio) AS a50
        FROM m {g_by})
SELECT {g_sel}t.total AS search_total_cnt, t.valid AS search_valid_cnt,
       CASE WHEN t.valid > 0 THEN coalesce(agg.h, 0) / t.valid END AS gf_ratio,
       CASE WHEN t.valid > 0 THEN coalesce(agg.h25, 0) / t.valid END AS gf25_ratio,
       CASE WHEN t.valid > 0 THEN coalesce(agg.h50, 0) / t.valid END AS gf50_ratio,
       agg.a25 AS gf25_cnt_ratio_avg, agg.a50 AS gf50_cnt_ratio_avg
FROM t LEFT JOIN agg {on}"""


SEARCH_METRICS_SUMMARY_SQL = _summary_select(
    SEARCH_METRICS_SQL,
    "SELECT count(DISTINCT search_id) AS total, "
    "(SELECT count(*) FROM (" + _per_search_sql("stored_activity") + ") WHERE imps >= 3) AS valid "
    "FROM stored_activity")

DAILY_SEARCH_QUALITY_SQL = _summary_select(
    search_metrics_sql("(SELECT *, make_date(year, month, day) AS d FROM stored_activity)", "d, "),
    "SELECT d, count(*) AS total, count(*) FILTER (WHERE imps >= 3) AS valid FROM ("
    + _per_search_sql("(SELECT *, make_date(year, month, day) AS d FROM stored_activity)", "d, ")
    + ") GROUP BY d", group="d").replace("SELECT t.d, ", "SELECT t.d AS day, ", 1)


def good_fits_at_k_sql(k: int) -> str:
    cond = f"AND ranking_position <= {k}" if k > 0 else ""
    ratio = f"least(gf_cnt / {float(k)}, 1.0)" if k > 0 else "CAST(NULL AS DOUBLE)"
    return f"""
WITH s AS (
  SELECT search_id, count(*) FILTER (WHERE action = 'impression') AS imps,
         count(*) FILTER (WHERE action IN ('good_fit', 'bulk_move_good_fit') {cond}) AS gf_cnt
  FROM stored_activity WHERE search_id IS NOT NULL GROUP BY search_id)
SELECT search_id, gf_cnt, CASE WHEN gf_cnt > 0 THEN 1 ELSE 0 END AS gf_cnt_valid, {ratio} AS gf_cnt_ratio
FROM s WHERE imps >= 3"""


def quality_by_sql(dimension: str) -> str:
    return f"""
WITH valid AS (
  SELECT search_id FROM stored_activity WHERE search_id IS NOT NULL
  GROUP BY search_id HAVING count(*) FILTER (WHERE action = 'impression') >= 3),
r AS (SELECT * FROM stored_activity WHERE search_id IN (SELECT search_id FROM valid))
SELECT {dimension}, count(DISTINCT search_id) AS searches,
       count(*) FILTER (WHERE action = 'impression') AS impressions,
       count(*) FILTER (WHERE action IN ('good_fit', 'bulk_move_good_fit')) AS good_fits,
       count(*) FILTER (WHERE action IN ('good_fit', 'bulk_move_good_fit') AND ranking_position <= 25)
         AS good_fits_at_25,
       CASE WHEN count(*) FILTER (WHERE action = 'impression') > 0 THEN
         count(*) FILTER (WHERE action IN ('good_fit', 'bulk_move_good_fit'))
         / count(*) FILTER (WHERE action = 'impression') END AS good_fit_rate
FROM r GROUP BY {dimension}"""


QUALITY_BY_MODEL_VERSION_SQL = quality_by_sql("model_version")
QUALITY_BY_SEARCH_VERSION_SQL = quality_by_sql("search_version")
QUALITY_BY_TEAM_SQL = quality_by_sql("team_id")


def search_ndcg_at_k_sql(k: int) -> str:
    """Brute-force statement: sort each search's gains to get the ideal order."""
    return f"""
WITH pairs AS (
  SELECT search_id, candidate_id,
         min(ranking_position) FILTER (WHERE ranking_position >= 1) AS rank,
         CASE WHEN bool_or(suffix(action, 'good_fit')) THEN 4 WHEN bool_or(suffix(action, 'not_a_fit')) THEN 1
              WHEN bool_or(starts_with(action, 'click')) THEN 3 ELSE 2 END AS label
  FROM stored_activity WHERE search_id IS NOT NULL AND candidate_id IS NOT NULL
  GROUP BY search_id, candidate_id),
ranked AS (SELECT *, pow(2, label - 1) - 1 AS gain FROM pairs WHERE rank IS NOT NULL),
ideal AS (SELECT search_id, gain,
                 row_number() OVER (PARTITION BY search_id ORDER BY gain DESC) AS i FROM ranked)
SELECT r.search_id, r.n AS ranked_candidates, r.dcg,
       CASE WHEN coalesce(i.idcg, 0) > 0 THEN r.dcg / i.idcg END AS ndcg
FROM (SELECT search_id, count(*) AS n,
             coalesce(sum(gain / log2(rank + 1)) FILTER (WHERE rank <= {k}), 0.0) AS dcg
      FROM ranked GROUP BY search_id) r
LEFT JOIN (SELECT search_id, sum(gain / log2(i + 1)) AS idcg FROM ideal WHERE i <= {k} GROUP BY search_id) i
USING (search_id)"""
