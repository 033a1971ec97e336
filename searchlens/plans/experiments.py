"""Comparing ranking experiments by the quality of their searches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.functions import classify
from searchlens.plans.metrics import VALID_MIN_IMPRESSIONS, search_metrics_sql

# Half the width of a 95 % confidence interval, in standard errors.
Z_95 = 1.96


def experiment_readout(activity: DataFrame) -> DataFrame:
    """For each two experiment types, the difference in mean capped precision at 25 with its 95 % confidence interval.

    Valid searches count once each, under the one type found on their rows;
    searches with no type or several are left out.  Count, mean and variance
    of a type merge from partial ones, so a type with most of the searches is
    no burden.  A type with a single search has no variance, so its intervals
    are NULL.
    """
    good = classify.is_good_fit() & (F.col("ranking_position") <= 25)
    searches = (activity.where("search_id IS NOT NULL").groupBy("search_id")
                .agg(F.count_if(F.col("action") == "impression").alias("impressions"), F.count_if(good).alias("good_fits"),
                     F.min("experiment_type").alias("type"), F.max("experiment_type").alias("other_type"))
                .where((F.col("impressions") >= VALID_MIN_IMPRESSIONS) & (F.col("type") == F.col("other_type"))))
    ratio = F.least(F.col("good_fits") / 25, F.lit(1.0))
    types = searches.groupBy("type").agg(F.count("*").alias("n"), F.avg(ratio).alias("mean"), F.var_samp(ratio).alias("variance"))
    # one small row for each type: pair each with those after it
    listed = types.agg(F.array_sort(F.collect_list(F.struct("type", "n", "mean", "variance"))).alias("types"))
    pairs = (listed.select("types", F.posexplode("types").alias("k", "a"))
             .select("a", F.explode(F.slice("types", F.col("k") + 2, F.size("types"))).alias("b")))
    error = F.when((F.col("a.n") > 1) & (F.col("b.n") > 1), Z_95 * F.sqrt(F.col("a.variance") / F.col("a.n") + F.col("b.variance") / F.col("b.n")))
    difference = F.col("b.mean") - F.col("a.mean")
    return pairs.select(
        F.col("a.type").alias("type_a"), F.col("b.type").alias("type_b"), F.col("a.n").alias("searches_a"), F.col("b.n").alias("searches_b"),
        F.col("a.mean").alias("mean_a"), F.col("b.mean").alias("mean_b"), difference.alias("difference"),
        (difference - error).alias("ci_low"), (difference + error).alias("ci_high"))


# ---- The same result as a DuckDB statement over the stored tables (for tests) ---

EXPERIMENT_READOUT_SQL = f"""
WITH m AS (SELECT DISTINCT search_id, gf25_cnt_ratio AS ratio FROM ({search_metrics_sql()})),
t AS (SELECT search_id, min(experiment_type) AS type FROM stored_activity WHERE search_id IS NOT NULL
      GROUP BY search_id HAVING count(DISTINCT experiment_type) = 1),
g AS (SELECT type, count(*) AS n, avg(ratio) AS mean, var_samp(ratio) AS v FROM m JOIN t USING (search_id) GROUP BY type)
SELECT a.type AS type_a, b.type AS type_b, a.n AS searches_a, b.n AS searches_b, a.mean AS mean_a, b.mean AS mean_b,
       b.mean - a.mean AS difference, b.mean - a.mean - {Z_95} * sqrt(a.v / a.n + b.v / b.n) AS ci_low,
       b.mean - a.mean + {Z_95} * sqrt(a.v / a.n + b.v / b.n) AS ci_high
FROM g a JOIN g b ON a.type < b.type"""
