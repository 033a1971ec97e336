"""Learning from what the ranking service served: a ranking model, its test on later searches, and the pull of high ranks.

The model learns the order of candidates within a search: its examples are
differences between two candidates of one search, of whom one did better.
Each candidate meets a few others, not all, so the examples grow with the log.

Recruiters look at high ranks more often, so what they click there says less.
The share of candidates they look at, by rank, is estimated with the
candidates' own merits by expectation-maximisation: a reaction needs a
candidate who was looked at and deserved it.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.functions.labels import gain, relevance_label
from searchlens.session import checkpoint_root
from searchlens.sources import sinks

HELD_OUT_SECONDS = 7 * 86400
# Other candidates of the search that each one is compared with in training.
PARTNERS = 6
FEATURES = ["title_match", "skill_overlap", "years_gap", "reply_rate", "profile_age_days"]
# Steps of the expectation-maximisation; the shares settle well before.
TURNS = 500
# Views with the average share that every rank group has besides its own, so that a few views say little.
PRIOR_VIEWS = 20


def served_pairs(log: DataFrame) -> DataFrame:
    """One row per search and ranked candidate: best rank, label, features and the search's first ``served_at``.

    Rows without a candidate only help to date the search; pairs without a
    rank from 1 on are left out.  Repeated rows change nothing.
    """
    rank = F.when(F.col("ranking_position") >= 1, F.col("ranking_position"))
    verdict = F.when(F.bool_or("is_good_fit"), True).when(F.bool_or(~F.col("is_good_fit")), False)
    pairs = (log.where("search_id IS NOT NULL").groupBy("search_id", "candidate_id")
             .agg(F.min("served_at").alias("at"), F.min(rank).alias("rank"), verdict.alias("is_good_fit"),
                  F.coalesce(F.bool_or("is_clicked"), F.lit(False)).alias("is_clicked"), *(F.max(f).alias(f) for f in FEATURES))
             .withColumn("served_at", F.min("at").over(Window.partitionBy("search_id"))))
    return pairs.where("candidate_id IS NOT NULL AND rank IS NOT NULL").withColumn("label", relevance_label()).drop("at")


def _model_features() -> dict[str, Column]:
    """The model's inputs; a missing feature is 0 and has a flag."""
    inputs = {"title": F.col("title_match"), "skills": F.col("skill_overlap"), "years_off": F.abs("years_gap").cast("double"),
              "replies": F.col("reply_rate"), "age": F.log1p(F.greatest("profile_age_days", F.lit(0)))}
    missing = {f"no_{name}": value.isNull().cast("double") for name, value in inputs.items()}
    return {name: F.coalesce(value, F.lit(0.0)) for name, value in inputs.items()} | missing | {"place": F.log1p("rank")}


def with_scores(pairs: DataFrame, learns: Column) -> DataFrame:
    """Add the model's score, higher for better candidates, having learned from the pairs where ``learns`` holds.

    Each candidate is compared with the next ones of its search in an order
    without meaning.  If no two candidates of a search did differently, there
    is nothing to learn and the logged order stays.
    """
    inputs = _model_features()
    rows = pairs.withColumns(inputs)
    shuffled = Window.partitionBy("search_id").orderBy(F.xxhash64("candidate_id"), "candidate_id")
    own = F.struct(gain("label").alias("gain"), *inputs)
    partner = rows.where(learns).select(own.alias("a"), F.array(*(F.lag(own, k).over(shuffled) for k in range(1, PARTNERS + 1))).alias("b"))
    examples = partner.select("a", F.explode("b").alias("b")).where("a.gain <> b.gain").select(
        (F.col("a.gain") > F.col("b.gain")).cast("double").alias("better"), F.abs(F.col("a.gain") - F.col("b.gain")).alias("weight"),
        *((F.col(f"a.{name}") - F.col(f"b.{name}")).alias(name) for name in inputs))
    checkpoint_root(pairs.sparkSession)
    examples = examples.checkpoint()
    if examples.select("better").distinct().count() < 2:
        return pairs.withColumn("score", -F.col("rank").cast("double"))
    assembler = VectorAssembler(inputCols=list(inputs), outputCol="features")
    model = LogisticRegression(labelCol="better", weightCol="weight", fitIntercept=False, regParam=1e-4).fit(assembler.transform(examples))
    return model.transform(assembler.transform(rows)).select(*pairs.columns, vector_to_array("rawPrediction")[1].alias("score"))


def ndcg(pairs: DataFrame, k: int, **orders: list[Column]) -> DataFrame:
    """Per search: its candidates and, for each named order, the normalised discounted cumulative gain of its first k."""
    places = {name: F.row_number().over(Window.partitionBy("search_id").orderBy(*order)) for name, order in orders.items()}
    places["best"] = F.row_number().over(Window.partitionBy("search_id").orderBy(F.desc("label")))
    discounted = {name: F.sum(F.when(F.col(f"{name}_place") <= k, gain("label") / F.log2(F.col(f"{name}_place") + 1))).alias(name) for name in places}
    sums = (pairs.withColumns({f"{name}_place": place for name, place in places.items()})
            .groupBy("search_id").agg(F.count("*").alias("candidates"), *discounted.values()))
    return sums.select("search_id", "candidates", *(F.try_divide(name, F.nullif("best", F.lit(0.0))).alias(name) for name in orders))


def evaluate_ranking_model(log: DataFrame, summary_path: str, k: int = 10) -> DataFrame:
    """NDCG at k of the logged order and of a newly trained model, for each search of the log's last week.

    The model learns from earlier searches alone.  Writes a one-row summary
    to ``summary_path``: held-out searches, both means over those with any
    gain, and whether the model beats the logged order.
    """
    newest = log.agg(F.max("served_at")).first()[0] or 0
    checkpoint_root(log.sparkSession)
    pairs = served_pairs(log).checkpoint()
    held_out = F.coalesce(F.col("served_at") > newest - HELD_OUT_SECONDS, F.lit(False))
    scored = with_scores(pairs, ~held_out).where(held_out)
    result = ndcg(scored, k, ndcg_logged=[F.col("rank"), F.col("candidate_id")], ndcg_model=[F.desc("score"), F.col("candidate_id")]).checkpoint()
    means = result.agg(F.count("*").alias("searches"), F.avg("ndcg_logged").alias("ndcg_logged"), F.avg("ndcg_model").alias("ndcg_model"))
    sinks.write_replace(means.withColumn("model_is_better", F.col("ndcg_model") > F.col("ndcg_logged")), summary_path)
    return result


def rank_group(rank: Column) -> Column:
    """Ranks 1 to 20 each for itself, then groups that widen by a tenth: their number hardly grows with the lists."""
    return F.when(rank <= 20, rank).otherwise(20 + F.floor(F.log(rank / 20) / F.log(F.lit(1.1)))).cast("int")


def merit_cell() -> Column:
    """Candidates of about equal merit share a cell; at most 216 of them."""
    fifths = [F.least(F.floor(F.col(c) * 5), F.lit(4)) for c in ("title_match", "skill_overlap")]
    return F.concat_ws(",", *(F.coalesce(x.cast("string"), F.lit("-")) for x in (*fifths, F.least(F.floor(F.abs("years_gap") / 2), F.lit(4)))))


def look_shares(shown: np.ndarray, reacted: np.ndarray) -> np.ndarray:
    """How often candidates at each rank group are looked at, relative to the first, by expectation-maximisation.

    Both arrays count candidates by rank group (rows) and merit cell.
    """
    looked, merit = np.full((len(shown), 1), 0.5), np.full((1, shown.shape[1]), 0.5)
    views, of_cell = shown.sum(axis=1, keepdims=True), np.maximum(shown.sum(axis=0, keepdims=True), 1)
    for _ in range(TURNS):
        silent = (shown - reacted) / np.maximum(1 - looked * merit, 1e-12)
        seen = (reacted + silent * looked * (1 - merit)).sum(axis=1, keepdims=True)
        merit = (reacted + silent * merit * (1 - looked)).sum(axis=0, keepdims=True) / of_cell
        looked = (seen + PRIOR_VIEWS * seen.sum() / views.sum()) / (views + PRIOR_VIEWS)
    return looked[:, 0] / max(looked[0, 0], 1e-12)


def position_bias(pairs: DataFrame, reacted: Column, merit: Column) -> DataFrame:
    """rank_group, shown and look_share: how often recruiters look at such a rank, compared with the first.

    The log is counted by rank group and merit cell in one aggregation.  Its
    result doesn't grow with the log, so the estimate is made from it at once.
    """
    counts = (pairs.groupBy(rank_group(F.col("rank")).alias("rank_group"), merit.alias("merit"))
              .agg(F.count("*").alias("shown"), F.count_if(reacted).alias("reacted")).toPandas())
    table = counts.pivot(index="rank_group", columns="merit", values=["shown", "reacted"]).fillna(0).sort_index()
    shares = look_shares(table["shown"].to_numpy(float), table["reacted"].to_numpy(float)) if len(table) else []
    rows = [(int(group), int(shown), float(share)) for group, shown, share in zip(table.index, table["shown"].sum(axis=1), shares)] if len(table) else []
    return pairs.sparkSession.createDataFrame(rows, "rank_group int, shown long, look_share double")


def unbiased_labels(log: DataFrame) -> DataFrame:
    """The label of each served pair, weighted to undo the pull of high ranks.

    A click or verdict at a rank that recruiters look at half as often as the
    first one weighs twice as much.  Clicks and verdicts have shares of their
    own.  A pair without either weighs 1.
    """
    checkpoint_root(log.sparkSession)
    pairs = served_pairs(log).checkpoint()
    judged = F.col("is_good_fit").isNotNull()
    rows = pairs.withColumn("rank_group", rank_group(F.col("rank")))
    for name, reacted in (("click_share", F.col("is_clicked")), ("verdict_share", judged)):
        shares = position_bias(pairs, reacted, merit_cell()).select("rank_group", F.col("look_share").alias(name))
        rows = rows.join(F.broadcast(shares), "rank_group")  # one row for each rank group
    share = F.when(judged, F.col("verdict_share")).when(F.col("is_clicked"), F.col("click_share")).otherwise(1.0)
    return rows.select("search_id", "candidate_id", "rank", "label", "click_share", "verdict_share", F.try_divide(F.lit(1.0), share).alias("weight"))


# ---- The logged order's part of the evaluation as a DuckDB statement (for tests) ---

LOGGED_NDCG_SQL = """
WITH s AS (SELECT search_id, min(served_at) AS at FROM ranking_log GROUP BY search_id
           HAVING min(served_at) > (SELECT max(served_at) FROM ranking_log) - 604800),
p AS (SELECT search_id, candidate_id, min(ranking_position) FILTER (WHERE ranking_position >= 1) AS rank,
             CASE WHEN bool_or(is_good_fit) THEN 7 WHEN bool_or(NOT is_good_fit) THEN 0 WHEN bool_or(is_clicked) THEN 3 ELSE 1 END AS gain
      FROM ranking_log WHERE candidate_id IS NOT NULL GROUP BY ALL HAVING rank IS NOT NULL),
o AS (SELECT search_id, gain, row_number() OVER (PARTITION BY search_id ORDER BY rank, candidate_id) AS i,
             row_number() OVER (PARTITION BY search_id ORDER BY gain DESC) AS j FROM p JOIN s USING (search_id))
SELECT search_id, count(*) AS candidates,
       sum(gain / log2(i + 1)) FILTER (WHERE i <= 10) / nullif(sum(gain / log2(j + 1)) FILTER (WHERE j <= 10), 0) AS ndcg_logged
FROM o GROUP BY search_id"""
