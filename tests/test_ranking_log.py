"""The ranking model's test and the estimate of position bias."""

import numpy as np
import pandas as pd
from conftest import assert_same_rows, data_root, duck_for
from pyspark.sql import functions as F

from searchlens import queries, schemas
from searchlens.plans import ranking_log
from searchlens.sources import tables


def test_logged_order_matches_sql_and_model_beats_it(spark):
    for scale in ("sf0.01", "odd"):
        got = queries.ranking_model_evaluation(spark, data_root(scale)).toPandas()
        expected = duck_for(data_root(scale)).execute(ranking_log.LOGGED_NDCG_SQL).fetchall()
        assert_same_rows(got[["search_id", "candidates", "ndcg_logged"]].itertuples(index=False), expected)
        assert got.ndcg_model.mean() >= got.ndcg_logged.mean() + 0.05


def test_scores_do_not_depend_on_held_out_outcomes(spark):
    log = tables.read_ranking_log(spark, data_root("sf0.01"))
    held_out = F.col("served_at") > log.agg(F.max("served_at")).first()[0] - ranking_log.HELD_OUT_SECONDS
    turned = log.withColumn("is_good_fit", F.when(held_out, ~F.col("is_good_fit")).otherwise(F.col("is_good_fit")))
    scores = [ranking_log.with_scores(ranking_log.served_pairs(x), ~held_out).select("search_id", "candidate_id", "score").collect() for x in (log, turned)]
    assert_same_rows(*scores)


def test_without_outcomes_the_logged_order_stays(spark, scratch):
    rows = [("s", f"c{k}", 100, k, "m", 0.5, None, 1, 0.1, 3, None, None) for k in range(4)] + [("s", None, 90, 9, *[None] * 8)]
    log = spark.createDataFrame(rows, schemas.RANKING_LOG_SCHEMA)
    # all gains are equal, so any order is the best one; rank 0 doesn't count
    assert [tuple(r) for r in ranking_log.evaluate_ranking_model(log, f"{scratch}/summary").collect()] == [("s", 3, 1.0, 1.0)]
    assert spark.read.parquet(f"{scratch}/summary").collect()[0].searches == 1
    assert ranking_log.evaluate_ranking_model(log.limit(0), f"{scratch}/summary").collect() == []


def test_known_position_bias_is_recovered(spark):
    # made-up reactions: a recruiter looks at rank r with a chance of r ** -0.6 and then reacts by merit
    random = np.random.default_rng(5)
    merit = np.sort(random.random((20_000, 12)) + random.random((20_000, 12)) * 0.8, axis=1)[:, ::-1].clip(0, 1)
    rank = np.tile(np.arange(1, 13), (20_000, 1))
    reacted = random.random(merit.shape) < merit * rank ** -0.6
    pairs = spark.createDataFrame(pd.DataFrame({"rank": rank.ravel(), "merit": merit.ravel(), "reacted": reacted.ravel()}))
    found = ranking_log.position_bias(pairs, F.col("reacted"), F.floor(F.col("merit") * 20)).toPandas().sort_values("rank_group")
    assert found.shown.tolist() == [20_000] * 12
    assert np.abs(found.look_share - np.arange(1, 13) ** -0.6).max() < 0.05


def test_weights_rise_with_rank_and_keep_every_pair(spark):
    log = tables.read_ranking_log(spark, data_root("sf0.1"))
    got = ranking_log.unbiased_labels(log).toPandas()
    assert len(got) == ranking_log.served_pairs(log).count()
    judged = got[got.label.isin([1, 4])]
    assert judged[judged["rank"] > 20].weight.mean() > 1.2 * judged[judged["rank"] <= 3].weight.mean()
    assert (got[got.label == 2].weight == 1).all() and got.weight.between(0.5, 20).all()
    assert ranking_log.unbiased_labels(log.limit(0)).collect() == []
