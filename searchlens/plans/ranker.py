"""A candidate ranking model trained on the graded labels.

Examples are (search, recruiter, candidate) triples with a relevance grade
1..4 (a verdict only grades the search it was given in).  Features are what
is known before the recruiter reacts: the logged rank, the retrieval-source
code and ranking-model version of the impression, and attributes of the
candidate's profile.  A gradient-boosted regression model (Spark ML, trained
distributed) predicts the grade; searches are split into training and
held-out sets by a hash of the search id, so no search is in both.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.plans import labels
from searchlens.session import checkpoint_root

NUMERIC_FEATURES = ["best_rank", "rank_missing", "recall_source_code", "skills", "experiences",
                    "about_chars", "has_title", "has_profile", "times_shown"]


def pair_features(activity: DataFrame) -> DataFrame:
    """Per (search, candidate): best logged rank, retrieval source and model version."""
    return (activity.where(F.col("search_id").isNotNull() & F.col("candidate_id").isNotNull())
            .groupBy("search_id", "candidate_id")
            .agg(F.min(F.when(F.col("ranking_position") >= 1, F.col("ranking_position"))).alias("best_rank"),
                 F.min("recall_source").alias("recall_source"),
                 F.min("model_version").alias("model_version")))


def candidate_features(activity: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per candidate: exposure across all searches and profile attributes."""
    shown = (activity.where(F.col("action") == "impression")
             .groupBy("candidate_id").agg(F.count(F.lit(1)).alias("times_shown")))
    doc = F.col("oridata")
    prof = profiles.select(
        F.col("uid").alias("candidate_id"),
        F.coalesce(F.json_array_length(F.get_json_object(doc, "$.basic.skills")), F.lit(0)).alias("skills"),
        F.coalesce(F.json_array_length(F.get_json_object(doc, "$.experience")), F.lit(0)).alias("experiences"),
        F.coalesce(F.length(F.get_json_object(doc, "$.basic.about")), F.lit(0)).alias("about_chars"),
        F.get_json_object(doc, "$.basic.current_position.position_title").isNotNull().cast("int")
        .alias("has_title"),
        F.lit(1).alias("has_profile"))
    return shown.join(prof, "candidate_id", "full")


def ranking_examples(activity: DataFrame, profiles: DataFrame, test_share: int = 20) -> DataFrame:
    """One graded example per (search, recruiter, candidate) with its features and split."""
    graded = (labels.training_labels_per_search(activity)
              .groupBy("search_id", "user_id", "candidate_id")
              .agg(F.max("label").alias("label")))
    held_out = (F.abs(F.xxhash64("search_id")) % 100) < test_share
    return (graded.join(pair_features(activity), ["search_id", "candidate_id"], "left")
            .join(candidate_features(activity, profiles), "candidate_id", "left")
            .select("search_id", "user_id", "candidate_id", F.col("label").cast("double").alias("label"),
                    F.coalesce("best_rank", F.lit(0)).cast("double").alias("best_rank"),
                    F.col("best_rank").isNull().cast("double").alias("rank_missing"),
                    F.coalesce("recall_source", F.lit(-1)).cast("double").alias("recall_source_code"),
                    F.coalesce("model_version", F.lit("none")).alias("model_version"),
                    *[F.coalesce(c, F.lit(0)).cast("double").alias(c)
                      for c in ("skills", "experiences", "about_chars", "has_title", "has_profile",
                                "times_shown")],
                    F.when(held_out, F.lit("test")).otherwise(F.lit("train")).alias("split")))


def ranker_pipeline(seed: int = 7) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="model_version", outputCol="model_version_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["model_version_idx"], outputCols=["model_version_vec"]),
        VectorAssembler(inputCols=NUMERIC_FEATURES + ["model_version_vec"], outputCol="features"),
        GBTRegressor(labelCol="label", featuresCol="features", maxIter=10, maxDepth=3, seed=seed),
    ])


def relevance_ranker(activity: DataFrame, profiles: DataFrame, seed: int = 7) -> DataFrame:
    """Train on the training searches and score every example.

    Returns search_id, user_id, candidate_id, split, label and score (the
    predicted grade).  Candidates of a search are ranked by descending score.
    """
    examples = ranking_examples(activity, profiles)
    spark = examples.sparkSession
    # the examples feed several training passes; cut their lineage once
    checkpoint_root(spark)
    examples = examples.checkpoint(eager=True)
    model = ranker_pipeline(seed).fit(examples.where(F.col("split") == "train"))
    return model.transform(examples).select(
        "search_id", "user_id", "candidate_id", "split", "label",
        F.col("prediction").alias("score"))


def held_out_error(scored: DataFrame) -> DataFrame:
    """Held-out RMSE of the model and of predicting the training mean grade."""
    train_mean = scored.where(F.col("split") == "train").agg(F.avg("label")).first()[0]
    test = scored.where(F.col("split") == "test")
    return test.agg(
        F.sqrt(F.avg(F.pow(F.col("score") - F.col("label"), 2))).alias("model_rmse"),
        F.sqrt(F.avg(F.pow(F.lit(train_mean) - F.col("label"), 2))).alias("baseline_rmse"),
        F.count(F.lit(1)).alias("test_examples"))
