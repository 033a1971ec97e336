"""Prepares the documents table as training data for a language model.

``STAGES`` lists the steps in order.  Each takes (spark, docs, sf_dir) and
returns a table that is written and read again as the next step's documents.
All but the last keep the columns of documents.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.llm.contamination import find_matches, is_contaminated
from searchlens.llm.line_duplicates import remove_repeated_lines
from searchlens.llm.near_duplicates import group_near_duplicates
from searchlens.llm.packing import pack_documents
from searchlens.llm.storage import stored
from searchlens.llm.tokens import tokenizer_file
from searchlens.llm.toxicity import score_toxicity


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keeps_other_columns(stage: Stage) -> Stage:
    """Pass columns that documents don't need through a stage under names that it can't use itself."""
    @wraps(stage)
    def renamed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        names = {c: f"other_column_{k}" for k, c in enumerate(docs.columns) if c not in COLUMNS}
        return stage(spark, docs.withColumnsRenamed(names), sf_dir).withColumnsRenamed({new: c for c, new in names.items()})

    return renamed


@keeps_other_columns
def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is under one half."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return score_toxicity(docs, labels, docs.columns).where("score < 0.5").drop("score")


@keeps_other_columns
def remove_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated lines; those of which nothing is left are copies and go."""
    cleaned = remove_repeated_lines(docs)
    return cleaned.where("text IS NULL OR n_lines_removed = 0 OR text RLIKE '[^ \\t\\n\\x0B\\f\\r]'").drop("n_lines_removed").withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


@keeps_other_columns
def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates, once if its row repeats."""
    others = group_near_duplicates(docs).where("NOT kept").select(F.col("doc_id").alias("of"), F.col("version").alias("of_version")).distinct()
    rows = docs.withColumn("version", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version"))
    return rows.join(others, same, "left_anti").dropDuplicates(["doc_id", "version"]).select(docs.columns)


@keeps_other_columns
def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which benchmark items cover less than a twentieth."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return find_matches(docs, items, docs.columns).where(~is_contaminated()).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents as token ids in sequences of 2048."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_lines),
    ("near duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
