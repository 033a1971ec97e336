"""The training-data jobs as functions of (SparkSession, table root).

Each applies its operator to a whole table with production settings and
returns keys and digests of the full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.llm import byte_pairs, contamination, hard_negatives, huffman, katz, merkle, packing, quality_rules, toxicity, url_filter
from searchlens.llm.line_duplicates import remove_repeated_lines
from searchlens.llm.near_duplicates import group_near_duplicates
from searchlens.llm.storage import new_folder
from searchlens.llm.tokens import tokenizer_file


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def huffman_token_file(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to a compressed token file, read it back, and give each document's place and checksum."""
    path = new_folder(spark, "token-file")
    huffman.write_token_file(documents(spark, root), tokenizer_file("byte_bpe_50k.json"), f"{path}/file", f"{path}/ids")
    return huffman.read_token_file(spark, f"{path}/file").select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens and give each piece's place and checksum."""
    return packing.pack_documents(documents(spark, root), tokenizer_file("word_bpe_49k.json")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


URL_RULES = [
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    found = contamination.find_matches(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"), ["doc_id"])
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return found.select("doc_id", "n_words", contamination.hit_words().alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        contamination.is_contaminated().alias("contaminated"))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by rules and learned path templates.

    A page's url ends in the number of the document taken from it, whose
    quality label tells whether the page was good.
    """
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{root}/labels.parquet").groupBy("doc_id").agg(F.min("quality").alias("good"))
    number = F.expr(r"try_cast(regexp_extract(url, '/([0-9]+)[^/0-9]*$', 1) AS BIGINT)")
    path_only = pages.select(F.regexp_replace("url", "[?#].*", "").alias("url"))
    return url_filter.judge_urls(pages, path_only.withColumn("doc_id", number).join(labels, "doc_id"), URL_RULES)


def quality_filtered(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether the adaptive quality rules keep it."""
    return quality_rules.filter_by_quality(documents(spark, root))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, by shingles of four words."""
    return group_near_duplicates(documents(spark, root), shingle=4).drop("version")


def line_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that repeat elsewhere."""
    return remove_repeated_lines(documents(spark, root)).select("doc_id", "text", "n_lines_removed")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document, by a model learned from four fifths of them."""
    training = F.crc32(F.col("doc_id").cast("string")) % 5 != 1
    return katz.score_texts(documents(spark, root), training).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of the doc_ids."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out)
    return toxicity.score_toxicity(documents(spark, root), labels, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def manifest_versions(spark: SparkSession, root: str) -> DataFrame:
    """Prove each document against the manifest of all of them, after the text of every third one was lower-cased."""
    docs = documents(spark, root)
    tampered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf = merkle.leaf_digest(*fields, F.col("text"))
    found = merkle.merkle_versions(docs.select(
        F.col("lang").alias("group"), F.col("doc_id").alias("key"), leaf.alias("leaf"),
        F.when(tampered, merkle.leaf_digest(*fields, lower)).otherwise(leaf).alias("changed")))
    proof = F.array_join(F.flatten(F.transform(F.arrays_zip("left", "right"), lambda x: F.array(x["left"], x["right"]))), "")
    folded = F.element_at("version", -1)
    return found.select(F.col("key").alias("doc_id"), "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"),
                        folded.alias("folded_root"), (folded == F.col("root")).alias("verified"))


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode its ids, and give checksums of both."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_pairs.encode_texts(documents(spark, root), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), "ids")
    return byte_pairs.decode_ids(encoded, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def hard_negatives_of_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for each hundredth embedding, by whole-number scores; some labels are moved to the next class first."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").alias("id"), label.alias("label"),
        F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("int")).alias("vector"))
    return hard_negatives.mine_hard_negatives(vectors, F.col("id") % 100 == 0)
