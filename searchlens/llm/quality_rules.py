"""Rule-based quality filter whose thresholds follow the data.

Simple statistics of each text are compared with fences taken from mergeable
quantile sketches of the same language and source.  A fence lies far outside
the middle half of the values, so a group of clean documents loses none, while
documents unlike the rest of their group go.  All work is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.llm.storage import stored

SPACE = r"[ \t\n\x0B\f\r]"
WINDOW = 8
# A group's fences are drawn towards its language's as if by so many documents.
PRIOR_DOCUMENTS = 200.0
# statistic: least distance of a fence from the quartiles, so that a group of
# nearly equal values doesn't reject small deviations
MARGINS = {"chars_per_word": 3.0, "symbols_per_word": 0.2, "repeated_lines": 0.3, "repeated_words": 0.2}
REACH = 6.0


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and word, symbol, line and repetition counts of each whole text.

    Null and empty texts have zero counts.  ``n_repeat_words`` counts the words
    in runs of eight that occur twice or more in the text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))
    counted = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "lang", "source",
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE + "+", -1)).alias("words"),
        F.length(F.regexp_replace(text, SPACE + "+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        lines.alias("lines"))
    keep = ["doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines"]
    runs = counted.select(
        *keep[:3], F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") > WINDOW, F.transform(
            F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)),
            lambda k: F.xxhash64(F.slice("words", k, WINDOW)))).alias("runs"))
    # equal runs become neighbours; most texts have none and skip the sorting
    ranked = runs.select(*keep, F.when(
        F.size(F.array_distinct("runs")) < F.size("runs"),
        F.array_sort(F.transform("runs", lambda run, k: F.struct(run.alias("run"), k.alias("at"))))).alias("ranked"))
    repeated = ranked.select(*keep, F.array_sort(F.transform(F.filter(
        "ranked", lambda x, k: (F.get("ranked", k - 1)["run"] == x["run"]) | (F.get("ranked", k + 1)["run"] == x["run"])),
        lambda x: x["at"])).alias("places"))
    covered = F.aggregate(
        "places", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda so_far, at: F.struct((so_far["n"] + at + WINDOW - F.greatest(so_far["end"], at)).alias("n"),
                                    (at + WINDOW).alias("end")), lambda so_far: so_far["n"])
    return repeated.select(*keep, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def _rates() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return {"chars_per_word": F.col("word_chars") / words, "symbols_per_word": F.col("n_symbols") / words,
            "repeated_lines": F.col("n_dup_lines") / words * 10, "repeated_words": F.col("n_repeat_words") / words}


def _fences(sketch: str, margin: float) -> Column:
    """Low and high fence of a sketched statistic."""
    low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
    reach = F.greatest(REACH * (high - low), F.lit(margin))
    return F.struct((low - reach).alias("low"), (high + reach).alias("high"))


def _blended(group: Column, language: Column) -> Column:
    """Fences between those of a group and of its language; the more documents the group has, the nearer to its own."""
    own = F.col("n") / (F.col("n") + PRIOR_DOCUMENTS)
    return F.struct(*((own * group[side] + (1 - own) * language[side]).alias(side) for side in ("low", "high")))


def filter_by_quality(docs: DataFrame) -> DataFrame:
    """Each document's counts, ``base_failed`` and the verdict ``kept``.

    ``base_failed``: under 20 words, or more than 30 % of them in repeated runs
    of eight.  Other documents are kept unless a statistic lies beyond the
    fences of their language and source, which lean towards those of the whole
    language where the group is small; null languages and sources are groups
    of their own.  Reads doc_id, text, lang and source; further columns are
    ignored.  Repeated rows each get a row.
    """
    judged = stored(text_statistics(docs).withColumn(
        "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))), "quality")
    rates = _rates()
    groups = (judged.where(~F.col("base_failed")).groupBy("lang", "source")
              .agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(rate).alias(name) for name, rate in rates.items())))
    groups = stored(groups, "quality-sketches")
    languages = groups.groupBy("lang").agg(*(F.kll_merge_agg_double(name).alias(f"all_{name}") for name in rates))
    fences = groups.join(languages.withColumnRenamed("lang", "of"), F.col("lang").eqNullSafe(F.col("of"))).select(
        F.col("lang").alias("group_lang"), F.col("source").alias("group_source"),
        *(_blended(_fences(name, margin), _fences(f"all_{name}", margin)).alias(name)
          for name, margin in MARGINS.items()))
    inside = F.lit(True)
    for name, rate in rates.items():
        inside = inside & F.coalesce(rate.between(F.col(name)["low"], F.col(name)["high"]), F.lit(True))
    return judged.join(fences, F.col("lang").eqNullSafe(F.col("group_lang"))
                       & F.col("source").eqNullSafe(F.col("group_source")), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & inside).alias("kept"))
