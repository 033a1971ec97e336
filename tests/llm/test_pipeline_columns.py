"""Each stage of the document pipeline returns the columns it got, whatever their names."""

import pytest

import corpus_pipeline
from searchlens.llm.line_duplicates import remove_repeated_lines

EXTRA = ["score", "_text", "n_lines_removed", "removed", "of", "version", "n_words", "matches", "other_column_1"]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_keeps_other_columns(spark, scratch, name, stage):
    # made-up documents, labels and benchmark items
    texts = ["a quiet walk along the river before the long winter came", None, "", "the market opens early and closes late on most days of the year"]
    rows = [(k, text, "en", "web", text if text is None else len(text), *(f"{c} {k}" for c in EXTRA)) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in EXTRA))
    root = f"{scratch}/{name}"
    spark.createDataFrame([(k, 1, 0) for k in range(3)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("i", "something else entirely")], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    got = stage(spark, docs, root)
    assert got.columns == docs.columns
    assert sorted(map(repr, got.collect())) == sorted(map(repr, docs.collect()))


def test_short_lines_that_differ_by_one_more_character(spark):
    docs = spark.createDataFrame([(1, "Homepage 123"), (2, "Homepage 1234"), (3, "abcdefg"), (4, "abcdefgh")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()} == {1: "Homepage 123", 2: "", 3: "abcdefg", 4: "abcdefgh"}
