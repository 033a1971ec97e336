"""Training-data operators on small tables with odd rows: nulls, empty texts, repeated rows, clashing columns."""

from collections import Counter

import numpy as np
import pytest

from corpus_pipeline import remove_near_duplicates
from searchlens.llm import contamination, huffman, katz, minhash, packing, quality_rules, toxicity, url_filter
from searchlens.llm.line_duplicates import remove_repeated_lines
from searchlens.llm.near_duplicates import group_near_duplicates
from searchlens.llm.storage import new_folder
from searchlens.llm.tokens import tokenizer_file

# texts made up for these tests
LONG = " ".join(f"word{k}" for k in range(60))
NEAR = LONG.replace("word30 ", "other ")
ROWS = [(1, LONG), (2, NEAR), (3, LONG.upper()), (4, None), (5, ""), (6, "short text"), (6, "short text"), (None, "no number here")]
SCHEMA = "doc_id long, text string, lang string, source string, n_words string, matches string, score string, component string"


@pytest.fixture(params=[ROWS, []], ids=["odd rows", "no rows"])
def docs(spark, request):
    return spark.createDataFrame([(*row, None, "s", "x", "y", "z", "c") for row in request.param], SCHEMA)


def test_near_duplicates(docs):
    found = sorted(((r.doc_id or 0), r.component_id, r.kept) for r in group_near_duplicates(docs, 4).collect())
    if found:
        assert [f for f in found if f[0]] == [(1, 1, True), (2, 1, False), (3, 1, False), (4, 4, True), (5, 5, True), (6, 6, True), (6, 6, True)]


def test_repeated_doc_ids_keep_each_text_once(spark):
    rows = [(1, LONG), (1, LONG), (7, NEAR), (7, "a text of its own")]
    left = remove_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, left)) == [(1, LONG), (7, "a text of its own")]


def test_no_table_goes_to_the_driver(docs, monkeypatch):
    for name in ("toPandas", "toArrow"):
        monkeypatch.setattr(type(docs), name, lambda self: pytest.fail("a table was collected"))
    group_near_duplicates(docs, 4)
    remove_repeated_lines(docs)


def test_repeated_lines(spark, docs):
    assert remove_repeated_lines(docs).count() == docs.count()
    line = "a line that is long enough to be compared with others"
    rows = spark.createDataFrame([(1, f"{line}\nx"), (2, f"own text\n{line}!\nx"), (3, None)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeated_lines(rows).collect()} == {1: f"{line}\nx", 2: "own text", 3: None}


def test_short_lines_repeat_if_equal(spark):
    rows = [(1, "Home\n\nfirst text"), (2, "home\n\nHomes\n \nсвязь"), (3, "связь\n\n \nthird")]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {1: "Home\n\nfirst text", 2: "\nHomes\n \nсвязь", 3: "\n \nthird"}


def test_lines_with_one_other_character_repeat(spark):
    latin, cyrillic = "The office is open on 3 May for all who want to visit us", "Библиотека открыта 3 мая для всех, кто хочет к нам прийти"
    rows = [(1, f"{latin}\n{cyrillic}"), (2, f"own\n{latin.replace('3', '4')}\n{cyrillic.replace('3', '4')}")]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {1: rows[0][1], 2: "own"}


def test_large_clusters_are_cut_before_they_are_compared(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_BYTES", 1000)
    random = np.random.default_rng(5)
    sets = [random.integers(0, 1 << 63, 100) for _ in range(30)]
    sets += [np.append(s[:95], random.integers(0, 1 << 63, 5)) for s in sets]
    rows = spark.createDataFrame([(7, k, bytearray(s.tobytes())) for k, s in enumerate(sets)], "cluster long, node long, content binary")
    elements = lambda content: np.frombuffer(content, np.uint64)
    cut, sizes = minhash._cut_large_clusters(rows, minhash._cluster_bytes(rows), 80, elements)
    members = {}
    for r in cut.collect():
        members.setdefault(r.cluster, set()).add(r.node)
    assert sorted(map(sorted, members.values())) == [[k, k + 30] for k in range(30)]
    assert {r.cluster: r.bytes for r in sizes.collect()} == {k: 1600 for k in range(30)}
    links = minhash.confirmed_links(rows, 80, elements).collect()
    assert {tuple(sorted(link)) for link in links} == {(k, k + 30) for k in range(30)}  # blocks may find a link twice


def test_packing_and_token_file(spark, docs):
    tokenizer = tokenizer_file("word_bpe_49k.json")
    pieces = packing.pack_documents(docs, tokenizer, capacity=16).collect()
    path = new_folder(spark, "test")
    huffman.write_token_file(docs, tokenizer, f"{path}/file", f"{path}/ids")
    stored = huffman.read_token_file(spark, f"{path}/file").collect()
    assert len(stored) == docs.count()
    assert sum(len(r.ids) for r in stored) == sum(len(p.ids) for p in pieces)
    whole = {r.doc_id: bytes(r.ids) for r in stored}
    for p in pieces:
        assert whole[p.doc_id][4 * p.start:4 * (p.start + p.length)] == bytes(p.ids)


def test_long_documents_are_packed_in_many_shards(spark):
    docs = spark.createDataFrame([(k, LONG * 20) for k in range(4)], "doc_id long, text string")
    pieces = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), capacity=16, pieces_per_shard=50).collect()
    shards = Counter(p.sequence_id >> 32 for p in pieces)
    assert len(pieces) > 100 and max(shards.values()) <= 50


def test_contamination(spark, docs):
    items = spark.createDataFrame([("a", " ".join(f"WORD{k}" for k in range(5, 25))), ("b", "short, text"), ("c", None)], "item_id string, text string")
    found = {r.doc_id: (r.n_words, [tuple(m) for m in r.matches]) for r in contamination.find_matches(docs, items, ["doc_id"]).collect()}
    if found:
        assert found[1] == found[3] == (60, [("a", 5, 25)])
        assert found[6] == (2, [("b", 0, 2)]) and found[4] == (0, [])


def test_scores_cover_all_rows(spark, docs):
    labels = spark.createDataFrame([(1, 1), (2, None), (6, 0)], "doc_id long, toxic int")
    scores = [r.score for r in toxicity.score_toxicity(docs, labels, ["doc_id", "score"]).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    from pyspark.sql import functions as F
    scored = katz.score_texts(docs, F.col("doc_id") != 2).collect()
    assert len(scored) == docs.count() and all(r.score <= 0 and r.base_score <= 0 for r in scored)
    assert quality_rules.filter_by_quality(docs).count() == docs.count()


def test_urls(spark):
    pages = spark.createDataFrame([(1, "http://A.example.org/es/1?q"), (2, "x"), (3, None), (4, "http://bad.net/spam/7")], "page_id long, url string")
    known = spark.createDataFrame([(f"http://bad.net/{'spam' if k % 2 else 'news'}/{k}", 1 - k % 2) for k in range(400)], "url string, good int")
    rules = [url_filter.Rule("allow", "org", "/"), url_filter.Rule("block", "example.org", "/es/")]
    found = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages, known, rules).collect()}
    assert found == {1: ("a.example.org", "/es/1", "example.org/es/", "block"), 2: ("", "", None, "allow"), 3: ("", "", None, "allow"),
                     4: ("bad.net", "/spam/7", None, "block")}
