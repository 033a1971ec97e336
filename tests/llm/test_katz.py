"""The language model's probabilities, from tables of counts and from texts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from searchlens.llm import katz
from searchlens.llm.katz import Backoff, _pair_keys, backoff_model, context_sums, good_turing, score_texts, single_words


def test_backoff_sums_to_one(spark):
    count, having = np.array([50, 30, 20, 10]), np.array([0, 40, 10, 5, 3, 2, 1])
    rare = np.repeat(np.arange(7), having)
    word = np.append([5, 9, 11, 20], 100 + np.arange(len(rare)))
    count = np.append(count, rare)
    vocabulary = spark.createDataFrame(list(zip(word.tolist(), count.tolist())), "word long, count long")
    context, after, n = np.array([(5, 5, 9), (5, 9, 1), (9, 9, 2), (9, 11, 1), (11, 5, 20)]).T
    single, unknown = single_words(vocabulary, int(count.sum()))
    alone, estimates = {r.word: r.alone for r in single.collect()}, good_turing(np.bincount(n[n < 7], minlength=7))
    sums = context_sums(context, n, np.array([alone[w] for w in after.tolist()]), estimates)
    table = backoff_model(single, spark.createDataFrame(sums)).toPandas()
    model = Backoff([table[c].to_numpy() for c in table], [_pair_keys(context, after), n], estimates, unknown)
    every = np.append(word, 7)  # and an unknown word
    for before in (7, 5, 9, 11, 20, 100):
        assert np.isclose((10 ** model.score(np.full(len(every), before), every)).sum(), 1)


def test_pairs_of_rare_words_count(spark):
    rows = [(1, " ".join(f"w{k}" for k in range(20000))), (2, "red kite"), (3, "a red kite"), (4, "the red kite"), (5, "kite"), (6, "red"),
            (7, "a red kite b"), (8, "a kite red b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    score = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") < 7).collect()}
    assert score[7] > score[8] + 1


def test_chunks_get_eight_bytes_for_each_value_of_a_word():
    keys = [np.array([-5, 0, 3]), np.array([3, 8])]
    part = pa.table({"part": [0, 0], "chunk": [1, 2], "keys": [k.tobytes() for k in keys]})
    table = pa.table({"part": [0, 0, 0], "word": [8, -5, 3], "alone": [0.8, 0.5, 0.3], "weight": [8.0, 5.0, 3.0]})
    values = katz._look_up(part, table)["values"].to_pylist()
    assert [len(v) for v in values] == [3 * 2 * 8, 2 * 2 * 8]
    assert np.frombuffer(values[0]).tolist() == [0.5, 0, 0.3, 5, 0, 3]
    assert np.frombuffer(values[1]).tolist() == [0.3, 0.8, 3, 8]


def test_scores_do_not_depend_on_chunks(spark, monkeypatch):
    docs = spark.createDataFrame([(k, f"a red kite w{k % 7} over the w{k % 5} hill") for k in range(40)], "doc_id long, text string").coalesce(1)
    whole = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 4 > 0).collect()}
    monkeypatch.setattr(katz, "CHUNK_BYTES", 100)
    for r in score_texts(docs, F.col("doc_id") % 4 > 0).collect():
        assert r[:5] == whole[r.doc_id][:5] and np.allclose(r[5:], whole[r.doc_id][5:])
