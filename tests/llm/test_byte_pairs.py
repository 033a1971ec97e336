"""Byte-level BPE against the tiktoken library, and back to the text."""

import random

import numpy as np
import pytest
import tiktoken

from searchlens.llm.byte_pairs import PATTERN, BytePairs, RankQueue, decode_ids, encode_texts
from searchlens.llm.tokens import tokenizer_file


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def pairs(request):
    return BytePairs(tokenizer_file(request.param))


def reference(pairs):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=pairs.ranks, special_tokens={})


def test_every_character_is_cut_and_encoded_alike(pairs):
    encoding = reference(pairs)
    texts = [f"a{chr(c)}b 1{chr(c)}2 {chr(c)}  {chr(c)}{chr(c)} " for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    for text, ids in zip(texts, pairs.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == encoding.encode_ordinary(text)


def test_long_pieces_and_repeated_letters(pairs):
    encoding, draw = reference(pairs), random.Random(3)
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 400))) for letters in ("aaab", "ab '\n", "etaoinshr", "é1 ") for _ in range(500)]
    texts += ["ab" * 400_000 + "a" * 99_999, " " * 100_000, "the " * 50_000]
    for text, ids in zip(texts, pairs.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == encoding.encode_ordinary(text)


def test_queue_gives_lowest_rank_first():
    queue = RankQueue(70_000)
    queue.push(np.array([69_999, 256, 256, 3]), np.array([1, 9, 2, 4]))
    queue.push(np.array([256]), np.array([5]))
    got = []
    while queue.summary:
        rank, places = queue.pop()
        got.append((rank, places.tolist()))
    assert got == [(3, [4]), (256, [2, 5, 9]), (69_999, [1])]


def test_documents_round_trip(spark):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    rows = [(1, "Hello  world", "x"), (1, "Hello  world", "x"), (2, None, None), (3, "", "y"), (None, "<|endoftext|>\n\n", "z"), (4, "ü" * 50_000, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = encode_texts(docs, path).collect()
    encoding = reference(BytePairs.open(path))
    assert [(r.doc_id, r.ids) for r in encoded] == [(i, encoding.encode_ordinary(t or "")) for i, t, _ in rows]
    assert [bytes(r.decoded).decode() for r in decode_ids(encode_texts(docs, path), path).collect()] == [t or "" for _, t, _ in rows]
    assert encode_texts(docs.limit(0), path).collect() == []
    assert decode_ids(spark.createDataFrame([(7, None)], "decoded int, ids array<int>"), path).collect()[0].decoded == b""
