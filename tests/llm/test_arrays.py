"""Array code of the training-data operators against plain Python and exact round trips."""

import re

import numpy as np
import pyarrow as pa
import pytest

from searchlens.llm.components import union_find
from searchlens.llm.huffman import Code, code_lengths
from searchlens.llm.minhash import CIRCLE, LOOKUPS, NAME_BYTES, CirculantMinHash, _cut, _stars, _uncut, similar_groups
from searchlens.llm.packing import sum_of_squares
from searchlens.llm.tokens import TextEncoder, tokenizer_file
from searchlens.llm.toxicity import AIMED, DENIED, INSULT, NEGATION, OTHER, QUOTED, REPORT, TARGET, match_clause
from searchlens.llm.words import word_hash, words

TEXTS = [None, "", " ", "A  b\n\nc", "don't  stop's\t\tx", "é́ ÅÅ — “q” 12,345%", "a b　c", "x <|endoftext|> y", "Word word WORD"]


def test_words():
    found = [[] for _ in TEXTS]
    for block in words(pa.array(TEXTS)):
        for k, row in enumerate(block.row):
            found[block.first_row + row].append((block.text(k), int(block.hash[k])))
    for text, got in zip(TEXTS, found):
        expected = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert [w for w, _ in got] == expected
        assert [h for _, h in got] == [word_hash(w) for w in expected]
    assert len({h for _, h in found[-1]}) == 1  # letter case doesn't matter


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_whole_texts(name):
    random = np.random.default_rng(3)
    texts = TEXTS + ["".join(random.choice(list(" \n\tab'sé1. ,—%"), 40)) for _ in range(500)]
    encoder = TextEncoder(tokenizer_file(name))
    for text, ids in zip(texts, encoder.encode(pa.array(texts)), strict=True):
        assert ids.tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("n", [1, 2, 255, 257, 5000])
def test_huffman_round_trip(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n), 4000).astype(np.uint32)
    lengths = code_lengths(np.bincount(ids), 14)
    assert lengths.max() <= 14 and (0.5 ** lengths[lengths > 0]).sum() <= 1
    code = Code(lengths)
    bits, checkpoints = code.encode(ids)
    assert (code.decode(bits, checkpoints.astype(np.int64), n) == ids).all()


def test_packing_fills_sequences():
    lengths = np.random.default_rng(1).integers(1, 101, 2000)
    sequence, offset = sum_of_squares(lengths, 100)
    places = np.zeros((sequence.max() + 1, 100), int)
    for s, o, n in zip(sequence, offset, lengths):
        places[s, o:o + n] += 1
    assert places.max() == 1
    assert sequence.max() + 1 <= 1.01 * lengths.sum() / 100


def components_by_all_pairs(sets, percent):
    first = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if 100 * len({*sets[i]} & {*sets[j]}) >= percent * len({*sets[i]} | {*sets[j]}):
                a, b = sorted((first[i], first[j]))
                first = [a if x == b else x for x in first]
    return first


@pytest.mark.parametrize("percent", [40, 60, 80, 100])
@pytest.mark.parametrize("seed", range(12))
def test_similar_groups_by_brute_force(percent, seed):
    """Chains of sets that change a little at each step, so that many pairs lie around the limits, between unrelated ones."""
    random = np.random.default_rng(seed)
    sets = [np.unique(random.integers(0, 60, random.integers(1, 45))).astype(np.uint64) for _ in range(10)]
    for _ in range(70):
        chosen = sets[random.integers(len(sets))]
        changed = np.append(chosen[random.random(len(chosen)) > 0.08], random.integers(0, 60, random.integers(1, 4)).astype(np.uint64))
        sets.append(np.unique(changed))
    assert similar_groups(sets, percent).tolist() == components_by_all_pairs(sets, percent)


def test_signatures_are_least_ranks():
    hasher, random = CirculantMinHash(3, 2), np.random.default_rng(2)
    sets = [random.integers(0, 1 << 63, n).astype(np.uint64) for n in (1, 5, LOOKUPS // 3, 2, 1, 40)]
    for elements, got in zip(sets, hasher.signatures(sets), strict=True):
        assert (got == hasher.ranks[hasher.scatter[elements & np.uint64(CIRCLE - 1)]].min(axis=0)).all()


@pytest.mark.parametrize("size", [5, 100, 150, 179, 180, 200, 224, 300, 2000])
def test_similar_sets_share_a_band_whatever_their_size(size):
    """The larger set of each pair has all elements of the smaller one and up to a quarter more."""
    hasher, random = CirculantMinHash(30, 6, 1 << 16), np.random.default_rng(size)
    for _ in range(50):
        larger = random.integers(0, 1 << 63, size + size // 4).astype(np.uint64)
        number, hashes = hasher.buckets([larger[:size], larger, larger[::-1], random.integers(0, 1 << 63, size).astype(np.uint64)], 80, 58)
        found = [set((hashes[number == k] >> 10).ravel().tolist()) for k in range(4)]
        assert found[0] & found[1] and found[1] == found[2] and not found[1] & found[3]


def test_large_sets_need_no_ranks(monkeypatch):
    hasher = CirculantMinHash(30, 6)
    monkeypatch.setattr(hasher, "ranks", hasher.ranks[:0])
    number, hashes = hasher.buckets([np.random.default_rng(1).integers(0, 1 << 63, 1000).astype(np.uint64)], 80, 58)
    assert number.tolist() == [0] and hashes.shape == (1, 30)


def test_short_numbers_round_trip():
    names = np.array([0, 1, (1 << 8 * NAME_BYTES) - 1, 1 << 33])
    data = _cut(names, NAME_BYTES)
    assert len(data) == 4 * NAME_BYTES and _uncut(np.frombuffer(data, np.uint8), NAME_BYTES).tolist() == names.tolist()


def test_union_find_names_the_smallest():
    node, root = union_find(np.array([5, 3, 9]), np.array([3, 1, 8]))
    assert dict(zip(node.tolist(), root.tolist())) | {1: 1, 8: 8} == {5: 1, 3: 1, 1: 1, 9: 8, 8: 8}


def test_clause_grammar():
    assert match_clause([TARGET, OTHER, INSULT]) == [INSULT | AIMED]
    assert match_clause([NEGATION, OTHER, INSULT]) == [INSULT | DENIED]
    assert match_clause([REPORT, OTHER, OTHER, OTHER, INSULT]) == [INSULT | QUOTED]
    assert match_clause([OTHER, TARGET]) == []


def test_buckets_are_cut_where_sizes_leave_a_gap():
    hash_of, sizes = 5 << 10, np.array([300, 100, 110, 120, 320, 100])
    _, node, least = _stars(hash_of + sizes, np.arange(6), 12)
    assert dict(zip(node.tolist(), least.tolist())) == {0: 0, 1: 1, 2: 1, 3: 1, 4: 4, 5: 1}
