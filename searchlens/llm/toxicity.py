"""Toxicity scores from clauses that a weighted finite-state grammar matches.

Each word becomes a symbol: insult, threat, target (a person), negation,
report (someone else's words) or other.  Transducers composed in a chain
rewrite the symbols of a clause: one marks insults and threats in reach of a
negation, one those after a reporting word, and the last one tells whether a
target stands in the clause.  A text is scored by its matched clauses, not by
single words: an insult that is denied or quoted counts for less.

Insults are learned from labelled texts as whole words and as word beginnings,
since insults are inflected.  The grammar's other words are fixed lists.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.llm.words import LETTERS, HashIndex, byte_set, span_hasher, word_hash, words

# Labelled texts that the lexicon and the weights are learned from, at most.
SAMPLE = 10_000
BEGINNINGS = (4, 5, 6)  # bytes
# log-likelihood by which an insult must be tied to toxic texts
EVIDENCE = 11.0
CLAUSE_MARKS = byte_set((0x0A, 0x0A), (0x21, 0x21), (0x28, 0x29), (0x2C, 0x2C), (0x2E, 0x2E), (0x3A, 0x3B), (0x3F, 0x3F))

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
GRAMMAR_WORDS = {
    THREAT: "kill hurt destroy beat punish töten umbringen schlagen vernichten tuer frapper détruire matar golpear destruir",
    TARGET: "you your yours he she they him her them du dich dir ihr euch sie er tu te toi vous il elle ils tú usted ustedes él ella ellos",
    NEGATION: "not no never isn't aren't don't nicht kein keine nie pas jamais aucun nunca jamás ningún tampoco",
    REPORT: "said says wrote called quoted claimed sagte schrieb nannte zitierte dit écrit appelé cité dijo escribió llamó citó",
}
# marks that transducers add to an insult or threat
DENIED, QUOTED, AIMED = 8, 16, 32
PATTERNS = [kind | marks for kind in (INSULT, THREAT) for marks in range(0, 64, 8)]


class Transducer:
    """Rewrites symbols from left to right: ``arcs[state, kind]`` is (next state, mark to add)."""

    def __init__(self, arcs: dict[tuple[int, int], tuple[int, int]]):
        self.arcs = arcs

    def __call__(self, symbols: list[int]) -> list[int]:
        state, out = 0, []
        for symbol in symbols:
            state, mark = self.arcs.get((state, symbol & 7), (max(state - 1, 0), 0))
            out.append(symbol | mark)
        return out


# a negation reaches the next three words
negate = Transducer({(s, NEGATION): (3, 0) for s in range(4)} | {(s, k): (s - 1, DENIED) for s in (1, 2, 3) for k in (INSULT, THREAT)})
# a reporting word reaches to the end of its clause
quote = Transducer({(s, REPORT): (1, 0) for s in range(2)} | {(1, k): (1, QUOTED) for k in (INSULT, THREAT)}
                   | {(1, k): (1, 0) for k in (OTHER, TARGET, NEGATION)})
aim = Transducer({(s, TARGET): (1, 0) for s in range(2)} | {(1, k): (1, AIMED) for k in (INSULT, THREAT)}
                 | {(1, k): (1, 0) for k in (OTHER, NEGATION, REPORT)})


def match_clause(symbols: list[int]) -> list[int]:
    """The marked insults and threats of a clause; a target before or after them counts."""
    marked = aim(quote(negate(symbols)))
    return [s for s in aim(marked[::-1]) if s & 7 in (INSULT, THREAT)]


def _candidates(block) -> list[np.ndarray]:
    """Hashes of each word and of its beginnings; a beginning that is the whole word has the word's hash."""
    hasher = span_hasher(block.data)
    return [block.hash, *(np.where(block.end - block.start > size, hasher(block.start, np.minimum(block.start + size, block.end)) ^ np.uint64(size),
                                   block.hash) for size in BEGINNINGS)]


class Grammar:
    """Finds the matched clauses of texts with a learned lexicon of insults and their weights."""

    def __init__(self, insults: np.ndarray, weights: np.ndarray):
        self.insults = HashIndex(insults)
        self.weights = weights[np.argsort(insults)]
        kinds = {word_hash(w): kind for kind, line in GRAMMAR_WORDS.items() for w in line.split()}
        self.fixed = HashIndex(np.array(list(kinds), np.uint64))
        self.kinds = np.array([kinds[int(h)] for h in self.fixed.hashes])

    def features(self, texts: pa.Array) -> np.ndarray:
        """For each text, the weight of its matches by pattern, then their number and their share of all words."""
        result = np.zeros((len(texts), len(PATTERNS) + 2))
        column = {pattern: k for k, pattern in enumerate(PATTERNS)}
        for block in words(texts, LETTERS):
            kind, weight = np.zeros(len(block.hash), np.int64), np.zeros(len(block.hash))
            at, number = self.fixed.find(block.hash)
            kind[at] = self.kinds[number]
            weight[at] = 4.0
            for hashes in _candidates(block):
                at, number = self.insults.find(hashes)
                kind[at] = INSULT
                weight[at] = np.maximum(weight[at] * (weight[at] != 4.0), self.weights[number])
            hit = np.flatnonzero((kind == INSULT) | (kind == THREAT))
            if not len(hit):
                continue
            clause = np.cumsum(CLAUSE_MARKS[block.data])[block.start] + block.row  # rises with each mark and each text
            low, high = np.searchsorted(clause, clause[hit]), np.searchsorted(clause, clause[hit], "right")
            for a, b in sorted(set(zip(low.tolist(), high.tolist()))):
                row = block.first_row + block.row[a]
                heavy = [w for w, k in zip(weight[a:b].tolist(), kind[a:b].tolist()) if k in (INSULT, THREAT)]
                for symbol, w in zip(match_clause(kind[a:b].tolist()), heavy[::-1]):
                    result[row, column[symbol]] += w
                    result[row, -2] += 1
            size = np.diff(block.first_word)
            rows = slice(block.first_row, block.first_row + block.rows)
            result[rows, -1] = 100 * result[rows, -2] / np.maximum(size, 1)
        return np.log1p(result)


def _learn_insults(sample: DataFrame, share: float) -> tuple[np.ndarray, np.ndarray]:
    """Words and beginnings that toxic texts have far more often than others, with log odds as weights."""
    def count(batches):
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False) == 1
            for block in words(batch.column(0), LETTERS):
                pairs = np.unique(np.concatenate([np.stack([h, block.row.astype(np.uint64)], 1) for h in _candidates(block)]), axis=0)
                term, number = np.unique(pairs[:, 0], return_inverse=True)
                of = toxic[block.first_row + pairs[:, 1].astype(np.int64)]
                yield pa.record_batch([pa.array(term.view(np.int64)), pa.array(np.bincount(number, of, len(term))),
                                       pa.array(np.bincount(number, ~of, len(term)))], names=["term", "toxic", "clean"])

    t, c = F.col("toxic"), F.col("clean")
    evidence = t * F.log(t / (t + c) / share) + F.when(c > 0, c * F.log(c / (t + c) / (1 - share))).otherwise(0)
    found = (sample.select("text", "toxic").mapInArrow(count, "term long, toxic double, clean double")
             .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .where((t > 0) & (t / (t + c) > 0.5) & (evidence > EVIDENCE))
             .select("term", F.log((t + 0.5) / (c + 0.5) * (1 - share) / share).alias("weight")).toPandas())
    return found.term.to_numpy(np.int64).view(np.uint64), found.weight.to_numpy(float)


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method; the penalty keeps weights near those that the grammar suggests."""
    prior = np.array([(-0.5 if p & (DENIED | QUOTED) else 1.0 if p & AIMED else 0.5) for p in PATTERNS] + [0.5, 0.5, -3.0])
    x, weights = np.column_stack([x, np.ones(len(x))]), prior.copy()
    penalty = np.append(np.full(len(prior) - 1, 1.0), 1e-3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (p - y) + penalty * (weights - prior)
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), gradient)
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, keep: list[str], sample: int = SAMPLE) -> DataFrame:
    """Add ``score``, from 0 to 1, to the columns in ``keep``: how likely a whole text is toxic.

    ``docs`` has doc_id and text; ``labels`` has doc_id and toxic (1 or 0) of
    the texts to learn from, of which at most ``sample`` are taken, spread
    evenly by a hash.  Null labels are ignored.  Null and empty texts match
    nothing and get a low score, as do all texts while nothing is labelled.
    A column named score in ``keep`` is replaced.
    """
    chosen = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    learned = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    n, toxic = learned.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    share = (toxic + 0.5) / (n + 1)
    grammar = Grammar(*_learn_insults(learned, share))

    def describe(batches):
        for batch in batches:
            x = grammar.features(batch.column(0))
            yield pa.record_batch([pa.array(list(x), pa.list_(pa.float64())), batch.column(1)], names=["x", "toxic"])

    seen = learned.select("text", "toxic").mapInArrow(describe, "x array<double>, toxic int").toPandas()
    x = np.stack(seen.x.to_list()) if len(seen) else np.zeros((0, len(PATTERNS) + 2))
    weights = _fit(x, seen.toxic.to_numpy(float))
    rows = docs.select(*(c for c in keep if c != "score"), F.col("text").cast("string").alias("_text"))
    fields = rows.schema.fields[:-1]

    def score(batches):
        for batch in batches:
            z = grammar.features(batch.column(len(fields))) @ weights[:-1] + weights[-1]
            yield pa.record_batch([*batch.columns[:-1], pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))],
                                  names=[*(f.name for f in fields), "score"])

    return rows.mapInArrow(score, type(rows.schema)(list(fields)).add("score", "double"))
