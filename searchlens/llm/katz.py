"""Language model with Katz backoff, for scoring texts.

Counts of words and of word pairs are discounted by Good-Turing.  What a
context loses goes to the words never seen after it, in proportion to their
probability without context, with a weight that makes the context's
probabilities sum to one; what single words lose goes to unknown words.

The counts of all words and pairs stay in partitioned tables.  A task that
scores texts gets only the entries that occur in them.  Words and pairs travel
as sorted arrays, one for each chunk of texts and range of hashes, and what the
model knows of them comes back in the same order, without the hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.ipc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.llm.storage import stored
from searchlens.llm.words import NOT_SPACE, distinct, mix, words

GOOD_TURING_UP_TO = 5
# Text that a task counts or scores at once; its arrays take some 25 times as much.
CHUNK_BYTES = 8 << 20
END_WORD = mix(np.array([10], np.uint64)).view(np.int64)[0]  # a line break, never part of a word


def good_turing(having: np.ndarray) -> np.ndarray:
    """Estimates r* of the counts r = 0 to 5, from how many entries have each count from 0 to 6.

    Larger counts are reliable and stay.  Where the entries are too few for an
    estimate between 0 and r, it is r - 1/2.
    """
    r = np.arange(1, GOOD_TURING_UP_TO + 1)
    ones = max(having[1], 1)
    rest = (GOOD_TURING_UP_TO + 1) * having[GOOD_TURING_UP_TO + 1] / ones
    estimate = (r + 1) * having[2:] / np.maximum(having[1:-1], 1)
    estimate = (estimate - r * rest) / (1 - rest) if rest < 1 else r * 0
    return np.append(0, np.where((estimate > 0) & (estimate < r), estimate, r - 0.5))


def _discounted(count: Column, estimates: np.ndarray) -> Column:
    small = F.get(F.array(*(F.lit(float(e)) for e in estimates)), count.cast("int"))
    return F.when(count <= GOOD_TURING_UP_TO, small).otherwise(count.cast("double"))


def single_words(vocabulary: DataFrame, total: int) -> tuple[DataFrame, float]:
    """The vocabulary with ``alone``, each word's probability without context, and log10 of the chance of an unknown word.

    ``vocabulary`` has word and count, which sum to ``total``; no word repeats.
    """
    having = np.array(vocabulary.agg(*(F.count_if(F.col("count") == r) for r in range(GOOD_TURING_UP_TO + 2))).first())
    estimates = good_turing(having)
    lost = float(((np.arange(GOOD_TURING_UP_TO + 1) - estimates) * having[:-1])[1:].sum())
    # without rare words, half a count is kept for unknown ones
    share = 1.0 if lost > 0 else 1 - 0.5 / max(total, 1)
    unknown = float(np.log10((lost or 0.5) / total)) if total else 0.0
    return vocabulary.withColumn("alone", _discounted(F.col("count"), estimates) * share / max(total, 1)), unknown


def context_sums(context: np.ndarray, n: np.ndarray, alone: np.ndarray, estimates: np.ndarray) -> pa.Table:
    """For each context of some pairs: ``kept``, their discounted counts, and ``seen``, their words' probabilities without context."""
    context, number = np.unique(context, return_inverse=True)
    kept = np.where(n <= GOOD_TURING_UP_TO, estimates[np.minimum(n, GOOD_TURING_UP_TO)], n)
    total = lambda values: np.bincount(number, values, len(context)).astype(np.float64)  # without any, it would be whole numbers
    return pa.table({"word": context, "kept": total(kept), "seen": total(alone)})


def backoff_model(single: DataFrame, contexts: DataFrame) -> DataFrame:
    """A row of log10 values for each word of ``single_words``.

    ``contexts`` has the sums over all pairs of each context.  ``alone`` is a
    word's probability without context; ``weight`` scales that of words never
    seen after it; ``scale`` makes discounted counts of words after it
    probabilities.
    """
    kept, seen = F.coalesce("kept", F.lit(0.0)), F.coalesce("seen", F.lit(0.0))
    # a context that lost nothing gives up half a count too
    scale = F.when(kept > F.col("count") - 0.5, 1 - 0.5 / F.col("count")).otherwise(1.0) / F.col("count")
    return single.join(contexts, "word", "left").select(
        "word", "count", F.log10("alone").alias("alone"), F.log10((1 - kept * scale) / (1 - seen)).alias("weight"),
        F.log10(scale).alias("scale"))


def _pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One hash for each two."""
    word = word.view(np.uint64)
    return before ^ ((word << np.uint64(1)) | (word >> np.uint64(63))).view(np.int64)


class Backoff:
    """log10 probabilities of words after words, from the model's entries for some texts.

    ``words`` are arrays of word, count, alone, weight and scale, ``pairs``
    of key and count.
    """

    def __init__(self, words: list[np.ndarray], pairs: list[np.ndarray], estimates: np.ndarray, unknown: float):
        order = np.argsort(words[0])
        # the last entry stands for unknown words
        self.word, self.count, self.alone, self.weight, self.scale = (
            np.append(column[order], last) for column, last in zip(words, (np.iinfo(np.int64).max, 0, unknown, 0, 0)))
        order = np.argsort(pairs[0])
        self.key, n = pairs[0][order], pairs[1][order]
        self.kept = np.log10(np.where(n <= GOOD_TURING_UP_TO, estimates[np.minimum(n, GOOD_TURING_UP_TO)], n))

    def places(self, word: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.word, word)
        return np.where(self.word[at] == word, at, len(self.word) - 1)

    def score(self, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        """For each word after the one before it."""
        context = self.places(before)
        result = self.alone[self.places(word)] + self.weight[context]
        if len(self.key):
            key = _pair_keys(before, word)
            at = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
            seen = self.key[at] == key
            result[seen] = self.kept[at[seen]] + self.scale[context[seen]]
        return result


def _tokens(block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens of all texts, with the end after each text's words; the token before each; each text's first token."""
    word = np.insert(block.hash.view(np.int64), block.first_word[1:], END_WORD)
    # a text begins after the end of another
    return word, np.append(END_WORD, word[:-1]), block.first_word + np.arange(block.rows + 1)


def _packed(batch: pa.RecordBatch) -> bytes:
    """A chunk of texts as one compressed value, which is small to write, shuffle and sort."""
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return out.getvalue().to_pybytes()


def _unpacked(content: pa.Scalar) -> tuple[pa.Array, np.ndarray, pa.Array]:
    """doc_ids, which are learned, and texts of a chunk."""
    doc_ids, learned, texts = pa.ipc.open_stream(content.as_buffer()).read_next_batch().columns
    return doc_ids, learned.to_numpy(zero_copy_only=False), texts


def _distinct_words(texts: pa.Array, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of a chunk in order, and how often each occurs in its training texts."""
    found, counts = [np.array([END_WORD])], [np.array([learned.sum()], np.int64)]
    for block in words(texts, NOT_SPACE):
        word, number = np.unique(block.hash.view(np.int64), return_inverse=True)
        found.append(word)
        counts.append(np.bincount(number, learned[block.first_row + block.row], len(word)).astype(np.int64))
    word, number = np.unique(np.concatenate(found), return_inverse=True)
    return word, np.bincount(number, np.concatenate(counts)).astype(np.int64)


def _distinct_pairs(texts: pa.Array, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The pairs of a chunk in order of their keys: key, context, word, and how often each occurs in its training texts."""
    found = []
    for block in words(texts, NOT_SPACE):
        word, before, first = _tokens(block)
        found.append((before, word, np.repeat(learned[block.first_row:block.first_row + block.rows], np.diff(first))))
    before, word, counts = (np.concatenate(column) for column in zip(*found))
    key, at, number = np.unique(_pair_keys(before, word), return_index=True, return_inverse=True)
    return key, before[at], word[at], np.bincount(number, counts, len(key)).astype(np.int64)


def _to_bytes(counts: np.ndarray) -> bytes:
    """First the lowest byte of each count, then the next one of each: as most are small, long runs of zeros compress well."""
    return counts.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_bytes(arrays: pa.ChunkedArray) -> np.ndarray:
    """The counts of several arrays, one after the other."""
    planes = [np.frombuffer(a.as_buffer(), np.uint8).reshape(8, -1) for a in arrays]
    return np.ascontiguousarray(np.concatenate([np.zeros((8, 0), np.uint8), *planes], axis=1).T).view(np.int64).ravel()


def _add_up(part: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """Total counts of a range of hashes over all chunks.

    Returns the distinct hashes, their totals, where each comes first among
    the chunks' hashes, the number of each of those, and where each chunk's begin and end.
    """
    keys = [np.frombuffer(k.as_buffer(), np.int64) for k in part["keys"]]
    cuts = np.cumsum([0, *map(len, keys)]).tolist()
    key, at, number = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    return key, np.bincount(number, _from_bytes(part["n"]), len(key)).astype(np.int64), at, number, list(zip(cuts, cuts[1:]))


def _count_words(part: pa.Table) -> pa.Table:
    """The words of a range that occur in training, and how often."""
    word, total, *_ = _add_up(part)
    return pa.table({"word": word[total > 0], "count": total[total > 0]})


def _count_pairs(part: pa.Table) -> pa.Table:
    """Total counts of a range of pairs, for each chunk in the order of its keys.

    They are doubled, and odd in one of the chunks that have the pair.  One
    row also has the number of pairs with each total from 0 to 6.
    """
    _, total, at, number, pieces = _add_up(part)
    having = np.bincount(np.minimum(total, GOOD_TURING_UP_TO + 2), minlength=GOOD_TURING_UP_TO + 3)[:-1]
    n = 2 * total[number]
    n[at] += 1
    return pa.table({"chunk": part["chunk"], "part": part["part"], "n": pa.array([_to_bytes(n[a:b]) for a, b in pieces], pa.binary()),
                     "having": pa.array([having.tolist()] + [None] * (len(part) - 1), pa.list_(pa.int64()))})


def _look_up(part: pa.Table, table: pa.Table) -> pa.Table:
    """A table's values for a range of words, for each chunk in the order of its words; 0 for words that it lacks."""
    table = table.sort_by("word")
    known, *columns = (np.append(table[c].to_numpy(), 0) for c in table.column_names if c != "part")
    values = []
    for keys in part["keys"]:
        word = np.frombuffer(keys.as_buffer(), np.int64)
        at = np.searchsorted(known[:-1], word)
        at[known[at] != word] = len(known) - 1
        values.append(np.concatenate([column[at] for column in columns]).tobytes())
    return pa.table({"chunk": part["chunk"], "part": part["part"], "values": pa.array(values, pa.binary())})


def _entries(known: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What the model knows of a chunk: ``width`` rows of values for its words, totals of its pairs, and which of those are odd."""
    known = known.sort_by("part")
    is_pair = known["n"].is_valid()
    values = [np.frombuffer(v.as_buffer()).reshape(width, -1) for v in known.filter(pc.invert(is_pair))["values"]]
    n = _from_bytes(known.filter(is_pair)["n"])
    return np.concatenate(values, axis=1), n >> 1, n & 1 > 0


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Learn from the rows where ``training`` holds and score all rows.

    Reads doc_id and text, and what ``training`` needs.  Tokens are words in
    lower case (A-Z) and one end; a null or empty text is an end alone.
    Returns doc_id, learned, n_tokens, n_known (tokens that occur in training),
    train_tokens, base_score (log10 probability by smoothed word counts) and
    score (log10 probability by the backoff model, where all unknown words are
    one).  With nothing to learn from, every word is unknown.
    """
    def cut(batches):
        from pyspark import TaskContext

        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            size, first = np.cumsum(pc.binary_length(batch.column(2)).to_numpy(), dtype=np.int64), 0
            while first < len(batch):
                last = max(first + 1, int(np.searchsorted(size, (size[first - 1] if first else 0) + CHUNK_BYTES, "right")))
                yield pa.record_batch([pa.array([chunk]), pa.array([_packed(batch.slice(first, last - first))])], names=["chunk", "content"])
                chunk, first = chunk + 1, last

    chunks = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(training, F.lit(False)).alias("learned"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).mapInArrow(cut, "chunk long, content binary"), "chunks")

    # a range has the hashes with the same first bits
    bits = (4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length()
    edges = np.arange(1 - (1 << bits - 1), 1 << bits - 1) << 64 - bits

    def deal(count):
        """The counted hashes of each chunk, as an array for each range."""
        def dealt(batches):
            for batch in batches:
                for chunk, content in zip(*batch.columns):
                    _, learned, texts = _unpacked(content)
                    key, *_, n = count(texts, learned)
                    cuts = [0, *np.searchsorted(key, edges).tolist(), len(key)]
                    parts = [(part, a, b) for part, (a, b) in enumerate(zip(cuts, cuts[1:]), -(1 << bits - 1)) if b > a]
                    yield pa.record_batch([
                        pa.array([part for part, _, _ in parts]), pa.array([chunk.as_py()] * len(parts)),
                        pa.array([key[a:b].tobytes() for _, a, b in parts], pa.binary()),
                        pa.array([_to_bytes(n[a:b]) for _, a, b in parts], pa.binary())], names=["part", "chunk", "keys", "n"])

        return chunks.mapInArrow(dealt, "part long, chunk long, keys binary, n binary")

    in_chunk = stored(deal(_distinct_words), "chunk-words")
    vocabulary = stored(in_chunk.groupBy("part").applyInArrow(_count_words, "word long, count long"), "vocabulary")
    n, v = vocabulary.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    pairs = stored(deal(_distinct_pairs).groupBy("part").applyInArrow(
        _count_pairs, "chunk long, part long, n binary, having array<long>"), "pair-counts")
    estimates = good_turing(np.array(pairs.agg(*(
        F.coalesce(F.sum(F.get("having", F.lit(r))), F.lit(0)) for r in range(GOOD_TURING_UP_TO + 2))).first()))

    def with_entries(table: DataFrame, *values: str):
        """Each chunk with the table's values for its words and the counts of its pairs."""
        table = table.select(F.shiftright("word", 64 - bits).alias("part"), "word", *(F.col(c).cast("double") for c in values))
        of_words = in_chunk.drop("n").groupBy("part").cogroup(table.groupBy("part")).applyInArrow(
            _look_up, "chunk long, part long, values binary")
        entries = of_words.unionByName(pairs.drop("having"), allowMissingColumns=True)
        return chunks.groupBy("chunk").cogroup(entries.groupBy("chunk"))

    def sum_contexts(chunk: pa.Table, known: pa.Table) -> pa.Table:
        (alone,), total, first = _entries(known, 1)
        _, learned, texts = _unpacked(chunk["content"][0])
        _, context, word, _ = _distinct_pairs(texts, learned)
        new = first & (total > 0)
        return context_sums(context[new], total[new], alone[np.searchsorted(distinct(word), word[new])], estimates)

    single, unknown = single_words(vocabulary, n)
    contexts = stored(with_entries(single, "alone").applyInArrow(sum_contexts, "word long, kept double, seen double")
                      .groupBy("word").agg(F.sum("kept").alias("kept"), F.sum("seen").alias("seen")), "contexts")
    model = stored(backoff_model(single, contexts), "model")

    def score(chunk: pa.Table, known: pa.Table) -> pa.Table:
        values, times, _ = _entries(known, 4)
        doc_ids, learned, texts = _unpacked(chunk["content"][0])
        key, _, word, _ = _distinct_pairs(texts, learned)
        learned_words = values[0] > 0
        backoff = Backoff([distinct(word)[learned_words], *values[:, learned_words]], [key[times > 0], times[times > 0]], estimates, unknown)
        found = []
        for block in words(texts, NOT_SPACE):
            word, before, first = _tokens(block)
            count = backoff.count[backoff.places(word)]
            part = slice(block.first_row, block.first_row + block.rows)
            total = lambda values: pa.array(np.add.reduceat(values, first[:-1]))
            found.append(pa.record_batch([
                doc_ids[part], pa.array(learned[part].astype(bool)), pa.array(np.diff(first)), total((count > 0).astype(np.int64)),
                pa.array(np.full(block.rows, n)), total(np.log10((count + 0.5) / (n + 0.5 * (v + 1)))),
                total(backoff.score(before, word))],
                names=["doc_id", "learned", "n_tokens", "n_known", "train_tokens", "base_score", "score"]))
        return pa.Table.from_batches(found)

    return with_entries(model, "count", "alone", "weight", "scale").applyInArrow(
        score, "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
