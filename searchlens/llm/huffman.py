"""Token files with canonical Huffman codes.

Frequent ids get short bit codes from their counts over all documents, none
longer than a limit, so that one table lookup decodes an id.  A file is a
Parquet table of independent blocks of whole documents.  Each block notes the
bit offset of every 256th id; decoding goes on from all of these places at
once with array operations.

Folder layout: ``code`` (the code length of each id), ``blocks`` in folders
``shard=<n>``, in ascending order of doc_id over shards and within them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.llm.tokens import encode_documents

MAX_BITS = 18
CHECKPOINT = 256
BLOCK_TOKENS = 1 << 20


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Bits of each id's code by package-merge: the best lengths within the limit; 0 for ids not used."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids do not fit codes of {limit} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    leaves, packages, levels = counts[order], counts[:0], []
    for _ in range(limit):
        weights = np.concatenate((leaves, packages))
        by_weight = np.argsort(weights, kind="stable")
        levels.append(by_weight < len(leaves))
        weights = weights[by_weight][:len(weights) // 2 * 2]
        packages = weights[::2] + weights[1::2]
    take = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        n = int(is_leaf[:take].sum())
        lengths[order[:n]] += 1
        take = 2 * (take - n)
    return lengths


class Code:
    """The canonical code for given lengths: shorter codes first, ids ascending within a length."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        ids = np.flatnonzero(lengths)
        ids = ids[np.lexsort((ids, lengths[ids]))]
        self.bits = int(lengths.max(initial=1))
        # each code takes an equal share of a table of all values of `bits` bits
        share = np.int64(1) << (self.bits - lengths[ids])
        first = np.cumsum(share) - share
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[ids] = first >> (self.bits - lengths[ids])
        self.table = np.zeros(1 << self.bits, np.uint32)
        self.table[:share.sum()] = np.repeat(ids, share)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of the ids, and the bit offset of every ``CHECKPOINT``-th of them."""
        size = self.lengths[ids].astype(np.uint64)
        at = np.cumsum(size) - size
        word, shift = at >> np.uint64(6), at & np.uint64(63)
        over = np.maximum(shift + size, np.uint64(64)) - np.uint64(64)  # bits that go on in the next word
        high = (self.codes[ids] >> over) << (np.uint64(64) - shift - (size - over))
        out = np.zeros(int(word[-1]) + 2, np.uint64)
        begins = np.flatnonzero(np.diff(word, prepend=np.uint64(1 << 63)))
        out[word[begins]] = np.bitwise_or.reduceat(high, begins)
        crossing = np.flatnonzero(over)
        out[word[crossing] + np.uint64(1)] |= self.codes[ids[crossing]] << (np.uint64(64) - over[crossing])
        return out.astype(">u8").tobytes(), at[::CHECKPOINT].astype("<u8")

    def decode(self, bits: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """The first ``n`` ids, from all checkpoints side by side."""
        data = np.frombuffer(bits + bytes(8), np.uint8).astype(np.uint32)
        window = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        at, last = checkpoints.astype(np.int64), 8 * (len(window) - 1)
        out = np.empty((min(CHECKPOINT, n), len(at)), np.uint32)
        lengths, mask = self.lengths, np.uint32((1 << self.bits) - 1)
        for k in range(len(out)):
            value = (window[at >> 3] >> (32 - self.bits - (at & 7)).astype(np.uint32)) & mask
            out[k] = self.table[value]
            at = np.minimum(at + lengths[out[k]], last)
        return out.T.reshape(-1)[:n]


def count_ids(encoded: DataFrame) -> np.ndarray:
    """How often each id occurs in all documents; as many numbers as the vocabulary has ids."""
    def count(batches):
        total = np.zeros(1, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                found = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"))
                if len(found) > len(total):
                    total = np.concatenate((total, np.zeros(len(found) - len(total), np.int64)))
                total[:len(found)] += found
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["id", "n"])

    rows = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows.id.max()) + 1 if len(rows) else 1, np.int64)
    counts[rows.id.to_numpy(np.int64)] = rows.n.to_numpy(np.int64)
    return counts


def write_token_file(docs: DataFrame, tokenizer: str, path: str, work: str) -> None:
    """Encode all documents and write them to a new folder ``path`` in ascending order of doc_id.

    Reads doc_id and text.  A null text has the end id alone; documents with a
    null doc_id come first, and rows that share one follow in order of their
    texts' hashes.  ``work`` is a new folder in shared storage for the ids,
    which are made once and read twice.
    """
    spark = docs.sparkSession

    def place(batches):
        from pyspark import TaskContext

        shard, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            length = np.diff(np.frombuffer(batch.column(1).buffers()[1], np.int32)
                             [batch.column(1).offset:][:len(batch) + 1]) // 4
            ends = before + np.cumsum(length.astype(np.int64))
            yield pa.record_batch([pa.array(np.full(len(batch), shard)), pa.array(ends - length), *batch.columns],
                                  names=["shard", "before", "doc_id", "ids"])
            before = int(ends[-1]) if len(ends) else before

    ordered = (docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
               .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie"))
    (encode_documents(ordered, tokenizer, place, "shard long, before long, doc_id long, ids binary")
     .write.option("compression", "zstd").parquet(work))
    encoded = spark.read.parquet(work)
    lengths = code_lengths(count_ids(encoded))
    spark.createDataFrame([(lengths.astype(np.uint8).tobytes(),)], "lengths binary").coalesce(1).write.parquet(f"{path}/code")
    totals = encoded.groupBy("shard").agg(F.sum(F.length("ids") / 4).cast("long").alias("n")).orderBy("shard").collect()
    first, total = {}, 0
    for shard, n in totals:
        first[shard], total = total, total + n

    def blocks(batches):
        code = Code(lengths)

        def block(shard, start, doc_ids, parts):
            ids = np.frombuffer(b"".join(parts), "<u4")
            bits, checkpoints = code.encode(ids)
            return pa.record_batch(
                [pa.array([x], t) for x, t in (
                    (shard, pa.int64()), (first[shard] + start, pa.int64()), (doc_ids, pa.list_(pa.int64())),
                    ([len(p) // 4 for p in parts], pa.list_(pa.int64())), (checkpoints.tobytes(), pa.binary()),
                    (bits, pa.binary()))], names=["shard", "start", "doc_ids", "n_tokens", "checkpoints", "bits"])

        for batch in batches:
            shard, start, doc_ids, parts, size = None, 0, [], [], 0
            for of, before, doc_id, ids in zip(*(batch.column(k).to_pylist() for k in range(3)), batch.column(3)):
                if parts and (of != shard or size >= 4 * BLOCK_TOKENS):
                    yield block(shard, start, doc_ids, parts)
                    parts = []
                if not parts:
                    shard, start, doc_ids, size = of, before, [], 0
                doc_ids.append(doc_id)
                parts.append(ids.as_py())
                size += len(parts[-1])
            if parts:
                yield block(shard, start, doc_ids, parts)

    (encoded.mapInArrow(blocks, "shard long, start long, doc_ids array<long>, n_tokens array<long>, checkpoints binary, bits binary")
     .write.partitionBy("shard").parquet(f"{path}/blocks"))


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file: doc_id, start (ids of all documents before it), ids."""
    lengths = np.frombuffer(spark.read.parquet(f"{path}/code").first().lengths, np.uint8).astype(np.int64)

    def decode(batches):
        code = Code(lengths)
        for batch in batches:
            for start, doc_ids, sizes, checkpoints, bits in zip(*(batch.column(k).to_pylist() for k in range(5))):
                ends = np.cumsum(sizes)
                ids = code.decode(bits, np.frombuffer(checkpoints, "<u8"), int(ends[-1])).astype("<u4").tobytes()
                yield pa.record_batch([
                    pa.array(doc_ids, pa.int64()), pa.array(start + ends - sizes),
                    pa.array([ids[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), sizes)], pa.binary())],
                    names=["doc_id", "start", "ids"])

    blocks = spark.read.schema("start long, doc_ids array<long>, n_tokens array<long>, checkpoints binary, bits binary") \
        .parquet(f"{path}/blocks")
    return blocks.select("start", "doc_ids", "n_tokens", "checkpoints", "bits").mapInArrow(
        decode, "doc_id long, start long, ids binary")
