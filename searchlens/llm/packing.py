"""Packing of tokenised documents into sequences of a fixed length.

The sum-of-squares rule: a piece goes into the open sequence that leaves the
numbers of open sequences with each residual gap as even as possible, which is
where the sum of their squares becomes smallest.  Pieces are placed from the
longest to the shortest, and a new sequence begins only if no open one has
room, so that gaps of every size stay open for the short pieces at the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.llm.tokens import encode_documents

# Pieces packed together by one task.  Thousands of pieces fill their sequences
# almost without gaps, and their ids fit in a few dozen MB.
PIECES_PER_SHARD = 8192


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence (numbered from 0) and the offset there of each piece."""
    count = np.zeros(capacity + 1, np.int64)
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    used = 0
    for k in np.argsort(-lengths, kind="stable"):
        size = int(lengths[k])
        having = count[size:]
        # change of the sum when a gap g = size + r becomes r; a full sequence is no longer open
        change = 2 * (count[:capacity + 1 - size] - having) + 2
        change[0] = 1 - 2 * having[0]
        change[having == 0] = np.iinfo(np.int64).max
        residue = int(change.argmin())
        if having[residue]:
            number, gap = open_by_gap[size + residue].pop(), size + residue
            count[gap] -= 1
        else:
            number, gap, used = used, capacity, used + 1
        sequence[k], offset[k] = number, capacity - gap
        if gap > size:
            open_by_gap[gap - size].append(number)
            count[gap - size] += 1
    return sequence, offset


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int, shards: int) -> DataFrame:
    """Encode documents and cut those longer than ``capacity`` tokens; the last piece may be shorter.

    Pieces are dealt to the shards in turn, so no key decides how many one gets.
    """
    def cut(batches):
        from pyspark import TaskContext

        turn = TaskContext.get().partitionId() * 7919
        for batch in batches:
            columns: list[list] = [[], [], [], [], [], []]
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = ids.as_buffer()
                for piece, at in enumerate(range(0, data.size, 4 * capacity)):
                    part = data.slice(at, min(4 * capacity, data.size - at)).to_pybytes()
                    for column, value in zip(columns, (doc_id, piece, at // 4, len(part) // 4, part, turn % shards)):
                        column.append(value)
                    turn += 1
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (
                pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64()))],
                names=["doc_id", "piece", "start", "length", "ids", "shard"])

    return encode_documents(docs, tokenizer, cut, "doc_id long, piece int, start long, length long, ids binary, shard long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048,
                   pieces_per_shard: int = PIECES_PER_SHARD) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Reads doc_id and text; other columns are ignored.  Each document is its
    ids and an end id, so null and empty texts take one token.  Returns a row
    for each piece: doc_id, piece, start (its document's ids before it),
    length, ids, sequence_id and offset (its place there).  Repeated rows are
    packed as often as they occur.  An empty table gives no rows.
    """
    # a token has at least one byte, so there are no more pieces than this
    rows, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length(F.col("text").cast("string")).cast("long")), F.lit(0))).first()
    shards = max(1, -(-(rows + size // capacity) // pieces_per_shard))

    def pack(table: pa.Table) -> pa.Table:
        sequence, offset = sum_of_squares(table["length"].to_numpy(), capacity)
        shard = table["shard"][0].as_py()
        return table.drop_columns("shard").append_column(
            "sequence_id", pa.array((shard << 32) + sequence)).append_column("offset", pa.array(offset))

    return cut_pieces(docs, tokenizer, capacity, shards).groupBy("shard").applyInArrow(
        pack, "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long")
