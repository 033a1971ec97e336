"""Token counts of the documents in flat token files that have no index.

A flat file is a plain run of token ids of a fixed width; an end id closes
each document.  Every block of a file is searched for end ids on its own, and
a running maximum over the blocks tells where the document that reaches into a
block began.
"""

from __future__ import annotations

import re
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 22


def read_blocks(spark: SparkSession, path: str, width: int, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The files in a folder, cut into blocks (path, block, data) that begin at whole ids.

    Blocks of all files are dealt to the tasks, and each is read on its own, so
    files can have any size.  Tasks open the files through Arrow, which knows
    local and mounted folders, HDFS, S3 and Google Cloud Storage.
    """
    step = block_bytes // width * width
    number = F.sequence(F.lit(0).cast("long"), F.floor((F.col("length") - 1) / step))
    # the content column is not selected, so this only lists the files
    ranges = (spark.read.format("binaryFile").load(path).where("length > 0").select("path", F.explode(number).alias("block"))
              .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "path", "block"))

    def read(batches):
        for batch in batches:
            for name, block in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                files, inner = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", quote(name, safe=":/@")))
                with files.open_input_file(inner) as file:
                    data = file.read_at(step, block * step)
                yield pa.record_batch([pa.array([name]), pa.array([block]), pa.array([data])], names=["path", "block", "data"])

    return ranges.mapInArrow(read, "path string, block long, data binary")


def document_lengths(blocks: DataFrame, end_id: int, width: int) -> DataFrame:
    """A row for each document: path, document (from 0), start, n_tokens, complete.

    ``start`` is the number of ids before it in its file and ``n_tokens``
    counts its end id.  Ids after the last end id are a document that is not
    complete; it has no end id to count.  ``width`` is 2 or 4 bytes.
    """
    def scan(batches):
        for batch in batches:
            sizes, ends = [], []
            for data in batch.column(2):
                ids = np.frombuffer(data.as_buffer(), f"<u{width}")
                sizes.append(len(ids))
                ends.append(np.flatnonzero(ids == end_id) + 1)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(sizes, pa.int64()),
                                   pa.array(ends, pa.list_(pa.int64()))], names=["path", "block", "size", "ends"])

    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("size").over(before), F.lit(0))
    scanned = (blocks.select("path", "block", "data").mapInArrow(scan, "path string, block long, size long, ends array<long>")
               .withColumn("first", first)
               .withColumn("last_end", F.col("first") + F.try_element_at("ends", F.lit(-1))))
    stitched = (scanned
                .withColumn("open_since", F.coalesce(F.max("last_end").over(before), F.lit(0)))
                .withColumn("document", F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)))
                .withColumn("is_last", F.lead("block").over(Window.partitionBy("path").orderBy("block")).isNull()))
    stop = F.col("first") + F.col("size")
    # ids that no end id follows: an entry of the last block that is not complete
    tail = F.when(F.col("is_last") & (F.greatest("last_end", "open_since") < stop), F.array(F.col("size"))).otherwise(
        F.array().cast("array<long>"))
    rows = stitched.select("path", "first", "open_since", "document", F.size("ends").alias("whole"),
                           F.concat("ends", tail).alias("ends")).select(
        "*", F.posexplode("ends").alias("k", "end"))
    start = F.when(F.col("k") == 0, F.col("open_since")).otherwise(F.col("first") + F.get("ends", F.col("k") - 1))
    return rows.select("path", (F.col("document") + F.col("k")).alias("document"), start.alias("start"),
                       (F.col("first") + F.col("end") - start).alias("n_tokens"), (F.col("k") < F.col("whole")).alias("complete"))
