"""Token counts of documents in flat token files.

A flat file is nothing but little-endian token ids, documents one after the
other, each closed by a separator id. There is no index: blocks of a file are
searched for separators side by side, and a running maximum of the last
separator over the blocks before says where a block's first document began.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20


def _open_mounted(path: str) -> BinaryIO:
    return open(path.removeprefix("file:"), "rb")


def document_token_counts(spark: SparkSession, path: str, separator: int, token_bytes: int = 2, block_bytes: int = BLOCK_BYTES, open_file: Callable[[str], BinaryIO] | None = None) -> DataFrame:
    """``(file, document, first_token, n_tokens, closed)`` for each document of
    the flat files under ``path``, without separators in the counts.

    Documents are numbered from 0 in each file. Tokens after the last separator
    are one more document that isn't ``closed``; two separators in a row hold a
    document of 0 tokens; an empty file has none.

    Files in mounted folders may have any size: each task opens them and reads
    its own blocks only. For another store, ``open_file`` opens a path of it in
    the tasks, for instance the ``open`` of an fsspec file system. Without it
    Spark reads each file of such a store as one value, which must stay below 2 GB.
    """
    kind = np.dtype(f"<u{token_bytes}")
    step = block_bytes - block_bytes % token_bytes

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, found = [], []
            for file, block, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                if open_file:
                    with open_file(file) as source:
                        source.seek(block * step)
                        data = source.read(step)
                else:
                    data = data.as_buffer()
                ids = np.frombuffer(data, kind, len(data) // token_bytes)
                tokens.append(len(ids))
                found.append(np.flatnonzero(ids == separator) + block * (step // token_bytes))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(tokens, pa.int64()), pa.array(found, pa.list_(pa.int64()))], names=["file", "block", "tokens", "ends"])

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).where("length > 0")
    if open_file is None and (any_file := files.select("path").first()) and any_file.path.startswith("file:"):
        open_file = _open_mounted
    block = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("length") - 1) / step))).alias("block")
    if open_file:
        # Only names and numbers are dealt out, so the blocks of one large file reach all tasks.
        tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
        blocks = files.select(F.col("path").alias("file"), block, F.lit(None).cast("binary").alias("data")).repartition(tasks)
    else:
        data = F.substring("content", (F.col("block") * step + 1).cast("int"), F.lit(step))
        blocks = files.select(F.col("path").alias("file"), "content", block).select("file", "block", data.alias("data"))
    found = blocks.mapInArrow(search, "file string, block long, tokens long, ends array<long>")

    # Only each block's counts and last separator pass through a file's window; the positions stay dealt by block.
    last = F.element_at("ends", -1)
    marks = found.select("file", "block", "tokens", F.size("ends").alias("n"), F.when(F.size("ends") > 0, last).alias("last"))
    in_file = Window.partitionBy("file").orderBy("block")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    marks = marks.select(
        "file", "block", F.coalesce(F.max("last").over(before) + 1, F.lit(0).cast("long")).alias("open"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("document"), F.lead("tokens").over(in_file).isNull().alias("final"))
    stitched = found.join(marks, ["file", "block"]).withColumn("upto", F.col("block") * (step // token_bytes) + F.col("tokens"))
    # The rest after a file's last separator counts as a document if it holds tokens.
    rest = F.col("final") & (F.coalesce(F.when(F.size("ends") > 0, last + 1), F.col("open")) < F.col("upto"))
    ends = stitched.withColumn("all", F.when(rest, F.concat("ends", F.array("upto"))).otherwise(F.col("ends")))
    rows = ends.select("file", "document", "open", "all", F.size("ends").alias("closed"), F.posexplode("all").alias("k", "end"))
    first = F.when(F.col("k") == 0, F.col("open")).otherwise(F.element_at("all", F.greatest("k", F.lit(1))) + 1)
    return rows.select("file", (F.col("document") + F.col("k")).alias("document"), first.alias("first_token"), (F.col("end") - first).alias("n_tokens"), (F.col("k") < F.col("closed")).alias("closed"))
