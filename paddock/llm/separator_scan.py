"""Document lengths from flat token files that have no index.

A flat file is nothing but ids, each document closed by an end id.  Every block
of a file is searched for that id on its own; a running maximum over the blocks'
last separators then tells where the first document of each block began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 20


def flat_files(spark: SparkSession, path: str) -> DataFrame:
    """`path` and `content` of the flat files in a folder."""
    return spark.read.format("binaryFile").load(path).select("path", "content")


def scan_separators(files: DataFrame, end_id: int, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """`path`, `block`, `ends`: where in its file each document of a block ends (the id after its separator).

    Each file's last row also has the file's length as `file_end`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = content.as_buffer() if content.is_valid else b""
                ids = np.frombuffer(data, f"<u{width}", len(data) // width)
                for block, at in enumerate(range(0, len(ids), block_tokens)):
                    ends = np.flatnonzero(ids[at:at + block_tokens] == end_id) + at + 1
                    file_end = len(ids) if at + block_tokens >= len(ids) else None
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([path]), pa.array([block], pa.int32()), pa.array([ends], pa.list_(pa.int64())),
                         pa.array([file_end], pa.int64())], ["path", "block", "ends", "file_end"])

    return files.select("path", "content").mapInArrow(run, "path string, block int, ends array<long>, file_end long")


def document_lengths(files: DataFrame, end_id: int, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """`path`, `document` (from 0 in its file), `start`, `n_tokens` (with the end id), `closed`.

    `files` has `path` and `content`: ids of `width` bytes, little-endian.  Ids
    after the last separator are a document that is not `closed`.  An empty or
    null file has no documents.  If a file is cut off within an id, that id doesn't count."""
    blocks = scan_separators(files, end_id, width, block_tokens)
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stitched = blocks.select(
        "path", "ends", "file_end",
        F.coalesce(F.max(F.array_max("ends")).over(before), F.lit(0)).alias("open_from"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("documents_before"))
    last = F.coalesce(F.array_max("ends"), F.col("open_from"))
    tail = F.when(F.col("file_end") > last, F.array("file_end")).otherwise(F.array().cast("array<long>"))
    whole = stitched.select("path", "documents_before", F.size("ends").alias("closed_here"), F.concat("ends", tail).alias("stops"),
                            F.concat(F.array("open_from"), "ends").alias("starts"))
    return (whole.select("path", "documents_before", "closed_here", "starts", F.posexplode("stops").alias("i", "stop"))
            .select("path", (F.col("documents_before") + F.col("i")).alias("document"),
                    F.get("starts", F.col("i")).alias("start"), (F.col("stop") - F.get("starts", F.col("i"))).alias("n_tokens"),
                    (F.col("i") < F.col("closed_here")).alias("closed")))
