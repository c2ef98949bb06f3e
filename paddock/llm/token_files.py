"""Token ids of a corpus as compressed files that can be read in parallel.

A file set has two tables.  `code` gives each id's code length, from which the
canonical Huffman code follows.  `blocks` has a row for each block of whole
documents in ascending id order: the documents' ids and lengths, their bits, and
bit offsets from which any stretch can be decoded on its own.  Both are Parquet,
so that any store that Spark writes to will do and a task that is repeated
leaves no partial block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.prefix_code import MAX_BITS, STEP, Decoder, Encoder, code_lengths
from paddock.llm.tables import few_rows, new_folder, stored, table
from paddock.llm.word_ids import tokenizer_file, word_ids

END_ID = 2
BLOCK_TOKENS = 1 << 20
#: Tokens in one range of documents, which one task writes.
RANGE_TOKENS = 32_000_000

BLOCKS = ("part int, block int, start long, doc_ids array<long>, lengths array<int>, "
          "offsets array<int>, bits binary")


def token_ids(docs: DataFrame, tokenizer_json: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """`id` (a long) and `ids`, each text's ids and the end id as little-endian 32-bit integers."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(shared.value)
        for batch in few_rows(batches):
            ids = [encoder.encode(text) + end for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["id", "ids"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, "id long, ids binary")


def count_ids(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs in all documents; one number for each id of the vocabulary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            more = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4"))
            if len(more) > len(counts):
                counts, more = more, counts
            counts[:len(more)] += more
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["token", "n"])

    rows = tokens.select("ids").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["token"].max()) + 1 if len(rows) else 0, np.int64)
    counts[rows["token"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return counts


def _coded(tokens: DataFrame, lengths: np.ndarray, bounds: list[int]) -> DataFrame:
    """Each document's bits, and the range of ids it belongs to."""
    shared = tokens.sparkSession.sparkContext.broadcast((lengths, np.array(bounds, np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, edges = Encoder(shared.value[0]), shared.value[1]
        for rows in few_rows(batches):
            ids = rows.column(1).to_pylist()
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            bits, offsets = zip(*encoder.encode(np.frombuffer(b"".join(ids), "<u4"), sizes))
            keys = rows.column(0).fill_null(np.iinfo(np.int64).min).to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.searchsorted(edges, keys).astype(np.int32)), rows.column(0), pa.array(sizes.astype(np.int32)),
                 pa.array(offsets, pa.list_(pa.int32())), pa.array(bits, pa.binary())],
                ["part", "id", "n", "offsets", "bits"])

    return tokens.mapInArrow(run, "part int, id long, n int, offsets array<int>, bits binary")


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join documents, sorted by range and id, into blocks."""
    part, block, start, tokens, size = None, 0, 0, 0, 0
    ids, lengths, offsets, bits = [], [], [], []

    def finished() -> pa.RecordBatch:
        row = {"part": part, "block": block, "start": start, "doc_ids": ids, "lengths": lengths, "offsets": offsets,
               "bits": b"".join(bits)}
        types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if ids and (row[0] != part or tokens >= BLOCK_TOKENS):
                yield finished()
                block, start = (block + 1, start + tokens) if row[0] == part else (0, 0)
                tokens, size, ids, lengths, offsets, bits = 0, 0, [], [], [], []
            part = row[0]
            ids.append(row[1])
            lengths.append(row[2])
            offsets.extend(o + 8 * size for o in row[3])
            bits.append(row[4])
            tokens, size = tokens + row[2], size + len(row[4])
    if ids:
        yield finished()


def write_token_files(docs: DataFrame, tokenizer_json: str, path: str, end_id: int = END_ID,
                      id_col: str = "doc_id", text_col: str = "text", range_tokens: int = RANGE_TOKENS) -> None:
    """Encode all texts, each closed by `end_id`, and write them in ascending id order to `path`.

    A null text counts as empty.  Rows with a null id come first, repeated ids
    next to each other.  An empty table gives files without blocks."""
    spark = docs.sparkSession
    tokens = stored(token_ids(docs, tokenizer_json, end_id, id_col, text_col), "token-ids")
    counts = count_ids(tokens)
    lengths = code_lengths(counts, max(MAX_BITS, int(len(counts)).bit_length()))
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").write.parquet(f"{path}/code")

    ranges = max(1, -(-int(counts.sum()) // range_tokens))
    at = [i / ranges for i in range(1, ranges)]
    bounds = sorted(set(tokens.agg(F.percentile_approx("id", at, 10_000)).first()[0] or [])) if at else []
    (_coded(tokens, lengths, bounds).repartitionById(len(bounds) + 1, "part").sortWithinPartitions("part", "id", "n", "bits")
     .mapInArrow(_in_blocks, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """`doc_id`, `start`, `n_tokens`, `ids_crc32` of every document, from the decoded ids.

    `start` counts the ids of all documents before it."""
    lengths = spark.sparkContext.broadcast(bytes(spark.read.parquet(f"{path}/code").first()[0]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(np.frombuffer(lengths.value, np.uint8))
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["lengths"], np.int64)
                stretches = -(-sizes // STEP)
                counts = np.full(int(stretches.sum()), STEP)
                counts[np.cumsum(stretches) - 1] = sizes - STEP * (stretches - 1)
                ids = decoder.decode(row["bits"], np.array(row["offsets"], np.int64), counts).astype("<u4", copy=False)
                ends = np.cumsum(sizes)
                starts = ends - sizes
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(sizes), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                     pa.array(starts + row["start"]), pa.array(sizes), pa.array(sums, pa.int64())],
                    ["part", "doc_id", "start", "n_tokens", "ids_crc32"])

    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return (blocks.mapInArrow(run, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
            .join(first, "part").select("doc_id", (F.col("first") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"))


def document_token_files(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents written as token files and read back."""
    path = new_folder(spark, "token-files")
    write_token_files(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir), path)
    return read_token_files(spark, path)
