"""Packing documents into training sequences of a fixed length.

Texts become token ids, and only those longer than a sequence are cut.  The
pieces are packed by bounded-space best fit: a fixed number of sequences is open
at a time, each piece goes where it leaves the least room, and when another
sequence is needed the fullest open one is closed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.tables import few_rows, stored, table
from paddock.llm.word_ids import tokenizer_file, word_ids

SEQUENCE_TOKENS = 4096
OPEN_SEQUENCES = 8192
#: Pieces packed by one task; each task leaves at most its open sequences unfilled.
PIECES_PER_TASK = 2_000_000
END_ID = 1


def token_pieces(docs: DataFrame, tokenizer_json: str, end_id: int = END_ID, capacity: int = SEQUENCE_TOKENS,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id`, `piece`, `start`, `length`, `ids_crc32`: each text with an end id, cut where longer than `capacity`."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(shared.value)
        for batch in few_rows(batches):
            rows = []
            for i, text in enumerate(batch.column(1).to_pylist()):
                ids = encoder.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((i, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            take, *columns = zip(*rows) if rows else [()] * 5
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(take, pa.int64())), *map(pa.array, columns, types)],
                ["id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, piece int, start long, length long, ids_crc32 long")


class OpenSequences:
    """Open sequences by free space, with a bitset of the sizes that occur."""

    def __init__(self, capacity: int, most_open: int):
        self.capacity, self.most_open = capacity, most_open
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.sizes = self.open = self.started = 0

    def _take(self, free: int) -> int:
        number = self.by_free[free].pop()
        if not self.by_free[free]:
            self.sizes ^= 1 << free
        self.open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """The number of the sequence that a piece goes to, and its offset there."""
        fitting = self.sizes >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            if self.open == self.most_open:
                self._take((self.sizes & -self.sizes).bit_length() - 1)
            free, number = self.capacity, self.started
            self.started += 1
        left = free - length
        if left:
            if not self.by_free[left]:
                self.sizes |= 1 << left
            self.by_free[left].append(number)
            self.open += 1
        return number, free


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES,
         pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """`pieces` with `sequence_id` and `offset`.

    `pieces` has `id`, `piece` and `length` (1 to `capacity`) and should be
    stored, since it is read twice.  Pieces are dealt to tasks by a hash and
    sorted there, so a task that runs again packs the same way."""
    tasks = max(1, -(-pieces.count() // pieces_per_task))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        bins, first = OpenSequences(capacity, most_open), TaskContext.get().partitionId() << 40
        for batch in batches:
            # Of the pieces at hand the longest go first, which leaves the short ones to fill gaps.
            batch = batch.take(pc.sort_indices(batch, sort_keys=[("length", "descending")]))
            places = [bins.place(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([first + number for number, _ in places], pa.int64()),
                 pa.array([capacity - free for _, free in places], pa.int64())],
                [*batch.schema.names, "sequence_id", "offset"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    order = F.xxhash64("id", "piece")
    return (pieces.repartition(tasks, "id", "piece").sortWithinPartitions(order, *pieces.columns)
            .mapInArrow(run, f"{kinds}, sequence_id long, offset long"))


def packed_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Where each piece of each document lies: `id`, `piece`, `start`, `length`, `ids_crc32`, `sequence_id`, `offset`.

    A null or empty text is a piece that holds only the end id.  Repeated rows
    are packed as often as they occur; an empty table gives an empty result."""
    return pack(stored(token_pieces(docs, tokenizer_json), "pieces"))


def document_packing(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    found = packed_documents(table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    return found.withColumnRenamed("id", "doc_id")
