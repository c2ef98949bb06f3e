"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

Codebooks are fitted in rounds of assigning parts and averaging them.  Parts that
are close are stored together, in blocks along a Hilbert curve that keep their
least and greatest components and their sums.  In a round the distances between a
block's box and the codebook entries leave a short list of entries that can be
nearest to any part inside.  Only those are compared; a block with one such entry
is added by its sums alone.

All values are integers, so results are exact and don't depend on how rows are dealt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.tables import stored, table

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
#: Parts in a block, and bytes of components in the chunk of rows that is sorted at once.
BLOCK, CHUNK_BYTES = 32, 32 << 20
#: Scaled components are kept within this, so that squared distances fit into 64 bits.
LIMIT = 1 << 25


def hilbert_keys(values: np.ndarray) -> np.ndarray:
    """The place of each row of non-negative integers below 2^b on a Hilbert curve, with b * columns = 64 at most.

    Rows are turned and mirrored bit by bit until the curve is a Gray code, as in Skilling's method."""
    x = values.astype(np.uint64).T.copy()
    dims, bits = len(x), max(1, 64 // len(x))
    for bit in range(bits - 1, 0, -1):
        one, low = np.uint64(1 << bit), np.uint64((1 << bit) - 1)
        for axis in x:
            swapped = np.where(axis & one, np.uint64(0), (x[0] ^ axis) & low)
            x[0] ^= np.where(axis & one, low, swapped)
            axis ^= swapped
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & np.uint64(1 << bit), np.uint64((1 << bit) - 1), np.uint64(0))
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << np.uint64(1) | axis >> np.uint64(bit) & np.uint64(1)
    return key


def _curve_order(part: np.ndarray) -> np.ndarray:
    """Rows of `part` in the order of a Hilbert curve through their (up to 64) first columns."""
    part = part[:, :64]
    low, high = part.min(0), part.max(0)
    levels = 1 << min(16, max(1, 64 // part.shape[1]))
    return np.argsort(hilbert_keys((part - low) * (levels - 1) // np.maximum(high - low, 1)), kind="stable")


def vector_chunks(vectors: DataFrame, size: int, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """Rows with finite vectors of `size` components, many to a row.

    `components` holds each part's integers in the order of its curve, `places` the rows they belong to."""
    width = -(-size // PARTS) * PARTS

    def chunk(ids: list, labels: list, found: list) -> pa.RecordBatch:
        values = np.zeros((sum(map(len, found)), width), np.int64)
        values[:, :size] = np.concatenate(found)
        parts = np.split(values, PARTS, axis=1)
        orders = [_curve_order(p) for p in parts]
        ids, labels = pa.concat_arrays(ids), pa.concat_arrays(labels)
        one = pa.array([0, len(ids)], pa.int32())
        flat = b"".join(p[o].astype("<i4").tobytes() for p, o in zip(parts, orders))
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(one, ids), pa.ListArray.from_arrays(one, labels), pa.array([flat], pa.binary()),
             pa.array([np.concatenate(orders).astype("<i4").tobytes()], pa.binary())], ["ids", "labels", "components", "places"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, found, held = [], [], [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column(2).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
            ids.append(batch.column(0))
            labels.append(batch.column(1))
            found.append(np.clip(np.floor(values * SCALE), -LIMIT, LIMIT).astype(np.int64))
            held += values.nbytes
            if held >= CHUNK_BYTES:
                yield chunk(ids, labels, found)
                ids, labels, found, held = [], [], [], 0
        if found:
            yield chunk(ids, labels, found)

    kinds = {c: vectors.schema[c].dataType.simpleString() for c in (id_col, label_col)}
    return vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector")).mapInArrow(
        run, f"ids array<{kinds[id_col]}>, labels array<{kinds[label_col]}>, components binary, places binary")


def _parts(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Each chunk with its parts' components."""
    for batch in batches:
        for i in range(batch.num_rows):
            flat = np.frombuffer(batch.column("components")[i].as_buffer(), "<i4")
            yield batch.slice(i, 1), list(flat.reshape(PARTS, -1, -(-size // PARTS)).astype(np.int64))


def _box_distances(low: np.ndarray, high: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest squared distance that a part inside each box can have to each entry."""
    least = np.zeros((len(low), len(codebook)), np.int64)
    greatest = np.zeros_like(least)
    for a, b, c in zip(low.T, high.T, codebook.T):
        below, above = a[:, None] - c, c - b[:, None]
        least += np.maximum(np.maximum(below, above), 0) ** 2
        greatest += np.maximum(np.abs(below), np.abs(above)) ** 2
    return least, greatest


def nearest_entries(part: np.ndarray, codebook: np.ndarray, whole_blocks: bool = False) -> Iterator[tuple]:
    """For each block of `part`: its rows as a slice, their nearest entries, and the squared distances.

    Ties go to the lower entry.  With `whole_blocks`, a block that has one possible entry gives just that
    entry and None."""
    begins = np.arange(0, len(part), BLOCK)
    least, greatest = _box_distances(np.minimum.reduceat(part, begins), np.maximum.reduceat(part, begins), codebook)
    possible = least <= greatest.min(1, keepdims=True)
    single = possible.sum(1) == 1
    # Up to 2^53 floating point numbers hold integers exactly, and multiply faster.
    largest = max(np.abs(part).max(), np.abs(codebook).max(), 1)
    kind = np.float64 if 4 * part.shape[1] * int(largest) ** 2 < 1 << 53 else np.int64
    rows, entries = part.astype(kind), codebook.astype(kind)
    row_squares, entry_squares = (rows ** 2).sum(1), (entries ** 2).sum(1)
    for i, begin in enumerate(begins.tolist()):
        here = slice(begin, begin + BLOCK)
        chosen = possible[i].nonzero()[0]
        if whole_blocks and single[i]:
            yield here, chosen[0], None
            continue
        distances = entry_squares[chosen] - 2 * (rows[here] @ entries[chosen].T)
        best = distances.argmin(1)
        yield here, chosen[best], (row_squares[here] + distances[np.arange(len(best)), best]).astype(np.int64)


def _round(chunks: DataFrame, codebooks: list[np.ndarray], size: int) -> list[np.ndarray]:
    """Codebooks of the floored means of the parts that are nearest to each entry."""
    shared = chunks.sparkSession.sparkContext.broadcast(codebooks)
    width, entries = codebooks[0].shape[1], len(codebooks[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column counts.
        totals = np.zeros((PARTS, entries, width + 1), np.int64)
        for _, parts in _parts(batches, size):
            for total, part, codebook in zip(totals, parts, shared.value):
                sums = np.add.reduceat(part, np.arange(0, len(part), BLOCK))
                labels = np.empty(len(part), np.int64)
                for i, (here, chosen, distances) in enumerate(nearest_entries(part, codebook, whole_blocks=True)):
                    if distances is None:
                        total[chosen, :width] += sums[i]
                        total[chosen, width] += len(part[here])
                        labels[here] = entries
                    else:
                        labels[here] = chosen
                single = np.flatnonzero(labels < entries)
                order = single[np.argsort(labels[single], kind="stable")]
                if len(order):
                    begins = np.flatnonzero(np.diff(labels[order], prepend=-1))
                    found = labels[order[begins]]
                    total[found, :width] += np.add.reduceat(part[order], begins)
                    total[found, width] += np.diff(np.append(begins, len(order)))
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(totals.ravel()[used])], ["place", "total"])

    # At most one row for each component of the codebooks reaches the driver.
    found = chunks.mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total")).collect()
    totals = np.zeros((PARTS, entries, width + 1), np.int64)
    for place, total in found:
        totals.flat[place] = total
    counts = totals[..., width:]
    return list(np.where(counts > 0, totals[..., :width] // np.maximum(counts, 1), np.array(codebooks)))


def vector_codes(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label") -> DataFrame:
    """`id`, `label`, `code` (a byte for each part), `error`, `codebooks` for each row with a usable vector.

    Components are multiplied by 1024 and rounded down; beyond 2^25 they count as that.  Codebooks start
    with the 256 smallest ids (those without an id last) and are fitted in four rounds.  `codebooks` lists all
    entries' components by part, entry and place.  Rows are left out if the vector is null, empty, holds
    a null or non-finite component, or differs in length from that of the smallest id.  A length that
    can't be cut into four equal parts is filled with zeros.  Repeated rows are returned as often as they occur;
    an empty table gives an empty result."""
    spark = vectors.sparkSession
    usable = vectors.where((F.size(vector_col) > 0) & F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (
        F.abs(x) < float("inf"))))
    kinds = {c: vectors.schema[c].dataType.simpleString() for c in (id_col, label_col)}
    result = f"id {kinds[id_col]}, label {kinds[label_col]}, code binary, error long, codebooks string"
    first = usable.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).orderBy(
        F.col("id").asc_nulls_last(), "vector").limit(ENTRIES)
    size = first.select(F.size("vector")).first()
    if size is None:
        return spark.createDataFrame([], result)
    size = size[0]
    usable = usable.where(F.size(vector_col) == size)
    first = usable.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).orderBy(
        F.col("id").asc_nulls_last(), "vector").limit(ENTRIES).collect()
    start = np.zeros((len(first), -(-size // PARTS) * PARTS), np.int64)
    start[:, :size] = np.clip(np.floor(np.array([r["vector"] for r in first]) * SCALE), -LIMIT, LIMIT)
    codebooks = np.split(start, PARTS, axis=1)
    chunks = stored(vector_chunks(usable, size, id_col, vector_col, label_col), "vector-chunks")
    for _ in range(ROUNDS):
        codebooks = _round(chunks, codebooks, size)
    shared = spark.sparkContext.broadcast(codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, parts in _parts(batches, size):
            places = np.frombuffer(row.column("places")[0].as_buffer(), "<i4").reshape(PARTS, -1)
            codes, error = np.zeros((places.shape[1], PARTS), np.uint8), np.zeros(places.shape[1], np.int64)
            for k, (part, codebook, place) in enumerate(zip(parts, shared.value, places)):
                for here, chosen, distances in nearest_entries(part, codebook):
                    codes[place[here], k] = chosen
                    error[place[here]] += distances
            code = pa.FixedSizeBinaryArray.from_buffers(pa.binary(PARTS), len(codes), [None, pa.py_buffer(codes.tobytes())])
            yield pa.RecordBatch.from_arrays([row.column("ids").flatten(), row.column("labels").flatten(),
                                              code.cast(pa.binary()), pa.array(error)], ["id", "label", "code", "error"])

    text = ",".join(str(v) for codebook in codebooks for v in codebook.ravel().tolist())
    return chunks.mapInArrow(run, result.removesuffix(", codebooks string")).withColumn("codebooks", F.lit(text))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all embeddings, with the error summed over each label."""
    found = vector_codes(table(spark, root, "embeddings"))
    digest = F.sha2(F.col("codebooks"), 256).alias("codebooks_sha256")
    rows = stored(found.select("id", "label", F.lower(F.hex("code")).alias("code"), "error", digest), "codes")
    by_label = rows.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return rows.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", "codebooks_sha256")
