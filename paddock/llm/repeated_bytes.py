"""Removing byte strings that repeat from earlier documents.

A byte is removed where it lies in a string of 50 bytes that also starts in a
document with a smaller id.  Only exact repeats count, wherever they start.

Equal strings must meet to be compared, without sending every text everywhere.
Each 50-byte window therefore goes where its anchor sends it, the 16 bytes in it
with the smallest hash: equal windows have equal anchors, and neighbouring windows
mostly share theirs, so they travel together as one short string.  Anchors that
occur once in the whole table are found first, by hashes alone, and their
windows stay at home.  What is sent is compared through a suffix array per shard:
equal windows are neighbours there, and the smallest id among them tells which of
their documents lose them.

Whole copies of an earlier text lose everything, so they are found by a digest and not
compared at all.  An anchor that very many strings share, such as the edge of a very common line,
would fill one shard.  Its windows are sent one by one, by a hash of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.suffix_array import common_prefixes, suffix_array
from paddock.llm.tables import stored, table

#: Bytes of a repeated string, and of the anchor inside it.
WINDOW, ANCHOR = 50, 16
#: Texts are handled in blocks of about so many bytes; a longer text is a block of its own.
BLOCK_BYTES = 8 << 20
#: Bytes of text for each shard of anchor hashes and for each shard of strings.
HASHES_SHARD, STRINGS_SHARD = 32 << 20, 4 << 20
#: Anchors that occur more often send their windows one by one.
BUSY = 4096
#: Bytes whose hashes are computed at once; place numbers fill the low bits of a hash.
PIECE, PLACE_BITS = 1 << 18, 20
#: A byte that UTF-8 never uses, put between strings.
BETWEEN = 0xFE
#: Rows without an id count as later than all others.
NO_ID = np.iinfo(np.int64).max

BLOCK = "block long, ids array<long>, no_id array<boolean>, ends array<long>, digests array<binary>, text binary"


def _packed(data: bytes) -> bytes:
    return pa.compress(data, "zstd", asbytes=True)


def _unpacked(data: pa.Buffer | bytes, size: int) -> bytes:
    return pa.decompress(data, int(size), "zstd", asbytes=True)


def text_blocks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The texts as UTF-8 bytes, one after the other and compressed, many to a row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).cast(pa.binary()).fill_null(b"")
            ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
            at = 0
            while at < len(ends):
                begin = ends[at - 1] if at else 0
                stop = max(at + 1, int(np.searchsorted(ends, begin + BLOCK_BYTES, "right")))
                part = texts.slice(at, stop - at).to_pylist()
                row = [[number], [ids.slice(at, stop - at).fill_null(NO_ID).to_numpy()],
                       [ids.slice(at, stop - at).is_null().to_numpy(zero_copy_only=False)],
                       [ends[at:stop] - begin],
                       [[hashlib.blake2b(t, digest_size=16).digest() for t in part]], [_packed(b"".join(part))]]
                types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()),
                         pa.list_(pa.binary()), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(row, types)],
                                                 ["block", "ids", "no_id", "ends", "digests", "text"])
                number, at = number + 1, stop

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(run, BLOCK)


def _anchor_of_windows(data: np.ndarray) -> np.ndarray:
    """For each window of `data` the hash of its anchor, with the anchor's place in the low bits."""
    count = len(data) - WINDOW + 1
    words = np.ndarray((len(data) - 7,), "<u8", buffer=data.tobytes(), strides=(1,)).copy()
    mixed = words[:-8] * np.uint64(0x9E3779B97F4A7C15) ^ (words[8:] + np.uint64(0x632BE59BD9B4E019)) * np.uint64(
        0xC2B2AE3D27D4EB4F)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed &= np.uint64(~((1 << PLACE_BITS) - 1) & (1 << 64) - 1)
    mixed |= np.arange(len(mixed), dtype=np.uint64)
    # The smallest of a growing number of neighbours, up to all anchors in a window.
    places, reach = WINDOW - ANCHOR + 1, 1
    while reach < places:
        step = min(reach, places - reach)
        mixed = np.minimum(mixed[:-step], mixed[step:])
        reach += step
    return mixed[:count]


def anchored_strings(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """`hash`, `start`, `windows`: runs of windows with one anchor, within one document."""
    found = []
    for at in range(0, len(text) - WINDOW + 1, PIECE):
        data = text[at:at + PIECE + WINDOW - 1]
        if len(data) < WINDOW:
            break
        anchor = _anchor_of_windows(data)
        inside = np.ones(len(anchor), bool)
        # The last windows of a document would reach into the next one.
        near = ends[np.searchsorted(ends, at, "right"):np.searchsorted(ends, at + len(data), "right")] - at
        for k in range(1, WINDOW):
            cut = near - k
            inside[cut[(cut >= 0) & (cut < len(anchor))]] = False
        begins = np.append(True, anchor[1:] != anchor[:-1]) | np.append(True, ~inside[:-1])
        starts = np.flatnonzero(begins | ~inside)
        lengths = np.diff(np.append(starts, len(anchor)))
        kept = inside[starts]
        # Anchors have small hashes; mixed again, they spread over all shards.
        hashes = (anchor[starts[kept]] >> np.uint64(PLACE_BITS)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(PLACE_BITS)
        found.append((hashes, starts[kept] + at, lengths[kept]))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(map(np.concatenate, zip(*found)))


def _shard_edges(sorted_hashes: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's part of the sorted 44-bit hashes begins, and the end."""
    limits = np.array([(i << 44) // shards for i in range(shards + 1)], np.uint64)
    return np.searchsorted(sorted_hashes, limits)


def _frame(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            row["ends"] = row["ends"].values.to_numpy(zero_copy_only=False)
            row["text"] = np.frombuffer(_unpacked(row["text"].as_buffer(), row["ends"][-1]), np.uint8)
            row["ids"] = row["ids"].values.to_numpy(zero_copy_only=False)
            yield row


def common_anchors(blocks: DataFrame, shards: int) -> DataFrame:
    """`block`, `shard`, `marks`: for each distinct anchor of a block, in order of hash, 0 if it occurs
    once in the whole table, 1 if more often, 2 if more than `BUSY` times.

    Only 32 bits of a hash are sent; where two anchors agree in them, too much is compared later."""
    sent = pa.schema([("shard", pa.int64()), ("block", pa.int64()), ("hashes", pa.binary()), ("counts", pa.binary())])
    marked = pa.schema([("block", pa.int64()), ("shard", pa.int64()), ("marks", pa.binary())])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _blocks(batches):
            hashes, counts = np.unique(anchored_strings(row["text"], row["ends"])[0], return_counts=True)
            short, counts = hashes.astype("<u4"), np.minimum(counts, 0xFFFF).astype("<u2")
            edges = _shard_edges(hashes, shards)
            rows = [(i, row["block"].as_py(), short[a:b].tobytes(), counts[a:b].tobytes())
                    for i, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
            if rows:
                yield _frame(rows, sent)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard, group in groupby(rows, lambda r: r["shard"]):
            members = [(r["block"], np.frombuffer(r["hashes"], "<u4"), np.frombuffer(r["counts"], "<u2")) for r in group]
            _, which = np.unique(np.concatenate([m[1] for m in members]), return_inverse=True)
            total = np.bincount(which, np.concatenate([m[2] for m in members]))[which]
            marks = (total > 1).astype(np.uint8) + (total > BUSY)
            edges = np.cumsum([0, *(len(m[1]) for m in members)])
            yield _frame([(m[0], shard, marks[a:b].tobytes()) for m, a, b in zip(members, edges, edges[1:])], marked)

    return (blocks.select("block", "ids", "ends", "text").mapInArrow(send, "shard long, block long, hashes binary, counts binary")
            .repartition(shards, "shard").sortWithinPartitions("shard")
            .mapInArrow(mark, "block long, shard long, marks binary"))


def later_copies(blocks: DataFrame) -> DataFrame:
    """`block`, `copies`: the places in a block of texts that a smaller id has as a whole."""
    rows = blocks.select("block", F.posexplode(F.arrays_zip("ids", "digests")).alias("place", "row")).select(
        "block", "place", F.col("row.ids").alias("id"), F.col("row.digests").alias("digest"))
    first = rows.groupBy(F.col("digest").alias("first_digest")).agg(F.min("id").alias("first_id"))
    # The id is part of the key, so the copies of one text spread over many tasks.
    return (rows.join(first, (F.col("digest") == F.col("first_digest")) & (F.col("id") == F.col("first_id")), "left_anti")
            .groupBy("block").agg(F.collect_list("place").alias("copies")))


def _sent_strings(row: dict, marks: np.ndarray, copies: np.ndarray, shards: int) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """A block's strings to compare, by shard, and runs of windows that are known to be repeats.

    Of equal strings only that of the smallest id is sent; the others lose all their windows."""
    text, ids, ends = row["text"], row["ids"], row["ends"]
    hashes, starts, windows = anchored_strings(text, ends)
    distinct = np.unique(hashes)
    state = marks[np.searchsorted(distinct, hashes)]
    whole = np.zeros(len(ends), bool)
    whole[copies] = True
    state[whole[np.searchsorted(ends, starts, "right")]] = 0
    busy = state == 2
    several = windows[busy]
    single = np.repeat(starts[busy] - np.cumsum(several) + several, several) + np.arange(several.sum())
    plain = state == 1
    starts = np.concatenate([starts[plain], single])
    windows = np.concatenate([windows[plain], np.ones(len(single), np.int64)])
    doc_ids = ids[np.searchsorted(ends, starts, "right")]
    data = text.tobytes()
    keys, least = _equal_strings([data[a:b] for a, b in zip(
        starts.tolist(), (starts + windows + WINDOW - 1).tolist())], doc_ids)
    lost = doc_ids > least[keys]
    hash_of = np.concatenate([hashes[plain], _window_hashes(text, single)])
    order = np.flatnonzero(~lost)
    order = order[np.argsort(hash_of[order])]
    begins = np.append(0, ends[:-1])[copies]
    known = np.maximum(ends[copies] - begins - WINDOW + 1, 0)
    edges = _shard_edges(hash_of[order], shards)
    rows = []
    for shard, (a, b) in enumerate(zip(edges, edges[1:])):
        if a < b:
            some = np.sort(order[a:b])  # in text order, which compresses well
            s, w = starts[some], windows[some]
            strings = b"".join([data[i:j] for i, j in zip(s.tolist(), (s + w + WINDOW - 1).tolist())])
            rows.append((shard, row["block"].as_py(), _packed(s.astype("<u4").tobytes()), w.astype("u1").tobytes(),
                         _packed(doc_ids[some].tobytes()), hash_of[some].astype("<u4").tobytes(), _packed(strings)))
    return rows, np.append(starts[lost], begins[known > 0]), np.append(windows[lost], known[known > 0])


def _equal_strings(strings: list[bytes], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each string among the distinct ones, and the smallest id of each distinct one."""
    numbers: dict[bytes, int] = {}
    keys = np.fromiter((numbers.setdefault(s, len(numbers)) for s in strings), np.int64, len(strings))
    least = np.full(len(numbers), NO_ID)
    np.minimum.at(least, keys, ids)
    return keys, least


def _window_hashes(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 44-bit hash of each whole window."""
    words = np.ndarray((max(len(text) - 7, 0),), "<u8", buffer=text.tobytes(), strides=(1,))
    value = np.full(len(starts), 0x9E3779B97F4A7C15, np.uint64)
    for k in [*range(0, WINDOW - 8, 8), WINDOW - 8]:
        value = (value ^ words[starts + k]) * np.uint64(0xBF58476D1CE4E5B9)
        value ^= value >> np.uint64(31)
    return value >> np.uint64(PLACE_BITS)


def repeated_windows(strings: list[bytes], ids: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that also start in a string with a smaller id: `string`, `start`, `windows`.

    Equal strings are compared once; those whose id isn't the smallest lose all their windows.  Different
    strings can only share a window if their `anchors` are equal, so the suffix array holds just those."""
    keys, least = _equal_strings(strings, ids)
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    first = np.zeros(len(least), np.int64)
    first[keys[::-1]] = np.arange(len(keys))[::-1]
    _, group, members = np.unique(anchors[first], return_inverse=True, return_counts=True)
    compared = np.flatnonzero(members[group] > 1)
    # A byte between the strings keeps windows from reaching into the next one.
    between = bytes([BETWEEN])
    text = np.frombuffer(between.join([strings[i] for i in first[compared].tolist()]) + between, np.uint8)
    ends = np.cumsum(lengths[first[compared]] + 1)
    order = suffix_array(text)
    shared = common_prefixes(text, order)[order]
    owner = np.append(np.repeat(least[compared], lengths[first[compared]] + 1), NO_ID)[order]
    begins = np.flatnonzero(shared < WINDOW)
    smallest = np.repeat(np.minimum.reduceat(owner, begins), np.diff(np.append(begins, len(order))))
    repeated = np.zeros(len(text) + 1, bool)
    repeated[order] = owner > smallest
    for k in range(1, WINDOW + 1):
        repeated[ends - k] = False
    changes = np.flatnonzero(repeated[1:] != repeated[:-1]) + 1
    if repeated[0]:
        changes = np.append(0, changes)
    starts, counts = changes[::2], changes[1::2] - changes[::2]
    own = np.searchsorted(ends, starts, "right")
    starts = starts - np.append(0, ends)[own]
    own = compared[own]
    # Every string with the smallest id has the runs of its distinct string.
    here = np.flatnonzero(ids == least[keys])
    begin, count = np.searchsorted(own, keys[here]), np.bincount(own, minlength=len(least))[keys[here]]
    which = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
    lost = np.flatnonzero(ids > least[keys])
    string = np.concatenate([np.repeat(here, count), lost])
    by_string = np.argsort(string, kind="stable")
    return (string[by_string], np.concatenate([starts[which], np.zeros(len(lost), np.int64)])[by_string],
            np.concatenate([counts[which], lengths[lost] - WINDOW + 1])[by_string])


def removed_runs(blocks: DataFrame, marks: DataFrame, shards: int) -> DataFrame:
    """`block`, `starts`, `windows`: runs of windows that repeat from a document with a smaller id."""
    sent = pa.schema([("shard", pa.int64()), ("block", pa.int64()), ("starts", pa.binary()), ("windows", pa.binary()),
                      ("ids", pa.binary()), ("anchors", pa.binary()), ("strings", pa.binary())])
    runs = pa.schema([("block", pa.int64()), ("starts", pa.binary()), ("windows", pa.binary())])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _blocks(batches):
            parts = sorted(row["marks"].as_py() or [], key=lambda m: m["shard"])
            rows, starts, windows = _sent_strings(
                row, np.frombuffer(b"".join(m["marks"] for m in parts), np.uint8),
                np.array(row["copies"].as_py() or [], np.int64), shards)
            if len(starts):
                # What is settled travels along as a row without strings.
                rows.append((shards + row["block"].as_py() % shards, row["block"].as_py(), starts.astype("<u4").tobytes(),
                             windows.astype("<u4").tobytes(), b"", b"", b""))
            for at in range(0, len(rows), 64):
                yield _frame(rows[at:at + 64], sent)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard, group in groupby(rows, lambda r: r["shard"]):
            if shard >= shards:
                for r in group:
                    yield _frame([(r["block"], r["starts"], r["windows"])], runs)
                continue
            members = list(group)
            for r in members:
                r["starts"] = _unpacked(r["starts"], 4 * len(r["windows"]))
                r["ids"] = _unpacked(r["ids"], 8 * len(r["windows"]))
            starts, windows, ids, anchors = (
                np.concatenate([np.frombuffer(r[name], kind) for r in members]).astype(np.int64)
                for name, kind in (("starts", "<u4"), ("windows", "u1"), ("ids", "<i8"), ("anchors", "<u4")))
            cuts = np.cumsum(windows + WINDOW - 1)
            sizes = [int((np.frombuffer(r["windows"], "u1") + WINDOW - 1.0).sum()) for r in members]
            text = b"".join([_unpacked(r["strings"], size) for r, size in zip(members, sizes)])
            string, begins, counts = repeated_windows(
                [text[a:b] for a, b in zip([0, *cuts.tolist()], cuts.tolist())], ids, anchors)
            places = starts[string] + begins
            edges = np.searchsorted(string, np.cumsum([0, *(len(r["windows"]) for r in members)]))
            out = [(r["block"], places[a:b].astype("<u4").tobytes(), counts[a:b].astype("<u4").tobytes())
                   for r, a, b in zip(members, edges, edges[1:]) if a < b]
            if out:
                yield _frame(out, runs)

    marks = marks.groupBy("block").agg(F.collect_list(F.struct("shard", "marks")).alias("marks"))
    kinds = "block long, starts binary, windows binary"
    known = marks.join(later_copies(blocks), "block", "full")
    return (blocks.drop("digests").join(known, "block").mapInArrow(send, f"shard long, {kinds}, ids binary, anchors binary, strings binary")
            .repartition(shards, "shard").sortWithinPartitions("shard").mapInArrow(compare, kinds))


def without_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id`, `n_bytes`, `n_removed`, `n_spans`, `kept` (binary) for each row of `docs`.

    Texts count as UTF-8 bytes, and what is left may start or end within a character.  Ids are whole
    numbers.  A null text is empty.  Rows without an id come after all others, and rows with the same id
    take nothing from each other.  Repeated rows are returned as often as they occur; an empty table gives
    an empty result."""
    blocks = stored(text_blocks(docs, id_col, text_col), "text-blocks")
    total = blocks.agg(F.sum(F.element_at("ends", -1))).first()[0] or 0
    marks = common_anchors(blocks, 1 + total // HASHES_SHARD)
    runs = removed_runs(blocks, marks, 1 + total // STRINGS_SHARD)
    runs = runs.groupBy("block").agg(F.collect_list(F.struct("starts", "windows")).alias("runs"))
    out = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                     ("kept", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _blocks(batches):
            text, ends = row["text"], row["ends"]
            steps = np.zeros(len(text) + 1, np.int32)
            for r in row["runs"].as_py() or []:
                starts = np.frombuffer(r["starts"], "<u4").astype(np.int64)
                np.add.at(steps, starts, 1)
                np.add.at(steps, starts + np.frombuffer(r["windows"], "<u4") + WINDOW - 1, -1)
            gone = np.cumsum(steps[:-1]) > 0
            begins = np.append(0, ends[:-1])
            spans = gone & ~np.append(False, gone[:-1])[:len(gone)]
            filled = begins[begins < len(text)]
            spans[filled] = gone[filled]
            removed, runs_before = (np.append(0, np.cumsum(a)) for a in (gone, spans))
            kept, missing = text[~gone].tobytes(), row["no_id"].values.to_numpy(zero_copy_only=False)
            edges = np.append(begins, len(text)) - removed[np.append(begins, len(text))]
            ids = pa.array(row["ids"], pa.int64(), mask=missing)
            numbers = [ends - begins, removed[ends] - removed[begins], runs_before[ends] - runs_before[begins]]
            yield pa.RecordBatch.from_arrays(
                [ids, *map(pa.array, numbers), pa.array([kept[a:b] for a, b in zip(edges, edges[1:])], pa.binary())], schema=out)

    return blocks.drop("digests").join(runs, "block", "left").mapInArrow(
        cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What each document loses to exact repeats of 50 bytes from earlier ones."""
    found = without_repeated_bytes(table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
