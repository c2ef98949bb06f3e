"""Near-duplicate documents by 64-bit similarity fingerprints.

A document's fingerprint has a bit set where more than half of its shingle
hashes have it.  Texts that share most shingles differ in few bits, so
near-duplicates are the documents linked by fingerprints at a small Hamming
distance, directly or through others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.components import connected_components
from paddock.llm.tables import few_rows, stored, table

#: Fingerprints are cut into this many blocks; two that differ in at most two bits agree on all but two.
BLOCKS = 5
#: Buckets with more distinct fingerprints are linked through shared bit flips instead of pair by pair.
PAIRWISE_LIMIT = 64
#: Shingle hashes whose bits are counted at once.
BITS_AT_ONCE = 1 << 18


def shingle_hashes(text: str | None, words: int = 3) -> np.ndarray:
    """XXH64 (seed 42) of each run of `words` lower-cased words, repeats included.

    Only A-Z are lower-cased and only ASCII white space separates words.  A
    shorter text is one shingle; one without words has none."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    runs = zip(*(found[i:] for i in range(words))) if len(found) > words else [found]
    return np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(42)), np.uint64)


def fingerprints(texts: list[str | None], words: int = 3) -> np.ndarray:
    """The fingerprint of each text; zero for a text without words."""
    out = np.zeros(len(texts), np.uint64)
    for i, text in enumerate(texts):
        hashes = shingle_hashes(text, words)
        if len(hashes):
            ones = np.zeros(64, np.int64)
            for at in range(0, len(hashes), BITS_AT_ONCE):
                part = hashes[at:at + BITS_AT_ONCE].astype("<u8")
                ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
            out[i] = np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0]
    return out


def with_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """`id`, `fingerprint` (signed 64-bit) for each row of `docs`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            prints = fingerprints(batch.column(1).to_pylist(), words)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, fingerprint long")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links `a`, `b` that connect all distinct fingerprints within `max_bits` (0 to 2) of each other.

    Cut into five blocks, two such fingerprints agree on three of them, so
    every choice of three blocks is a join key, and the Hamming distance of
    the pairs decides.  A bucket of more than `PAIRWISE_LIMIT` fingerprints
    would make too many pairs.  Its members are linked through the values one
    bit flip away: two fingerprints differ in at most two bits exactly when
    they share such a value, so hanging all who share one on the smallest of
    them connects the same fingerprints with linearly many rows."""
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    edges = [round(i * 64 / BLOCKS) for i in range(BLOCKS + 1)]
    blocks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    masks = [_signed(sum(chosen)) for chosen in combinations(blocks, BLOCKS - 2)]
    keyed = prints.select("fingerprint", F.explode(F.array(*(
        F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
        for i, m in enumerate(masks)))).alias("k")).select("fingerprint", "k.part", "k.key")
    sizes = keyed.groupBy("part", "key").agg(F.count("*").alias("members")).where("members > 1")
    shared = stored(keyed.join(sizes, ["part", "key"]), "buckets")

    quiet = shared.where(F.col("members") <= PAIRWISE_LIMIT)
    pairs = (quiet.select("part", "key", F.col("fingerprint").alias("a"))
             .join(quiet.select("part", "key", F.col("fingerprint").alias("b")), ["part", "key"])
             .where((F.col("a") < F.col("b")) & (_distance("a", "b") <= max_bits)).select("a", "b"))

    busy = shared.where(F.col("members") > PAIRWISE_LIMIT).select("fingerprint").distinct()
    bits = [_signed(1 << i) for i in range(64)]
    if max_bits == 2:
        near = [F.struct(F.lit(0).alias("bit"), F.col("fingerprint").bitwiseXOR(F.lit(x)).alias("value")) for x in [0, *bits]]
    else:  # equal but for one named bit
        near = [F.struct(F.lit(i).alias("bit"), F.col("fingerprint").bitwiseAND(F.lit(~x)).alias("value"))
                for i, x in enumerate(bits)] if max_bits else [F.struct(F.lit(0).alias("bit"), F.col("fingerprint").alias("value"))]
    flipped = busy.select("fingerprint", F.explode(F.array(*near)).alias("n")).select("fingerprint", "n.bit", "n.value")
    hubs = flipped.groupBy("bit", "value").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1")
    through = (flipped.join(hubs, ["bit", "value"]).where(F.col("fingerprint") != F.col("b"))
               .select(F.col("fingerprint").alias("a"), "b"))
    return pairs.union(through).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 3, max_bits: int = 2) -> DataFrame:
    """`id`, `fingerprint`, `component_id` for each row of `docs`.

    `component_id` is the smallest id reachable over links of at most
    `max_bits` differing bits, the row's own included.  Copies share one
    fingerprint and are linked once.  Null and empty texts have fingerprint
    zero and are linked like any other.  Rows with a null id get the smallest
    id of their group, or null where no row of it has one.  Repeated rows are
    returned as often as they occur; an empty table gives an empty result."""
    prints = stored(with_fingerprints(docs, id_col, text_col, words), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    linked = connected_components(fingerprint_links(first.select("fingerprint"), max_bits))
    groups = first.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"), "first_id")
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = groups.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select("id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` whose id is the smallest of their near-duplicate group.

    Rows without an id stay only where no row of their group has one."""
    groups = near_duplicates(docs, id_col, text_col)
    kept = groups.where(F.col("id").eqNullSafe(F.col("component_id"))).select(F.col("id").alias("__kept_id")).distinct()
    return docs.join(kept, docs[id_col].eqNullSafe(kept["__kept_id"]), "left_semi")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")
