"""Rules that reject poor documents and those that are mostly repeated site text.

Base rules look at one document: its length and how much of it repeats itself.
The corpus rule looks across a site: a line found in many different documents
of one host is navigation, legal or other site text.  Such lines are removed in
thought, and a document with little left is rejected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.components import connected_components
from paddock.llm.simhash import fingerprint_links, fingerprints
from paddock.llm.tables import few_rows, stored, table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A line in more different documents of a host than this is site text.
MAX_DOCUMENTS = 10
#: Near-duplicates count as one document if at most so many of their words differ.
MAX_CHANGED_WORDS = 10
#: A document that keeps a smaller share of its words than this without site text is rejected.
MIN_SHARE_LEFT = 1 / 3

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
_DIGITS = bytes.maketrans(b"123456789", b"000000000")
_SEED = 42

FACTS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
         "lines array<struct<line:long,words:int>>")

# The measures of one text and the base rules, as DuckDB SQL over `documents`.
BASE_RULES_SQL = r"""
WITH words AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w FROM documents
), measured AS (
    SELECT doc_id, len(w) AS n_words,
        coalesce(list_sum(list_transform(w, lambda x: length(x))), 0) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        list_filter(string_split(text, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines,
        w, list_transform(range(1, greatest(len(w) - 1, 1)), lambda i: w[i:i + 2]) AS windows FROM words
), windows AS (
    SELECT doc_id, unnest(windows) AS win, unnest(range(len(windows))) AS pos FROM measured
), repeated AS (
    SELECT doc_id, count(DISTINCT pos + step) AS n
    FROM windows SEMI JOIN (SELECT doc_id, win FROM windows GROUP BY ALL HAVING count(*) > 1) USING (doc_id, win),
        (VALUES (0), (1), (2)) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, n_words, CAST(word_chars AS BIGINT) AS word_chars, n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * coalesce(n, 0) > 50 * n_words AS base_failed
FROM measured LEFT JOIN repeated USING (doc_id)
"""


def _repeated_words(windows: list[tuple], n_words: int) -> int:
    """Words that lie in a three-word window found twice or more."""
    if len(set(windows)) == len(windows):
        return 0
    often = np.fromiter(map(Counter(windows).__getitem__, windows), np.int64, len(windows)) > 1
    covered = np.zeros(n_words, bool)
    for step in range(3):
        covered[step:step + len(often)] |= often
    return int(covered.sum())


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def measure(text: str | None) -> tuple:
    """The measures of one text and its normalised lines with their words."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    windows = list(zip(words, words[1:], words[2:]))
    with_words = [line for line in raw.split(b"\n") if line and not line.isspace()]
    lines: Counter = Counter()
    for line in with_words:
        tokens = line.lower().translate(_DIGITS).split()
        lines[_signed(xxhash.xxh64_intdigest(b" ".join(tokens), _SEED))] += len(tokens)
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(with_words) - len(set(with_words)), _repeated_words(windows, len(words)),
            [{"line": k, "words": v} for k, v in lines.items()])


def _measured(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    kinds = [docs.schema[c].dataType.simpleString() for c in (id_col, host_col)]
    schema = pa.schema([("line", pa.int64()), ("words", pa.int32())])
    types = [pa.int64()] * 5 + [pa.list_(pa.struct(schema))]
    names = [part.split()[0] for part in FACTS.replace("struct<line:long,words:int>", "s").split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            texts = batch.column("text").to_pylist()
            found = list(zip(*map(measure, texts))) or [[] for _ in types]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "text_hash", "host")), pa.array(fingerprints(texts).view(np.int64)),
                 *map(pa.array, found, types)], ["id", "text_hash", "host", "fingerprint", *names])

    return docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                       F.col(host_col).alias("host"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kinds[0]}, text_hash long, host {kinds[1]}, fingerprint long, {FACTS}")


def numbered_words(text: str) -> np.ndarray:
    """A hash of each word of a text and how often it came before, so that sets of them compare whole texts."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    each = np.sort(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)))
    at = np.arange(len(each))
    first = np.maximum.accumulate(np.where(np.append(True, each[1:] != each[:-1])[:len(each)], at, 0))
    return ((each + (at - first).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _word_sets(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            sets = [numbered_words(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int32()))], ["text_hash", "words"])

    return texts.select("text_hash", "text").mapInArrow(run, "text_hash long, words array<int>")


def different_documents(facts: DataFrame, texts: DataFrame) -> DataFrame:
    """`text_hash`, `document`: equal for near-duplicates that differ in a few words only.

    Fingerprints find the near-duplicates.  Pages that are nearly all site text are among them, so each text is
    compared with the first of its group: with more than `MAX_CHANGED_WORDS` words of its own it is another document."""
    linked = connected_components(fingerprint_links(facts.select("fingerprint").distinct())).withColumnRenamed("node", "fingerprint")
    members = stored(facts.select("text_hash", "fingerprint").distinct().join(linked, "fingerprint", "left")
                     .select("text_hash", F.coalesce("component", "fingerprint").alias("near")), "near-groups")
    first = members.groupBy("near").agg(F.min("text_hash").alias("first_hash"), F.count("*").alias("n")).where("n > 1").drop("n")
    compared = members.join(first, "near")
    needed = texts.join(compared.select("text_hash"), "text_hash", "left_semi")
    words = stored(_word_sets(needed).dropDuplicates(["text_hash"]), "word-sets")
    own = F.array_except("words", "first_words")
    others = (compared.join(words, "text_hash")
              .join(words.select(F.col("text_hash").alias("first_hash"), F.col("words").alias("first_words")), "first_hash")
              .select("text_hash", own.alias("own")).where(F.size("own") > MAX_CHANGED_WORDS)
              .select("text_hash", F.array_min("own").alias("own")))
    return members.join(others, "text_hash", "left").select("text_hash", F.xxhash64("near", "own").alias("document"))


def site_lines(facts: DataFrame, texts: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """`site_line`: keys (host and line) of lines in more than `max_documents` different documents of a host.

    `texts` has the `text` of each `text_hash`.  Copies with few changed words count as one document.  So any
    number of copies of one document, which are left to duplicate removal, neither
    makes its lines site text nor hides that other documents hold them too."""
    seen = _lines(facts).select("site_line", "text_hash").distinct().join(different_documents(facts, texts), "text_hash")
    return (seen.select("site_line", "document").distinct()
            .groupBy("site_line").agg(F.count("*").alias("n")).where(F.col("n") > max_documents).select("site_line"))


def _lines(facts: DataFrame) -> DataFrame:
    return facts.select("id", "text_hash", "host", "fingerprint", F.explode("lines").alias("l")).select(
        "id", "text_hash", "fingerprint", F.xxhash64("host", "l.line").alias("site_line"), F.col("l.words").alias("words"))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                    max_documents: int = MAX_DOCUMENTS, min_share_left: float = MIN_SHARE_LEFT) -> DataFrame:
    """Measures and verdict (`kept`) of each row of `docs`.

    A null text counts as empty and fails for its length.  Rows without a host
    form one host of their own.  Repeated rows get equal verdicts and count as
    copies of one document.  An empty table gives an empty result."""
    facts = stored(_measured(docs, id_col, text_col, host_col), "line-facts")
    texts = docs.select(F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    gone = (_lines(facts).join(site_lines(facts, texts, max_documents), "site_line")
            .select("id", "text_hash", "site_line", "words").distinct()
            .groupBy(F.col("id").alias("gone_id"), F.col("text_hash").alias("gone_hash"))
            .agg(F.sum("words").alias("site_words")))
    n, left = F.col("n_words"), F.col("n_words") - F.coalesce("site_words", F.lit(0))
    failed = (n < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n)
    return (facts.drop("lines", "fingerprint", "host")
            .join(gone, F.col("id").eqNullSafe(F.col("gone_id")) & (F.col("text_hash") == F.col("gone_hash")), "left")
            .select("id", "text_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & (left >= min_share_left * n)).alias("kept"),
                    left.alias("n_words_left")))


def passing_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      host_col: str = "source") -> DataFrame:
    """The rows of `docs` that pass all rules."""
    kept = (judge_documents(docs, id_col, text_col, host_col).where("kept")
            .select(F.col("id").alias("__id"), F.col("text_hash").alias("__hash")))
    return docs.join(kept, docs[id_col].eqNullSafe(kept["__id"]) & (F.xxhash64(docs[text_col]) == kept["__hash"]), "left_semi")


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge_documents(table(spark, root, "documents")).withColumnRenamed("id", "doc_id").drop("text_hash")
