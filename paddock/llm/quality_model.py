"""A learned quality score that also weighs where a document comes from.

A logistic regression over word and shape features judges each document by
itself.  Its verdicts are then pooled by site and by section of a site: the
posterior quality of a site is its documents' mean, pulled toward the global
mean, and that of a section is pulled toward its site.  How strongly depends on
how much sites truly differ, so a site with few documents says little.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.tables import few_rows, stored, table

FEATURES = 1 << 18
#: At most about this many labelled documents train the document classifier.
TRAINING_DOCUMENTS = 40_000

_EDGES = b".,;:!?()[]\"'"
_UPPER = bytes(range(65, 91))
_MARKS = {b"bar": b"|", b"symbol": b"#$%&*", b"shout": b"!"}


def features(text: str | None) -> np.ndarray:
    """Sorted distinct feature numbers of a text: its words, and what it looks like."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.lower().split()
    n, distinct = max(1, len(words)), set(words)
    count = lambda chars: len(raw) - len(raw.translate(None, chars))
    size = len(words).bit_length()
    names = [b"length %d" % size, b"distinct %d %d" % (size, 10 * len(distinct) // n),
             b"upper %d" % (10 * count(_UPPER) // max(1, len(raw))),
             *(b"%s %d" % (name, min(9, 10 * count(chars) // n)) for name, chars in _MARKS.items())]
    found = {zlib.crc32(w.strip(_EDGES)) % FEATURES for w in distinct}
    found.update(zlib.crc32(b"\0" + name) % FEATURES for name in names)
    return np.sort(np.fromiter(found, np.int32, len(found)))


def fit_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  training_documents: int = TRAINING_DOCUMENTS) -> tuple[np.ndarray, float]:
    """Weights and intercept of the document classifier.

    `labels` has the id column and boolean `good`.  If there are more than
    `training_documents` of them, that many are chosen by a hash of the id.
    Labels with a null are ignored; without labels of both kinds all weights
    are zero, which leaves every document undecided."""
    known = labels.where(F.col(id_col).isNotNull() & F.col("good").isNotNull()).groupBy(id_col).agg(F.min("good").alias("good"))
    n = known.count()
    chosen = known.where(F.pmod(F.xxhash64(id_col), F.lit(max(n, 1))) < training_documents)
    as_vector = F.udf(lambda t: (lambda i: Vectors.sparse(FEATURES, i, np.ones(len(i))))(features(t)), VectorUDT())
    rows = stored(docs.select(id_col, text_col).join(chosen, id_col).select(
        as_vector(text_col).alias("features"), F.col("good").cast("double").alias("label")), "training-documents")
    if rows.agg(F.count_distinct("label")).first()[0] < 2:
        return np.zeros(FEATURES), 0.0
    model = LogisticRegression(regParam=1e-3, maxIter=40, standardization=False).fit(rows)
    return model.coefficients.toArray(), float(model.intercept)


def with_scores(docs: DataFrame, weights: np.ndarray, intercept: float, id_col: str, text_col: str,
                site_col: str, section_col: str) -> DataFrame:
    """`id`, `text_hash`, `site`, `section` and the classifier's log-odds for each row."""
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            odds = [intercept + float(shared.value[features(t)].sum(dtype=np.float64)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(odds, pa.float64())],
                                             ["id", "text_hash", "site", "section", "log_odds"])

    kind = {c: docs.schema[c].dataType.simpleString() for c in (id_col, site_col, section_col)}
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(site_col).alias("site"),
                       F.col(section_col).alias("section"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind[id_col]}, text_hash long, site {kind[site_col]}, section {kind[section_col]}, log_odds double")


def _strength(groups: DataFrame, total: float, mean: float, expected: Column) -> float:
    """How many documents the prior of a group is worth, by the method of moments.

    The variance of group means around `expected`, less what chance gives, is
    the true variance between groups; the less of it, the stronger the prior."""
    row = groups.agg(F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - expected, 2)), F.count("*")).first()
    within = mean * (1 - mean)
    between = ((row[0] or 0.0) - row[1] * within) / max(total, 1.0)
    return min(1e6, max(1.0, within / between)) if between > 0 else 1e6


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  site_col: str = "source", section_col: str = "lang",
                  training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """`id`, `text_hash`, `document_score`, `site_score`, `score`, `kept` for each row of `docs`.

    `score` is the probability that a document is good, given its own text and
    the other documents of its section and site; one below a half is rejected.
    Null texts count as empty, null sites and sections as groups of their own.
    Repeated rows get equal scores; an empty table gives an empty result."""
    weights, intercept = fit_documents(docs, labels, id_col, text_col, training_documents)
    scored = stored(with_scores(docs, weights, intercept, id_col, text_col, site_col, section_col), "scores")
    p = 1 / (1 + F.exp(-F.col("log_odds")))
    sections = stored(scored.groupBy("site", "section").agg(F.sum(p).alias("good"), F.count("*").cast("double").alias("n")), "sections")
    sites = sections.groupBy("site").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    total, good = sections.agg(F.sum("n"), F.sum("good")).first()
    mean = min(1 - 1e-6, max(1e-6, good / total)) if total else 0.5
    prior = _strength(sites, total or 0.0, mean, F.lit(mean))
    per_site = sites.select(F.col("site").alias("s"), F.col("good").alias("site_good"), F.col("n").alias("site_n"))
    both = sections.join(per_site, F.col("site").eqNullSafe(F.col("s"))).drop("s")
    section_prior = _strength(both, total or 0.0, mean, F.col("site_good") / F.col("site_n"))

    groups = both.select(F.col("site").alias("g_site"), F.col("section").alias("g_section"), "good", "n", "site_good", "site_n")
    joined = scored.join(groups, F.col("site").eqNullSafe(F.col("g_site")) & F.col("section").eqNullSafe(F.col("g_section")))
    # What the others of the site and of the section say; the document speaks for itself.
    site = (prior * mean + F.col("site_good") - p) / (prior + F.col("site_n") - 1)
    place = F.least(F.greatest((section_prior * site + F.col("good") - p) / (section_prior + F.col("n") - 1), F.lit(1e-6)), F.lit(1 - 1e-6))
    score = 1 / (1 + F.exp(-(F.col("log_odds") + _logit(place) - math.log(mean / (1 - mean)))))
    return joined.select("id", "text_hash", p.alias("document_score"), place.alias("site_score"), score.alias("score"),
                         (score >= 0.5).alias("kept"))


def good_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labelled documents; good ones are of good quality and not toxic."""
    return table(spark, root, "labels").select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))


def good_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` that the model keeps."""
    kept = (judge_quality(docs, labels, id_col, text_col).where("kept")
            .select(F.col("id").alias("__id"), F.col("text_hash").alias("__hash")))
    return docs.join(kept, docs[id_col].eqNullSafe(kept["__id"]) & (F.xxhash64(docs[text_col]) == kept["__hash"]), "left_semi")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and verdict of every document."""
    found = judge_quality(table(spark, root, "documents"), good_labels(spark, root))
    return found.withColumnRenamed("id", "doc_id").drop("text_hash")
