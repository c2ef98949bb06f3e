"""Model evaluation as aggregations over scored rows.

Every metric is a grouped aggregate (partial on each map task), so a
million runs' predictions cost one shuffle of one row per run and task.
ROC points need running totals in score order; they are computed on the
per-score counts (not the rows) and spread over score ranges, so no single
task ever holds all rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def regression_metrics(scored: DataFrame, by: Sequence[str] = (), label: str = "target",
                       prediction: str = "prediction") -> DataFrame:
    """(*by, n, mse, r2); r2 = 1 - SSE / SST about the group's label mean,
    NULL when every label of the group is equal."""
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    agg = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((y - p) * (y - p)).alias("mse"),
        F.var_pop(y).alias("var_y"))
    return agg.select(*by, "n", "mse",
                      F.when(F.col("var_y") > 0, 1 - F.col("mse") / F.col("var_y")).alias("r2"))


def score_summary(scored: DataFrame, label: str = "target", prediction: str = "prediction") -> dict:
    """n, mse, r2 and the least-squares line (a, b) of label on prediction,
    all from one aggregation pass over the scored rows."""
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    row = scored.agg(F.count(F.lit(1)).alias("n"), F.avg((y - p) * (y - p)).alias("mse"),
                     F.var_pop(y).alias("var_y"), F.regr_slope(y, p).alias("b"),
                     F.avg(y).alias("my"), F.avg(p).alias("mp")).first()
    n = int(row["n"])
    r2 = 1 - row["mse"] / row["var_y"] if row["var_y"] else None
    if row["my"] is None:
        a, b = 0.0, 0.0
    else:
        b = float(row["b"]) if row["b"] is not None else 0.0
        a = float(row["my"]) - b * float(row["mp"])
    return {"n": n, "mse": row["mse"], "r2": r2, "a": a, "b": b}


def line_fit(scored: DataFrame, label: str = "target", prediction: str = "prediction") -> tuple[float, float]:
    """(a, b) of the least-squares line label = a + b * prediction.

    b is 0 and a the label mean when predictions are constant."""
    s = score_summary(scored, label, prediction)
    return s["a"], s["b"]


def residual_points(scored: DataFrame, key: str = "resultId", label: str = "target",
                    prediction: str = "prediction", line: tuple[float, float] | None = None) -> DataFrame:
    """(key, label, prediction, residual, detrended_residual).

    The detrended residual is taken about the least-squares line of the
    label on the prediction, the quantity a residual plot shows; pass
    `line` when it is already known to save a pass."""
    a, b = line if line is not None else line_fit(scored, label, prediction)
    y, p = F.col(label), F.col(prediction)
    return scored.select(key, label, prediction, (y - p).alias("residual"),
                         (y - (F.lit(a) + F.lit(b) * p)).alias("detrended_residual"))


def _lower_bound(cuts: list[float], key: Column) -> Column:
    """Number of cut points below `key` (cuts sorted), by binary search in
    about log2(len(cuts)) steps of a higher-order function."""
    m = len(cuts)
    if m == 0:
        return F.lit(0)
    arr = F.array(*[F.lit(float(c)) for c in cuts])
    steps = max(1, math.ceil(math.log2(m + 1)) + 1)

    def step(acc, _):
        lo, hi = acc["lo"], acc["hi"]
        mid = F.floor((lo + hi) / 2).cast("int")
        right = (lo < hi) & (F.try_element_at(arr, mid + 1) < key)
        left = (lo < hi) & ~right
        return F.struct(F.when(right, mid + 1).otherwise(lo).alias("lo"),
                        F.when(left, mid).otherwise(hi).alias("hi"))

    start = F.struct(F.lit(0).alias("lo"), F.lit(m).alias("hi"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step).getField("lo")


def running_totals(df: DataFrame, order: str, sums: Sequence[str], descending: bool = False,
                   rows_per_range: int = 1_000_000) -> DataFrame:
    """Adds `cum_<c>` = sum of `c` over rows at or before each row in `order`.

    `df` should hold one row per distinct `order` value.  Rows are cut into
    value ranges at approximate quantiles, about `rows_per_range` rows each;
    each range is summed on its own (a window per range) and the totals of
    earlier ranges (one row per range) are added on, so no task holds more
    than a range of rows."""
    o = F.col(order)
    key = -o if descending else o
    n = df.count()
    ranges = max(1, math.ceil(n / rows_per_range))
    cuts: list[float] = []
    if ranges > 1:
        accuracy = max(10_000, 10 * ranges)
        probs = [i / ranges for i in range(1, ranges)]
        cuts = sorted(set(float(c) for c in
                          df.agg(F.percentile_approx(key, probs, accuracy)).first()[0] or []))
    tagged = df.withColumn("__bucket", _lower_bound(cuts, key))
    totals = tagged.groupBy("__bucket").agg(*[F.sum(c).alias(f"__t_{c}") for c in sums])
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__bucket", *[F.coalesce(F.sum(f"__t_{c}").over(before), F.lit(0)).alias(f"__o_{c}")
                                          for c in sums])
    within = Window.partitionBy("__bucket").orderBy(key.asc()).rowsBetween(Window.unboundedPreceding, 0)
    out = tagged.join(offsets, "__bucket")
    return out.select(*df.columns, *[(F.sum(c).over(within) + F.col(f"__o_{c}")).alias(f"cum_{c}")
                                     for c in sums])


def score_counts(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """(score, pos, neg): class counts per distinct score."""
    y = F.col(label)
    return scored.groupBy(score).agg(F.count(F.when(y == 1, 1)).alias("pos"),
                                     F.count(F.when(y != 1, 1)).alias("neg"))


def roc_points(scored: DataFrame, score: str = "score", label: str = "label",
               rows_per_range: int = 1_000_000) -> DataFrame:
    """(threshold, fpr, tpr): shares of negatives and positives scoring at
    or above each distinct score, plus a first row (NULL, 0, 0).  Rates are
    NULL when a class is empty; collinear points are kept."""
    counts = score_counts(scored, score, label)
    cum = running_totals(counts, score, ["pos", "neg"], descending=True, rows_per_range=rows_per_range)
    total = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    P, N = int(total["P"] or 0), int(total["N"] or 0)

    def rate(c: str, d: int) -> Column:
        return F.lit(None).cast("double") if d == 0 else F.col(c) / F.lit(float(d))

    points = cum.select(F.col(score).cast("double").alias("threshold"),
                        rate("cum_neg", N).alias("fpr"), rate("cum_pos", P).alias("tpr"))
    origin = counts.agg(F.count(F.lit(1))).select(
        F.lit(None).cast("double").alias("threshold"),
        (F.lit(0.0) if N else F.lit(None)).cast("double").alias("fpr"),
        (F.lit(0.0) if P else F.lit(None)).cast("double").alias("tpr"))
    return origin.unionByName(points)


def auc(scored: DataFrame, score: str = "score", label: str = "label",
        rows_per_range: int = 1_000_000) -> DataFrame:
    """(auc): the trapezoid area under the ROC curve, equal to the chance a
    random positive outscores a random negative with ties counted half;
    NULL when a class is empty."""
    counts = score_counts(scored, score, label)
    cum = running_totals(counts, score, ["neg"], descending=False, rows_per_range=rows_per_range)
    # cum_neg here counts negatives scoring at or below the score.
    below = F.col("cum_neg") - F.col("neg")
    agg = cum.agg(F.sum(F.col("pos") * (below + F.col("neg") / 2.0)).alias("wins"),
                  F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return agg.select(F.when((F.col("P") > 0) & (F.col("N") > 0),
                             F.col("wins") / (F.col("P").cast("double") * F.col("N"))).alias("auc"))
