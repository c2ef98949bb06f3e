"""Ridge regression from sums that add up.

A study's features are a few numbers and one indicator for each level of a
family.  Every fit then needs only counts, sums and sums of products for each
level.  One aggregation computes them for all groups of rows at once (seasons,
or training and validation rows), and those of several groups are added instead
of read again.

A row has one level, so the indicators' block of the normal equations is
diagonal.  Eliminating it leaves one equation for each number and one for the
intercept, however many levels there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Moments:
    """Sums over rows by level; the last place is for rows without a (known) level."""

    n: np.ndarray        # rows
    x: np.ndarray        # numbers, a row for each level
    y: np.ndarray        # label
    xx: np.ndarray       # products of two numbers, over all levels
    xy: np.ndarray       # products of a number and the label, over all levels
    low: np.ndarray      # least and greatest value of each number
    high: np.ndarray

    @classmethod
    def none(cls, levels: int, numbers: int) -> Moments:
        return cls(np.zeros(levels + 1), np.zeros((levels + 1, numbers)), np.zeros(levels + 1), np.zeros((numbers, numbers)),
                   np.zeros(numbers), np.full(numbers, np.inf), np.full(numbers, -np.inf))

    def __add__(self, other: Moments) -> Moments:
        return Moments(self.n + other.n, self.x + other.x, self.y + other.y, self.xx + other.xx, self.xy + other.xy,
                       np.minimum(self.low, other.low), np.maximum(self.high, other.high))


def moments_by(rows: DataFrame, family: str, levels: Sequence[str], numbers: Sequence[str], label: str,
               by: str | None = None) -> dict:
    """The moments of each value of `by` (under None without it), from one pass over `rows`.

    The driver receives one row for each level and value of `by`."""
    x = [F.col(c).cast("double") for c in numbers]
    y = F.col(label).cast("double")
    k = len(x)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    group = F.col(by) if by else F.lit(None).cast("string")
    found = rows.groupBy(group.alias("group"), F.col(family).alias("level")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(y).alias("y"),
        F.array(*(F.sum(c) for c in x)).alias("x"), F.array(*(F.sum(x[i] * x[j]) for i, j in pairs)).alias("xx"),
        F.array(*(F.sum(c * y) for c in x)).alias("xy"),
        F.array(*map(F.min, x)).alias("low"), F.array(*map(F.max, x)).alias("high")).collect()
    place = {level: i for i, level in enumerate(levels)}
    out: dict = {}
    for r in found:
        m = out.setdefault(r["group"], Moments.none(len(levels), k))
        at = place.get(r["level"], len(levels))
        m.n[at] += r["n"]
        m.x[at] += r["x"]
        m.y[at] += r["y"]
        m.xy += r["xy"]
        for (i, j), v in zip(pairs, r["xx"]):
            m.xx[i, j] += v
            m.xx[j, i] = m.xx[i, j]
        m.low, m.high = np.minimum(m.low, r["low"]), np.maximum(m.high, r["high"])
    return out


@dataclass
class RidgeSolution:
    intercept: float
    numbers: np.ndarray
    levels: np.ndarray
    sd: np.ndarray = field(repr=False)
    n: int = 0


def solve_ridge(m: Moments, alpha: float = 1.0, normalized: bool = False) -> RidgeSolution:
    """The minimum of SSE + alpha * sum(w^2), or of SSE + alpha * n * sum((sd * w)^2) if `normalized`.

    The intercept has no penalty.  A feature that is constant on the rows gets weight 0."""
    n = m.n.sum()
    if not n:
        return RidgeSolution(0.0, np.zeros(len(m.xy)), np.zeros(len(m.n) - 1), np.zeros(len(m.xy) + len(m.n) - 1))
    mean_x, mean_y, count = m.x.sum(0) / n, m.y.sum() / n, m.n[:-1]
    varies = m.high > m.low
    sd_x = np.where(varies, np.sqrt(np.maximum(np.diag(m.xx) / n - mean_x ** 2, 0)), 0.0)
    sd_levels = np.sqrt(count * (n - count)) / n
    # Numbers in units of their deviation from the mean, so that the equations are well scaled.
    unit = np.where(varies & (sd_x > 0), sd_x, 1.0)
    x = (m.x - m.n[:, None] * mean_x) / unit
    y = m.y - m.n * mean_y
    xx = (m.xx - n * np.outer(mean_x, mean_x)) / np.outer(unit, unit)
    xy = (m.xy - n * mean_x * mean_y) / unit
    penalty_x = alpha * (n * np.where(varies, 1.0, 0.0) if normalized else 1 / unit ** 2)
    penalty_levels = alpha * n * sd_levels ** 2 if normalized else np.full(len(count), float(alpha))
    # Given the other weights, a level's weight is its remaining sum over its count and penalty.
    share = np.where(sd_levels > 0, 1 / np.where(sd_levels > 0, count + penalty_levels, 1.0), 0.0)
    sums = np.column_stack([count, x[:-1]])
    left = np.zeros((1 + len(xy),) * 2)
    left[0, 0], left[1:, 1:] = n, xx + np.diag(penalty_x)
    left -= sums.T @ (share[:, None] * sums)
    right = np.append(0.0, xy) - sums.T @ (share * y[:-1])
    used = np.append(True, varies)
    weights = np.zeros(len(used))
    weights[used] = np.linalg.lstsq(left[np.ix_(used, used)], right[used], rcond=None)[0]
    levels = share * (y[:-1] - sums @ weights)
    numbers = weights[1:] / unit
    return RidgeSolution(float(mean_y + weights[0] - mean_x @ numbers), numbers, levels, np.append(sd_x, sd_levels), int(n))


def ridge_pipeline(solution: RidgeSolution, family: str, levels: Sequence[str], numbers: Sequence[str]) -> PipelineModel:
    """A Spark ML pipeline that adds `prediction` to raw rows, and can be saved and loaded like any other."""
    terms = [f"{solution.intercept!r}D", *(f"{float(w)!r}D * `{c}`" for w, c in zip(solution.numbers, numbers))]
    stages = []
    if levels:
        # NULL and unknown levels get the index after the last one, whose weight is 0.
        stages.append(StringIndexerModel.from_labels(list(levels), inputCol=family, outputCol=f"{family}__idx",
                                                     handleInvalid="keep"))
        weights = ", ".join(f"{float(w)!r}D" for w in [*solution.levels, 0.0])
        terms.append(f"element_at(array({weights}), CAST(`{family}__idx` AS INT) + 1)")
    return PipelineModel([*stages, SQLTransformer(statement=f"SELECT *, {' + '.join(terms)} AS prediction FROM __THIS__")])
