"""Robust local-linear smoothing (LOWESS) evaluated on a fixed grid.

A local fit at every point would be quadratic in the number of points, so
the curve is evaluated at `grid` evenly spaced x values only.  The bandwidth of a grid value is the exact distance to its ceil(frac*N)-th nearest
point.  Running counts over the sorted points answer that for all grid values
at once.  In each pass a point meets each grid value once, inside the task that holds the
point, and the local line comes from five tricube-weighted sums per grid value, of which
a task passes on its totals only.
Robustness passes (Cleveland, 1979) interpolate the curve at every point
and reweight points by the bisquare of the residual over six times the
median absolute residual.  Only the grid curve (`grid` numbers) and a few
scalars ever reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.metrics import running_totals
from paddock.operators.selection import median


def _lit_array(values: list[float | None]) -> Column:
    return F.array(*[F.lit(v).cast("double") for v in values])


def _interpolate(x: Column, curve: list[float | None], x0: float, step: float) -> Column:
    """Linear interpolation of the grid curve at x."""
    values = _lit_array(curve)
    if step == 0 or len(curve) == 1:
        return F.element_at(values, 1)
    t = (x - F.lit(x0)) / F.lit(step)
    i0 = F.least(F.greatest(F.floor(t), F.lit(0)), F.lit(len(curve) - 2)).cast("int")
    frac = t - i0
    lo = F.element_at(values, i0 + 1)
    hi = F.element_at(values, i0 + 2)
    return lo * (F.lit(1.0) - frac) + hi * frac


def nearest_distances(pts: DataFrame, at: list[float], k: int, ranks_per_task: int = 1_000_000) -> list[float]:
    """For each value of `at`, the distance to the k-th nearest `x` of `pts` (which has k rows at least).

    The k nearest points are neighbours in sorted order.  So the distance is the least, over all runs of k
    neighbours, of the distance to the run's farther end, and one aggregation gives it for every value.
    A run begins at the first copy of its lowest x; its highest x is the first whose running count
    reaches the run's last rank."""
    counts = running_totals(pts.groupBy("x").agg(F.count(F.lit(1)).alias("n")), "x", ["n"])
    ends = counts.select(F.col("cum_n").cast("bigint").alias("rank"), F.col("x").alias("high"), F.lit(None).cast("double").alias("low"))
    begins = counts.select((F.col("cum_n") - F.col("n") + k).cast("bigint").alias("rank"), F.lit(None).cast("double").alias("high"),
                           F.col("x").alias("low"))
    rows = ends.unionByName(begins).withColumn("part", F.floor(F.col("rank") / ranks_per_task))
    # Ranks are cut into parts of equal width; where a run ends in a later part, that part's lowest x is the one.
    after = Window.orderBy("part").rowsBetween(1, Window.unboundedFollowing)
    later = rows.groupBy("part").agg(F.min("high").alias("lowest")).select("part", F.min("lowest").over(after).alias("later"))
    # From the last rank down: a frame that only grows takes one pass, one that shrinks is read again for every row.
    following = Window.partitionBy("part").orderBy(F.desc("rank")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    runs = (rows.withColumn("high", F.min("high").over(following)).where("low IS NOT NULL").join(later, "part")
            .select("low", F.coalesce("high", "later").alias("high")).where("high IS NOT NULL"))
    return list(runs.agg(*(F.min(F.greatest(F.lit(g) - F.col("low"), F.col("high") - F.lit(g))) for g in at)).first())


def line_sums(pts: DataFrame, at: list[float], widths: list[float]) -> DataFrame:
    """For each value of `at` (by `grid_index`) the weighted sums that give the line through the points around it.

    `pts` has x, y and a weight, which the tricube of the distance over that value's width multiplies.  With u the
    distance to the value, s0, s1 and s2 sum 1, u and u squared, t0 and t1 sum y and u times y."""
    names = ["s0", "s1", "s2", "t0", "t1"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres, wide, total = np.array(at), np.array(widths), np.zeros((len(names), len(at)))
        for batch in batches:
            x, y, weight = (c.to_numpy(zero_copy_only=False)[:, None] for c in batch.columns)
            u = x - centres
            ratio = np.abs(u) / np.where(wide > 0, wide, 1.0)
            rest = 1.0 - ratio * ratio * ratio
            w = np.where(wide > 0, np.where(ratio < 1, rest * rest * rest, 0.0), u == 0) * weight
            wu = w * u
            total += [part.sum(axis=0) for part in (w, wu, wu * u, w * y, wu * y)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(at)), pa.int32()), *map(pa.array, total)], ["grid_index", *names])

    sums = pts.select("x", "y", "weight").mapInArrow(run, "grid_index int, " + ", ".join(f"{n} double" for n in names))
    return sums.groupBy("grid_index").agg(*(F.sum(n).alias(n) for n in names))


def lowess_grid(points: DataFrame, x: str = "x", y: str = "y", grid: int = 50, frac: float = 2 / 3,
                iterations: int = 3) -> DataFrame:
    """(grid_index, x, trend) after `iterations` robustness passes.

    The two number columns are cached, since every pass reads them again."""
    pts = points.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")) \
        .where(F.col("x").isNotNull() & F.col("y").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _smooth(pts, grid, frac, iterations)
    finally:
        pts.unpersist()


def _smooth(pts: DataFrame, grid: int, frac: float, iterations: int) -> DataFrame:
    spark = pts.sparkSession
    st = pts.agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    n = int(st["n"])
    if n == 0:
        return spark.createDataFrame([], "grid_index int, x double, trend double")
    x0, x1 = float(st["lo"]), float(st["hi"])
    step = (x1 - x0) / (grid - 1) if grid > 1 else 0.0
    gx = [x0 + i * step for i in range(grid)]
    k = min(n, max(1, math.ceil(frac * n)))

    widths = nearest_distances(pts, gx, k)
    robust: Column = F.lit(1.0)
    curve: list[float | None] = []
    for it in range(iterations + 1):
        sums = line_sums(pts.select("x", "y", robust.alias("weight")), gx, widths).collect()
        by_g = {r["grid_index"]: r for r in sums}
        curve = []
        for i in range(grid):
            r = by_g.get(i)
            if r is None or not r["s0"]:
                curve.append(None)
                continue
            s0, s1, s2, t0, t1 = r["s0"], r["s1"], r["s2"], r["t0"], r["t1"]
            denom = s0 * s2 - s1 * s1
            if s2 <= 0 or denom <= 1e-12 * s0 * s2:
                curve.append(t0 / s0)
            else:
                b = (s0 * t1 - s1 * t0) / denom
                curve.append((t0 - b * s1) / s0)
        if it == iterations:
            break
        resid = (F.col("y") - _interpolate(F.col("x"), curve, x0, step)).alias("e")
        s = median(pts.select(F.abs(resid).alias("ae")), "ae")
        e = F.col("y") - _interpolate(F.col("x"), curve, x0, step)
        if s is None or s == 0:
            robust = F.when(e == 0, 1.0).otherwise(0.0)
        else:
            q = e / F.lit(6.0 * s)
            robust = F.when(F.abs(q) < 1, F.pow(F.lit(1.0) - q * q, 2)).otherwise(0.0)
        robust = F.coalesce(robust, F.lit(0.0))
    rows = [(i, gx[i], curve[i]) for i in range(grid)]
    return spark.createDataFrame(rows, "grid_index int, x double, trend double")
