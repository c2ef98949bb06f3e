"""Exact order statistics and the grid LOWESS against brute force."""

import math
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.operators.lowess import line_sums, lowess_grid, nearest_distances
from paddock.operators.selection import kth_smallest, median


def test_kth_smallest_exact_through_histogram_rounds(spark):
    rng = random.Random(5)
    rows = [(g, rng.choice([rng.random() * 100, 7.0, 7.0, float(rng.randint(0, 3))])) for g in range(3)
            for _ in range(3000)]
    df = spark.createDataFrame(rows, "g int, v double")
    ranks = {0: 1, 1: 1500, 2: 3000}
    got = kth_smallest(df, "g", "v", ranks, exact_limit=100, bins=16)
    for g, k in ranks.items():
        assert got[g] == sorted(v for gg, v in rows if gg == g)[k - 1]
    vals = [v for g, v in rows if g == 0]
    assert median(df.where("g = 0"), "v", exact_limit=50, bins=8) == pytest.approx(float(np.median(vals)))


@pytest.mark.parametrize("ranks_per_task", [7, 1_000_000])
def test_nearest_distances_with_ties(spark, ranks_per_task):
    rng = random.Random(2)
    x = [rng.choice([rng.random() * 10, 4.0, 4.0, float(rng.randint(0, 9))]) for _ in range(300)]
    at = [-1.0, 0.0, 3.3, 4.0, 9.5, 12.0]
    points = spark.createDataFrame([(v,) for v in x], "x double")
    for k in (1, 50, 299, 300):
        want = [sorted(abs(v - g) for v in x)[k - 1] for g in at]
        assert nearest_distances(points, at, k, ranks_per_task) == pytest.approx(want, abs=1e-12)


def _lowess_brute_force(x, y, grid=50, frac=2 / 3, iterations=3):
    x, y = np.asarray(x, float), np.asarray(y, float)
    n = len(x)
    gx = np.linspace(x.min(), x.max(), grid)
    k = math.ceil(frac * n)
    h = np.array([np.sort(np.abs(x - g))[k - 1] for g in gx])
    r = np.ones(n)
    step = (x.max() - x.min()) / (grid - 1)
    for it in range(iterations + 1):
        curve = []
        for g, hg in zip(gx, h):
            d = np.abs(x - g) / hg
            w = np.where(d < 1, (1 - d ** 3) ** 3, 0.0) * r
            u = x - g
            s0, s1, s2, t0, t1 = w.sum(), (w * u).sum(), (w * u * u).sum(), (w * y).sum(), (w * u * y).sum()
            den = s0 * s2 - s1 * s1
            if s2 <= 0 or den <= 1e-12 * s0 * s2:
                curve.append(t0 / s0)
            else:
                b = (s0 * t1 - s1 * t0) / den
                curve.append((t0 - b * s1) / s0)
        curve = np.array(curve)
        if it == iterations:
            return gx, curve
        t = (x - x.min()) / step
        i0 = np.clip(np.floor(t), 0, grid - 2).astype(int)
        fitted = curve[i0] * (1 - (t - i0)) + curve[i0 + 1] * (t - i0)
        e = y - fitted
        s = np.median(np.abs(e))
        q = e / (6 * s)
        r = np.where(np.abs(q) < 1, (1 - q * q) ** 2, 0.0)


def test_lowess_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.uniform(0, 10, 400)
    y = np.sin(x) + rng.normal(0, 0.3, 400)
    y[::37] += 8  # outliers the robustness passes must discount
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    got = sorted(lowess_grid(df).collect(), key=lambda r: r.grid_index)
    gx, curve = _lowess_brute_force(x, y)
    assert [r.grid_index for r in got] == list(range(50))
    assert np.allclose([r.x for r in got], gx)
    assert np.allclose([r.trend for r in got], curve, rtol=1e-7, atol=1e-9)


def test_line_sums_add_up_over_tasks(spark):
    """A task passes on one row per grid value, however many points it holds; a width of 0 takes equal points only."""
    rng = np.random.default_rng(2)
    x, y, weight = rng.integers(0, 40, 3000) / 4, rng.normal(size=3000), rng.random(3000)
    df = spark.createDataFrame(list(zip(x.tolist(), y.tolist(), weight.tolist())), "x double, y double, weight double")
    at, widths = [0.0, 2.5, 9.75], [3.0, 0.0, 20.0]
    got = sorted(map(tuple, line_sums(df.repartition(5), at, widths).collect()))
    for i, (centre, width) in enumerate(zip(at, widths)):
        u = x - centre
        w = weight * (np.clip(1 - (np.abs(u) / width) ** 3, 0, None) ** 3 if width else u == 0)
        assert np.allclose(got[i], (i, w.sum(), (w * u).sum(), (w * u * u).sum(), (w * y).sum(), (w * u * y).sum()))


def test_distances_take_one_pass_over_the_points(spark):
    """Many different values in one part; time that grows with their square would be minutes."""
    n, k, at = 400_000, 250_000, [0.0, 20_000.0, 50_000.0]
    df = spark.range(n).select((F.col("id") * 7919 % 400_009 / 8).alias("x"))
    x = np.arange(n) * 7919 % 400_009 / 8
    start = time.monotonic()
    assert nearest_distances(df, at, k) == [np.sort(np.abs(x - g))[k - 1] for g in at]
    assert time.monotonic() - start < 60
