"""Metric fixtures and brute-force checks of the running-total ROC."""

import random

import pytest

from paddock.operators import metrics


def test_regression_metrics_fixture(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 3.0), (3, 4.0), (4, 5.0)], "target int, prediction double")
    r = metrics.regression_metrics(df).first()
    assert r.n == 4 and r.mse == pytest.approx(1.0) and r.r2 == pytest.approx(0.2)
    rev = spark.createDataFrame([(1, 4.0), (2, 3.0), (3, 2.0), (4, 1.0)], "target int, prediction double")
    r = metrics.regression_metrics(rev).first()
    assert r.mse == pytest.approx(5.0) and r.r2 == pytest.approx(-3.0)
    flat = spark.createDataFrame([(3, 1.0), (3, 2.0)], "target int, prediction double")
    assert metrics.regression_metrics(flat).first().r2 is None


def test_residual_fixture(spark):
    df = spark.createDataFrame([(i, i, float(i + 1)) for i in range(1, 5)],
                               "resultId long, target int, prediction double")
    for r in metrics.residual_points(df).collect():
        assert r.residual == pytest.approx(-1.0) and r.detrended_residual == pytest.approx(0.0, abs=1e-12)


def test_auc_fixtures(spark):
    df = spark.createDataFrame([(0, 0.2), (1, 0.3), (0, 0.6), (1, 0.9)], "label int, score double")
    assert metrics.auc(df).first().auc == pytest.approx(0.75)
    flat = spark.createDataFrame([(0, 0.0), (1, 0.0), (0, 0.0), (1, 0.0)], "label int, score double")
    assert metrics.auc(flat).first().auc == pytest.approx(0.5)
    one = spark.createDataFrame([(1, 0.1), (1, 0.2)], "label int, score double")
    assert metrics.auc(one).first().auc is None


def _brute_roc(rows):
    P = sum(1 for y, _ in rows if y == 1)
    N = len(rows) - P
    out = [(None, 0.0, 0.0)]
    for t in sorted({s for _, s in rows}, reverse=True):
        out.append((t, sum(1 for y, s in rows if y != 1 and s >= t) / N,
                    sum(1 for y, s in rows if y == 1 and s >= t) / P))
    return out


@pytest.mark.parametrize("rows_per_range", [1_000_000, 7])
def test_roc_and_auc_against_brute_force(spark, rows_per_range):
    rng = random.Random(3)
    rows = [(rng.randint(0, 1), float(rng.randint(0, 300))) for _ in range(2000)]
    df = spark.createDataFrame(rows, "label int, score double")
    got = sorted(metrics.roc_points(df, rows_per_range=rows_per_range).collect(), key=lambda r: (r.threshold is not None, -(r.threshold or 0)))
    want = _brute_roc(rows)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g.threshold == w[0] and g.fpr == pytest.approx(w[1]) and g.tpr == pytest.approx(w[2])
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y != 1]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert metrics.auc(df, rows_per_range=rows_per_range).first().auc == pytest.approx(
        wins / (len(pos) * len(neg)))
