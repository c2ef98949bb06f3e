"""The season backtest against models fitted with NumPy on each season's earlier rows."""

import numpy as np
import pytest

from paddock.plans.backtest import season_backtest, season_rows
from paddock.sources.raw import RaceArchive


def _expected(train, test):
    levels = sorted(set(train.nationality.dropna()))

    def design(rows):
        return np.column_stack([rows.age.astype(float), rows.avg_laptime, *(rows.nationality == v for v in levels)]).astype(float)

    X, y, T, t = design(train), train.target.astype(float).values, design(test), test.target.astype(float).values
    used = X.std(0) > 0
    A = (X - X.mean(0))[:, used]
    w = np.linalg.solve(A.T @ A + np.diag(len(y) * X.std(0)[used] ** 2), A.T @ (y - y.mean()))
    error = t - (T - X.mean(0))[:, used] @ w - y.mean()
    return len(y), len(t), np.mean(error ** 2), 1 - np.mean(error ** 2) / np.var(t) if np.var(t) else None, np.mean((t - y.mean()) ** 2)


def test_seasons_match_numpy(spark, sf001, workspace):
    rows = season_rows(RaceArchive(spark, sf001)).toPandas()
    found = {r.season: r for r in season_backtest(spark, sf001, workspace).collect()}
    seasons = sorted(rows.season.unique())
    assert sorted(found) == seasons[1:]
    for season in (seasons[1], seasons[len(seasons) // 2], seasons[-1]):
        want = _expected(rows[rows.season < season], rows[rows.season == season])
        assert tuple(found[season])[1:] == pytest.approx(want, rel=1e-7), season
    stored = spark.read.parquet(f"{workspace}/backtest/predictions")
    assert stored.count() == (rows.season > seasons[0]).sum()
