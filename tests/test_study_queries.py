"""Each study query called as users call it: its columns, its rows, and how they agree with each other."""

import math

import pytest

from paddock.plans import studies
from paddock.plans.diagnostics import residual_trend_lowess


@pytest.fixture
def call(spark, sf001, workspace):
    def run(job, columns, **options):
        got = job(spark, sf001, workspace, **options)
        assert got.columns == columns.split()
        return got.collect()
    return run


def test_linear_queries(call):
    normal = {r.feature: r for r in call(studies.ridge_normalized_fit, "feature coefficient std_coefficient")}
    plain = {r.feature: r.coefficient for r in call(studies.ridge_plain_fit, "feature coefficient")}
    logistic = {r.feature: r.coefficient for r in call(studies.logistic_second_place, "feature coefficient")}
    lasso = call(studies.lasso_fit, "feature coefficient objective")
    assert set(normal) == set(plain) == set(logistic) == {r.feature for r in lasso}
    assert len({r.objective for r in lasso}) == 1 and lasso[0].objective > 0
    sweep = call(studies.ridge_alpha_sweep, "alpha feature coefficient std_coefficient")
    assert len(sweep) == 4 * len(normal) and {r.alpha for r in sweep} == {1, 10, 100, 1000}
    assert all(r.coefficient == pytest.approx(normal[r.feature].coefficient) for r in sweep if r.alpha == 1)
    top = call(studies.feature_ranking, "rank feature coefficient")
    best = sorted((r.coefficient for f, r in normal.items() if f != "(intercept)"), reverse=True)[:22]
    assert [r.rank for r in sorted(top)] == list(range(1, len(best) + 1))
    assert [r.coefficient for r in sorted(top)] == pytest.approx(best)


def test_scores_of_linear_models(call):
    scores = {r.resultId: r for r in call(studies.batch_predictions, "resultId target prediction")}
    again = call(studies.model_reload_score, "resultId target prediction")
    assert len(again) == len(scores) and all(r.prediction == pytest.approx(scores[r.resultId].prediction) for r in again)
    second, = call(studies.second_place_ridge_run, "n_test mse r2")
    assert second.n_test == len(scores) and 0 < second.mse < 1 and second.r2 < 1
    chances = call(studies.forest_classifier_second_place, "resultId label probability", trees=10, depth=3)
    assert {r.resultId: r.label for r in chances} == {i: int(r.target == 2) for i, r in scores.items()}
    assert all(0 <= r.probability <= 1 for r in chances)
    trend = sorted(call(residual_trend_lowess, "grid_index x trend"))
    found = [r.prediction for r in scores.values()]
    assert len(trend) == 50 and all(math.isfinite(r.trend) for r in trend)
    assert (trend[0].x, trend[-1].x) == pytest.approx((min(found), max(found)))


def test_forest_queries(spark, sf001, call):
    from paddock.plans.features import era_train_test_split
    late = {r.resultId for r in era_train_test_split(spark, sf001).where("split = 'test'").collect()}
    assert {r.resultId for r in call(studies.forest_regression_fit, "resultId target prediction", trees=5)} == late
    weights = {r.feature: r for r in call(studies.forest_feature_importances, "feature importance rank")}
    assert sum(r.importance for r in weights.values()) == pytest.approx(1)
    for r in call(studies.model_rank_comparison, "feature ridge_rank forest_rank"):
        assert r.forest_rank == (weights[r.feature].rank if r.feature in weights else None)
