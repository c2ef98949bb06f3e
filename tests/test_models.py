"""Linear fits against NumPy solutions of their objectives; forest and
model-store properties."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from paddock.models.linear import study_moments
from paddock.models.ridge import moments_by, ridge_pipeline, solve_ridge
from paddock.plans.build import EraBuild
from paddock.plans.studies import ForestStudy, LinearStudy


@pytest.fixture(scope="module")
def study(spark, sf001):
    import tempfile
    return LinearStudy(EraBuild(spark, sf001, tempfile.mkdtemp(prefix="run-", dir="/tmp")))


@pytest.fixture(scope="module")
def design(study):
    pdf = study.train.toPandas()
    levels = study.vocabulary.levels["nationality"]
    X = np.column_stack([pdf.age.astype(float), pdf.avg_laptime.astype(float)]
                        + [(pdf.nationality == lvl).astype(float) for lvl in levels])
    return X, pdf.target.astype(float).values


def _ridge(X, y, penalty):
    keep = X.std(0) > 0
    xm, ym = X.mean(0), y.mean()
    A = (X - xm)[:, keep]
    w = np.zeros(X.shape[1])
    w[keep] = np.linalg.solve(A.T @ A + np.diag(penalty[keep]), A.T @ (y - ym))
    return w, ym - xm @ w


@pytest.mark.parametrize("kind", ["ridge", "ridge_normalized"])
def test_ridge_matches_closed_form(study, design, kind):
    X, y = design
    n = len(y)
    penalty = np.ones(X.shape[1]) if kind == "ridge" else n * X.std(0) ** 2
    w, b = _ridge(X, y, penalty)
    fit = study.fit(kind)
    assert np.allclose(fit.coefficients, w, rtol=1e-7, atol=1e-9)
    assert abs(fit.intercept - b) < 1e-6


def test_sweep_norm_falls_with_alpha(study):
    norms = []
    for a in (1, 10, 100, 1000):
        fit = study.fit("ridge_normalized", a)
        norms.append(sum((c * s) ** 2 for c, s in zip(fit.coefficients, fit.sd)))
    assert all(x >= y for x, y in zip(norms, norms[1:]))


def test_logistic_gradient_vanishes(study, design):
    X, y = design
    yl = (y == 2).astype(float)
    fit = study.fit("logistic", 1.0, label="second_place")
    w, b = np.array(fit.coefficients), fit.intercept
    p = 1 / (1 + np.exp(-(X @ w + b)))
    scale = np.maximum(np.abs(X).max(0), 1)
    grad = (X.T @ (p - yl) + w) / len(y)
    assert np.max(np.abs(grad / scale)) < 1e-6
    assert abs(np.sum(p - yl)) / len(y) < 1e-6


def test_lasso_reaches_the_minimum(study, design):
    X, y = design
    n = len(y)
    fit = study.fit("lasso", 1.0)
    w, b = np.array(fit.coefficients), fit.intercept

    def objective(w, b):
        return np.sum((y - X @ w - b) ** 2) / (2 * n) + np.sum(np.abs(w))

    base = objective(w, b)
    rng = np.random.default_rng(0)
    for _ in range(50):
        step = rng.normal(scale=1e-3, size=w.shape) / np.maximum(X.std(0), 1e-9)
        bb = (y - X @ (w + step)).mean()
        assert objective(w + step, bb) >= base - 1e-9


@pytest.mark.parametrize("normalized", [False, True])
def test_ridge_with_thousands_of_levels_matches_closed_form(spark, normalized):
    rng = np.random.default_rng(5)
    levels = [f"level {i}'s \\ \"name\"" for i in range(5000)]
    places = np.concatenate([np.arange(5000), rng.integers(0, 5001, 4000)])
    age, lap = rng.integers(18, 50, len(places)).astype(float), rng.normal(90_000, 9_000, len(places))
    y = age / 5 - lap / 9_000 + rng.normal(size=5001)[places] + rng.normal(size=len(places))
    names = [*levels, None]
    rows = spark.createDataFrame([(a, p, names[i], t) for a, p, i, t in zip(age.tolist(), lap.tolist(), places, y.tolist())],
                                 "age double, lap double, level string, y double")
    found = solve_ridge(moments_by(rows, "level", levels, ["age", "lap"], "y")[None], 3.0, normalized)
    X = np.column_stack([age, lap, places[:, None] == np.arange(5000)])
    w, b = _ridge(X, y, 3.0 * (len(y) * X.std(0) ** 2 if normalized else np.ones(X.shape[1])))
    assert np.allclose(np.append(found.numbers, found.levels), w, rtol=1e-7, atol=1e-9) and abs(found.intercept - b) < 1e-6
    scored = ridge_pipeline(found, "level", levels, ["age", "lap"]).transform(rows).select("age", "prediction").toPandas()
    assert np.allclose(scored.prediction, X @ w + b, atol=1e-6)


def test_constant_features_get_zero(spark):
    rows = spark.createDataFrame([(30.0, float(i), "one", float(i % 3)) for i in range(9)], "a double, b double, f string, y double")
    m = moments_by(rows, "f", ["absent", "one"], ["a", "b"], "y")[None]
    for normalized in (False, True):
        found = solve_ridge(m, 1.0, normalized)
        assert found.numbers[0] == 0 and found.levels.tolist() == [0, 0] and found.sd.tolist()[::2] == [0, 0]


def test_moments_of_groups_add_up(spark, study):
    parts = study_moments(study.train, study.vocabulary, by="second_place")
    whole, added = study.moments(), parts[0] + parts[1]
    assert np.allclose(added.x, whole.x) and np.allclose(added.xx, whole.xx) and added.n.sum() == whole.n.sum()


def test_reloaded_model_scores_identically(study, workspace):
    fit = study.fit("ridge_normalized")
    path = f"{workspace}/model"
    fit.model.write().overwrite().save(path)
    a = {r.resultId: r.prediction for r in fit.score(study.test, "resultId").collect()}
    b = {r.resultId: r.prediction for r in PipelineModel.load(path).transform(study.test)
         .select("resultId", "prediction").collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-12 for k in a)


def test_forest_properties(spark, study):
    forest = ForestStudy(study.build)
    fit = forest.fit(10, 4)
    imp = [v for _, v in fit.importances()]
    assert abs(sum(imp) - 1) < 1e-9 and min(imp) >= 0
    lo, hi = forest.train.agg({"target": "min"}).first()[0], forest.train.agg({"target": "max"}).first()[0]
    scored = fit.score(forest.test, "resultId").collect()
    assert all(lo <= r.prediction <= hi for r in scored)
    again = {r.resultId: r.prediction for r in forest.fit(10, 4).score(forest.test, "resultId").collect()}
    assert all(abs(again[r.resultId] - r.prediction) < 1e-12 for r in scored)


def test_validated_alpha_matches_numpy(spark, sf001, study):
    from paddock.functions import hash_below
    from paddock.plans.studies import ridge_alpha_validated_select
    got = ridge_alpha_validated_select(spark, sf001, study.build.workspace).first()
    levels = study.vocabulary.levels["nationality"]

    def design(df):
        pdf = df.toPandas()
        X = np.column_stack([pdf.age.astype(float), pdf.avg_laptime.astype(float)]
                            + [(pdf.nationality == lvl).astype(float) for lvl in levels])
        return X, pdf.target.astype(float).values

    train = study.train.withColumn("v", hash_below("resultId", 7, 0.2))
    Xf, yf = design(train.where("NOT v"))
    Xv, yv = design(train.where("v"))
    scores = []
    for a in (1.0, 10.0, 100.0, 1000.0):
        w, b = _ridge(Xf, yf, a * len(yf) * Xf.std(0) ** 2)
        scores.append((float(np.mean((yv - Xv @ w - b) ** 2)), a))
    best_mse, best_alpha = min(scores, key=lambda t: (t[0], t[1]))
    assert got.alpha == best_alpha and got.validation_mse == pytest.approx(best_mse, rel=1e-9)
    Xt, yt = design(study.test)
    Xa, ya = design(study.train)
    w, b = _ridge(Xa, ya, best_alpha * len(ya) * Xa.std(0) ** 2)
    mse = float(np.mean((yt - Xt @ w - b) ** 2))
    assert got.test_mse == pytest.approx(mse, rel=1e-9)
    assert got.test_r2 == pytest.approx(1 - mse / np.var(yt), rel=1e-9)
