"""The modelling jobs: explain position with ridge, predict the later era
with a forest, and the rejected alternatives (lasso, second-place
classifiers).

Model rows for the linear studies are the 1950-2010 rows with both numerics
present; features are age, mean lap time and every nationality indicator of
the era table; a row is test when md5('42:<resultId>') falls in the first
quarter of the 32-bit range.  The forest trains on all 1950-2010 rows and
predicts the 2011-2017 rows over both eras' indicators aligned by name.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import parse_int32, second_place
from paddock.functions.parse import sql_int32
from paddock.models.forest import ForestFit, fit_forest
from paddock.models.linear import INTERCEPT, LinearFit, fit_linear, fit_ridge, lasso_objective, study_moments
from paddock.models.ridge import Moments
from paddock.models.tree_tables import TreeTables, grow_trees
from paddock.operators import metrics
from paddock.operators.encoding import Vocabulary
from paddock.operators.ranking import rank_comparison, rank_features
from paddock.operators.splits import is_test
from paddock.plans.build import EraBuild
from paddock.plans.eras import EARLY, LATE
from paddock.sources.raw import RaceArchive
from paddock.workspace import removed_at_end

SPLIT_SEED = 42
TEST_FRACTION = 0.25
ALPHAS = (1.0, 10.0, 100.0, 1000.0)


class LinearStudy:
    """Model rows, split and vocabulary of the linear studies."""

    def __init__(self, build: EraBuild):
        self.build = build
        rows = build.rows(EARLY).where(F.col("age").isNotNull() & F.col("avg_laptime").isNotNull())
        self.rows = rows.select(
            "resultId", "target", "age", "avg_laptime", "nationality",
            second_place("target").alias("second_place"),
            is_test("resultId", SPLIT_SEED, TEST_FRACTION).alias("is_test"))
        self.vocabulary = build.vocabulary(EARLY).only("nationality")
        self._moments: dict[str, Moments] = {}

    @property
    def train(self) -> DataFrame:
        return self.rows.where(~F.col("is_test"))

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("is_test"))

    def moments(self, label: str = "target") -> Moments:
        """The sums over the training rows that every ridge fit shares, computed once."""
        if label not in self._moments:
            found = study_moments(self.train, self.vocabulary, label)
            self._moments[label] = found.get(None) or Moments.none(self.vocabulary.n_slots, 2)
        return self._moments[label]

    def fit(self, kind: str, alpha: float = 1.0, label: str = "target",
            train: DataFrame | None = None) -> LinearFit:
        """Fit on the training rows; `train` may be a cached copy of them for fits that read rows."""
        if kind.startswith("ridge"):
            return fit_ridge(self.moments(label), self.vocabulary, kind, alpha)
        return fit_linear(self.train if train is None else train, self.vocabulary, kind, alpha, label)


def _study(spark: SparkSession, root: str, workspace: str | None) -> LinearStudy:
    return LinearStudy(EraBuild(spark, root, workspace))


# ---------------------------------------------------------------- linear fits

def ridge_plain_fit(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Coefficients of SSE + sum(w^2) on unscaled features."""
    return _study(spark, root, workspace).fit("ridge").coefficient_table(spark, with_std=False)


def ridge_normalized_fit(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Coefficients of normalised ridge (alpha 1) in original and standardised units."""
    return _study(spark, root, workspace).fit("ridge_normalized").coefficient_table(spark)


def ridge_alpha_sweep(spark: SparkSession, root: str, workspace: str | None = None,
                      alphas=ALPHAS) -> DataFrame:
    """Normalised ridge coefficients for every alpha, all from one pass over the training rows."""
    study = _study(spark, root, workspace)
    rows = [(float(a), *r) for a in alphas for r in study.fit("ridge_normalized", a).coefficient_rows()]
    return spark.createDataFrame(rows, "alpha double, feature string, coefficient double, std_coefficient double")


def lasso_fit(spark: SparkSession, root: str, workspace: str | None = None, alpha: float = 1.0) -> DataFrame:
    """Coefficients of SSE/(2n) + alpha*sum(|w|), with the objective reached."""
    study = _study(spark, root, workspace)
    fit = study.fit("lasso", alpha)
    obj = lasso_objective(fit, study.train)
    rows = [(name, coef, obj) for name, coef, _ in fit.coefficient_rows()]
    return spark.createDataFrame(rows, "feature string, coefficient double, objective double")


def logistic_second_place(spark: SparkSession, root: str, workspace: str | None = None,
                          C: float = 1.0) -> DataFrame:
    """Coefficients of logistic regression for second place, C = 1, unscaled."""
    study = _study(spark, root, workspace)
    return study.fit("logistic", C, label="second_place").coefficient_table(spark, with_std=False)


def batch_predictions(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Normalised ridge (alpha 1) predictions for the test rows."""
    study = _study(spark, root, workspace)
    return study.fit("ridge_normalized").score(study.test, "resultId", "target")


def model_reload_score(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Save the normalised ridge pipeline (encoders included), load it back
    and score the test rows with the loaded copy."""
    study = _study(spark, root, workspace)
    fit = study.fit("ridge_normalized")
    path = study.build.path("models", "ridge", "ridge_normalized_alpha_1")
    fit.model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    return loaded.transform(study.test).select("resultId", "target", "prediction")


def residual_points(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Plain and detrended residuals of the normalised ridge test predictions."""
    return metrics.residual_points(batch_predictions(spark, root, workspace))


def feature_ranking(spark: SparkSession, root: str, workspace: str | None = None, k: int = 22) -> DataFrame:
    """The top-k features by signed normalised-ridge coefficient."""
    coefs = ridge_normalized_fit(spark, root, workspace).where(F.col("feature") != INTERCEPT)
    return rank_features(coefs, "coefficient", k).select("rank", "feature", "coefficient")


def second_place_ridge_run(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Test mse and r2 of normalised ridge on the binary second-place label."""
    study = _study(spark, root, workspace)
    scored = study.fit("ridge_normalized", 1.0, label="second_place").score(
        study.test, "second_place")
    return metrics.regression_metrics(scored, label="second_place").select(
        F.col("n").alias("n_test"), "mse", "r2")


def ridge_alpha_validated_select(spark: SparkSession, root: str, workspace: str | None = None,
                                 alphas=ALPHAS, validation_seed: int = 7,
                                 validation_fraction: float = 0.2) -> DataFrame:
    """Pick alpha on a validation slice of the training rows, then score the
    chosen alpha once on the test rows after refitting on all training rows."""
    study = _study(spark, root, workspace)
    train = study.train.withColumn("is_valid", is_test("resultId", validation_seed, validation_fraction))
    parts = study_moments(train, study.vocabulary, by="is_valid")
    none = Moments.none(study.vocabulary.n_slots, 2)
    fitting, validating = parts.get(False, none), parts.get(True, none)
    valid_rows = train.where("is_valid").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scores = []
        for a in alphas:
            scored = fit_ridge(fitting, study.vocabulary, "ridge_normalized", a).score(valid_rows, "target")
            scores.append((metrics.regression_metrics(scored).first()["mse"], a))
    finally:
        valid_rows.unpersist()
    best_mse, best_alpha = min(scores, key=lambda t: (float("inf") if t[0] is None else t[0], t[1]))
    final = fit_ridge(fitting + validating, study.vocabulary, "ridge_normalized", best_alpha)
    test = metrics.regression_metrics(final.score(study.test, "target")).first()
    return spark.createDataFrame([(float(best_alpha), best_mse, test["mse"], test["r2"])],
                                 "alpha double, validation_mse double, test_mse double, test_r2 double")


# ---------------------------------------------------------------- forests

class ForestStudy:
    """Train on all 1950-2010 rows, test on 2011-2017, features aligned by name."""

    def __init__(self, build: EraBuild):
        self.build = build
        self.train = build.rows(EARLY)
        self.test = build.rows(LATE)
        self.vocabulary = Vocabulary.union(build.vocabulary(EARLY), build.vocabulary(LATE))

    def fit(self, trees: int, depth: int, seed: int = 42, train: DataFrame | None = None) -> ForestFit:
        return fit_forest(self.train if train is None else train, self.vocabulary, trees, depth, seed)

    def grow(self, sizes: Sequence[tuple[int, int]], seed: int = 42) -> TreeTables:
        """Forests of several sizes (trees, depth), also of many deep trees; their nodes are kept until the session ends."""
        folder = removed_at_end(self.build.spark, self.build.path("stage", f"trees-{uuid.uuid4().hex[:12]}"))
        return grow_trees(self.train, self.vocabulary, sizes, folder, seed)


def forest_regression_fit(spark: SparkSession, root: str, workspace: str | None = None,
                          trees: int = 20, depth: int = 5) -> DataFrame:
    """2011-2017 predictions of a forest trained on 1950-2010."""
    study = ForestStudy(EraBuild(spark, root, workspace))
    return study.fit(trees, depth).score(study.test, "resultId", "target")


def importance_table(spark: SparkSession, fit: ForestFit | TreeTables) -> DataFrame:
    imp = spark.createDataFrame(fit.importances(), "feature string, importance double")
    return rank_features(imp, "importance").select("feature", "importance", "rank")


def forest_feature_importances(spark: SparkSession, root: str, workspace: str | None = None,
                               trees: int = 20, depth: int = 5) -> DataFrame:
    """Features ranked by impurity importance in the prediction forest."""
    study = ForestStudy(EraBuild(spark, root, workspace))
    return importance_table(spark, study.fit(trees, depth))


def model_rank_comparison(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Each feature's rank by |standardised ridge coefficient| beside its
    rank by forest importance."""
    build = EraBuild(spark, root, workspace)
    coefs = LinearStudy(build).fit("ridge_normalized").coefficient_table(spark).where(F.col("feature") != INTERCEPT)
    ridge = rank_features(coefs, "std_coefficient", absolute=True)
    forest = importance_table(spark, ForestStudy(build).fit(20, 5))
    return rank_comparison(ridge, forest, "ridge_rank", "forest_rank")


def forest_classifier_second_place(spark: SparkSession, root: str, workspace: str | None = None,
                                   trees: int = 100, depth: int = 5) -> DataFrame:
    """Test-row probabilities of second place from a random-forest classifier."""
    study = _study(spark, root, workspace)
    fit = fit_forest(study.train, study.vocabulary, trees, depth, 42, label="second_place",
                     classifier=True, zero_fill=False)
    return fit.score(study.test, "resultId", F.col("second_place").alias("label")).select(
        "resultId", "label", F.col("prediction").alias("probability"))


# ---------------------------------------------------------------- stand-in scores

def grid_scores(spark: SparkSession, root: str) -> DataFrame:
    """Results with a positive starting slot: (positionOrder, grid, label)."""
    results = RaceArchive(spark, root).read("results", "resultId", "grid", "positionOrder")
    grid = parse_int32("grid")
    return results.select("resultId", "positionOrder", grid.alias("grid"),
                          second_place("positionOrder").alias("label")).where(F.col("grid") > 0)


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """mse and r2 of the starting slot taken as a prediction of the finishing order."""
    scored = grid_scores(spark, root).select(F.lit("grid_baseline").alias("run_name"),
                                             "positionOrder", "grid")
    return metrics.regression_metrics(scored, ["run_name"], "positionOrder", "grid")


def roc_points(spark: SparkSession, root: str) -> DataFrame:
    """ROC points of the score -grid for second place."""
    scored = grid_scores(spark, root).select((-F.col("grid")).cast("double").alias("score"), "label")
    return metrics.roc_points(scored)


def auc_score(spark: SparkSession, root: str) -> DataFrame:
    """Area under the ROC curve of the score -grid for second place."""
    scored = grid_scores(spark, root).select((-F.col("grid")).cast("double").alias("score"), "label")
    return metrics.auc(scored)


# ---------------------------------------------------------------- results as SQL
# The stand-in score queries stated in DuckDB SQL over the raw results table.

_GRID_SCORES = f"""
WITH s AS (SELECT positionOrder, {sql_int32('grid')} AS grid,
                  CASE WHEN positionOrder = 2 THEN 1 ELSE 0 END AS label
           FROM results WHERE {sql_int32('grid')} > 0),
c AS (SELECT CAST(-grid AS DOUBLE) AS score, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label <> 1) AS neg FROM s GROUP BY 1)
"""
REGRESSION_METRICS_SQL = _GRID_SCORES + """
SELECT 'grid_baseline' AS run_name, CAST(count(*) AS BIGINT) AS n,
       avg(CAST(positionOrder - grid AS DOUBLE) ^ 2) AS mse,
       CASE WHEN var_pop(positionOrder) > 0
            THEN 1 - avg(CAST(positionOrder - grid AS DOUBLE) ^ 2) / var_pop(positionOrder) END AS r2
FROM s"""
ROC_POINTS_SQL = _GRID_SCORES + """,
t AS (SELECT sum(pos) AS P, sum(neg) AS N FROM c),
cum AS (SELECT score, sum(pos) OVER (ORDER BY score DESC) AS cp, sum(neg) OVER (ORDER BY score DESC) AS cn FROM c)
SELECT CAST(NULL AS DOUBLE) AS threshold, CASE WHEN N > 0 THEN 0.0 END AS fpr, CASE WHEN P > 0 THEN 0.0 END AS tpr
FROM t
UNION ALL
SELECT score, CASE WHEN N > 0 THEN cn / N END, CASE WHEN P > 0 THEN cp / P END FROM cum, t"""
AUC_SCORE_SQL = _GRID_SCORES + """
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + neg / 2.0)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
FROM (SELECT pos, neg,
             coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM c)"""
