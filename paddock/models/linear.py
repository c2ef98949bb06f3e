"""Penalised linear models.

Ridge is solved from sums (:mod:`paddock.models.ridge`).  Lasso and logistic
regression are fitted with Spark ML, which scales its penalty differently from
the study's textbook form (it divides the loss by n), so each fit converts the
study's `alpha` into Spark's `regParam`:

=================  ======================================  ==============
model              objective                               regParam
=================  ======================================  ==============
ridge              SSE + alpha * sum(w^2)
normalised ridge   SSE + alpha*n*sum((sd_j*w_j)^2)
lasso              SSE/(2n) + alpha*sum(|w|)               alpha
logistic           C*sum(log loss) + sum(w^2)/2            1/(C*n)
=================  ======================================  ==============

`sd_j` is the population deviation of feature j on the training rows.  A
feature constant there carries no information (and has no penalty under
normalisation), so it is left out of the fit and reported with weight 0.
Only moments and coefficients reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.models.design import NUMERIC, encoder_stages, feature_names, fit_pipeline
from paddock.models.ridge import Moments, moments_by, ridge_pipeline, solve_ridge
from paddock.operators.encoding import Vocabulary

INTERCEPT = "(intercept)"


@dataclass
class LinearFit:
    model: PipelineModel
    names: list[str]
    coefficients: list[float]
    intercept: float
    sd: list[float]
    n: int

    def coefficient_rows(self) -> list[tuple[str, float, float | None]]:
        rows = [(nm, float(c), float(c) * s) for nm, c, s in zip(self.names, self.coefficients, self.sd)]
        return rows + [(INTERCEPT, float(self.intercept), None)]

    def coefficient_table(self, spark, with_std: bool = True) -> DataFrame:
        rows = self.coefficient_rows()
        if with_std:
            return spark.createDataFrame(rows, "feature string, coefficient double, std_coefficient double")
        return spark.createDataFrame([r[:2] for r in rows], "feature string, coefficient double")

    def score(self, df: DataFrame, *keep: str) -> DataFrame:
        cols = [*keep, "prediction"]
        out = self.model.transform(df)
        if "probability" in out.columns:
            from pyspark.ml.functions import vector_to_array
            out = out.withColumn("prediction", vector_to_array("probability")[1])
        return out.select(*cols)


def _prepare(train: DataFrame, vocabulary: Vocabulary):
    prefix = encoder_stages(vocabulary, NUMERIC)
    prefix_model = Pipeline(stages=prefix).fit(train)
    encoded = prefix_model.transform(train)
    stats = encoded.agg(
        Summarizer.metrics("count", "mean", "variance").summary(F.col("raw_features")).alias("s")).first()
    n = int(stats["s"]["count"])
    scale = (n - 1) / n if n > 1 else 0.0
    sd = [float(max(v * scale, 0.0) ** 0.5) for v in stats["s"]["variance"].toArray()]
    kept = [i for i, s in enumerate(sd) if s > 0.0]
    return prefix_model, n, sd, kept


def _expand(coefs, kept, width):
    full = [0.0] * width
    for i, c in zip(kept, coefs):
        full[i] = float(c)
    return full


def study_moments(rows: DataFrame, vocabulary: Vocabulary, label: str = "target", by: str | None = None) -> dict[object, Moments]:
    """The sums that ridge fits of `rows` need, for each value of `by`; the vocabulary has one family."""
    (family, levels), = vocabulary.levels.items()
    return moments_by(rows, family, levels, NUMERIC, label, by)


def fit_ridge(moments: Moments, vocabulary: Vocabulary, kind: str, alpha: float = 1.0) -> LinearFit:
    """Fit 'ridge' or 'ridge_normalized' without reading rows."""
    (family, levels), = vocabulary.levels.items()
    found = solve_ridge(moments, alpha, normalized=kind == "ridge_normalized")
    return LinearFit(ridge_pipeline(found, family, levels, NUMERIC), feature_names(vocabulary),
                     [*found.numbers.tolist(), *found.levels.tolist()], found.intercept, found.sd.tolist(), found.n)


def fit_linear(train: DataFrame, vocabulary: Vocabulary, kind: str, alpha: float = 1.0,
               label: str = "target") -> LinearFit:
    """Fit 'lasso' or 'logistic' (alpha is C)."""
    prefix_model, n, sd, kept = _prepare(train, vocabulary)
    names = feature_names(vocabulary)
    if kind == "lasso":
        est = LinearRegression(solver="l-bfgs", standardization=False, elasticNetParam=1.0,
                               regParam=alpha, maxIter=2000, tol=1e-12, labelCol=label)
    elif kind == "logistic":
        est = LogisticRegression(standardization=False, elasticNetParam=0.0, regParam=1.0 / (alpha * n),
                                 maxIter=2000, tol=1e-12, family="binomial", labelCol=label)
    else:
        raise ValueError(f"unknown linear model {kind!r}")
    model = fit_pipeline([prefix_model], train, kept, est)
    last = model.stages[-1]
    coefs = _expand(last.coefficients.toArray(), kept, len(names))
    return LinearFit(model, names, coefs, float(last.intercept), sd, n)


def lasso_objective(fit: LinearFit, train: DataFrame, label: str = "target") -> float:
    """SSE/(2n) + sum(|w|) of a lasso fit over its training rows."""
    scored = fit.model.transform(train)
    sse_2n = scored.agg(F.avg((F.col(label) - F.col("prediction")) ** 2) / 2).first()[0]
    return float(sse_2n) + sum(abs(c) for c in fit.coefficients)
