"""How the ridge model would have done in every past season.

A season is predicted by a model trained on all earlier ones.  The sums that a fit
needs are computed once per season, and the training sums of a season are those
of the one before plus its own, so the rows are read twice however many seasons
there are: once for the sums and once to predict them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.models.design import NUMERIC
from paddock.models.ridge import Moments, moments_by, solve_ridge
from paddock.operators.metrics import regression_metrics
from paddock.plans.eras import qualifying_results
from paddock.sources.raw import RaceArchive
from paddock.workspace import removed_at_end, workspace_for

ANY_DAY = {"all": ("0001-01-01", "9999-12-31")}


def season_rows(archive: RaceArchive) -> DataFrame:
    """season, resultId, target, age, avg_laptime, nationality of every result with both numbers."""
    rows = qualifying_results(archive, ANY_DAY, race_day=True)
    return rows.where("age IS NOT NULL AND avg_laptime IS NOT NULL").select(
        F.year("race_date").alias("season"), "resultId", "target", *NUMERIC, "nationality")


def season_models(rows: DataFrame, alpha: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """Normalised ridge models for every season but the first, each trained on all earlier seasons.

    Returns (season, n_train, train_mean, intercept, a weight for each number) and (season,
    nationality, level_weight).  A nationality new in its season has no weight."""
    spark = rows.sparkSession
    levels = [r[0] for r in rows.select("nationality").where("nationality IS NOT NULL").distinct().orderBy("nationality").collect()]
    seasons = moments_by(rows, "nationality", levels, NUMERIC, "target", by="season")
    earlier, models, weights = Moments.none(len(levels), len(NUMERIC)), [], []
    for season in sorted(seasons):
        if earlier.n.any():
            fit = solve_ridge(earlier, alpha, normalized=True)
            models.append((season, fit.n, float(earlier.y.sum() / fit.n), fit.intercept, *fit.numbers.tolist()))
            weights += [(season, level, float(w)) for level, w in zip(levels, fit.levels) if w]
        earlier = earlier + seasons[season]
    numbers = ", ".join(f"{c}_weight double" for c in NUMERIC)
    return (spark.createDataFrame(models, f"season int, n_train bigint, train_mean double, intercept double, {numbers}"),
            spark.createDataFrame(weights, "season int, nationality string, level_weight double"))


def season_predictions(rows: DataFrame, alpha: float = 1.0) -> DataFrame:
    """season, resultId, target, prediction, n_train, train_mean for every season with earlier rows."""
    models, weights = season_models(rows, alpha)
    terms = [F.col("intercept"), *(F.col(c) * F.col(f"{c}_weight") for c in NUMERIC), F.coalesce("level_weight", F.lit(0.0))]
    return rows.join(models, "season").join(weights, ["season", "nationality"], "left").select(
        "season", "resultId", "target", sum(terms[1:], terms[0]).alias("prediction"), "n_train", "train_mean")


def season_backtest(spark: SparkSession, root: str, workspace: str | None = None, alpha: float = 1.0) -> DataFrame:
    """Test scores of each season, beside those of predicting the mean of the earlier seasons.

    The predictions are stored under `backtest/predictions` in the workspace, partitioned by season."""
    folder = workspace_for(spark, root, workspace)
    archive = RaceArchive(spark, root)
    joined = season_rows(archive)
    stage = removed_at_end(spark, f"{folder}/stage/{uuid.uuid4().hex[:12]}")
    joined.write.mode("append").parquet(stage)
    predictions = season_predictions(spark.read.schema(joined.schema).parquet(stage), alpha)
    path = f"{folder}/backtest/predictions"
    predictions.write.mode("overwrite").partitionBy("season").parquet(path)
    stored = spark.read.schema(predictions.schema).parquet(path)
    return stored.transform(season_scores)


def season_scores(predictions: DataFrame) -> DataFrame:
    """season, n_train, n_test, mse, r2, baseline_mse of stored predictions."""
    baseline = predictions.groupBy("season", "n_train").agg(F.avg((F.col("target") - F.col("train_mean")) ** 2).alias("baseline_mse"))
    return regression_metrics(predictions, ["season"]).join(baseline, "season").select(
        "season", "n_train", F.col("n").alias("n_test"), "mse", "r2", "baseline_mse")
