"""Residual diagnostics of the ridge study: the trend line of the residual
plot, smoothed with robust LOWESS on a fixed grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.operators.lowess import lowess_grid
from paddock.plans.studies import residual_points


def residual_trend_lowess(spark: SparkSession, root: str, workspace: str | None = None,
                          grid: int = 50, frac: float = 2 / 3, iterations: int = 3) -> DataFrame:
    """The robust local-linear trend of detrended residuals against prediction."""
    points = residual_points(spark, root, workspace)
    return lowess_grid(points, "prediction", "detrended_residual", grid, frac, iterations)
