"""Reduce detail tables (laps, pit stops) to one row per race and driver.

The grouping key is (raceId, driverId), so even the busiest driver spreads
over one group per race, and the mean is computed as a partial aggregate on
each map task before the shuffle: every task ships at most one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions import parse_int32

PAIR = ("raceId", "driverId")


def mean_per_pair(detail: DataFrame, rows_name: str, valid_name: str, avg_name: str,
                  value_col: str = "milliseconds") -> DataFrame:
    """Count rows, count valid integer values and average them per pair.

    Repeated rows count each time; the mean is NULL when no value is valid."""
    value = parse_int32(value_col)
    return detail.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias(rows_name),
        F.count(value).alias(valid_name),
        F.avg(value).alias(avg_name),
    )


def mean_lap_time(lap_times: DataFrame) -> DataFrame:
    """raceId, driverId, lap_rows, valid_laps, avg_laptime."""
    return mean_per_pair(lap_times, "lap_rows", "valid_laps", "avg_laptime")


def mean_pit_stop(pit_stops: DataFrame) -> DataFrame:
    """raceId, driverId, stop_rows, valid_stops, avg_pitstop."""
    return mean_per_pair(pit_stops, "stop_rows", "valid_stops", "avg_pitstop")
