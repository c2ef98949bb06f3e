"""Typed views of the raw tables.

Each reader selects the columns it needs by name and types the text
columns with null-safe parsers, so a malformed date or number becomes NULL
rather than failing the scan.  Every row is kept, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions import parse_date, parse_duration_ms, parse_int32
from paddock.sources.raw import RaceArchive


def typed_races(archive: RaceArchive) -> DataFrame:
    """raceId, year, round, circuitId, name and the race day as a date."""
    return archive.read("races", "raceId", "year", "round", "circuitId", "name", "date").select(
        "raceId", "year", "round", "circuitId", "name", parse_date("date").alias("race_date")
    )


def typed_drivers(archive: RaceArchive) -> DataFrame:
    """driverId, date of birth as a date, and the nationality text exactly as given."""
    return archive.read("drivers", "driverId", "dob", "nationality").select(
        "driverId", parse_date("dob").alias("dob"), "nationality"
    )


def typed_lap_times(archive: RaceArchive) -> DataFrame:
    """One row per lap row with milliseconds as a 32-bit integer."""
    return archive.read("lap_times", "raceId", "driverId", "lap", "milliseconds", "recorded_at").select(
        "raceId", "driverId", "lap", parse_int32("milliseconds").alias("milliseconds"), "recorded_at"
    )


def typed_pit_stops(archive: RaceArchive) -> DataFrame:
    """One row per stop with milliseconds and the duration text in whole milliseconds."""
    return archive.read("pit_stops", "raceId", "driverId", "stop", "lap", "duration", "milliseconds").select(
        "raceId", "driverId", "stop", "lap",
        parse_int32("milliseconds").alias("milliseconds"),
        parse_duration_ms("duration").alias("duration_ms"),
    )


RESULT_COLUMNS = ("resultId", "raceId", "driverId", "constructorId", "grid", "position",
                  "positionOrder", "points", "laps", "milliseconds")


def type_results(raw: DataFrame) -> DataFrame:
    """Type a raw results frame: grid, position and milliseconds as integers."""
    return raw.select(
        F.col("resultId").cast("bigint").alias("resultId"),
        F.col("raceId").cast("bigint").alias("raceId"),
        F.col("driverId").cast("bigint").alias("driverId"),
        F.col("constructorId").cast("bigint").alias("constructorId"),
        parse_int32("grid").alias("grid"),
        parse_int32("position").alias("position"),
        F.col("positionOrder").cast("int").alias("positionOrder"),
        F.col("points").cast("double").alias("points"),
        F.col("laps").cast("int").alias("laps"),
        parse_int32("milliseconds").alias("milliseconds"),
    )


def typed_results(archive: RaceArchive) -> DataFrame:
    return type_results(archive.read("results", *RESULT_COLUMNS))
