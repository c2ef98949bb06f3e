"""The era feature tables: one encoded row per qualifying result.

A result qualifies for an era when its race, driver, constructor and the
race's circuit all exist, the race day (a valid yyyy-mm-dd date) lies in
the era's bounds inclusive, and the (race, driver) pair has at least one
lap row.  Shared drives (two results for one race and driver) each stay.

Plan shape: the era filter runs on the races scan before any join; laps are
reduced to one row per (race, driver) with a partial aggregate before they
meet the results; the two fixed-size dimensions (constructors, circuits)
and the per-era race list are small enough for Spark's size-checked
broadcast, and everything else is a shuffle join whose skewed partitions
(the busiest driver) AQE splits at run time.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions import age_in_years, parse_date
from paddock.operators.encoding import FAMILIES, Vocabulary, category_vocabulary
from paddock.operators.measures import mean_lap_time, mean_pit_stop
from paddock.sources.feature_folder import LEAD_COLUMNS
from paddock.sources.raw import RaceArchive

# The study's two eras and their inclusive race-day bounds.
ERAS: "OrderedDict[str, tuple[str, str]]" = OrderedDict([
    ("1950-2010", ("1950-01-01", "2010-12-31")),
    ("2011-2017", ("2011-01-01", "2017-12-31")),
])
EARLY, LATE = "1950-2010", "2011-2017"

UNENCODED_COLUMNS = LEAD_COLUMNS + FAMILIES


def era_of(day: Column, eras: Mapping[str, tuple[str, str]]) -> Column:
    """The name of the era whose bounds hold the day, NULL when none does."""
    expr = None
    for name, (start, end) in eras.items():
        cond = day.between(F.lit(start).cast("date"), F.lit(end).cast("date"))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def era_races(archive: RaceArchive, eras: Mapping[str, tuple[str, str]]) -> DataFrame:
    """raceId, circuitId, race_date, era for races inside one of the eras."""
    races = archive.read("races", "raceId", "circuitId", "date").select(
        "raceId", "circuitId", parse_date("date").alias("race_date"))
    return races.withColumn("era", era_of(F.col("race_date"), eras)).where(F.col("era").isNotNull())


def qualifying_results(archive: RaceArchive, eras: Mapping[str, tuple[str, str]] = ERAS,
                       pit_stops: bool = False, unmatched: bool = False, race_day: bool = False) -> DataFrame:
    """The joined, unencoded rows of the eras.

    Columns: era, circuitId, constructorId, raceId, driverId, resultId,
    target, age, avg_laptime, the four raw family texts, and avg_pitstop
    when `pit_stops` is set (attached by a left join, so results without
    stops stay with NULL), and race_date when `race_day` is set.

    With `unmatched`, results of the eras that lack a match stay too, and a
    last column `matched` tells how far each got: 'race', 'driver', 'laps' or
    'all'."""
    how = "left" if unmatched else "inner"
    found = (lambda df, name: df.withColumn(name, F.lit(True))) if unmatched else (lambda df, name: df)
    results = archive.read("results", "resultId", "raceId", "driverId", "constructorId", "positionOrder")
    races = era_races(archive, eras)
    drivers = archive.read("drivers", "driverId", "dob", "nationality").select(
        "driverId", parse_date("dob").alias("dob"), "nationality")
    laps = mean_lap_time(archive.read("lap_times", "raceId", "driverId", "milliseconds")).select(
        "raceId", "driverId", "avg_laptime")
    constructors = archive.read("constructors", "constructorId", "constructorRef", "nationality") \
        .withColumnRenamed("nationality", "constructor_nationality")
    circuits = archive.read("circuits", "circuitId", "country")

    joined = (results.join(races, "raceId")
              .join(found(drivers, "has_driver"), "driverId", how)
              .join(found(laps, "has_laps"), ["raceId", "driverId"], how)
              .join(found(constructors, "has_constructor"), "constructorId", how)
              .join(found(circuits, "has_circuit"), "circuitId", how))
    extra: list[Column] = [F.col("race_date")] if race_day else []
    if pit_stops:
        stops = mean_pit_stop(archive.read("pit_stops", "raceId", "driverId", "milliseconds")).select(
            "raceId", "driverId", "avg_pitstop")
        joined = joined.join(stops, ["raceId", "driverId"], "left")
        extra.append(F.col("avg_pitstop"))
    if unmatched:
        extra.append(F.when(F.col("has_driver").isNull(), "race").when(F.col("has_laps").isNull(), "driver")
                     .when(F.col("has_constructor").isNull() | F.col("has_circuit").isNull(), "laps")
                     .otherwise("all").alias("matched"))
    return joined.select(
        "era", "circuitId", "constructorId", "raceId", "driverId", "resultId",
        F.col("positionOrder").cast("int").alias("target"),
        age_in_years("race_date", "dob").alias("age"),
        "avg_laptime", *FAMILIES, *extra)


def encode_rows(rows: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ()) -> DataFrame:
    """The map form of a feature table: lead columns, then `indicators`."""
    return rows.select(*keep, *LEAD_COLUMNS, vocabulary.indicator_map().alias("indicators"))


def vocabulary_of(rows: DataFrame) -> Vocabulary:
    """Collect the levels present in the given (already staged) rows."""
    return Vocabulary.collect(category_vocabulary(rows))


def retention(archive: RaceArchive, eras: Mapping[str, tuple[str, str]] = ERAS) -> DataFrame:
    """Per era: results_rows, in_era_rows, with_laps_rows, final_rows, retained_share.

    All counts come from one pass of left joins and conditional sums, so the
    audit costs one job rather than one count per step."""
    results = archive.read("results", "raceId", "driverId", "constructorId")
    races = era_races(archive, eras).select("raceId", "circuitId", "era")
    driver_ids = archive.read("drivers", "driverId").distinct().withColumn("has_driver", F.lit(True))
    lap_pairs = archive.read("lap_times", "raceId", "driverId").distinct().withColumn("has_laps", F.lit(True))
    constructor_ids = archive.read("constructors", "constructorId").distinct() \
        .withColumn("has_constructor", F.lit(True))
    circuit_ids = archive.read("circuits", "circuitId").distinct().withColumn("has_circuit", F.lit(True))
    flags = (results.join(races, "raceId", "left")
             .join(driver_ids, "driverId", "left")
             .join(lap_pairs, ["raceId", "driverId"], "left")
             .join(constructor_ids, "constructorId", "left")
             .join(circuit_ids, "circuitId", "left"))
    in_era = F.col("era").isNotNull() & F.col("has_driver").isNotNull()
    with_laps = in_era & F.col("has_laps").isNotNull()
    final = with_laps & F.col("has_constructor").isNotNull() & F.col("has_circuit").isNotNull()
    aggs = [F.count(F.lit(1)).alias("results_rows")]
    for i, name in enumerate(eras):
        here = F.col("era") == name
        aggs += [F.count(F.when(here & in_era, 1)).alias(f"in_{i}"),
                 F.count(F.when(here & with_laps, 1)).alias(f"laps_{i}"),
                 F.count(F.when(here & final, 1)).alias(f"final_{i}")]
    totals = flags.agg(*aggs)
    per_era = F.array(*[
        F.struct(F.lit(name).alias("era"), F.col(f"in_{i}").alias("in_era_rows"),
                 F.col(f"laps_{i}").alias("with_laps_rows"), F.col(f"final_{i}").alias("final_rows"))
        for i, name in enumerate(eras)])
    rows = totals.select("results_rows", F.inline(per_era))
    return rows.select(
        "era", "results_rows", "in_era_rows", "with_laps_rows", "final_rows",
        F.try_divide(F.col("final_rows").cast("double"), F.col("results_rows")).alias("retained_share"))
