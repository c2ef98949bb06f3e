"""Streaming jobs over landing results files.

* `stream_results_load`: type each new results file and append it once to
  a results table (file sink with a checkpoint: exactly once across stops);
* `stream_feature_append`: turn new results into feature rows as soon as
  their race, driver, laps, constructor and circuit are all present, also
  when these arrive long after the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from paddock.functions import age_in_years, parse_date
from paddock.functions.parse import sql_int32
from paddock.operators.encoding import FAMILIES
from paddock.operators.measures import mean_lap_time
from paddock.plans.eras import ERAS, era_of
from paddock.sources.raw import RaceArchive
from paddock.sources.typed import type_results
from paddock.streaming.feed import archive_feed, read_feed, run_until_caught_up
from paddock.workspace import workspace_for

RESULTS_SCHEMA = (
    "resultId bigint, raceId bigint, driverId bigint, constructorId bigint, number string, "
    "grid string, position string, positionText string, positionOrder int, points double, "
    "laps int, milliseconds string")
TYPED_RESULTS = (
    "resultId bigint, raceId bigint, driverId bigint, constructorId bigint, grid int, position int, "
    "positionOrder int, points double, laps int, milliseconds int")


def stream_results_load(spark: SparkSession, feed: str, out: str, name_glob: str | None = None,
                        fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every landed results file once, typed, and return the table."""
    raw = read_feed(spark, feed, RESULTS_SCHEMA, name_glob, fmt, max_files_per_trigger, "results")
    query = (type_results(raw).writeStream.format("parquet").outputMode("append")
             .option("path", f"{out}/table").option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    run_until_caught_up(query)
    return spark.read.schema(TYPED_RESULTS).parquet(f"{out}/table")


def results_file_feed_load(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """The results files of a folder loaded exactly once into a typed table."""
    out = workspace_for(spark, root, workspace) + "/streams/results_load"
    return stream_results_load(spark, root, out, **archive_feed(spark, root, "results"))


FEATURE_ROW = ("era", "resultId", "raceId", "driverId", "constructorId", "circuitId", "target",
               "age", "avg_laptime") + FAMILIES


def _sparse_indicators():
    """map<string,double> holding 1.0 for each of the row's non-NULL levels;
    absent keys read as 0.0, so the map does not depend on a vocabulary."""
    entries = F.array(*[F.when(F.col(f).isNotNull(),
                               F.struct(F.concat(F.lit(f + "_"), F.col(f)).alias("key"),
                                        F.lit(1.0).alias("value"))) for f in FAMILIES])
    return F.map_from_entries(F.filter(entries, lambda e: e.isNotNull()))


def match_results(archive: RaceArchive, results: DataFrame) -> DataFrame:
    """Feature rows of those `results` whose race, driver, laps, constructor and circuit are present."""
    races = archive.read("races", "raceId", "circuitId", "date").select(
        "raceId", "circuitId", parse_date("date").alias("race_date"))
    races = races.withColumn("era", era_of(F.col("race_date"), ERAS)).where(F.col("era").isNotNull())
    drivers = archive.read("drivers", "driverId", "dob", "nationality").select(
        "driverId", parse_date("dob").alias("dob"), "nationality")
    laps = mean_lap_time(archive.read("lap_times", "raceId", "driverId", "milliseconds")).select(
        "raceId", "driverId", "lap_rows", "avg_laptime")
    constructors = archive.read("constructors", "constructorId", "constructorRef", "nationality") \
        .withColumnRenamed("nationality", "constructor_nationality")
    joined = (results.join(races, "raceId").join(drivers, "driverId").join(laps, ["raceId", "driverId"])
              .join(constructors, "constructorId").join(archive.read("circuits", "circuitId", "country"), "circuitId"))
    return joined.select(
        "era", "resultId", "raceId", "driverId", "constructorId", "circuitId",
        F.col("positionOrder").cast("int").alias("target"),
        age_in_years("race_date", "dob").alias("age"), "avg_laptime", *FAMILIES,
        _sparse_indicators().alias("indicators"), "lap_rows")


def stream_feature_append(spark: SparkSession, feed: str, tables_root: str, out: str,
                          name_glob: str | None = None, max_files_per_trigger: int | None = None,
                          fmt: str = "parquet") -> DataFrame:
    """Catch up with the landed results files; return the current feature rows.

    The stream only lands results, each file once.  What they lack may arrive
    at any time, so every call then matches the landed results with the tables
    as they are now and appends the rows that are new, and those whose laps have
    become more.  Results that still wait are not written again, and of a
    result's rows the one from the latest call counts."""
    raw = read_feed(spark, feed, RESULTS_SCHEMA, name_glob, fmt, max_files_per_trigger, "results")
    columns = ("resultId", "raceId", "driverId", "constructorId", "positionOrder")
    run_until_caught_up(raw.select(*columns).writeStream.format("parquet").outputMode("append")
                        .option("path", f"{out}/landed").option("checkpointLocation", f"{out}/checkpoint")
                        .trigger(availableNow=True).start())
    landed = spark.read.schema(raw.select(*columns).schema).parquet(f"{out}/landed").dropDuplicates(["resultId"])
    matched = match_results(RaceArchive(spark, tables_root), landed)
    rows = f"{out}/rows"
    try:
        before = spark.read.schema("resultId bigint, lap_rows bigint, call int").parquet(rows)
        call = (before.agg(F.max("call")).first()[0] or 0) + 1
        matched = matched.join(before.select("resultId", "lap_rows"), ["resultId", "lap_rows"], "left_anti")
    except AnalysisException:
        call = 1
    matched.write.mode("append").parquet(f"{rows}/call={call}")
    stored = spark.read.schema(matched.withColumn("call", F.lit(call)).schema).parquet(rows)
    latest = F.max_by(F.struct(*[c for c in FEATURE_ROW if c != "resultId"], "indicators"), "call").alias("row")
    return stored.groupBy("resultId").agg(latest).select("resultId", "row.*").select(*FEATURE_ROW, "indicators")


def results_feed_feature_append(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Feature rows appended as results files land, matched against the
    race, driver, lap, constructor and circuit tables of the same folder."""
    out = workspace_for(spark, root, workspace) + "/streams/feature_append"
    return stream_feature_append(spark, root, root, out, **archive_feed(spark, root, "results"))


# ---------------------------------------------------------------- results as SQL
# The typed results table once every results file has been loaded.

RESULTS_FILE_FEED_LOAD_SQL = f"""
SELECT resultId, raceId, driverId, constructorId, {sql_int32('grid')} AS grid,
       {sql_int32('position')} AS position, positionOrder, points, laps,
       {sql_int32('milliseconds')} AS milliseconds
FROM results"""
