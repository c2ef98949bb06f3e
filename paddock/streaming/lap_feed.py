"""Streaming jobs over the lap timing feed.

Lap rows land as files; each job reads new files only, keeps its progress
in a checkpoint folder (a restart after a stop neither loses nor counts a
row twice) and runs until it has caught up with the landed files.

* mean lap time per (race, driver): a built-in streaming aggregation whose
  state is one row per pair; every row counts however late it arrives;
* race progress per race: each batch's counts per driver, and its delivery times,
  because "late" is relative to the race's first delivery, which an
  out-of-order row can still move earlier;
* deduplicated laps: streaming de-duplication on the natural key, appended
  through the exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import parse_int32
from paddock.plans.features import LAP_TIMES_DEDUPLICATED_SQL, MEAN_LAP_TIME_SQL
from paddock.streaming.feed import archive_feed, change_writer, latest_changes, read_feed, run_until_caught_up, stored_changes
from paddock.workspace import workspace_for

LAP_SCHEMA = (
    "raceId bigint, driverId bigint, lap int, position int, time string, "
    "milliseconds string, recorded_at timestamp")

# A row delivered more than this long after its race's first row is late.
LATE_AFTER_MICROS = 6 * 3600 * 1_000_000


def _start(df: DataFrame, out: str, mode: str, batch_fn=None):
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", f"{out}/checkpoint")
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    return writer.trigger(availableNow=True).start()


# ---------------------------------------------------------------- mean lap time

def stream_mean_laps(spark: SparkSession, feed: str, out: str, name_glob: str | None = None,
                     max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Catch up with the landed lap files and return the current means."""
    laps = read_feed(spark, feed, LAP_SCHEMA, name_glob, fmt, max_files_per_trigger, "lap_times")
    value = parse_int32("milliseconds")
    running = laps.groupBy("raceId", "driverId").agg(
        F.count(F.lit(1)).alias("lap_rows"),
        F.count(value).alias("valid_laps"),
        F.sum(value.cast("double")).alias("sum_ms"))
    run_until_caught_up(_start(running, out, "update", change_writer(f"{out}/changes")))
    current = latest_changes(spark, f"{out}/changes", ["raceId", "driverId"],
                             "raceId bigint, driverId bigint, lap_rows bigint, valid_laps bigint, sum_ms double")
    return current.select("raceId", "driverId", "lap_rows", "valid_laps",
                          F.try_divide(F.col("sum_ms"), F.col("valid_laps")).alias("avg_laptime"))


def lap_feed_mean_lap(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Mean lap time per race and driver, maintained from the lap feed."""
    out = workspace_for(spark, root, workspace) + "/streams/mean_lap"
    return stream_mean_laps(spark, root, out, **archive_feed(spark, root, "lap_times"))


# ---------------------------------------------------------------- race progress

DRIVES = "raceId bigint, driverId bigint, lap_rows bigint, max_lap int, first_us bigint, last_us bigint"
DELIVERIES = "raceId bigint, delivered_us bigint"


def stream_race_progress(spark: SparkSession, feed: str, out: str, name_glob: str | None = None,
                         max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Catch up with the landed lap files and return each race's progress.

    Every batch adds its counts per race and driver, and its delivery times.  Any row may
    move a race's first delivery earlier and so make rows late that were not,
    which is why late rows are counted from all delivery times at each call."""
    laps = read_feed(spark, feed, LAP_SCHEMA, name_glob, fmt, max_files_per_trigger, "lap_times")
    rows = laps.select("raceId", "driverId", "lap", F.unix_micros("recorded_at").alias("delivered_us"))
    out = f"{out}/by_driver"
    write_drives, write_deliveries = change_writer(f"{out}/changes"), change_writer(f"{out}/deliveries")

    def add(batch: DataFrame, batch_id: int) -> None:
        write_deliveries(batch.select("raceId", "delivered_us").where("delivered_us IS NOT NULL"), batch_id)
        write_drives(batch.groupBy("raceId", "driverId").agg(
            F.count(F.lit(1)).alias("lap_rows"), F.max("lap").alias("max_lap"),
            F.min("delivered_us").alias("first_us"), F.max("delivered_us").alias("last_us")), batch_id)

    run_until_caught_up(_start(rows, out, "append", add))
    drives = latest_changes(spark, f"{out}/changes", ["raceId", "driverId"], DRIVES,
                            {"lap_rows": F.sum, "max_lap": F.max, "first_us": F.min, "last_us": F.max})
    races = drives.groupBy("raceId").agg(
        F.sum("lap_rows").alias("lap_rows"), F.count("driverId").alias("drivers"), F.max("max_lap").alias("max_lap"),
        F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"))
    late = (stored_changes(spark, f"{out}/deliveries", DELIVERIES).join(races.select("raceId", "first_us"), "raceId")
            .where(F.col("delivered_us") > F.col("first_us") + LATE_AFTER_MICROS)
            .groupBy("raceId").agg(F.count(F.lit(1)).alias("late_rows")))
    return races.join(late, "raceId", "left").select(
        "raceId", "lap_rows", "drivers", "max_lap",
        F.timestamp_micros("first_us").alias("first_recorded"),
        F.timestamp_micros("last_us").alias("last_recorded"), F.coalesce("late_rows", F.lit(0)).alias("late_rows"))


def lap_feed_race_progress(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Per race: rows, drivers, furthest lap, delivery span and late deliveries."""
    out = workspace_for(spark, root, workspace) + "/streams/race_progress"
    return stream_race_progress(spark, root, out, **archive_feed(spark, root, "lap_times"))


# ---------------------------------------------------------------- de-duplication

def stream_deduplicated_laps(spark: SparkSession, feed: str, out: str, name_glob: str | None = None,
                             max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Append each lap once to a table, dropping re-sent copies.

    The state remembers every (race, driver, lap) key seen, so a copy is
    dropped however late it is re-sent and no first copy is ever lost to a
    watermark; the key state lives in the checkpoint (RocksDB state store
    in :mod:`paddock.session`), not in memory."""
    laps = read_feed(spark, feed, LAP_SCHEMA, name_glob, fmt, max_files_per_trigger, "lap_times")
    unique = laps.dropDuplicates(["raceId", "driverId", "lap"])
    query = (unique.writeStream.format("parquet").outputMode("append")
             .option("path", f"{out}/table").option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    run_until_caught_up(query)
    return spark.read.schema(LAP_SCHEMA).parquet(f"{out}/table")


def lap_feed_deduplicated(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """The lap feed with re-sent rows dropped, stored as a table."""
    out = workspace_for(spark, root, workspace) + "/streams/laps_deduplicated"
    return stream_deduplicated_laps(spark, root, out, **archive_feed(spark, root, "lap_times"))


# ---------------------------------------------------------------- results as SQL
# The final state of each feed once the whole lap table has arrived, in
# DuckDB SQL over the raw lap table.

LAP_FEED_MEAN_LAP_SQL = MEAN_LAP_TIME_SQL
LAP_FEED_DEDUPLICATED_SQL = LAP_TIMES_DEDUPLICATED_SQL
LAP_FEED_RACE_PROGRESS_SQL = """
WITH f AS (SELECT raceId, min(recorded_at) AS first FROM lap_times GROUP BY raceId)
SELECT l.raceId, CAST(count(*) AS BIGINT) AS lap_rows, CAST(count(DISTINCT l.driverId) AS BIGINT) AS drivers,
       max(l.lap) AS max_lap, min(l.recorded_at) AT TIME ZONE 'UTC' AS first_recorded,
       max(l.recorded_at) AT TIME ZONE 'UTC' AS last_recorded,
       CAST(count(*) FILTER (WHERE l.recorded_at > f.first + INTERVAL 6 HOUR) AS BIGINT) AS late_rows
FROM lap_times l JOIN f ON f.raceId = l.raceId GROUP BY l.raceId"""
