"""Mean lap times from a feed that forgets each race once its last rows can have come.

Laps may be delivered up to three days late.  A race closes at the end of the
third UTC day after the day of its first row.  Until then its sums are kept by
day of delivery, since that day alone decides whether a row counts; a race that
has closed leaves only its results.  Rows that come later go to a side table.

The feed must be in order of delivery as far as its batches go.  Within a batch, rows
may have any order.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import parse_int32
from paddock.functions.parse import sql_int32
from paddock.streaming.feed import (BatchState, archive_feed, change_writer, read_feed, run_until_caught_up,
                                    stored_changes)
from paddock.streaming.lap_feed import LAP_SCHEMA
from paddock.workspace import workspace_for

OPEN_DAYS = 3
SUMS = "lap_rows bigint, valid_laps bigint, sum_ms double"
OPEN = f"raceId bigint, driverId bigint, day int, {SUMS}"
CLOSED = f"raceId bigint, driverId bigint, {SUMS}"


def _added(rows: DataFrame, *key: str) -> DataFrame:
    return rows.groupBy(*key).agg(*(F.sum(c.split()[0]).alias(c.split()[0]) for c in SUMS.split(", ")))


def _closing_writer(spark: SparkSession, out: str):
    """A foreachBatch function that adds a batch to the open races and closes those whose time is over."""
    state = BatchState(spark, f"{out}/open", OPEN)

    def write(batch: DataFrame, batch_id: int) -> None:
        # The day is counted in UTC, whatever the session's time zone.
        day = F.floor(F.unix_micros("recorded_at") / 86_400_000_000).cast("int")
        closed = stored_changes(spark, f"{out}/closed", CLOSED, before=batch_id).select("raceId").distinct()
        batch = batch.withColumn("day", day).persist(StorageLevel.MEMORY_AND_DISK)
        known = batch.join(closed.withColumn("closed", F.lit(True)), "raceId", "left")
        value = parse_int32("milliseconds")
        try:
            new = known.where("closed IS NULL").groupBy("raceId", "driverId", "day").agg(
                F.count(F.lit(1)).alias("lap_rows"), F.count(value).alias("valid_laps"), F.sum(value.cast("double")).alias("sum_ms"))
            sums = _added(state.before(batch_id).unionByName(new), "raceId", "driverId", "day")
            last_days = sums.groupBy("raceId").agg((F.min("day") + OPEN_DAYS).alias("last_day"))
            late = known.join(last_days, "raceId", "left").where("closed OR day > last_day")
            change_writer(f"{out}/too_late")(late.select(*(c.split()[0] for c in LAP_SCHEMA.split(", "))), batch_id)
            today = batch.agg(F.max("day")).first()[0]
            counted = sums.join(last_days, "raceId").where("day <= last_day")
            over = F.coalesce(F.col("last_day") < F.lit(today), F.lit(False))
            state.write(counted.where(~over).drop("last_day"), batch_id)
            # The closed races are written last, since the steps above read them.
            change_writer(f"{out}/closed")(_added(counted.where(over), "raceId", "driverId"), batch_id)
        finally:
            batch.unpersist()

    return write


def open_races(spark: SparkSession, out: str) -> DataFrame:
    """The sums of races that are still open, from the latest batch."""
    return BatchState(spark, f"{out}/open", OPEN).latest()


def late_rows(spark: SparkSession, out: str) -> DataFrame:
    """The lap rows that came after their race had closed."""
    return stored_changes(spark, f"{out}/too_late", LAP_SCHEMA)


def stream_closing_means(spark: SparkSession, feed: str, out: str, name_glob: str | None = None,
                         max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Catch up with the landed lap files and return the means of closed and open races."""
    laps = read_feed(spark, feed, LAP_SCHEMA, name_glob, fmt, max_files_per_trigger, "lap_times")
    run_until_caught_up(laps.writeStream.option("checkpointLocation", f"{out}/checkpoint")
                        .foreachBatch(_closing_writer(spark, out)).trigger(availableNow=True).start())
    rows = stored_changes(spark, f"{out}/closed", CLOSED).unionByName(
        _added(open_races(spark, out), "raceId", "driverId"))
    return rows.select("raceId", "driverId", "lap_rows", "valid_laps",
                       F.try_divide("sum_ms", "valid_laps").alias("avg_laptime"))


def lap_feed_mean_lap_windowed(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Mean lap time per race and driver over the laps that came before their race closed."""
    out = workspace_for(spark, root, workspace) + "/streams/closing_means"
    return stream_closing_means(spark, root, out, **archive_feed(spark, root, "lap_times"))


# The state once the whole lap table has arrived, in DuckDB SQL over it.
LAP_FEED_MEAN_LAP_WINDOWED_SQL = f"""
WITH l AS (SELECT *, CAST(recorded_at AT TIME ZONE 'UTC' AS DATE) AS day, {sql_int32('milliseconds')} AS ms FROM lap_times),
f AS (SELECT raceId, min(day) + {OPEN_DAYS} AS last_day FROM l GROUP BY raceId)
SELECT raceId, driverId, CAST(count(*) AS BIGINT) AS lap_rows, CAST(count(ms) AS BIGINT) AS valid_laps, avg(ms) AS avg_laptime
FROM l JOIN f USING (raceId) WHERE day <= last_day GROUP BY raceId, driverId"""
