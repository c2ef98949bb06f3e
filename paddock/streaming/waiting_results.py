"""Which results wait for a race, driver, lap or constructor that hasn't arrived.

All tables land in one folder, in any order.  A new result is compared with every key
that has arrived so far.  What it lacks goes on a waiting list, and from then on
only newly arrived keys are compared with that list, so a call costs as much as
what is new and what still waits.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.streaming.feed import (BatchState, archive_feed, change_writer, read_feed, run_until_caught_up,
                                    stored_changes)
from paddock.workspace import workspace_for

#: The keys that a result refers to in each table; a lap is found by race and driver.
REFERENCES = {"races": ("raceId",), "drivers": ("driverId",), "lap_times": ("raceId", "driverId"),
              "constructors": ("constructorId",)}
COLUMNS = {"resultId": "bigint", "raceId": "bigint", "driverId": "bigint", "constructorId": "bigint",
           "delivered_at": "timestamp"}
TABLES = {"results": ("resultId", "raceId", "driverId", "constructorId"), "result_deliveries": ("resultId", "delivered_at"),
          **REFERENCES}
KEY = "missing string, first bigint, second bigint"
WAITING = f"resultId bigint, {KEY}"
DELIVERIES = "resultId bigint, delivered_at timestamp"


def _key(table: str) -> list[Column]:
    first, *second = REFERENCES[table]
    return [F.lit(table).alias("missing"), F.col(first).alias("first"), (F.col(second[0]) if second else F.lit(0)).cast(
        "bigint").alias("second")]


def _waiting_writer(spark: SparkSession, out: str):
    """A foreachBatch function that brings the waiting list up to date with what has arrived."""
    state = BatchState(spark, f"{out}/waiting", WAITING)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            arrived = reduce(DataFrame.unionByName, (
                batch.where(F.col("arrived") == t).select(*_key(t)) for t in REFERENCES)).distinct()
            results = batch.where("arrived = 'results'")
            needed = reduce(DataFrame.unionByName, (results.select("resultId", *_key(t)) for t in REFERENCES)).distinct()
            key = ["missing", "first", "second"]
            known = stored_changes(spark, f"{out}/keys", KEY, before=batch_id).unionByName(arrived)
            waiting = state.before(batch_id).join(arrived, key, "left_anti").unionByName(needed.join(known, key, "left_anti"))
            state.write(waiting.distinct(), batch_id)
            change_writer(f"{out}/deliveries")(
                batch.where("arrived = 'result_deliveries'").select("resultId", "delivered_at"), batch_id)
            # The keys are written last, since the steps above read them.
            change_writer(f"{out}/keys")(arrived, batch_id)
        finally:
            batch.unpersist()

    return write


def stream_waiting_results(spark: SparkSession, root: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Catch up with all landed tables and report the results that still wait."""
    feeds = []
    for table, columns in TABLES.items():
        rows = read_feed(spark, root, ", ".join(f"{c} {COLUMNS[c]}" for c in columns), table=table,
                         max_files_per_trigger=max_files_per_trigger, **archive_feed(spark, root, table))
        feeds.append(rows.select(F.lit(table).alias("arrived"), *(
            (F.col(c) if c in columns else F.lit(None).cast(kind)).alias(c) for c, kind in COLUMNS.items())))
    run_until_caught_up(reduce(DataFrame.unionByName, feeds).writeStream.option("checkpointLocation", f"{out}/checkpoint")
                        .foreachBatch(_waiting_writer(spark, out)).trigger(availableNow=True).start())
    waiting = BatchState(spark, f"{out}/waiting", WAITING).latest()
    deliveries = stored_changes(spark, f"{out}/deliveries", DELIVERIES)
    times = deliveries.groupBy("resultId").agg(F.min("delivered_at").alias("delivered_at"))
    latest = deliveries.agg(F.max("delivered_at")).first()[0]
    flags = {"missing_race": "races", "missing_driver": "drivers", "missing_laps": "lap_times", "missing_constructor": "constructors"}
    waited = F.floor((F.unix_micros(F.lit(latest).cast("timestamp")) - F.unix_micros("delivered_at")) / 1_000_000)
    return waiting.groupBy("resultId").agg(*(F.bool_or(F.col("missing") == t).alias(c) for c, t in flags.items())).join(
        times, "resultId", "left").select("resultId", *flags, "delivered_at", waited.cast("bigint").alias("waited_seconds"))


def results_feed_pending_report(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """The results that wait for a missing reference, which of them are missing, and for how long."""
    return stream_waiting_results(spark, root, workspace_for(spark, root, workspace) + "/streams/waiting_results")


# The list once every table has arrived, in DuckDB SQL over the raw tables.
RESULTS_FEED_PENDING_REPORT_SQL = """
WITH d AS (SELECT resultId, min(delivered_at) AS delivered_at FROM result_deliveries GROUP BY resultId),
r AS (SELECT DISTINCT resultId, NOT EXISTS (FROM races x WHERE x.raceId = r.raceId) AS missing_race,
             NOT EXISTS (FROM drivers x WHERE x.driverId = r.driverId) AS missing_driver,
             NOT EXISTS (FROM lap_times x WHERE x.raceId = r.raceId AND x.driverId = r.driverId) AS missing_laps,
             NOT EXISTS (FROM constructors x WHERE x.constructorId = r.constructorId) AS missing_constructor
      FROM results r)
SELECT r.*, d.delivered_at AT TIME ZONE 'UTC' AS delivered_at,
       CAST(floor((epoch_us((SELECT max(delivered_at) FROM result_deliveries)) - epoch_us(d.delivered_at)) / 1000000) AS BIGINT)
       AS waited_seconds
FROM r LEFT JOIN d USING (resultId) WHERE missing_race OR missing_driver OR missing_laps OR missing_constructor"""
