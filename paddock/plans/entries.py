"""Jobs that describe each entry of a race: laps on record, experience, qualifying."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions import parse_date, parse_int32
from paddock.functions.parse import sql_date, sql_int32
from paddock.sources.raw import RaceArchive

log = logging.getLogger(__name__)


def result_lap_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each result's claimed laps and race time against the lap table.

    Mean lap times of results with missing laps rest on part of a race.  The
    time gap is given where every claimed lap, and no other, is on record and
    all times are valid."""
    archive = RaceArchive(spark, root)
    laps = (archive.read("lap_times", "raceId", "driverId", "lap", "milliseconds").where(F.col("lap").isNotNull())
            .groupBy("raceId", "driverId", "lap")
            .agg(F.min(parse_int32("milliseconds")).alias("ms"), F.bool_and(parse_int32("milliseconds").isNotNull()).alias("timed")))
    # The list holds one driver's lap numbers in one race, each once.
    recorded = laps.groupBy("raceId", "driverId").agg(
        F.collect_list("lap").alias("numbers"), F.sum("ms").alias("ms"), F.bool_and("timed").alias("timed"))
    results = archive.read("results", "resultId", "raceId", "driverId", "laps", "milliseconds").select(
        "resultId", "raceId", "driverId", F.col("laps").cast("int").alias("claimed_laps"),
        parse_int32("milliseconds").alias("race_ms"))
    claimed = F.greatest(F.col("claimed_laps"), F.lit(0))
    n = F.coalesce(F.size("numbers"), F.lit(0)).cast("bigint")
    inside = F.coalesce(F.size(F.filter("numbers", lambda lap: lap.between(1, F.col("claimed_laps")))), F.lit(0))
    found = results.join(recorded, ["raceId", "driverId"], "left").select(
        "resultId", "claimed_laps", F.when(F.col("numbers").isNull(), 0).otherwise(n).cast("bigint").alias("recorded_laps"),
        F.when(F.col("numbers").isNull(), 0).otherwise(inside).cast("bigint").alias("inside"),
        claimed.cast("bigint").alias("claimed"), "timed", "ms", "race_ms")
    missing, extra = F.col("claimed") - F.col("inside"), F.col("recorded_laps") - F.col("inside")
    complete = (F.col("claimed_laps") >= 1) & (missing == 0) & (extra == 0) & F.col("timed")
    return found.select("resultId", "claimed_laps", "recorded_laps", missing.alias("missing_laps"), extra.alias("extra_laps"),
                        F.when(complete, F.col("ms") - F.col("race_ms")).alias("time_gap_ms"))


def driver_experience_before_race(spark: SparkSession, root: str) -> DataFrame:
    """Each driver's races, second places and mean finish before a race's day.

    Results are summed by driver and day first, so that the running totals of
    the busiest driver cover days, not results."""
    archive = RaceArchive(spark, root)
    races = archive.read("races", "raceId", "date").select("raceId", parse_date("date").alias("race_date"))
    rows = archive.read("results", "resultId", "raceId", "driverId", "positionOrder").join(
        races.where(F.col("race_date").isNotNull()), "raceId")
    days = rows.groupBy("driverId", "race_date").agg(
        F.count_distinct("raceId").alias("races"), F.count_if(F.col("positionOrder") == 2).alias("seconds"),
        F.sum("positionOrder").alias("places"), F.count("positionOrder").alias("finishes"))
    before = Window.partitionBy("driverId").orderBy("race_date").rowsBetween(Window.unboundedPreceding, -1)
    past = days.select("driverId", "race_date", *(F.sum(c).over(before).alias(c) for c in ("races", "seconds", "places", "finishes")))
    return rows.join(past, ["driverId", "race_date"], "left").select(
        "resultId", "race_date", F.coalesce("races", F.lit(0)).cast("bigint").alias("prior_races"),
        F.coalesce("seconds", F.lit(0)).cast("bigint").alias("prior_seconds"),
        F.try_divide(F.col("places").cast("double"), F.col("finishes")).alias("prior_mean_finish"))


SESSION_TIME = r"^([0-9]{1,2}):([0-5][0-9])\.([0-9]{3})\z"


def _session_ms(column: str) -> Column:
    """A session time 'm:ss.sss' in milliseconds; NULL for any other text."""
    text = F.trim(column)
    minutes, seconds, thousandths = (F.regexp_extract(text, SESSION_TIME, i).try_cast("bigint") for i in (1, 2, 3))
    return minutes * 60_000 + seconds * 1000 + thousandths


def qualifying_study_table(spark: SparkSession, root: str) -> DataFrame:
    """Each qualifying entry's best time, its gap to the fastest and the finishing order that followed."""
    archive = RaceArchive(spark, root)
    entries = archive.read("qualifying", "qualifyId", "raceId", "driverId", "position", "q1", "q2", "q3")
    log.info("qualifying: %d rows loaded", entries.count())
    best = F.array_min(F.array(*(_session_ms(q) for q in ("q1", "q2", "q3"))))
    timed = entries.select("qualifyId", "raceId", "driverId", F.col("position").cast("int").alias("position"), best.alias("best_ms"))
    fastest = timed.groupBy("raceId").agg(F.min("best_ms").alias("fastest"))
    finish = archive.read("results", "raceId", "driverId", "positionOrder").groupBy("raceId", "driverId").agg(
        F.min("positionOrder").cast("int").alias("target"))
    return timed.join(fastest, "raceId", "left").join(finish, ["raceId", "driverId"], "left").select(
        "qualifyId", "raceId", "driverId", "position", "best_ms", (F.col("best_ms") - F.col("fastest")).alias("gap_ms"), "target")


# ---------------------------------------------------------------- results as SQL

RESULT_LAP_RECONCILIATION_SQL = f"""
WITH laps AS (
    SELECT raceId, driverId, lap, min({sql_int32('milliseconds')}) AS ms,
           bool_and({sql_int32('milliseconds')} IS NOT NULL) AS timed
    FROM lap_times WHERE lap IS NOT NULL GROUP BY ALL
), claims AS (
    SELECT row_number() OVER () AS n, resultId, raceId, driverId, CAST(laps AS INTEGER) AS claimed_laps,
           {sql_int32('milliseconds')} AS race_ms FROM results
), met AS (
    SELECT n, any_value(c.resultId) AS resultId, any_value(claimed_laps) AS claimed_laps, any_value(race_ms) AS race_ms,
           count(lap) AS recorded_laps, count(*) FILTER (lap BETWEEN 1 AND claimed_laps) AS inside,
           bool_and(timed) AS timed, sum(ms) AS ms
    FROM claims c LEFT JOIN laps USING (raceId, driverId) GROUP BY n
)
SELECT resultId, claimed_laps, recorded_laps, greatest(claimed_laps, 0) - inside AS missing_laps,
       recorded_laps - inside AS extra_laps,
       CASE WHEN claimed_laps >= 1 AND inside = claimed_laps AND recorded_laps = inside AND timed
            THEN CAST(ms - race_ms AS BIGINT) END AS time_gap_ms
FROM met"""

DRIVER_EXPERIENCE_BEFORE_RACE_SQL = f"""
WITH dated AS (
    SELECT row_number() OVER () AS n, resultId, driverId, raceId, positionOrder, {sql_date('date')} AS race_date
    FROM results JOIN races USING (raceId) WHERE {sql_date('date')} IS NOT NULL
)
SELECT any_value(a.resultId) AS resultId, any_value(a.race_date) AS race_date, count(DISTINCT b.raceId) AS prior_races,
       count(*) FILTER (b.positionOrder = 2) AS prior_seconds, avg(b.positionOrder) AS prior_mean_finish
FROM dated a LEFT JOIN dated b ON a.driverId = b.driverId AND b.race_date < a.race_date
GROUP BY a.n"""

_BEST = ", ".join(
    f"CASE WHEN regexp_full_match(trim({q}, ' '), '[0-9]{{1,2}}:[0-5][0-9]\\.[0-9]{{3}}') THEN "
    f"CAST(split_part(trim({q}, ' '), ':', 1) AS BIGINT) * 60000 "
    f"+ CAST(replace(split_part(trim({q}, ' '), ':', 2), '.', '') AS BIGINT) END" for q in ("q1", "q2", "q3"))
QUALIFYING_STUDY_TABLE_SQL = f"""
WITH timed AS (SELECT qualifyId, raceId, driverId, position, least({_BEST}) AS best_ms FROM qualifying)
SELECT qualifyId, raceId, driverId, position, best_ms, best_ms - fastest AS gap_ms, target
FROM timed LEFT JOIN (SELECT raceId, min(best_ms) AS fastest FROM timed GROUP BY 1) USING (raceId)
LEFT JOIN (SELECT raceId, driverId, min(positionOrder) AS target FROM results GROUP BY 1, 2) USING (raceId, driverId)"""
