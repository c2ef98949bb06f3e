"""Streaming jobs fed file by file, stopped and restarted, compared with
the same computation over the whole table."""

import pytest
from pyspark.sql import functions as F

from conftest import duck, rows_equal
from paddock.plans import features
from paddock.sources.raw import RaceArchive
from paddock.streaming import lap_feed, results_feed
from paddock.streaming.feed import change_writer, latest_changes

def _split_laps(spark, root, feed):
    """Land the lap table as three files: early races, later races, then the
    late deliveries (taken from the same table, so no row is invented)."""
    laps = spark.read.parquet(f"{root}/lap_times.parquet")
    cut = laps.approxQuantile("raceId", [0.5], 0.0)[0]
    late = F.col("recorded_at") > F.lit("2015-01-01").cast("timestamp")
    parts = [laps.where((F.col("raceId") <= cut) & ~late), laps.where((F.col("raceId") > cut) & ~late),
             laps.where(late)]
    return parts


def _write_part(part, feed):
    part.coalesce(1).write.mode("append").parquet(feed)


@pytest.mark.parametrize("job,sql,key", [
    (lap_feed.stream_mean_laps, features.MEAN_LAP_TIME_SQL, None),
    (lap_feed.stream_race_progress, lap_feed.LAP_FEED_RACE_PROGRESS_SQL, None),
    (lap_feed.stream_deduplicated_laps, features.LAP_TIMES_DEDUPLICATED_SQL, None),
])
def test_lap_feed_survives_restarts(spark, odd, workspace, job, sql, key):
    feed, out = f"{workspace}/feed", f"{workspace}/out"
    parts = _split_laps(spark, odd, feed)
    for i, part in enumerate(parts):
        _write_part(part, feed)
        # each call is a new run of the job: it resumes from its checkpoint
        got = job(spark, feed, out, name_glob="*.parquet")
    again = job(spark, feed, out, name_glob="*.parquet")
    rel = duck(odd).sql(sql)
    want = rel.fetchall()
    if job is lap_feed.stream_deduplicated_laps:
        got = again.select("raceId", "driverId", "lap", "position", "time", "milliseconds", "recorded_at")
    else:
        got = again
    rows_equal(got, want, rel.columns)


def test_results_load_exactly_once(spark, odd, workspace):
    feed, out = f"{workspace}/feed", f"{workspace}/out"
    results = spark.read.parquet(f"{odd}/results.parquet")
    cut = results.approxQuantile("raceId", [0.5], 0.0)[0]
    first, second = results.where(F.col("raceId") <= cut), results.where(F.col("raceId") > cut)
    first.coalesce(1).write.mode("append").parquet(feed)
    results_feed.stream_results_load(spark, feed, out, name_glob="*.parquet")
    second.coalesce(1).write.mode("append").parquet(feed)
    results_feed.stream_results_load(spark, feed, out, name_glob="*.parquet")
    got = results_feed.stream_results_load(spark, feed, out, name_glob="*.parquet")
    rel = duck(odd).sql(results_feed.RESULTS_FILE_FEED_LOAD_SQL)
    rows_equal(got, rel.fetchall(), rel.columns)


def test_feature_append_waits_for_late_dimensions(spark, sf001, workspace):
    """Results land before their laps: they wait, then appear once laps arrive."""
    tables, feed, out = f"{workspace}/tables", f"{workspace}/feed", f"{workspace}/out"
    for t in ("races", "drivers", "constructors", "circuits"):
        spark.read.parquet(f"{sf001}/{t}.parquet").write.parquet(f"{tables}/{t}.parquet")
    laps = spark.read.parquet(f"{sf001}/lap_times.parquet")
    cut = laps.approxQuantile("raceId", [0.5], 0.0)[0]
    laps.where(F.col("raceId") <= cut).write.parquet(f"{tables}/lap_times.parquet")
    spark.read.parquet(f"{sf001}/results.parquet").coalesce(1).write.mode("append").parquet(feed)
    first = results_feed.stream_feature_append(spark, feed, tables, out, name_glob="*.parquet")
    n_first = first.count()
    laps.write.mode("overwrite").parquet(f"{tables}/lap_times.parquet")
    spark.read.parquet(f"{sf001}/results.parquet").limit(1).coalesce(1).write.mode("append").parquet(feed)
    final = results_feed.stream_feature_append(spark, feed, tables, out, name_glob="*.parquet")
    want = features.qualifying_results(features.RaceArchive(spark, sf001)).select("resultId")
    assert n_first < final.count()
    assert sorted(r.resultId for r in final.collect()) == sorted(r.resultId for r in want.collect())


def test_race_progress_when_first_delivery_moves_earlier(spark, workspace):
    """Made-up deliveries: race 1 is first seen at 10:00 and 20:00, then an
    out-of-order row from 03:00 arrives, which makes both earlier rows late."""
    import datetime as dt
    feed, out = f"{workspace}/feed", f"{workspace}/out"
    schema = lap_feed.LAP_SCHEMA
    day = dt.datetime(2020, 5, 1)
    first = [(1, 7, 1, 1, "1:30.000", "90000", day.replace(hour=10)),
             (1, 8, 1, 2, "1:31.000", "91000", day.replace(hour=20)),
             (2, 7, 1, 1, "1:30.000", "90000", day.replace(hour=9))]
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(feed)
    r1 = {r.raceId: r for r in lap_feed.stream_race_progress(spark, feed, out, "*.parquet").collect()}
    assert r1[1].late_rows == 1 and r1[1].drivers == 2
    spark.createDataFrame([(1, 9, 2, 3, "1:29.000", "89000", day.replace(hour=3))], schema) \
        .coalesce(1).write.mode("append").parquet(feed)
    r2 = {r.raceId: r for r in lap_feed.stream_race_progress(spark, feed, out, "*.parquet").collect()}
    assert (r2[1].lap_rows, r2[1].drivers, r2[1].max_lap, r2[1].late_rows) == (3, 3, 2, 2)
    assert r2[1].first_recorded == day.replace(hour=3) and r2[1].last_recorded == day.replace(hour=20)
    assert r2[2].late_rows == 0


def test_race_progress_of_many_delivery_times(spark, workspace):
    """Made-up feed: 2,000,000 rows of 40 races, each delivered at a time of its own."""
    import time
    n, races = 2_000_000, 40
    rows = spark.range(n).select(
        (F.col("id") % races).alias("raceId"), (F.col("id") % 7).alias("driverId"), (F.col("id") % 50).cast("int").alias("lap"),
        F.lit(1).alias("position"), F.lit("1:30.000").alias("time"), F.lit("90000").alias("milliseconds"),
        F.timestamp_micros(F.col("id") * 21_600).alias("recorded_at"))
    rows.write.parquet(f"{workspace}/feed")
    begun = time.monotonic()
    got = lap_feed.stream_race_progress(spark, f"{workspace}/feed", f"{workspace}/out", "*.parquet").collect()
    assert time.monotonic() - begun < 60
    # Six hours hold 1,000,000 of the steps of 21.6 ms.
    assert {(r.lap_rows, r.drivers, r.late_rows) for r in got} == {(n // races, 7, n // races // 2 - 1)} and len(got) == races


FEEDS = {
    lap_feed.lap_feed_mean_lap: ("raceId", "driverId", "valid_laps"),
    lap_feed.lap_feed_race_progress: ("raceId", "lap_rows", "late_rows"),
    lap_feed.lap_feed_deduplicated: ("raceId", "driverId", "lap"),
    results_feed.results_file_feed_load: ("resultId", "grid"),
    results_feed.results_feed_feature_append: ("resultId", "age"),
}


@pytest.mark.parametrize("job", FEEDS, ids=lambda job: job.__name__)
def test_tables_may_be_folders_or_csv_with_other_column_orders(spark, odd, workspace, job):
    for t in ("races", "drivers", "constructors", "circuits", "results", "lap_times"):
        rows = spark.read.parquet(f"{odd}/{t}.parquet")
        rows.repartition(3).write.parquet(f"{workspace}/folders/{t}.parquet")
        (rows.select(*reversed(rows.columns)).repartition(2).write.option("header", True).option("escape", '"')
         .option("ignoreTrailingWhiteSpace", False).option("ignoreLeadingWhiteSpace", False)
         .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(f"{workspace}/csv/{t}.csv"))
    got = [sorted(map(tuple, job(spark, root, f"{workspace}/{i}").select(*FEEDS[job]).collect()), key=repr)
           for i, root in enumerate((odd, f"{workspace}/folders", f"{workspace}/csv"))]
    assert got[0] and got[0] == got[1] == got[2]


def test_a_csv_file_is_read_by_several_tasks(spark, odd, workspace):
    spark.read.parquet(f"{odd}/lap_times.parquet").coalesce(1).write.option("header", True).csv(f"{workspace}/lap_times.csv")
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "256k")
    try:
        assert RaceArchive(spark, workspace).read("lap_times", "raceId").rdd.getNumPartitions() > 3
    finally:
        spark.conf.set(size, before)


def test_changes_are_folded_into_a_snapshot(spark, workspace):
    path, schema = f"{workspace}/changes", "k bigint, v bigint"
    write = change_writer(path)
    for batch, rows in enumerate([[(1, 10), (2, 20)], [(2, 21)], [(3, 30), (1, 11)]]):
        write(spark.createDataFrame(rows, schema), batch)
        found = latest_changes(spark, path, ["k"], schema)
        if batch:
            # An earlier change set is not needed any more: the snapshot holds it.
            write(spark.createDataFrame([(9, 9)], schema), 0)
    assert {tuple(r) for r in found.collect()} == {(1, 11), (2, 21), (3, 30)}
    assert {tuple(r) for r in latest_changes(spark, path, ["k"], schema).collect()} == {(1, 11), (2, 21), (3, 30)}


def test_feature_append_follows_its_tables(spark, workspace):
    """Made-up archive: results without laps wait, empty rounds do no harm, later laps correct a mean."""
    tables, feed, out = f"{workspace}/tables", f"{workspace}/feed", f"{workspace}/out"

    def put(name, rows, schema, where=tables):
        path = f"{where}/{name}.parquet" if where == tables else where
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)

    put("races", [(1, 1, "2009-05-01")], "raceId bigint, circuitId bigint, date string")
    put("drivers", [(d, "1980-01-01", "Swiss") for d in (1, 2, 3)], "driverId bigint, dob string, nationality string")
    put("constructors", [(1, "alder", "British")], "constructorId bigint, constructorRef string, nationality string")
    put("circuits", [(1, "Italy")], "circuitId bigint, country string")
    laps = "raceId bigint, driverId bigint, milliseconds string"
    put("lap_times", [(9, 9, "1")], laps)

    def land(*drivers):
        rows = [(10 + d, 1, d, 1, None, None, None, None, d, 0.0, 1, None) for d in drivers]
        put("", rows, results_feed.RESULTS_SCHEMA, feed)

    def current():
        found = results_feed.stream_feature_append(spark, feed, tables, out, "*.parquet")
        return {r.resultId: r.avg_laptime for r in found.collect()}

    land(1)
    assert current() == {}
    put("lap_times", [(1, 1, "100"), (1, 2, "50")], laps)
    assert current() == {11: 100.0}
    land(2)
    assert current() == {11: 100.0, 12: 50.0}
    land(3)
    put("lap_times", [(1, 1, "200")], laps)
    assert current() == {11: 150.0, 12: 50.0} == current()
