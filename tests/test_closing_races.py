"""The lap feed that forgets closed races, for several cuts of the feed into batches."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import duck, rows_equal
from paddock.streaming import closing_races
from paddock.streaming.lap_feed import LAP_SCHEMA


@pytest.mark.parametrize("batches", [1, 2, 5])
def test_any_cut_into_batches_gives_the_same_means(spark, odd, workspace, batches):
    laps = spark.read.parquet(f"{odd}/lap_times.parquet")
    shares = [i / batches for i in range(1, batches)]
    cuts = laps.selectExpr("unix_micros(recorded_at) AS t").approxQuantile("t", shares, 0.001) if shares else []
    edges = [0, *map(int, cuts), 1 << 62]
    for low, high in zip(edges, edges[1:]):
        t = F.unix_micros("recorded_at")
        laps.where((t > low) & (t <= high)).coalesce(1).write.mode("append").parquet(f"{workspace}/feed")
        got = closing_races.stream_closing_means(spark, f"{workspace}/feed", f"{workspace}/out", "*.parquet")
    rel = duck(odd).sql(closing_races.LAP_FEED_MEAN_LAP_WINDOWED_SQL)
    want = rel.fetchall()
    rows_equal(got, want, rel.columns)
    late = closing_races.late_rows(spark, f"{workspace}/out").count()
    assert late == laps.count() - sum(r[2] for r in want)
    # Nothing new: the same answer, and no closed race left in the state.
    rows_equal(closing_races.stream_closing_means(spark, f"{workspace}/feed", f"{workspace}/out", "*.parquet"), want, rel.columns)
    last = laps.agg(F.max("recorded_at")).first()[0].date()
    left = closing_races.open_races(spark, f"{workspace}/out").agg(F.min("day")).first()[0]
    assert left is None or dt.date(1970, 1, 1) + dt.timedelta(left) >= last - dt.timedelta(closing_races.OPEN_DAYS)


def test_rows_after_closing_are_set_aside(spark, workspace):
    """Made-up deliveries of one race around the end of its third day, and a later race that closes it."""
    def land(*rows):
        spark.createDataFrame([(race, 7, lap, 1, "", ms, when) for race, lap, ms, when in rows], LAP_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(f"{workspace}/feed")
        found = closing_races.stream_closing_means(spark, f"{workspace}/feed", f"{workspace}/out", "*.parquet")
        return {r.raceId: (r.lap_rows, r.avg_laptime) for r in found.collect()}

    day = dt.datetime(2020, 5, 5, 23, 50)
    assert land((1, 1, "100", day)) == {1: (1, 100.0)}
    assert land((1, 2, "200", dt.datetime(2020, 5, 8, 23, 59, 59))) == {1: (2, 150.0)}
    assert land((1, 3, "900", dt.datetime(2020, 5, 9)), (2, 1, "50", dt.datetime(2020, 5, 9))) == {1: (2, 150.0), 2: (1, 50.0)}
    assert land((1, 4, "900", dt.datetime(2020, 5, 10))) == {1: (2, 150.0), 2: (1, 50.0)}
    assert {r.raceId for r in closing_races.open_races(spark, f"{workspace}/out").collect()} == {2}
    assert sorted(r.lap for r in closing_races.late_rows(spark, f"{workspace}/out").collect()) == [3, 4]
