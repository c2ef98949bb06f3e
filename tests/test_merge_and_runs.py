"""The merged table against a fresh build, and resumable run tables."""

from pathlib import Path
from paddock.plans.build import EraBuild

TABLES = ("results", "races", "drivers", "lap_times", "pit_stops", "constructors", "circuits")


def _copy(spark, src, dst, changes=None):
    for t in TABLES:
        df = spark.read.parquet(f"{src}/{t}.parquet")
        if changes and t in changes:
            df = changes[t](df)
        df.write.mode("overwrite").parquet(f"{dst}/{t}.parquet")


def _as_set(df):
    return sorted((r.resultId, r.target, r.age, r.avg_laptime, tuple(sorted(r.indicators.items())))
                  for r in df.collect())


def _files(table):
    return {str(p) for p in Path(table).rglob("*.parquet")}


def test_retention_counts_of_the_build(spark, sf001, workspace):
    from paddock.plans.features import era_filter_retention
    build = EraBuild(spark, sf001, workspace)
    build.write_retention(["1950-2010", "2011-2017"])
    stored = spark.read.parquet(*(build.path("audit", "retention", e) for e in ("1950_2010", "2011_2017")))
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, era_filter_retention(spark, sf001).collect()))
