"""A hand-built archive covering era bounds, the leap-day-blind age, a
malformed lap, a result without laps, an unknown driver and vocabulary
drift between eras (all rows are made up for the test)."""

import pytest
from pyspark.sql import functions as F

from paddock.plans.build import EraBuild
from paddock.plans.eras import EARLY, ERAS, LATE, qualifying_results
from paddock.operators.encoding import Vocabulary
from paddock.sources.raw import RaceArchive
from paddock.sources.feature_folder import read_feature_folder, write_feature_folder, write_wide

TABLES = {
    "results": ("resultId long, raceId long, driverId long, constructorId long, positionOrder int",
                [(1, 1, 1, 1, 1), (2, 2, 2, 1, 1), (3, 2, 3, 2, 2), (4, 3, 2, 1, 2), (5, 3, 3, 2, 1),
                 (6, 4, 4, 3, 1), (7, 5, 2, 1, 2), (8, 6, 2, 1, 1), (9, 2, 99, 1, 3)]),
    "races": ("raceId long, circuitId long, date string",
              [(1, 1, "1950-01-01"), (2, 1, "2010-06-10"), (3, 2, "2010-12-31"), (4, 3, "2011-01-01"),
               (5, 1, "2017-12-31"), (6, 1, "2018-01-01")]),
    "drivers": ("driverId long, dob string, nationality string",
                [(1, "1920-01-01", "Italian"), (2, "1980-06-15", "Swiss"), (3, "1985-02-01", "Venezuelan"),
                 (4, "1992-09-01", "Danish")]),
    "lap_times": ("raceId long, driverId long, milliseconds string",
                  [(1, 1, "120000"), (2, 2, "90000"), (2, 2, "90001"), (2, 3, "92000"), (2, 3, "\\N"),
                   (3, 2, "\\N"), (4, 4, "88000"), (5, 2, "87000"), (6, 2, "86000"), (2, 99, "95000")]),
    "pit_stops": ("raceId long, driverId long, milliseconds string", [(4, 4, "21000"), (4, 4, "23000")]),
    "constructors": ("constructorId long, constructorRef string, nationality string",
                     [(1, "alder", "British"), (2, "birch.gp", "New Zealander"), (3, "cedar", "British")]),
    "circuits": ("circuitId long, circuitRef string, country string",
                 [(1, "north", "Italy"), (2, "south", "South Africa"), (3, "east", "India")]),
}

EXPECTED = {
    1: (EARLY, 1, 30, 120000.0, None), 2: (EARLY, 1, 30, 90000.5, None), 3: (EARLY, 2, 25, 92000.0, None),
    4: (EARLY, 2, 30, None, None), 6: (LATE, 1, 18, 88000.0, 22000.0), 7: (LATE, 2, 37, 87000.0, None),
}


@pytest.fixture
def golden(spark, workspace):
    root = f"{workspace}/raw"
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_qualifying_rows(spark, golden):
    rows = qualifying_results(RaceArchive(spark, golden), ERAS, pit_stops=True).collect()
    got = {r.resultId: (r.era, r.target, r.age, r.avg_laptime, r.avg_pitstop) for r in rows}
    assert got == EXPECTED


def test_encoded_widths_and_names(spark, golden, workspace):
    build = EraBuild(spark, golden, workspace)
    early, late = build.vocabulary(EARLY), build.vocabulary(LATE)
    assert 5 + 3 + len(early.keys()) == 17
    assert 5 + 3 + len(late.keys()) == 15
    union = Vocabulary.union(early, late)
    assert 5 + 3 + len(union.keys()) == 20
    assert "constructorRef_birch.gp" in early.keys() and "country_South Africa" in early.keys()


def test_feature_folder_round_trip(spark, golden, workspace):
    build = EraBuild(spark, golden, workspace)
    table = build.table(EARLY)
    path = f"{workspace}/folder"
    write_feature_folder(table, build.vocabulary(EARLY).keys(), path)
    back = read_feature_folder(spark, path)
    assert sorted(map(str, back.collect())) == sorted(map(str, table.collect()))
    header = spark.read.csv(path, header=True).columns
    assert header[:8] == ["circuitId", "constructorId", "raceId", "driverId", "resultId", "target", "age",
                          "avg_laptime"]
    assert header[8:] == build.vocabulary(EARLY).keys()


def test_indicator_families_sum_to_one(spark, golden, workspace):
    table = EraBuild(spark, golden, workspace).table(EARLY)
    for r in table.collect():
        for fam in ("nationality_", "constructorRef_", "constructor_nationality_", "country_"):
            assert sum(v for k, v in r.indicators.items() if k.startswith(fam)) == 1.0


def test_strict_cast_fails_on_malformed_text(spark, workspace):
    path = f"{workspace}/bad"
    # A made-up feature folder with a malformed number in an indicator column.
    spark.createDataFrame([("1", "1", "1", "1", "1", "2", "30", "9.5", "x")],
                          "circuitId string, constructorId string, raceId string, driverId string, "
                          "resultId string, target string, age string, avg_laptime string, nationality_A string") \
        .write.csv(path, header=True)
    assert read_feature_folder(spark, path).first().indicators == {"nationality_A": None}
    with pytest.raises(Exception):
        read_feature_folder(spark, path, strict=True).collect()


def test_levels_differing_only_by_case_encode_but_make_no_header(spark, workspace):
    """Made-up levels: case counts in a category, but not in a header name."""
    vocab = Vocabulary.from_levels({"country": ["india", "India"]})
    rows = spark.createDataFrame([("India",), ("india",)], "country string")
    hot = [r.m for r in rows.select(vocab.indicator_map().alias("m")).collect()]
    assert hot == [{"country_India": 1.0, "country_india": 0.0}, {"country_India": 0.0, "country_india": 1.0}]
    with pytest.raises(ValueError):
        write_wide(rows.select(*vocab.indicator_columns()), f"{workspace}/wide")


def test_plan_prunes_columns_and_keeps_jvm_side(spark, golden):
    df = qualifying_results(RaceArchive(spark, golden), ERAS)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "ReadSchema: struct<raceId:bigint,circuitId:bigint,date:string>" in plan
    assert "partial_avg" in plan


def test_headered_csv_archive(spark, workspace):
    """The same made-up archive exported as headered CSV (all text, extra
    columns, reordered): read by header, typed by try-casts."""
    root = f"{workspace}/csv"
    for name, (schema, rows) in TABLES.items():
        df = spark.createDataFrame(rows, schema)
        df = df.select(*[df[c].cast("string") for c in reversed(df.columns)], F.lit("x").alias("extra"))
        df.coalesce(1).write.option("header", "true").csv(f"{root}/{name}")
    rows = qualifying_results(RaceArchive(spark, root, fmt="csv"), ERAS, pit_stops=True).collect()
    got = {r.resultId: (r.era, r.target, r.age, r.avg_laptime, r.avg_pitstop) for r in rows}
    assert got == EXPECTED


def test_header_round_trip_with_awkward_level_texts(spark, workspace):
    """Made-up level texts with a comma, a quote, a backtick and spaces."""
    from paddock.plans.eras import encode_rows
    levels = ["a,b", 'say "hi"', "tick`s", " padded ", "Brazilian", "Brazilian "]
    rows = spark.createDataFrame(
        [(1, 1, 1, 1, i, 1, 30, 1.0, lvl, "c", "n", "k") for i, lvl in enumerate(levels)],
        "circuitId long, constructorId long, raceId long, driverId long, resultId long, target int, "
        "age int, avg_laptime double, nationality string, constructorRef string, "
        "constructor_nationality string, country string")
    vocab = Vocabulary.from_levels({"nationality": levels, "constructorRef": ["c"],
                                    "constructor_nationality": ["n"], "country": ["k"]})
    table = encode_rows(rows, vocab)
    path = f"{workspace}/awkward"
    write_feature_folder(table, vocab.keys(), path)
    back = read_feature_folder(spark, path)
    assert sorted(map(str, back.collect())) == sorted(map(str, table.collect()))
