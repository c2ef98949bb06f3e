"""Jobs that load, audit, join and encode the raw race tables.

Each job takes a Spark session and the folder holding the raw tables and
returns a DataFrame; jobs whose purpose is to store a table write it under
the session's shared folder (see :mod:`paddock.workspace`) and return what
was stored, read back.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import (
    PLACEHOLDER,
    age_in_years,
    parse_date,
    parse_duration_ms,
    parse_int32,
    second_place,
)
from paddock.functions.parse import sql_age, sql_date, sql_hash_below, sql_int32
from paddock.operators.encoding import (
    FAMILIES,
    Vocabulary,
    category_vocabulary as vocabulary_table,
    frequency_index,
    level_counts,
)
from paddock.operators.measures import mean_lap_time as lap_means, mean_pit_stop as stop_means
from paddock.operators.splits import era_split, hash_split as hash_split_rows
from paddock.plans.build import EraBuild
from paddock.plans.eras import EARLY, ERAS, LATE, era_races, qualifying_results, retention
from paddock.sources import typed as typed_sources
from paddock.sources.feature_folder import LEAD_COLUMNS, read_feature_folder
from paddock.sources.raw import RAW_TABLES, RaceArchive


# ---------------------------------------------------------------- typed reads

def typed_races(spark: SparkSession, root: str) -> DataFrame:
    """Races with the race day typed; malformed dates read as NULL."""
    return typed_sources.typed_races(RaceArchive(spark, root))


def typed_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Drivers with the date of birth typed; nationality exactly as given."""
    return typed_sources.typed_drivers(RaceArchive(spark, root))


def typed_lap_times(spark: SparkSession, root: str) -> DataFrame:
    """Every lap row, repeats kept, with milliseconds as an integer."""
    return typed_sources.typed_lap_times(RaceArchive(spark, root))


def typed_pit_stops(spark: SparkSession, root: str) -> DataFrame:
    """Every stop row with milliseconds and the duration in whole milliseconds."""
    return typed_sources.typed_pit_stops(RaceArchive(spark, root))


def era_rows(spark: SparkSession, root: str) -> DataFrame:
    """Both eras' feature rows with their categories as text, from Parquet or CSV tables."""
    return qualifying_results(RaceArchive(spark, root), ERAS).select(
        "era", "resultId", "raceId", "driverId", "target", "age", "avg_laptime", *FAMILIES)


# ---------------------------------------------------------------- audits

def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each raw table as loaded, repeats included."""
    archive = RaceArchive(spark, root)
    counts = [archive.read(t).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(t).alias("table_name"), "rows") for t in RAW_TABLES]
    return reduce(DataFrame.unionByName, counts)


def era_filter_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per era, how many results survive each match of the feature build."""
    return retention(RaceArchive(spark, root), ERAS)


# Child column, parent table and parent key of every reference the inner joins rely on.
REFERENCES = (
    ("results", "raceId", "races", "raceId"),
    ("results", "driverId", "drivers", "driverId"),
    ("results", "constructorId", "constructors", "constructorId"),
    ("races", "circuitId", "circuits", "circuitId"),
    ("lap_times", "raceId", "races", "raceId"),
    ("lap_times", "driverId", "drivers", "driverId"),
    ("pit_stops", "raceId", "races", "raceId"),
    ("pit_stops", "driverId", "drivers", "driverId"),
)


def orphan_key_report(spark: SparkSession, root: str) -> DataFrame:
    """References to missing parent rows, which vanish silently in inner joins.

    Child keys are counted per value first (a partial aggregate), so only
    distinct values meet the parent keys in the anti join."""
    archive = RaceArchive(spark, root)
    parts = []
    for child, col, parent, key in REFERENCES:
        per_value = archive.read(child, col).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
        parents = archive.read(parent, key).withColumnRenamed(key, col)
        orphans = per_value.join(parents, col, "left_anti")
        parts.append(orphans.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.count(col).alias("orphan_keys"),
        ).select(F.lit(f"{child}.{col}->{parent}").alias("reference"), "orphan_rows", "orphan_keys"))
    return reduce(DataFrame.unionByName, parts)


TIMING_KEYS = {"lap_times": ("raceId", "driverId", "lap"),
               "pit_stops": ("raceId", "driverId", "stop")}


def duplicate_lap_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows and repeated natural keys in the timing tables.

    Whole rows are counted first, then grouped by their natural key."""
    archive = RaceArchive(spark, root)
    parts = []
    for table, key in TIMING_KEYS.items():
        laps = archive.read(table)
        per_row = laps.groupBy(*laps.columns).agg(F.count(F.lit(1)).alias("__copies"))
        per_key = per_row.groupBy(*key).agg(F.sum("__copies").alias("n"), F.count(F.lit(1)).alias("different"))
        parts.append(per_key.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum("different"), F.lit(0)).cast("bigint").alias("distinct_rows"),
            F.count(F.when(F.col("n") > 1, 1)).alias("repeated_keys"),
        ).select(F.lit(table).alias("table_name"), "rows", "distinct_rows",
                 (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"), "repeated_keys"))
    return reduce(DataFrame.unionByName, parts)


# Columns checked by the ingest validation, with the type they must read as.
CHECKED_COLUMNS = (
    ("races", "date", "date"),
    ("drivers", "dob", "date"),
    ("results", "grid", "int"),
    ("results", "position", "int"),
    ("results", "milliseconds", "int"),
    ("lap_times", "milliseconds", "int"),
    ("pit_stops", "milliseconds", "int"),
)


def ingest_counts(typed: dict[str, DataFrame]) -> DataFrame:
    """Per checked column: rows, NULLs, placeholders, malformed and valid values.

    `typed` maps table names to typed copies, whose `<column>_rejected` columns
    hold the texts that could not be typed."""
    parts = []
    for table in dict.fromkeys(t for t, _, _ in CHECKED_COLUMNS):
        cols = [c for t, c, _ in CHECKED_COLUMNS if t == table]
        aggs = [F.count(F.lit(1)).alias("rows")]
        for c in cols:
            rejected = F.col(f"{c}_rejected")
            aggs += [F.count(F.when(F.col(c).isNull() & rejected.isNull(), 1)).alias(f"{c}__null"),
                     F.count(F.when(rejected == PLACEHOLDER, 1)).alias(f"{c}__placeholder"),
                     F.count(F.when(rejected != PLACEHOLDER, 1)).alias(f"{c}__malformed"),
                     F.count(c).alias(f"{c}__valid")]
        per_col = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                     F.col(f"{c}__null").alias("null_values"),
                                     F.col(f"{c}__placeholder").alias("placeholder_values"),
                                     F.col(f"{c}__malformed").alias("malformed_values"),
                                     F.col(f"{c}__valid").alias("valid_values")) for c in cols])
        parts.append(typed[table].agg(*aggs).select(F.lit(table).alias("table_name"), "rows", F.inline(per_col)))
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "column_name", "rows", "null_values", "placeholder_values",
        "malformed_values", "valid_values")


def _typed(table: DataFrame, parse: Callable[[str], Column], *columns: str) -> DataFrame:
    """Type text columns; a text that can't be typed moves to `<column>_rejected`."""
    return table.withColumns({f"{c}_rejected": F.when(parse(c).isNull(), F.col(c)) for c in columns}
                             | {c: parse(c) for c in columns})


def typed_tables(archive: RaceArchive) -> dict[str, DataFrame]:
    """Typed copies of all seven raw tables, every raw column kept."""
    return {
        "results": _typed(archive.read("results"), parse_int32, "grid", "position", "milliseconds"),
        "races": _typed(archive.read("races"), parse_date, "date"),
        "drivers": _typed(archive.read("drivers"), parse_date, "dob"),
        "lap_times": _typed(archive.read("lap_times"), parse_int32, "milliseconds"),
        "pit_stops": _typed(archive.read("pit_stops"), parse_int32, "milliseconds")
        .withColumn("duration_ms", parse_duration_ms("duration")),
        "constructors": archive.read("constructors"),
        "circuits": archive.read("circuits").withColumn("alt", parse_int32("alt")),
    }


def raw_ingest_validate(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Type the raw tables, store typed copies and a lap quarantine, and
    report per checked column how many values are missing or malformed.

    Each raw table is read once; quarantine and counts come from the copies."""
    build = EraBuild(spark, root, workspace)
    typed = {}
    for name, df in typed_tables(build.archive).items():
        path = build.path("typed", name)
        df.write.mode("overwrite").parquet(path)
        typed[name] = spark.read.schema(df.schema).parquet(path)
    rejected = F.col("milliseconds_rejected")
    quarantine = typed["lap_times"].where(rejected != PLACEHOLDER).withColumn("milliseconds", rejected)
    quarantine.drop("milliseconds_rejected").write.mode("overwrite").parquet(build.path("quarantine", "lap_times"))
    return ingest_counts(typed)


def lap_times_deduplicated(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Store the lap table with exact repeated rows collapsed (all columns
    compared, NULL equal to NULL) and return the stored table."""
    build = EraBuild(spark, root, workspace)
    laps = build.archive.read("lap_times", "raceId", "driverId", "lap", "position", "time",
                              "milliseconds", "recorded_at")
    path = build.path("tables", "lap_times_deduplicated")
    laps.distinct().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- row-level derivations

def driver_age_at_race(spark: SparkSession, root: str) -> DataFrame:
    """Each matched result's driver age in whole years on race day."""
    archive = RaceArchive(spark, root)
    results = archive.read("results", "resultId", "raceId", "driverId")
    races = archive.read("races", "raceId", "date").select("raceId", parse_date("date").alias("race_date"))
    drivers = archive.read("drivers", "driverId", "dob").select("driverId", parse_date("dob").alias("dob"))
    return (results.join(races, "raceId").join(drivers, "driverId")
            .select("resultId", "race_date", "dob", age_in_years("race_date", "dob").alias("age")))


def race_era_filter(spark: SparkSession, root: str, start: str = "1950-01-01",
                    end: str = "2010-12-31") -> DataFrame:
    """Races whose valid race day lies in [start, end]."""
    races = era_races(RaceArchive(spark, root), {"era": (start, end)})
    return races.select("raceId", "circuitId", "race_date")


def mean_lap_time(spark: SparkSession, root: str) -> DataFrame:
    """One mean lap time per race and driver."""
    return lap_means(RaceArchive(spark, root).read("lap_times", "raceId", "driverId", "milliseconds"))


def mean_pit_stop(spark: SparkSession, root: str) -> DataFrame:
    """One mean stop time per race and driver."""
    return stop_means(RaceArchive(spark, root).read("pit_stops", "raceId", "driverId", "milliseconds"))


def second_place_label(spark: SparkSession, root: str) -> DataFrame:
    """The finishing order and the binary second-place label per result."""
    results = RaceArchive(spark, root).read("results", "resultId", "positionOrder")
    return results.select("resultId", F.col("positionOrder").alias("target"),
                          second_place("positionOrder").alias("second_place"))


def host_country_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct host-country texts, NULL counted as one more value."""
    circuits = RaceArchive(spark, root).read("circuits", "country")
    has_null = F.coalesce(F.max(F.when(F.col("country").isNull(), 1).otherwise(0)), F.lit(0))
    return circuits.agg((F.count_distinct("country") + has_null).cast("bigint").alias("countries"))


# ---------------------------------------------------------------- era tables

def era_features_1950_2010(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Build, write and read back the encoded 1950-2010 feature table."""
    return EraBuild(spark, root, workspace).written_table(EARLY)


def era_features_2011_2017(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Build, write and read back the encoded 2011-2017 feature table."""
    return EraBuild(spark, root, workspace).written_table(LATE)


def era_features_with_pit_stops(spark: SparkSession, root: str) -> DataFrame:
    """Both eras' qualifying results with the mean stop time attached by a left join."""
    rows = qualifying_results(RaceArchive(spark, root), ERAS, pit_stops=True)
    return rows.select("era", "resultId", "target", "age", "avg_laptime", "avg_pitstop")


def category_vocabulary(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Sorted levels of each family per era, with their row counts."""
    return vocabulary_table(EraBuild(spark, root, workspace).joined(), FAMILIES, by=["era"])


def category_frequency_index(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """1950-2010 levels indexed most frequent first."""
    return frequency_index(EraBuild(spark, root, workspace).joined().where(F.col("era") == EARLY))


def vocabulary_size_estimate(spark: SparkSession, root: str, workspace: str | None = None,
                             relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct levels per era and family (HyperLogLog++), with
    exact row counts, computed before any vocabulary is collected."""
    long = EraBuild(spark, root, workspace).joined().unpivot(["era"], list(FAMILIES), "family", "level")
    return long.groupBy("era", "family").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("level", relative_error).cast("bigint").alias("levels"))


def era_shape_diff(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Rows and encoded width per era and for both together, with the count
    of levels present in only one era (vocabulary drift)."""
    staged = EraBuild(spark, root, workspace).staged()
    eras = list(ERAS)
    rows = staged.agg(*[F.count(F.when(F.col("era") == e, 1)).alias(f"rows_{i}")
                        for i, e in enumerate(eras)], F.count(F.lit(1)).alias("rows_both"))
    labels = eras + ["both"]
    rows_long = rows.select(F.inline(F.array(*[
        F.struct(F.lit(lbl).alias("era"), F.col(f"rows_{i}" if lbl != "both" else "rows_both").alias("rows"))
        for i, lbl in enumerate(labels)])))
    pairs = level_counts(staged, FAMILIES, by=["era"]).groupBy("family", "level").agg(
        F.collect_set("era").alias("present"))
    aggs = []
    for i, lbl in enumerate(labels):
        here = F.lit(True) if lbl == "both" else F.array_contains("present", lbl)
        for f in FAMILIES:
            aggs.append(F.count(F.when(here & (F.col("family") == f), 1)).alias(f"n_{i}_{f}"))
        only = F.lit(False) if lbl == "both" else here & (F.size("present") == 1)
        aggs.append(F.count(F.when(only, 1)).alias(f"only_{i}"))
    widths = pairs.agg(*aggs).select(F.inline(F.array(*[
        F.struct(F.lit(lbl).alias("era"),
                 *[F.col(f"n_{i}_{f}").alias(f"n_{f}") for f in FAMILIES],
                 F.col(f"only_{i}").alias("only_here"))
        for i, lbl in enumerate(labels)])))
    width = reduce(lambda a, b: a + b, [F.col(f"n_{f}") for f in FAMILIES])
    return rows_long.join(widths, "era").select(
        "era", "rows", *[f"n_{f}" for f in FAMILIES], width.alias("encoded_width"), "only_here")


def aligned_tables(build: EraBuild) -> DataFrame:
    """Both eras stacked by name; indicators over the union of both
    vocabularies, NULL for keys the row's own era lacks."""
    early_v, late_v = build.vocabulary(EARLY), build.vocabulary(LATE)
    early_keys = early_v.pairs()
    late_only = [p for p in late_v.pairs() if p not in set(early_keys)]
    layout = early_keys + late_only
    names = [f"{f}_{lvl}" for f, lvl in layout]
    parts = []
    for era, vocab in ((EARLY, early_v), (LATE, late_v)):
        present = set(vocab.pairs())
        values = [F.when(F.col(f) == F.lit(lvl), F.lit(1.0)).otherwise(F.lit(0.0))
                  if (f, lvl) in present else F.lit(None).cast("double") for f, lvl in layout]
        ind = (F.map_from_arrays(F.array(*[F.lit(n) for n in names]), F.array(*values))
               if names else F.create_map().cast("map<string,double>"))
        parts.append(build.rows(era).select("era", *LEAD_COLUMNS, ind.alias("indicators")))
    return parts[0].unionByName(parts[1])


def aligned_era_union(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """The two era tables stacked by column name and tagged with their era."""
    return aligned_tables(EraBuild(spark, root, workspace))


def zero_fill(aligned: DataFrame) -> DataFrame:
    """Every missing feature becomes 0: age as an integer, the rest as doubles."""
    return aligned.select(
        "era", *LEAD_COLUMNS[:6],
        F.coalesce("age", F.lit(0)).alias("age"),
        F.coalesce("avg_laptime", F.lit(0.0)).alias("avg_laptime"),
        F.transform_values("indicators", lambda k, v: F.coalesce(v, F.lit(0.0))).alias("indicators"))


def zero_filled_features(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """The stacked eras with every NULL feature filled with zero."""
    return zero_fill(aligned_tables(EraBuild(spark, root, workspace)))


def era_train_test_split(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Training rows are the 1950-2010 era, test rows the 2011-2017 era."""
    rows = EraBuild(spark, root, workspace).joined()
    return era_split(rows.select("resultId", "era"), EARLY, LATE)


def hash_split(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Repeatable train/test assignment of 1950-2010 results (seed 42, one quarter test)."""
    rows = EraBuild(spark, root, workspace).joined().where(F.col("era") == EARLY)
    return hash_split_rows(rows.select("resultId"), "resultId", seed=42, test_fraction=0.25)


def literal_ridge_slice(spark: SparkSession, root: str, workspace: str | None = None,
                        last_level: str = "Swiss") -> DataFrame:
    """The stored columns from age through nationality_<last_level> inclusive."""
    build = EraBuild(spark, root, workspace)
    levels = build.vocabulary(EARLY).levels["nationality"]
    if last_level not in levels:
        raise ValueError(f"column nationality_{last_level} is absent from the 1950-2010 table")
    kept = Vocabulary.from_levels({"nationality": [lvl for lvl in levels if lvl <= last_level]})
    return build.rows(EARLY).select("resultId", "target", "age", "avg_laptime",
                                    kept.indicator_map().alias("indicators"))


def one_hot_vectors(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Each 1950-2010 row's hot slots, the sparse form of its indicator columns."""
    build = EraBuild(spark, root, workspace)
    vocab = build.vocabulary(EARLY)
    hot, _ = vocab.hot_slots()
    return build.rows(EARLY).select("resultId", "target", hot.alias("hot_slots"),
                                    F.lit(vocab.n_slots).cast("int").alias("n_slots"))


def encoder_fit_apply(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """2011-2017 rows encoded with the vocabulary learned on 1950-2010 rows."""
    build = EraBuild(spark, root, workspace)
    vocab = build.vocabulary(EARLY)
    hot, unseen = vocab.hot_slots()
    return build.rows(LATE).select("resultId", "target", hot.alias("hot_slots"), unseen.alias("unseen"),
                                   F.lit(vocab.n_slots).cast("int").alias("n_slots"))


def feature_table_reload(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Write the 1950-2010 folder, then read it back by its stored header."""
    build = EraBuild(spark, root, workspace)
    return read_feature_folder(spark, build.write_table(EARLY))


def model_input_cast(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Read the written 1950-2010 folder as text and cast it strictly for modelling."""
    build = EraBuild(spark, root, workspace)
    table = read_feature_folder(spark, build.write_table(EARLY), strict=True)
    return table.select("resultId", "target", F.col("age").cast("double").alias("age"),
                        "avg_laptime", "indicators")


UNENCODED_EXPORT = ("era", "resultId", "raceId", "driverId", "target", "age", "avg_laptime") + FAMILIES


def unencoded_era_export(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Both eras' joined rows with raw level texts, stored partitioned by era;
    rewriting replaces only the eras written."""
    return export_unencoded(EraBuild(spark, root, workspace))


def export_unencoded(build: EraBuild) -> DataFrame:
    spark = build.spark
    path = build.path("tables", "unencoded_eras")
    rows = (build.staged() if build.has_staged else build.joined()).select(*UNENCODED_EXPORT)
    (rows.write.option("partitionOverwriteMode", "dynamic").mode("overwrite")
     .partitionBy("era").parquet(path))
    return spark.read.schema(rows.schema).parquet(path).select(*UNENCODED_EXPORT)


def median_lap_time(spark: SparkSession, root: str, accuracy: int = 10_000,
                    slow_factor: float = 2.0) -> DataFrame:
    """A robust pace per race and driver: the approximate median of the valid
    lap times, and how many laps were slower than `slow_factor` times it
    (pit, safety-car and stoppage laps, which pull the mean up).

    The median is a mergeable sketch (partial aggregate), so the busiest
    driver's laps are summarised on each map task before the shuffle; its
    rank error is at most 1/accuracy of the pair's laps."""
    laps = RaceArchive(spark, root).read("lap_times", "raceId", "driverId", "milliseconds").select(
        "raceId", "driverId", parse_int32("milliseconds").alias("ms"))
    per_pair = laps.groupBy("raceId", "driverId").agg(
        F.count(F.lit(1)).alias("lap_rows"), F.count("ms").alias("valid_laps"),
        F.percentile_approx("ms", 0.5, accuracy).alias("median_laptime"))
    slow = (laps.join(per_pair.select("raceId", "driverId", "median_laptime"), ["raceId", "driverId"])
            .groupBy("raceId", "driverId")
            .agg(F.count(F.when(F.col("ms") > F.col("median_laptime") * F.lit(slow_factor), 1))
                 .alias("slow_laps")))
    return per_pair.join(slow, ["raceId", "driverId"]).select(
        "raceId", "driverId", "lap_rows", "valid_laps", F.col("median_laptime").cast("bigint"), "slow_laps")


def lap_time_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile lap time per circuit.

    The percentile sketch is a partial aggregate, so a circuit holding a
    large share of all laps is summarised on every map task before the
    shuffle; the rank error is at most 1/accuracy of the circuit's laps."""
    archive = RaceArchive(spark, root)
    laps = archive.read("lap_times", "raceId", "milliseconds").select(
        "raceId", parse_int32("milliseconds").alias("ms")).where(F.col("ms").isNotNull())
    races = archive.read("races", "raceId", "circuitId")
    q = F.percentile_approx("ms", [0.5, 0.9], accuracy)
    return (laps.join(races, "raceId").groupBy("circuitId")
            .agg(F.count(F.lit(1)).alias("laps"), q.alias("q"))
            .select("circuitId", "laps", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90")))


# ---------------------------------------------------------------- results as SQL
# What the jobs above return, stated in DuckDB SQL over the raw tables
# registered as views under their names.  Tests run both and compare.

_ERA_CASE = ("CASE WHEN race_date BETWEEN DATE '1950-01-01' AND DATE '2010-12-31' THEN '1950-2010' "
             "WHEN race_date BETWEEN DATE '2011-01-01' AND DATE '2017-12-31' THEN '2011-2017' END")

# The joined, unencoded rows of both eras, as a WITH clause ending in `era_rows`.
ERA_ROWS_CTE = f"""
WITH r AS (SELECT raceId, circuitId, {sql_date('date')} AS race_date FROM races),
re AS (SELECT *, {_ERA_CASE} AS era FROM r),
d AS (SELECT driverId, {sql_date('dob')} AS dob, nationality FROM drivers),
l AS (SELECT raceId, driverId, avg({sql_int32('milliseconds')}) AS avg_laptime FROM lap_times GROUP BY 1, 2),
p AS (SELECT raceId, driverId, avg({sql_int32('milliseconds')}) AS avg_pitstop FROM pit_stops GROUP BY 1, 2),
era_rows AS (
  SELECT re.era, re.circuitId, res.constructorId, res.raceId, res.driverId, res.resultId,
         res.positionOrder AS target, {sql_age('re.race_date', 'd.dob')} AS age, l.avg_laptime,
         d.nationality, c.constructorRef, c.nationality AS constructor_nationality, ci.country
  FROM results res
  JOIN re ON res.raceId = re.raceId AND re.era IS NOT NULL
  JOIN d ON res.driverId = d.driverId
  JOIN l ON l.raceId = res.raceId AND l.driverId = res.driverId
  JOIN constructors c ON c.constructorId = res.constructorId
  JOIN circuits ci ON ci.circuitId = re.circuitId),
levels AS (
  SELECT era, 'nationality' AS family, nationality AS level FROM era_rows
  UNION ALL SELECT era, 'constructorRef', constructorRef FROM era_rows
  UNION ALL SELECT era, 'constructor_nationality', constructor_nationality FROM era_rows
  UNION ALL SELECT era, 'country', country FROM era_rows)
"""

TYPED_RACES_SQL = f"SELECT raceId, year, round, circuitId, name, {sql_date('date')} AS race_date FROM races"
TYPED_DRIVERS_SQL = f"SELECT driverId, {sql_date('dob')} AS dob, nationality FROM drivers"
TYPED_LAP_TIMES_SQL = (f"SELECT raceId, driverId, lap, {sql_int32('milliseconds')} AS milliseconds, "
                       f"recorded_at AT TIME ZONE 'UTC' AS recorded_at FROM lap_times")
TYPED_PIT_STOPS_SQL = f"""
SELECT raceId, driverId, stop, lap, {sql_int32('milliseconds')} AS milliseconds,
  CASE WHEN regexp_full_match(duration, '[0-9]+\\.[0-9]{{3}}')
         THEN CAST(CAST(duration AS DECIMAL(18,3)) * 1000 AS INTEGER)
       WHEN regexp_full_match(duration, '[0-9]+:[0-9]{{2}}\\.[0-9]{{3}}')
         THEN CAST(CAST(split_part(duration, ':', 1) AS DECIMAL(18,0)) * 60000
                   + CAST(split_part(duration, ':', 2) AS DECIMAL(18,3)) * 1000 AS INTEGER) END AS duration_ms
FROM pit_stops"""
TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {t}" for t in RAW_TABLES)
DRIVER_AGE_AT_RACE_SQL = f"""
SELECT res.resultId, {sql_date('r.date')} AS race_date, {sql_date('d.dob')} AS dob,
       {sql_age(sql_date('r.date'), sql_date('d.dob'))} AS age
FROM results res JOIN races r ON res.raceId = r.raceId JOIN drivers d ON res.driverId = d.driverId"""
RACE_ERA_FILTER_SQL = f"""
SELECT raceId, circuitId, race_date FROM (SELECT raceId, circuitId, {sql_date('date')} AS race_date FROM races)
WHERE race_date BETWEEN DATE '1950-01-01' AND DATE '2010-12-31'"""
MEAN_LAP_TIME_SQL = f"""
SELECT raceId, driverId, CAST(count(*) AS BIGINT) AS lap_rows,
       CAST(count({sql_int32('milliseconds')}) AS BIGINT) AS valid_laps,
       avg({sql_int32('milliseconds')}) AS avg_laptime
FROM lap_times GROUP BY raceId, driverId"""
MEAN_PIT_STOP_SQL = f"""
SELECT raceId, driverId, CAST(count(*) AS BIGINT) AS stop_rows,
       CAST(count({sql_int32('milliseconds')}) AS BIGINT) AS valid_stops,
       avg({sql_int32('milliseconds')}) AS avg_pitstop
FROM pit_stops GROUP BY raceId, driverId"""
SECOND_PLACE_LABEL_SQL = """
SELECT resultId, positionOrder AS target, CASE WHEN positionOrder = 2 THEN 1 ELSE 0 END AS second_place
FROM results"""
HOST_COUNTRY_COUNT_SQL = """
SELECT CAST(count(DISTINCT country) + coalesce(max(CASE WHEN country IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT)
       AS countries FROM circuits"""
ERA_FILTER_RETENTION_SQL = f"""
WITH r AS (SELECT raceId, circuitId, {sql_date('date')} AS race_date FROM races),
re AS (SELECT *, {_ERA_CASE} AS era FROM r WHERE ({_ERA_CASE}) IS NOT NULL),
flags AS (
  SELECT re.era,
         re.raceId IS NOT NULL AND d.driverId IS NOT NULL AS in_era,
         lp.raceId IS NOT NULL AS has_laps,
         c.constructorId IS NOT NULL AND ci.circuitId IS NOT NULL AS has_dims
  FROM results res
  LEFT JOIN re ON res.raceId = re.raceId
  LEFT JOIN (SELECT DISTINCT driverId FROM drivers) d ON res.driverId = d.driverId
  LEFT JOIN (SELECT DISTINCT raceId, driverId FROM lap_times) lp
         ON lp.raceId = res.raceId AND lp.driverId = res.driverId
  LEFT JOIN (SELECT DISTINCT constructorId FROM constructors) c ON c.constructorId = res.constructorId
  LEFT JOIN (SELECT DISTINCT circuitId FROM circuits) ci ON ci.circuitId = re.circuitId),
eras AS (SELECT '1950-2010' AS era UNION ALL SELECT '2011-2017')
SELECT eras.era, (SELECT CAST(count(*) AS BIGINT) FROM results) AS results_rows,
       CAST(count(*) FILTER (WHERE in_era) AS BIGINT) AS in_era_rows,
       CAST(count(*) FILTER (WHERE in_era AND has_laps) AS BIGINT) AS with_laps_rows,
       CAST(count(*) FILTER (WHERE in_era AND has_laps AND has_dims) AS BIGINT) AS final_rows,
       CAST(count(*) FILTER (WHERE in_era AND has_laps AND has_dims) AS DOUBLE)
         / (SELECT count(*) FROM results) AS retained_share
FROM eras LEFT JOIN flags ON flags.era = eras.era GROUP BY eras.era"""
ORPHAN_KEY_REPORT_SQL = " UNION ALL ".join(f"""
SELECT '{child}.{col}->{parent}' AS reference, CAST(count(*) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT x.{col}) AS BIGINT) AS orphan_keys
FROM {child} x WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = x.{col})"""
                                       for child, col, parent, key in REFERENCES)
DUPLICATE_LAP_REPORT_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT)
         AS extra_copies,
       CAST((SELECT count(*) FROM (SELECT {', '.join(k)} FROM {t} GROUP BY ALL HAVING count(*) > 1))
         AS BIGINT) AS repeated_keys""" for t, k in TIMING_KEYS.items())


def _ingest_sql(table: str, column: str, kind: str) -> str:
    valid = sql_date(column) if kind == "date" else sql_int32(column)
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE {column} IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE {column} = '\\N') AS BIGINT) AS placeholder_values,
       CAST(count(*) FILTER (WHERE {column} IS NOT NULL AND {column} <> '\\N' AND {valid} IS NULL) AS BIGINT)
         AS malformed_values,
       CAST(count(*) FILTER (WHERE {valid} IS NOT NULL) AS BIGINT) AS valid_values
FROM {table}"""


RAW_INGEST_VALIDATE_SQL = " UNION ALL ".join(_ingest_sql(*c) for c in CHECKED_COLUMNS)
LAP_TIMES_DEDUPLICATED_SQL = """
SELECT DISTINCT raceId, driverId, lap, position, time, milliseconds, recorded_at AT TIME ZONE 'UTC' AS recorded_at
FROM lap_times"""
ERA_FEATURES_WITH_PIT_STOPS_SQL = ERA_ROWS_CTE + """
SELECT e.era, e.resultId, e.target, e.age, e.avg_laptime, p.avg_pitstop
FROM era_rows e LEFT JOIN p ON p.raceId = e.raceId AND p.driverId = e.driverId"""
CATEGORY_VOCABULARY_SQL = ERA_ROWS_CTE + """
SELECT era, family, level,
       CAST(row_number() OVER (PARTITION BY era, family ORDER BY level) - 1 AS INTEGER) AS level_index,
       CAST(count AS BIGINT) AS rows
FROM (SELECT era, family, level, count(*) AS count FROM levels WHERE level IS NOT NULL GROUP BY ALL)"""
CATEGORY_FREQUENCY_INDEX_SQL = ERA_ROWS_CTE + """
SELECT family, level, CAST(count AS BIGINT) AS rows,
       CAST(row_number() OVER (PARTITION BY family ORDER BY count DESC, level) - 1 AS INTEGER) AS level_index
FROM (SELECT family, level, count(*) AS count FROM levels
      WHERE level IS NOT NULL AND era = '1950-2010' GROUP BY ALL)"""
ERA_SHAPE_DIFF_SQL = ERA_ROWS_CTE + """,
present AS (SELECT DISTINCT era, family, level FROM levels WHERE level IS NOT NULL),
pairs AS (SELECT family, level, count(*) AS n_eras FROM present GROUP BY ALL),
per_era AS (
  SELECT e.era,
         (SELECT CAST(count(*) AS BIGINT) FROM era_rows x WHERE x.era = e.era) AS rows,
         CAST(count(*) FILTER (WHERE p.family = 'nationality') AS BIGINT) AS n_nationality,
         CAST(count(*) FILTER (WHERE p.family = 'constructorRef') AS BIGINT) AS n_constructorRef,
         CAST(count(*) FILTER (WHERE p.family = 'constructor_nationality') AS BIGINT) AS n_constructor_nationality,
         CAST(count(*) FILTER (WHERE p.family = 'country') AS BIGINT) AS n_country,
         CAST(count(*) FILTER (WHERE q.n_eras = 1) AS BIGINT) AS only_here
  FROM (SELECT '1950-2010' AS era UNION ALL SELECT '2011-2017') e
  LEFT JOIN present p ON p.era = e.era
  LEFT JOIN pairs q ON q.family = p.family AND q.level = p.level
  GROUP BY e.era),
both_eras AS (
  SELECT 'both' AS era, (SELECT CAST(count(*) AS BIGINT) FROM era_rows) AS rows,
         CAST(count(*) FILTER (WHERE family = 'nationality') AS BIGINT),
         CAST(count(*) FILTER (WHERE family = 'constructorRef') AS BIGINT),
         CAST(count(*) FILTER (WHERE family = 'constructor_nationality') AS BIGINT),
         CAST(count(*) FILTER (WHERE family = 'country') AS BIGINT), CAST(0 AS BIGINT)
  FROM pairs)
SELECT era, rows, n_nationality, n_constructorRef, n_constructor_nationality, n_country,
       n_nationality + n_constructorRef + n_constructor_nationality + n_country AS encoded_width, only_here
FROM (SELECT * FROM per_era UNION ALL SELECT * FROM both_eras)"""
HASH_SPLIT_SQL = ERA_ROWS_CTE + f"""
SELECT resultId, {sql_hash_below('resultId', 42, 0.25)} AS is_test FROM era_rows WHERE era = '1950-2010'"""
ERA_TRAIN_TEST_SPLIT_SQL = ERA_ROWS_CTE + """
SELECT resultId, era, CASE WHEN era = '1950-2010' THEN 'train' ELSE 'test' END AS split FROM era_rows"""
UNENCODED_ERA_EXPORT_SQL = ERA_ROWS_CTE + """
SELECT era, resultId, raceId, driverId, target, age, avg_laptime, nationality, constructorRef,
       constructor_nationality, country FROM era_rows"""
_SLOTS_CTE = """,
vocab AS (SELECT family, level,
                 CAST(row_number() OVER (ORDER BY CASE family WHEN 'nationality' THEN 0
                      WHEN 'constructorRef' THEN 1 WHEN 'constructor_nationality' THEN 2 ELSE 3 END, level) - 1
                      AS INTEGER) AS slot
          FROM (SELECT DISTINCT family, level FROM levels WHERE level IS NOT NULL AND era = '1950-2010'))
"""
ONE_HOT_VECTORS_SQL = ERA_ROWS_CTE + _SLOTS_CTE + """
SELECT e.resultId, e.target,
       list_sort(list_filter([v1.slot, v2.slot, v3.slot, v4.slot], lambda s: s IS NOT NULL)) AS hot_slots,
       CAST((SELECT count(*) FROM vocab) AS INTEGER) AS n_slots
FROM era_rows e
LEFT JOIN vocab v1 ON v1.family = 'nationality' AND v1.level = e.nationality
LEFT JOIN vocab v2 ON v2.family = 'constructorRef' AND v2.level = e.constructorRef
LEFT JOIN vocab v3 ON v3.family = 'constructor_nationality' AND v3.level = e.constructor_nationality
LEFT JOIN vocab v4 ON v4.family = 'country' AND v4.level = e.country
WHERE e.era = '1950-2010'"""
ENCODER_FIT_APPLY_SQL = ERA_ROWS_CTE + _SLOTS_CTE + """
SELECT e.resultId, e.target,
       list_sort(list_filter([v1.slot, v2.slot, v3.slot, v4.slot], lambda s: s IS NOT NULL)) AS hot_slots,
       CAST((e.nationality IS NOT NULL AND v1.slot IS NULL)::INT + (e.constructorRef IS NOT NULL AND v2.slot IS NULL)::INT
            + (e.constructor_nationality IS NOT NULL AND v3.slot IS NULL)::INT
            + (e.country IS NOT NULL AND v4.slot IS NULL)::INT AS INTEGER) AS unseen,
       CAST((SELECT count(*) FROM vocab) AS INTEGER) AS n_slots
FROM era_rows e
LEFT JOIN vocab v1 ON v1.family = 'nationality' AND v1.level = e.nationality
LEFT JOIN vocab v2 ON v2.family = 'constructorRef' AND v2.level = e.constructorRef
LEFT JOIN vocab v3 ON v3.family = 'constructor_nationality' AND v3.level = e.constructor_nationality
LEFT JOIN vocab v4 ON v4.family = 'country' AND v4.level = e.country
WHERE e.era = '2011-2017'"""

_FAMILY_ORDER = ("CASE family WHEN 'nationality' THEN 0 WHEN 'constructorRef' THEN 1 "
                 "WHEN 'constructor_nationality' THEN 2 ELSE 3 END")
_HOLDS = ("(({f} = 'nationality' AND e.nationality = {l}) OR ({f} = 'constructorRef' AND e.constructorRef = {l})"
          " OR ({f} = 'constructor_nationality' AND e.constructor_nationality = {l})"
          " OR ({f} = 'country' AND e.country = {l}))")


def _vocab_lists(era_filter: str, level_filter: str = "TRUE") -> str:
    return f"""
SELECT coalesce(list(family || '_' || level ORDER BY {_FAMILY_ORDER}, level), []) AS k,
       coalesce(list(family ORDER BY {_FAMILY_ORDER}, level), []) AS f,
       coalesce(list(level ORDER BY {_FAMILY_ORDER}, level), []) AS l
FROM (SELECT DISTINCT family, level FROM levels WHERE level IS NOT NULL AND {era_filter} AND {level_filter})"""


def _era_table_sql(era: str) -> str:
    holds = _HOLDS.format(f="v.f[i]", l="v.l[i]")
    return ERA_ROWS_CTE + f""", v AS ({_vocab_lists(f"era = '{era}'")})
SELECT e.circuitId, e.constructorId, e.raceId, e.driverId, e.resultId, e.target, e.age, e.avg_laptime,
       map_from_entries(list_transform(range(1, len(v.k) + 1),
         lambda i: {{'key': v.k[i], 'value': CASE WHEN {holds} THEN 1.0 ELSE 0.0 END}})) AS indicators
FROM era_rows e, v WHERE e.era = '{era}'"""


ERA_FEATURES_1950_2010_SQL = _era_table_sql("1950-2010")
ERA_FEATURES_2011_2017_SQL = _era_table_sql("2011-2017")
FEATURE_TABLE_RELOAD_SQL = ERA_FEATURES_1950_2010_SQL
MODEL_INPUT_CAST_SQL = ERA_ROWS_CTE + f""", v AS ({_vocab_lists("era = '1950-2010'")})
SELECT e.resultId, e.target, CAST(e.age AS DOUBLE) AS age, e.avg_laptime,
       map_from_entries(list_transform(range(1, len(v.k) + 1),
         lambda i: {{'key': v.k[i], 'value': CASE WHEN {_HOLDS.format(f="v.f[i]", l="v.l[i]")}
                                               THEN 1.0 ELSE 0.0 END}})) AS indicators
FROM era_rows e, v WHERE e.era = '1950-2010'"""
LITERAL_RIDGE_SLICE_SQL = ERA_ROWS_CTE + f""",
v AS ({_vocab_lists("era = '1950-2010'", "family = 'nationality' AND level <= 'Swiss'")})
SELECT e.resultId, e.target, e.age, e.avg_laptime,
       map_from_entries(list_transform(range(1, len(v.k) + 1),
         lambda i: {{'key': v.k[i], 'value': CASE WHEN e.nationality = v.l[i] THEN 1.0 ELSE 0.0 END}}))
         AS indicators
FROM era_rows e, v WHERE e.era = '1950-2010'"""


def _aligned_sql(fill_zero: bool) -> str:
    holds = _HOLDS.format(f="u.f[i]", l="u.l[i]")
    value = f"CASE WHEN list_contains(own.k, u.k[i]) THEN CASE WHEN {holds} THEN 1.0 ELSE 0.0 END END"
    if fill_zero:
        value = f"coalesce({value}, 0.0)"
    age = "coalesce(e.age, 0)" if fill_zero else "e.age"
    lap = "coalesce(e.avg_laptime, 0.0)" if fill_zero else "e.avg_laptime"
    return ERA_ROWS_CTE + f""",
early AS ({_vocab_lists("era = '1950-2010'")}),
late AS ({_vocab_lists("era = '2011-2017'")}),
u AS (SELECT early.k || list_filter(late.k, lambda x: NOT list_contains(early.k, x)) AS k,
             early.f || list_filter(late.f, lambda x, j: NOT list_contains(early.k, late.k[j])) AS f,
             early.l || list_filter(late.l, lambda x, j: NOT list_contains(early.k, late.k[j])) AS l
      FROM early, late),
own AS (SELECT '1950-2010' AS era, k FROM early UNION ALL SELECT '2011-2017', k FROM late)
SELECT e.era, e.circuitId, e.constructorId, e.raceId, e.driverId, e.resultId, e.target, {age} AS age,
       {lap} AS avg_laptime,
       map_from_entries(list_transform(range(1, len(u.k) + 1),
         lambda i: {{'key': u.k[i], 'value': {value}}})) AS indicators
FROM era_rows e JOIN own ON own.era = e.era, u"""


ALIGNED_ERA_UNION_SQL = _aligned_sql(False)
ZERO_FILLED_FEATURES_SQL = _aligned_sql(True)
