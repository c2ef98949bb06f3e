"""Readers for the raw race archive.

The archive is seven tables: the `results` fact table, its dimensions
`races`, `drivers`, `constructors` and `circuits`, and the detail tables
`lap_times` and `pit_stops`.  Tables are read by column name, so exports
with extra or reordered columns load the same way, and only the columns a
job needs are selected so that Parquet scans prune everything else.

Text columns keep their text form here; typing happens in
:mod:`paddock.sources.typed` with the null-safe parsers of
:mod:`paddock.functions`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLES = (
    "results",
    "races",
    "drivers",
    "lap_times",
    "pit_stops",
    "constructors",
    "circuits",
)

# Types of the key and measure columns when a table arrives as headered CSV
# (every CSV field is text); Parquet exports already carry these types.
CSV_TYPES = {
    "results": {"resultId": "bigint", "raceId": "bigint", "driverId": "bigint",
                "constructorId": "bigint", "positionOrder": "int", "points": "double",
                "laps": "int"},
    "races": {"raceId": "bigint", "year": "int", "round": "int", "circuitId": "bigint"},
    "drivers": {"driverId": "bigint"},
    "lap_times": {"raceId": "bigint", "driverId": "bigint", "lap": "int",
                  "position": "int", "recorded_at": "timestamp"},
    "pit_stops": {"raceId": "bigint", "driverId": "bigint", "stop": "int", "lap": "int"},
    "constructors": {"constructorId": "bigint"},
    "circuits": {"circuitId": "bigint", "lat": "double", "lng": "double"},
    "qualifying": {"qualifyId": "bigint", "raceId": "bigint", "driverId": "bigint", "constructorId": "bigint",
                   "position": "int"},
    "result_deliveries": {"resultId": "bigint", "delivered_at": "timestamp"},
}
# Only these tables hold free text, in which a quoted field may run over several lines.  Spark can
# cut the CSV files of all others at any line end and read them in parallel.
FREE_TEXT_TABLES = ("races", "drivers", "constructors", "circuits")


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


def archive_format(spark: SparkSession, root: str) -> str:
    """'csv' for a folder without any Parquet table, else 'parquet'."""
    root = root.rstrip("/")
    csv = [t for t in RAW_TABLES if path_exists(spark, f"{root}/{t}.csv") or path_exists(spark, f"{root}/{t}")]
    return "csv" if csv and not any(path_exists(spark, f"{root}/{t}.parquet") for t in RAW_TABLES) else "parquet"


def table_path(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> str:
    """`<root>/<name>.<fmt>`, a file or a folder; for CSV also the folder `<root>/<name>`."""
    path = f"{root.rstrip('/')}/{name}.{fmt}"
    return path if fmt == "parquet" or path_exists(spark, path) else path.removesuffix(".csv")


def csv_options(name: str) -> dict[str, str]:
    """How CSV files of a table are read: a header, and quotes doubled inside quotes."""
    return {"header": "true", "quote": '"', "escape": '"', "multiLine": str(name in FREE_TEXT_TABLES).lower()}


def typed_csv(df: DataFrame, name: str) -> DataFrame:
    """Rows read as text with empty fields as NULL and the table's keys and measures typed.

    Malformed text turns NULL instead of failing the scan."""
    types = CSV_TYPES[name]
    text = {c: F.nullif(F.col(f"`{c}`"), F.lit("")) for c in df.columns}
    return df.select(*[(v.try_cast(types[c]) if c in types else v).alias(c) for c, v in text.items()])


def read_raw(spark: SparkSession, root: str, name: str, *columns: str,
             fmt: str = "parquet") -> DataFrame:
    """Read one raw table by header and keep `columns` (all when empty).

    `fmt` is 'parquet' or 'csv' (headered files, see `csv_options` and `typed_csv`)."""
    if name not in CSV_TYPES:
        raise ValueError(f"unknown raw table {name!r}")
    path = table_path(spark, root, name, fmt)
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt == "csv":
        df = typed_csv(spark.read.options(**csv_options(name)).csv(path), name)
    else:
        raise ValueError(f"unsupported raw format {fmt!r}")
    if columns:
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise ValueError(f"{name} lacks columns {missing}")
        df = df.select(*columns)
    return df


class RaceArchive:
    """The seven raw tables under one root folder, Parquet or CSV as found there."""

    def __init__(self, spark: SparkSession, root: str, fmt: str | None = None):
        self.spark = spark
        self.root = root
        self.fmt = fmt or archive_format(spark, root)

    def read(self, name: str, *columns: str) -> DataFrame:
        return read_raw(self.spark, self.root, name, *columns, fmt=self.fmt)
