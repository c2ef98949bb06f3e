"""Shared plumbing for the Structured Streaming jobs.

A feed is a folder where Parquet (or headered CSV) files land.  Each job
reads new files only, keeps its progress and state in a checkpoint folder,
and writes its output either with Spark's exactly-once file sink (append
jobs) or, for running aggregates, as one change set per micro-batch: the
batch id is a partition, rewritten whole if the batch is replayed after a
stop, and the current value of a key is its row from the latest batch.
Changes are folded into a snapshot, so a call reads that and newer changes.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from paddock.sources.raw import archive_format, csv_options, path_exists, typed_csv


def read_feed(spark: SparkSession, folder: str, schema: StructType | str, name_glob: str | None = None,
              fmt: str = "parquet", max_files_per_trigger: int | None = None, table: str | None = None) -> DataFrame:
    """A streaming read of the files landing in `folder`, oldest first.

    `name_glob` names what to read there: files, or folders of part files.
    Columns are found by name.  Spark matches CSV columns by position, so
    for CSV the header of what has landed gives the order; a file whose header
    differs from that stops the job instead of mixing up columns.  `table` tells
    how the text of CSV fields is typed."""
    path = f"{folder.rstrip('/')}/{name_glob}" if name_glob else folder
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt != "csv":
        return reader.schema(schema).format(fmt).load(path)
    wanted = spark.createDataFrame([], schema).schema
    try:
        header = spark.read.options(**csv_options(table)).csv(path).schema
    except AnalysisException:  # nothing has landed yet
        header = StructType([StructField(f.name, StringType()) for f in wanted])
    raw = reader.options(**csv_options(table)).option("enforceSchema", "false").schema(header).csv(path)
    typed = typed_csv(raw, table)
    return typed.select(*[F.col(f.name).cast(f.dataType) for f in wanted])


def archive_feed(spark: SparkSession, root: str, table: str) -> dict[str, str]:
    """Where an archive's folder holds a table, as arguments of `read_feed`."""
    fmt = archive_format(spark, root)
    glob = f"{table}*.{fmt}"
    if fmt == "csv" and not path_exists(spark, f"{root.rstrip('/')}/{table}.csv") and path_exists(
            spark, f"{root.rstrip('/')}/{table}"):
        glob = table
    return {"name_glob": glob, "fmt": fmt}


def run_until_caught_up(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def change_writer(path: str):
    """A foreachBatch function storing each micro-batch's updated rows under
    `batch_id=<id>`; a replayed batch replaces its own partition."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.option("partitionOverwriteMode", "dynamic").mode("overwrite")
         .partitionBy("batch_id").parquet(path))
    return write


def latest_changes(spark: SparkSession, path: str, key: Sequence[str], schema: str,
                   combine: Mapping[str, Callable[[str], Column]] | None = None) -> DataFrame:
    """The current row of every key: the one from its latest micro-batch, or with
    `combine` (an aggregate for each value column) what all its rows add up to.

    Changes since the last call are folded into a snapshot beside `path`, which
    then holds every current row and is what this call returns and the next one starts from.  Two
    snapshots take turns, so a stop while one is written leaves the other.

    A grouped max_by finds the rows, so it is a partial aggregate and never gathers one
    key's history into a task.  `schema` describes the rows (without the
    batch id) and is used as is when no batch has run yet."""
    rows = spark.createDataFrame([], f"{schema}, batch_id bigint").schema
    found = {}
    for slot in ("a", "b"):
        if path_exists(spark, f"{path}-snapshot/{slot}/_SUCCESS"):
            snapshot = spark.read.schema(rows).parquet(f"{path}-snapshot/{slot}")
            found[snapshot.agg(F.max("batch_id")).first()[0]] = slot, snapshot
    upto = max(found, default=-1)
    slot, snapshot = found.get(upto, ("b", spark.createDataFrame([], rows)))
    try:
        newer = spark.read.schema(rows).parquet(path).where(F.col("batch_id") > upto)
    except AnalysisException:
        return snapshot.drop("batch_id")
    if not newer.isEmpty():
        values = [f.name for f in rows if f.name not in key]
        known = snapshot.unionByName(newer).groupBy(*key)
        if combine:
            current = known.agg(*(f(c).alias(c) for c, f in {**combine, "batch_id": F.max}.items()))
        else:
            current = known.agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v")).select(*key, "v.*")
        target = f"{path}-snapshot/{'b' if slot == 'a' else 'a'}"
        current.write.mode("overwrite").parquet(target)
        snapshot = spark.read.schema(rows).parquet(target)
    return snapshot.drop("batch_id")


class BatchState:
    """A table that every micro-batch reads as the one before left it, and writes anew.

    Batches write to two folders by turns, so one that is replayed after a stop finds what it read before.
    One more row in each folder holds only the number of its batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def _rows(self, batch_id: int) -> DataFrame:
        stored = self.spark.read.schema(f"{self.schema}, written_by bigint").parquet(f"{self.path}/{batch_id % 2}")
        return stored.where("written_by IS NULL").drop("written_by")

    def before(self, batch_id: int) -> DataFrame:
        return self._rows(batch_id - 1) if batch_id else self.spark.createDataFrame([], self.schema)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        number = self.spark.createDataFrame([(batch_id,)], "written_by bigint")
        rows.unionByName(number, allowMissingColumns=True).write.mode("overwrite").parquet(f"{self.path}/{batch_id % 2}")

    def latest(self) -> DataFrame:
        """The table as the latest batch left it."""
        written = [f"{self.path}/{i}" for i in (0, 1) if path_exists(self.spark, f"{self.path}/{i}/_SUCCESS")]
        if not written:
            return self.spark.createDataFrame([], self.schema)
        return self._rows(self.spark.read.schema("written_by bigint").parquet(*written).agg(F.max("written_by")).first()[0])


def stored_changes(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """All rows that `change_writer` stored at `path`, or those of batches earlier than `before`."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, batch_id bigint").parquet(path)
    return (rows if before is None else rows.where(F.col("batch_id") < before)).drop("batch_id")
