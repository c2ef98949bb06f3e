"""Reading input tables and storing intermediate ones in the shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paddock.workspace import shared_folder


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def few_rows(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few texts at a time become Python strings."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh path in the shared folder, removed when the session's JVM ends.

    Only a path with a new random name is ever marked for removal."""
    path = f"{shared_folder(spark)}/paddock-llm/{label}-{uuid.uuid4().hex}"
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def drop_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that `new_folder` made earlier in this run."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def stored(df: DataFrame, label: str, path: str | None = None) -> DataFrame:
    """Write `df` to the shared folder and read it back.

    The copy cuts the lineage: whatever reads it later survives the loss of
    any executor without computing `df` again."""
    spark = df.sparkSession
    path = path or new_folder(spark, label)
    df.write.mode("append").option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
