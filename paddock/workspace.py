"""Where jobs keep the tables they write.

Jobs write their outputs (feature folders, run tables, staged rows that cut
a long lineage) under one shared folder.  On a cluster that is the folder
named by `spark.checkpoint.dir`, which every executor can reach; when it is
unset the session's warehouse folder is used.  A caller may always pass an
explicit folder instead.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def removed_at_end(spark: SparkSession, path: str) -> str:
    """Make the new folder `path`, which Spark removes when the session's JVM ends."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path):
        raise ValueError(f"{path} exists already")
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def workspace_for(spark: SparkSession, source: str, workspace: str | None = None) -> str:
    """A stable folder for the outputs derived from one source root.

    The same source always maps to the same folder, so rerunning a job
    overwrites its earlier output instead of piling up copies."""
    if workspace:
        return workspace.rstrip("/")
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_folder(spark)}/paddock/{tag}"
