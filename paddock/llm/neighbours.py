"""Nearest vectors by cross-polytope hashing.

A random rotation sends each vector close to one of the signed axes; near
vectors mostly share it.  Several rotations give several tables, and a query
looks at the bucket of its own axis and at those of its next best axes.  What
lies there is ranked by exact distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.tables import stored, table

#: Rotations, each with buckets of its own.
TABLES = 16
#: Buckets that a query looks at in each table.
PROBES = 8
#: Vectors, and queries, compared in one task at a time.
BLOCK = 4096


def rotate(vectors: np.ndarray, table_number: int, seed: int = 7) -> np.ndarray:
    """Pseudo-random rotation: three rounds of random signs and a fast Hadamard transform."""
    n, d = vectors.shape
    width = 1 << max(0, d - 1).bit_length()
    out = np.zeros((n, width))
    out[:, :d] = vectors
    signs = np.random.default_rng([seed, table_number]).choice([-1.0, 1.0], (3, width))
    for sign in signs:
        out *= sign
        step = 1
        while step < width:
            pairs = out.reshape(n, width // (2 * step), 2, step)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
            step *= 2
        out /= math.sqrt(width)
    return out


def buckets(vectors: np.ndarray, table_number: int, probes: int) -> np.ndarray:
    """The `probes` signed axes nearest to each vector, nearest first."""
    turned = rotate(vectors, table_number)
    near = np.concatenate([turned, -turned], axis=1)
    return np.argsort(-near, axis=1, kind="stable")[:, :probes]


def _hashed(vectors: DataFrame, tables: int, probes: int) -> DataFrame:
    """A row for each vector, table and bucket looked at."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(v) for v in batch.column("vector").to_pylist()])
            for d in np.unique(lengths):
                part = batch.filter(pa.array(lengths == d))
                for at in range(0, part.num_rows, BLOCK):
                    rows = part.slice(at, BLOCK)
                    matrix = np.array(rows.column("vector").to_pylist(), np.float64).reshape(rows.num_rows, d)
                    for t in range(tables):
                        found = buckets(matrix, t, probes)
                        take = np.repeat(np.arange(rows.num_rows), found.shape[1])
                        n = len(take)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(n, d, np.int32)), pa.array(np.full(n, t, np.int32)),
                             pa.array(found.ravel().astype(np.int32)), *(c.take(pa.array(take)) for c in rows.columns)],
                            ["size", "table", "bucket", *rows.schema.names])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(run, f"size int, table int, bucket int, {kinds}")


def _nearest_in_block(k: int):
    def run(key: tuple, queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        """Each query's k + 1 nearest rows (one may be the query's own)."""
        if not len(queries) or not len(rows):
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        rows = rows.sort_values("id")
        ids, matrix = rows["id"].to_numpy(), np.stack(rows["vector"].to_list()).astype(np.float64)
        asked, k1 = np.stack(queries["vector"].to_list()).astype(np.float64), min(k + 1, len(ids))
        out_ids, out_scores = [], []
        for q in asked:
            gaps = matrix - q
            score = np.sqrt((gaps * gaps).sum(axis=1))
            best = np.argsort(score, kind="stable")[:k1]
            out_ids.append(ids[best])
            out_scores.append(score[best])
        return pd.DataFrame({"query_id": np.repeat(queries["query_id"].to_numpy(), k1),
                             "id": np.concatenate(out_ids), "score": np.concatenate(out_scores)})
    return run


def _search(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Compare the queries and rows of each bucket, in blocks of bounded size."""
    where = ["size", "table", "bucket"]
    counts = (rows.groupBy(where).agg(F.count("*").alias("n"))
              .join(queries.groupBy(where).agg(F.count("*").alias("m")), where)
              .select(*where, F.ceil(F.col("n") / BLOCK).cast("int").alias("row_blocks"),
                      F.ceil(F.col("m") / BLOCK).cast("int").alias("query_blocks")))
    one = lambda column, blocks: F.pmod(F.xxhash64(column), F.col(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    placed = (rows.join(counts, where).withColumn("row_block", one("id", "row_blocks"))
              .withColumn("query_block", every("query_blocks")))
    asked = (queries.join(counts, where).withColumn("query_block", one("query_id", "query_blocks"))
             .withColumn("row_block", every("row_blocks")))
    block = [*where, "row_block", "query_block"]
    asked = asked.select("query_id", "vector", *(F.col(c).alias(f"query_{c}") for c in block))
    return asked.groupBy([f"query_{c}" for c in block]).cogroup(placed.groupBy(block)).applyInPandas(
        _nearest_in_block(k), "query_id long, id long, score double")


def nearest(vectors: DataFrame, is_query, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
            tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """`query_id`, `rank` (from 1), `id`, `score`: the k nearest rows found for each query.

    `is_query` is a condition on the id column (a long); a query's own id is no
    candidate.  `score` is the Euclidean distance in double precision; ties go
    to the smaller id.  Vectors that are null or zero, or that hold a null or a
    non-finite component, take no part, nor do rows without an id; vectors are
    compared with others of their length.

    Equal vectors are looked up once: of each distinct vector only its k + 1
    smallest ids can be among anyone's k nearest.  Queries for which the
    buckets hold fewer than k others are compared with all rows."""
    v = F.col("vector")
    sound = (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
             .where(F.col("id").isNotNull() & v.isNotNull())
             .where(F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0))
             .distinct())
    same = Window.partitionBy("vector").orderBy("id")
    copies = sound.withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1)
    distinct = stored(copies.groupBy("vector").agg(F.min("id").alias("id"), F.collect_list("id").alias("ids")), "vectors")
    members = distinct.select("id", "ids")
    asked = stored(sound.where(is_query(F.col("id"))).select(F.col("id").alias("query_id"), "vector"), "vector-queries")

    found = _search(_hashed(distinct.select("id", "vector"), tables, 1), _hashed(asked, tables, probes), k)
    best = stored(_ranked(found, members, k), "nearest")
    short = asked.join(best.groupBy("query_id").count().where(F.col("count") >= k), "query_id", "left_anti")
    whole = lambda df: df.withColumns({"size": F.size("vector"), "table": F.lit(-1), "bucket": F.lit(0)})
    if short.isEmpty():
        return best
    rest = _ranked(_search(whole(distinct.select("id", "vector")), whole(short), k), members, k)
    return best.join(short, "query_id", "left_anti").union(rest)


def _ranked(found: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """The k nearest ids of each query, copies included."""
    one = found.distinct()
    top = Window.partitionBy("query_id").orderBy("score", "id")
    first = one.withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= k + 1).drop("rank")
    each = (first.join(members, "id").select("query_id", "score", F.explode("ids").alias("id"))
            .where(F.col("id") != F.col("query_id")))
    return (each.withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest others of every hundredth embedding."""
    found = nearest(table(spark, root, "embeddings"), lambda i: i % 100 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
