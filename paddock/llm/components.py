"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.tables import drop_folder, new_folder, stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """`node`, `component` (the smallest node it reaches) for every linked node.

    Alternates large-star and small-star steps: each round rehangs neighbours
    on the smallest node known nearby, so long chains shrink in a logarithmic
    number of rounds, and the number of links never grows.  Nodes may be of
    any ordered type.  Links with a null end and links of a node to itself are
    ignored; without any other link the result is empty.

    Rounds are stored in the shared folder; hubs only meet in aggregates and
    in joins that adaptive execution can split."""
    spark = links.sparkSession
    edges = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct())
    path = new_folder(spark, "links")
    edges, state = stored(edges, "links", path), None
    while True:
        found = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if found[0] == 0 or found == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        state = found
        step = _small_star(_large_star(edges))
        next_path = new_folder(spark, "links")
        edges = stored(step, "links", next_path)
        drop_folder(spark, path)
        path = next_path


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on its smallest neighbour (or itself)."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (both.where(F.col("v") > F.col("u")).join(least, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", "m")).distinct()
