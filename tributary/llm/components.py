"""Connected components of large graphs, by contracting neighbours until no edge is left."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.session import fresh_path


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (one of its nodes) for every node of ``edges`` (columns a and b).

    At each level every node moves to the node, at most two edges away, where a hash that changes
    with the level is smallest. That merges a star or a clique at once and two thirds of a long
    chain, so the number of levels grows with the logarithm of the longest chain. Each level is
    a written table, so a lost executor costs one level at most.
    """
    spark, path = edges.sparkSession, fresh_path(edges.sparkSession, "components")
    edges.where("a <> b").select("a", "b").distinct().write.parquet(f"{path}/edges-0")
    level, moves = 0, []
    while not (current := spark.read.parquet(f"{path}/edges-{level}")).isEmpty():
        both = current.union(current.select("b", "a")).union(current.select("a", "a")).union(current.select("b", "b"))
        nearest = both.groupBy("a").agg(F.min(F.struct(F.xxhash64("b", F.lit(level)).alias("order"), "b")).alias("m"))
        further = both.join(nearest.withColumnRenamed("a", "b"), "b").groupBy("a").agg(F.min("m").alias("m"))
        further.select("a", F.col("m.b").alias("to")).write.parquet(f"{path}/moves-{level}")
        moved = spark.read.parquet(f"{path}/moves-{level}")
        moves.append(moved)
        left = current.join(moved.withColumnRenamed("to", "x"), "a")
        joined = left.join(moved.select(F.col("a").alias("b"), F.col("to").alias("y")), "b").where("x <> y")
        merged = joined.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
        level += 1
        merged.write.parquet(f"{path}/edges-{level}")
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("a").alias("component")).where(F.lit(False))
    out = moves[0].select(F.col("a").alias("node"), F.col("to").alias("component"))
    for later in moves[1:]:
        step = later.select(F.col("a").alias("component"), "to")
        out = out.join(step, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
    return out


def forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest node reachable from each of n nodes over the edges a[i]-b[i]."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root != root[root]).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root
