"""Connected components of large graphs by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from bazaarflow.session import checkpoint_root

# Every round shuffles several times, and each task writes files of its own.
EDGES_PER_TASK = 50_000


def _smallest(edges: DataFrame) -> DataFrame:
    """Every edge ``a``, ``b`` with the smallest node among ``a`` and its neighbours."""
    least = edges.groupBy("a").agg(F.min("b").alias("_b")).select("a", F.least("a", "_b").alias("least"))
    return edges.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges ``a``, ``b``.

    Each round links a node's larger neighbours, then its smaller ones, to the
    smallest node near it. Only minimums are gathered per node, so a node with
    very many neighbours needs no large group. The number of rounds grows with
    the logarithm of the graph's size; each round's edges are checkpointed.
    """
    checkpoint_root(edges.sparkSession)
    pairs = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = pairs.distinct().checkpoint()
    tasks, state = 1 + pairs.count() // EDGES_PER_TASK, None
    while True:
        pairs = pairs.coalesce(tasks)
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _smallest(both).coalesce(tasks).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        near = _smallest(large.filter("a != b").distinct().coalesce(tasks)).coalesce(tasks)
        small = near.select(F.col("b").alias("a"), F.col("least").alias("b")).union(near.select("a", F.col("least").alias("b")))
        pairs = small.filter("a != b").distinct().coalesce(tasks).checkpoint()
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return (pairs.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node")
            .union(pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
