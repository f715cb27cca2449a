"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """Cut the lineage by a checkpoint in the cluster's shared folder, which outlives an executor."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a``, ``b``); the component is its smallest node.

    Alternates large-star and small-star steps: each hangs a node's neighbours on the smallest one
    known to it. The number of edges never grows, every step is an aggregation with map-side partial
    results and an equi-join, and the loop ends when no edge changes, after about log(n) rounds.
    """
    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _smallest_neighbour(both).select("a", F.least("a", "low").alias("low"))
        # Every larger neighbour moves to the smallest node of the neighbourhood.
        edges = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Then every node and its smaller neighbours move to the smallest of them.
        low = _smallest_neighbour(edges)
        moved = edges.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = saved(moved.union(low.select("a", F.col("low").alias("b"))).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
