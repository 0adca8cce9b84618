"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremap.llm.frames import settle


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.*")


def _hang_on_smallest(neighbours: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node around it, itself included."""
    smallest = neighbours.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = neighbours.join(smallest, "a")
    if larger_only:
        out = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(smallest.select("a", F.col("m").alias("b")))
    return out.where("a <> b").distinct()


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b), component being its smallest reachable node.

    Alternates two steps until nothing changes: larger neighbours move to the
    smallest node near them, then smaller ones do.  The number of edges never
    grows and the rounds grow with the logarithm of the longest path.  Nodes
    that occur in no edge have no row; null ends and self loops are ignored.
    """
    edges = settle(edges.select("a", "b").where("a <> b").distinct())
    mark = None
    for _ in range(max_rounds):
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
            ).distinct()
        mark = now
        large = _hang_on_smallest(_both_ways(edges), larger_only=True)
        downhill = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        edges = settle(_hang_on_smallest(downhill, larger_only=False))
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")
