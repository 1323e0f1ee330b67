"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.common import saved


def _towards_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Connect each node's larger (or smaller) neighbours to its smallest one."""
    if larger:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges  # b is the smaller end
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    met = both.join(least, "a")
    if larger:
        moved = met.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = met.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.filter("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every node on an edge (a, b).

    Alternates two steps that pull neighbours towards the smallest node they share, until
    every component is a star. Each step is a partial aggregation and a join, so a node with
    very many neighbours is never gathered in one place. Nodes without an edge are not listed.
    """
    edges = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct())
    digest = [F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))]
    before = edges.agg(*digest).first()
    while before[0]:
        edges = saved(_towards_smallest(_towards_smallest(edges, larger=True), larger=False))
        after = edges.agg(*digest).first()
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
