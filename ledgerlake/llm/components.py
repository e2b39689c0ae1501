"""Connected components of a graph held in a DataFrame.

Alternates two steps until nothing changes: every node hands its smallest neighbour to its larger
neighbours, then to its smaller ones. Each step is a grouped minimum and a join, so hubs are combined
before the shuffle and split by adaptive skew handling, and nothing gathers at the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import cut_lineage


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    both = edges if not larger else edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # In ``edges``, a > b. The smallest of a node and its neighbours is that of its neighbours or itself.
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    joined = both.join(least, "a")
    if larger:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return out.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of the edges (a, b); a component is named after its smallest node."""
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges, before = cut_lineage(edges), None
    while True:
        # Stars only: no node is both a member and a centre.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        edges = cut_lineage(_star(_star(edges, True), False))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
