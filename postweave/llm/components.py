"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Links the neighbours of every node to the smallest node among it and them.

    With ``larger`` only greater neighbours move; otherwise smaller ones and the node itself do.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select(
        "a", F.least("a", "low").alias("low"))
    near = both.join(least, "a")
    if larger:
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = near.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            least.select("a", F.col("low").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` of every node that has a link in ``edges(a, b)``; a component is named
    by its smallest node. Runs until the links are stars; each round is checkpointed."""
    edges = edges.select("a", "b").where("a != b").distinct().checkpoint()
    state = None
    while True:
        edges = _stars(_stars(edges, True), False).checkpoint()
        now = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        state = now
