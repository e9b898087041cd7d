"""Community graph built from shared authors, with connected components and weighted PageRank.

Edges are counted from each author's set of communities. Authors with the same set are first
collapsed into one weighted row, so the pair expansion is bounded by the number of distinct
community sets (each at most the number of communities), never by post or author counts.
Iterative algorithms checkpoint each round to the shared checkpoint folder to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def member_nodes(posts: DataFrame, node_col: str = "community", member_col: str = "author") -> DataFrame:
    """``(<member>, nodes array sorted)``: every member's distinct nodes."""
    pairs = posts.where(F.col(member_col).isNotNull() & F.col(node_col).isNotNull()) \
                 .select(member_col, node_col).distinct()
    return pairs.groupBy(member_col).agg(F.array_sort(F.collect_list(node_col)).alias("nodes"))


def author_sets(posts: DataFrame, node_col: str = "community", member_col: str = "author"
                ) -> DataFrame:
    """``(nodes array sorted, members long)``: how many members share each exact node set."""
    return member_nodes(posts, node_col, member_col).groupBy("nodes").agg(F.count(F.lit(1)).alias("members"))


def shared_member_pairs(posts: DataFrame, node_col: str = "community", member_col: str = "author"
                        ) -> DataFrame:
    """``(a, b, shared)`` for every node pair a < b with at least one shared member."""
    sets = author_sets(posts, node_col, member_col).where(F.size("nodes") >= 2)
    firsts = sets.select("nodes", "members", F.posexplode("nodes").alias("i", "a"))
    pairs = firsts.select("a", F.explode(F.slice("nodes", F.col("i") + 2, F.size("nodes"))).alias("b"), "members")
    return pairs.groupBy("a", "b").agg(F.sum("members").alias("shared"))


def node_sizes(posts: DataFrame, node_col: str = "community", member_col: str = "author"
               ) -> DataFrame:
    """``(node, members)``: distinct members per node."""
    return (posts.where(F.col(member_col).isNotNull() & F.col(node_col).isNotNull())
            .groupBy(F.col(node_col).alias("node"))
            .agg(F.count_distinct(member_col).alias("members")))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)`` where component is the smallest node of its connected component.

    ``nodes`` has a ``node`` column, ``edges`` has ``a`` and ``b``. Labels spread along edges until
    no label changes (at most the graph's diameter plus one rounds).
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.checkpoint()
    labels = nodes.select("node", F.col("node").alias("component")).distinct().checkpoint()
    while True:
        offered = (both.join(labels.withColumnRenamed("node", "a"), "a")
                   .select(F.col("b").alias("node"), "component"))
        updated = (labels.unionByName(offered).groupBy("node")
                   .agg(F.min("component").alias("component"))).checkpoint()
        changed = (updated.join(labels.withColumnRenamed("component", "old"), "node")
                   .where(F.col("component") != F.col("old")).limit(1).count())
        labels = updated
        if changed == 0:
            return labels


def pagerank(nodes: DataFrame, weights: DataFrame, damping: float = 0.85, tol: float = 1e-11,
             max_rounds: int = 500) -> DataFrame:
    """Weighted PageRank: ``(node, rank)`` summing to 1.

    ``weights`` holds directed ``(src, dst, w)`` with positive w. A node whose out-weight is 0
    spreads its rank evenly over all nodes. Rounds stop when the largest change is below ``tol``.
    Each round writes its ranks to the checkpoint folder (cutting lineage) and runs one small
    aggregate that gives both the change and the next round's dangling mass.
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank")).limit(0)
    out_weight = weights.groupBy("src").agg(F.sum("w").alias("out_w"))
    norm = (weights.join(out_weight, "src")
            .select("src", "dst", (F.col("w") / F.col("out_w")).alias("share"))).checkpoint()
    flagged = (nodes.select("node").distinct()
               .join(out_weight.select(F.col("src").alias("node"), F.lit(False).alias("dangling")),
                     "node", "left")
               .select("node", F.coalesce("dangling", F.lit(True)).alias("dangling"))).checkpoint()
    ranks = flagged.withColumn("rank", F.lit(1.0 / n)).checkpoint()
    dangling = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_rounds):
        flow = (norm.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                .groupBy(F.col("dst").alias("node"))
                .agg(F.sum(F.col("rank") * F.col("share")).alias("inflow")))
        base = (1.0 - damping) / n + damping * dangling / n
        updated = (ranks.select("node", "dangling", F.col("rank").alias("old"))
                   .join(flow, "node", "left")
                   .select("node", "dangling", "old",
                           (F.lit(base) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0)))
                           .alias("rank")))
        updated = updated.checkpoint()
        stats = updated.agg(F.max(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
                            F.sum(F.when(F.col("dangling"), F.col("rank"))).alias("dangling")
                            ).first()
        ranks = updated.drop("old")
        dangling = stats["dangling"] or 0.0
        if (stats["delta"] or 0.0) < tol:
            return ranks.select("node", "rank")
    raise RuntimeError(f"ranks still change by {stats['delta']} after {max_rounds} rounds")
