"""Weighted PageRank by power iteration on DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_lake.session import cut_lineage


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    max_iterations: int = 300,
    check_every: int = 10,
) -> DataFrame:
    """Stationary PageRank of a weighted directed graph with uniform teleport.

    ``edges`` has columns src, dst, weight (> 0).  A walker leaves a node
    along an out-edge with probability proportional to its weight; a node
    without out-edges jumps to any node uniformly.  Such jumps spread like
    teleports, so they only scale the ranks: the iteration leaves them out
    and the final division by the total accounts for them.

    Each iteration is one join and one aggregation over the edge list.  Every
    ``check_every`` iterations the ranks are checkpointed, which cuts the
    plan's lineage, and compared with the last checkpoint; the iteration ends
    when their L1 change is below ``tolerance``.  Ranks that still change after
    ``max_iterations`` raise an error.  Returns node, rank (summing to 1).
    """
    nodes = cut_lineage(
        edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    )
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    transitions = cut_lineage(
        edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("_p"))
    )
    teleports = nodes.withColumn("rank", F.lit((1.0 - damping) / n))
    ranks = previous = nodes.withColumn("rank", F.lit(1.0 / n))
    for i in range(1, max_iterations + 1):
        moves = ranks.join(transitions, ranks["node"] == transitions["src"]).select(
            F.col("dst").alias("node"), (F.col("rank") * F.col("_p") * F.lit(damping)).alias("rank")
        )
        ranks = moves.union(teleports).groupBy("node").agg(F.sum("rank").alias("rank"))
        if i % check_every == 0 or i == max_iterations:
            ranks = cut_lineage(ranks)
            change, total = (
                ranks.join(previous.withColumnRenamed("rank", "_prev"), "node")
                .agg(F.sum(F.abs(F.col("rank") - F.col("_prev"))), F.sum("rank"))
                .first()
            )
            if change < tolerance:
                return ranks.select("node", (F.col("rank") / F.lit(total)).alias("rank"))
            previous = ranks
    raise RuntimeError(f"PageRank still changes by {change:.3g} after {max_iterations} iterations")
