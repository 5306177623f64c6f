"""Connected components of a large graph, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the first two columns of ``edges``.

    The component is its smallest node. Each round first links a node's larger
    neighbours to its smallest one and then does the same for its smaller
    neighbours, which keeps the number of edges and halves path lengths; it ends
    when a round changes nothing. Rounds are checkpointed. Nodes that have only
    an edge to themselves, or nulls, are left out.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    stars = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct()
    stars, before = cut_lineage(stars), None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                stars.select("low", "low").distinct()
            )
        before = state
        both = stars.union(stars.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        large = both.join(least, "node").where("other > node").select("other", F.least("node", "least").alias("low"))
        least = large.groupBy("other").agg(F.min("low").alias("least"))
        small = large.join(least, "other").select(F.col("low").alias("high"), F.col("least").alias("low"))
        stars = cut_lineage(small.where("high > low").union(least).distinct())
