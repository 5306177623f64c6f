"""Market-basket analyses over product categories: co-purchase pairs,
frequent category sets and category centrality."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_lake.operators.graph import pagerank


def order_categories(items: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct (order_id, category) pairs of items with a known, named category.

    An order contributes at most one row per category, however many items
    it has, so the pair step below is bounded by the category count.
    """
    return (
        items.select("order_id", "product_id")
        .join(products.select("product_id", F.col("product_category_name").alias("category")), "product_id")
        .where(F.col("category").isNotNull())
        .select("order_id", "category")
        .distinct()
    )


def category_copurchase_pairs(items: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of different categories bought in one order, with each category's order count."""
    baskets = order_categories(items, products)
    per_category = baskets.groupBy("category").agg(F.count(F.lit(1)).alias("_orders"))
    a = baskets.select("order_id", F.col("category").alias("category_a"))
    b = baskets.select("order_id", F.col("category").alias("category_b"))
    pairs = (
        a.join(b, "order_id")
        .where(F.col("category_a") < F.col("category_b"))
        .groupBy("category_a", "category_b")
        .agg(F.count(F.lit(1)).alias("orders_both"))
    )
    ca = per_category.select(F.col("category").alias("category_a"), F.col("_orders").alias("orders_a"))
    cb = per_category.select(F.col("category").alias("category_b"), F.col("_orders").alias("orders_b"))
    return pairs.join(ca, "category_a").join(cb, "category_b").select(
        "category_a", "category_b", "orders_both", "orders_a", "orders_b"
    )


def frequent_category_sets(items: DataFrame, products: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Every category set bought together in at least ``ceil(min_share * orders)`` orders.

    Uses Spark's parallel FP-growth on one transaction per order.
    """
    from pyspark.ml.fpm import FPGrowth

    baskets = order_categories(items, products).groupBy("order_id").agg(
        F.collect_set("category").alias("items")
    )
    n = baskets.count()
    if n == 0:
        spark = SparkSession.getActiveSession()
        return spark.createDataFrame([], "itemset array<string>, size int, orders bigint")
    min_count = max(1, math.ceil(round(min_share * n, 9)))
    # FP-growth keeps sets with freq >= ceil(support * n); half a transaction
    # below min_count keeps that rounding exact.
    model = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / n, minConfidence=1.0).fit(baskets)
    sets = model.freqItemsets
    return sets.where(F.col("freq") >= min_count).select(
        F.array_sort("items").alias("itemset"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("orders"),
    )


def category_pagerank(pairs: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of categories on the co-purchase graph, edges weighted by shared orders."""
    edges = pairs.select(
        F.col("category_a").alias("src"), F.col("category_b").alias("dst"), F.col("orders_both").cast("double").alias("weight")
    )
    undirected = edges.unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    )
    ranks = pagerank(undirected, damping=damping)
    return ranks.select(F.col("node").alias("category"), F.col("rank").alias("score"))
