"""Whether the stored gold marts count every silver row that they should."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_lake.plans.layers import layer_path, read_silver

# Marts that count rows, and the column that holds their counts.
COUNTS = {
    "orders_by_location": "order_count",
    "category_sales": "units_sold",
    "payment_mix": "payment_count",
    "review_distribution": "review_count",
}


def _total(c: F.Column) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def mart_coverage(spark: SparkSession, lake: str) -> DataFrame:
    """Per stored mart: silver rows, rows lost in its joins, rows added by repeated orders, and rows counted.

    ``consistent`` is false for a mart that is stale or damaged: its counts are
    not what its silver rows give. Rows are folded to one per order before they meet the orders.
    """
    orders, items = read_silver(spark, lake, "orders"), read_silver(spark, lake, "order_items")
    customers = read_silver(spark, lake, "customers").select("customer_id", F.lit(1).alias("times"))
    products = read_silver(spark, lake, "products").select("product_id", F.lit(True).alias("known"))
    placed = orders.select("order_id", "customer_id").join(customers, "customer_id")
    times = placed.groupBy("order_id").agg(F.count(F.lit(1)).alias("times"))

    def per_order(facts: DataFrame) -> DataFrame:
        return facts.groupBy("order_id").agg(F.count(F.lit(1)).alias("rows")).join(times, "order_id", "left")

    sold = (
        items.join(products, "product_id", "left")
        .groupBy("order_id")
        .agg(F.count("known").alias("known"), F.count_if(F.col("known").isNull()).alias("unknown"))
        .join(times, "order_id", "left")
    )
    # Items of unknown products are lost whether or not their order is known.
    no_times = F.lit(None).cast("bigint").alias("times")
    by_product = F.array(F.struct(F.col("known").alias("rows"), "times"), F.struct(F.col("unknown").alias("rows"), no_times))
    sources = {
        "orders_by_location": orders.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(customers, "customer_id", "left"),
        "category_sales": sold.select(F.inline(by_product)),
        "payment_mix": per_order(read_silver(spark, lake, "payments")),
        "review_distribution": per_order(read_silver(spark, lake, "reviews").where("review_id IS NOT NULL")),
    }
    reports = []
    for name, source in sources.items():
        rows, joined = F.col("rows"), F.col("times")
        expected = source.agg(
            _total(rows).alias("source_rows"),
            _total(F.when(joined.isNull(), rows)).alias("lost_rows"),
            _total(rows * (joined - 1)).alias("extra_rows"),
        )
        stored = spark.read.schema(f"{COUNTS[name]} bigint").parquet(layer_path(lake, "gold", name))
        counted = stored.agg(_total(F.col(COUNTS[name])).alias("counted_rows"))
        # both sides are a single row of totals
        reports.append(expected.join(counted, F.lit(True)).select(F.lit(name).alias("mart_name"), "*"))
    consistent = F.expr("source_rows - lost_rows + extra_rows = counted_rows")
    return reduce(DataFrame.unionAll, reports).withColumn("consistent", consistent)
