"""One wide row per item sold, the dataset that sales dashboards load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_lake.functions import calendar_day_diff, mean_half_up


def sales_facts(
    items: DataFrame,
    orders: DataFrame,
    profile: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Every item row with its order, buyer, product, seller and mean review score.

    ``orders`` holds one row per order_id and ``products`` the English category
    names. An item is never dropped or repeated; what has no match is NULL.
    """
    buyers = profile.select(
        "customer_id",
        "customer_unique_id",
        F.col("region").alias("customer_region"),
        F.col("state").alias("customer_state"),
        F.col("city").alias("customer_city"),
    )
    bought = orders.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        calendar_day_diff("order_delivered_customer_date", "order_estimated_delivery_date").alias("delay_days"),
        "year",
        "month",
    ).join(buyers, "customer_id", "left")
    scores = reviews.groupBy("order_id").agg(mean_half_up("review_score").alias("review_score"))
    names = products.select("product_id", "product_category_name", "product_category_name_english")
    places = sellers.select(
        "seller_id", F.col("region").alias("seller_region"), F.col("state").alias("seller_state")
    )
    return (
        items.join(bought, "order_id", "left")
        .join(scores, "order_id", "left")
        .join(names, "product_id", "left")
        .join(places, "seller_id", "left")
        .select(
            "order_id",
            "item_id",
            "order_status",
            "order_purchase_timestamp",
            "delay_days",
            "customer_unique_id",
            "customer_region",
            "customer_state",
            "customer_city",
            "product_id",
            "product_category_name",
            "product_category_name_english",
            "seller_id",
            "seller_region",
            "seller_state",
            "price",
            "freight_cost",
            "total_value",
            "review_score",
            "year",
            "month",
        )
    )
