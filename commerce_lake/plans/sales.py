"""Seller, product and payment analyses over the silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commerce_lake.functions import (
    calendar_day_diff,
    exact_sum,
    half_up_ratio,
    mean_half_up,
    pct_half_up,
)
from commerce_lake.operators import top_k_per_group
from commerce_lake.plans.gold import located

def _zero() -> F.Column:
    return F.lit(0).cast("bigint")


def late_orders(orders: DataFrame) -> DataFrame:
    """Per order_id with a dated row: whether any dated row was delivered after its estimate."""
    dated = orders.where(
        F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    )
    delay = calendar_day_diff("order_delivered_customer_date", "order_estimated_delivery_date")
    return dated.groupBy("order_id").agg(F.max(delay > 0).alias("late"))


def seller_performance(
    sellers: DataFrame, items: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Scorecard per seller: units, orders, revenue, mean review score and late share."""
    sales = items.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items_sold"),
        F.count_distinct("order_id").alias("order_count"),
        exact_sum("price").alias("_revenue"),
    )
    seller_orders = items.select("seller_id", "order_id").distinct()
    scores = (
        seller_orders.join(reviews.where(F.col("review_score").isNotNull()), "order_id")
        .groupBy("seller_id")
        .agg(mean_half_up("review_score").alias("avg_review_score"))
    )
    lateness = (
        seller_orders.join(late_orders(orders), "order_id")
        .groupBy("seller_id")
        .agg(pct_half_up(F.count_if("late"), F.count(F.lit(1))).alias("late_pct"))
    )
    return (
        sellers.select("seller_id", "state", "region")
        .join(sales, "seller_id", "left")
        .join(scores, "seller_id", "left")
        .join(lateness, "seller_id", "left")
        .select(
            "seller_id",
            "state",
            "region",
            F.coalesce("items_sold", _zero()).alias("items_sold"),
            F.coalesce("order_count", _zero()).alias("order_count"),
            F.coalesce(F.round("_revenue", 2).cast("double"), F.lit(0.0)).alias("revenue"),
            "avg_review_score",
            "late_pct",
        )
    )


def seller_customer_flows(
    items: DataFrame, sellers: DataFrame, orders: DataFrame, profile: DataFrame
) -> DataFrame:
    """Items shipped and mean freight from each seller state to each customer state.

    Item rows are first summed per (seller, customer state), combining a
    large seller's rows map-side, and only those partial sums meet sellers.
    """
    rows = located(items.select("order_id", "seller_id", "freight_cost"), orders, profile)
    per_seller = rows.groupBy("seller_id", F.col("state").alias("customer_state")).agg(
        F.count(F.lit(1)).alias("_items"),
        exact_sum("freight_cost").alias("_freight"),
        F.count("freight_cost").alias("_n"),
    )
    flows = (
        per_seller.join(sellers.select("seller_id", F.col("state").alias("seller_state")), "seller_id")
        .groupBy("seller_state", "customer_state")
        .agg(F.sum("_items").alias("items"), F.sum("_freight").alias("_freight"), F.sum("_n").alias("_n"))
    )
    return flows.select(
        "seller_state",
        "customer_state",
        "items",
        half_up_ratio(F.col("_freight"), F.col("_n")).alias("avg_freight"),
        (F.col("seller_state") == F.col("customer_state")).alias("same_state"),
    )


def shipping_deadline_breaches(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: items handed to the carrier, and those handed after the deadline.

    An item breaches when any of its order's rows has a carrier date strictly
    after the item's shipping deadline, i.e. when the latest one does.
    """
    handed = (
        orders.where(F.col("order_delivered_carrier_date").isNotNull())
        .groupBy("order_id")
        .agg(F.max("order_delivered_carrier_date").alias("_carrier"))
    )
    rows = items.where(F.col("shipping_deadline").isNotNull()).join(handed, "order_id")
    counts = rows.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("handed_items"),
        F.count_if(F.col("_carrier") > F.col("shipping_deadline")).alias("breached_items"),
    )
    return counts.select(
        "seller_id",
        "handed_items",
        "breached_items",
        pct_half_up("breached_items", "handed_items").alias("breach_pct"),
    )


def freight_share_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: total price, total freight and freight as a share of price."""
    rows = items.join(products.select("product_id", "product_category_name"), "product_id")
    sums = rows.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("items"),
        exact_sum("price").alias("_price"),
        exact_sum("freight_cost").alias("_freight"),
    )
    return sums.select(
        "product_category_name",
        "items",
        F.round("_price", 2).cast("double").alias("total_price"),
        F.round("_freight", 2).cast("double").alias("total_freight"),
        half_up_ratio(F.col("_freight"), F.col("_price"), 100).alias("freight_share_pct"),
    )


# Upper limits (exclusive) of the price bands below the open one.
PRICE_BANDS = {"0-50": 50, "50-100": 100, "100-200": 200, "200-500": 500}
TOP_BAND = "500+"


def category_price_bands(items: DataFrame, products: DataFrame) -> DataFrame:
    """Items per category and price band, and their share of the category's items.

    Items are counted per product first, so a bestseller's rows never meet in one join task.
    """
    band = F.lit(TOP_BAND)
    for name, limit in reversed(PRICE_BANDS.items()):
        band = F.when(F.col("price") < limit, name).otherwise(band)
    counts = (
        items.groupBy("product_id", band.alias("price_band"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(products.select("product_id", "product_category_name"), "product_id")
        .groupBy("product_category_name", "price_band")
        .agg(F.sum("_n").alias("items"))
    )
    total = F.sum("items").over(Window.partitionBy("product_category_name"))
    return counts.select("product_category_name", "price_band", "items", pct_half_up(F.col("items"), total).alias("share_pct"))


def monthly_revenue_growth(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Item revenue per purchase month and its change against the previous calendar month."""
    first_purchase = orders.groupBy("order_id").agg(
        F.min("order_purchase_timestamp").alias("_ts")
    )
    rows = items.select("order_id", "price").join(first_purchase, "order_id")
    monthly = rows.groupBy(
        F.year("_ts").alias("year"), F.month("_ts").alias("month")
    ).agg(exact_sum("price").alias("_revenue"))
    index = F.col("year") * 12 + F.col("month") - 1
    cur = monthly.withColumn("_idx", index)
    prev = monthly.select((index + 1).alias("_idx"), F.col("_revenue").alias("_prev"))
    joined = cur.join(prev, "_idx", "left")
    return joined.select(
        "year",
        "month",
        F.round("_revenue", 2).cast("double").alias("revenue"),
        F.round("_prev", 2).cast("double").alias("prev_revenue"),
        half_up_ratio(F.col("_revenue") - F.col("_prev"), F.col("_prev"), 100).alias("growth_pct"),
    )


def top_products_by_category(items: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k best-selling products by units within each category."""
    rows = items.select("product_id").join(
        products.select("product_id", "product_category_name"), "product_id"
    )
    units = rows.groupBy("product_category_name", "product_id").agg(F.count(F.lit(1)).alias("units"))
    ranked = top_k_per_group(
        units, ["product_category_name"], [F.col("units").desc(), F.col("product_id").asc()], k
    )
    return ranked.select("product_category_name", "rank", "product_id", "units")


def order_size_distribution(items: DataFrame) -> DataFrame:
    """Orders per (item rows, distinct products) combination."""
    per_order = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("product_id").alias("products")
    )
    return per_order.groupBy("items", "products").agg(F.count(F.lit(1)).alias("orders"))


def installment_profile(payments: DataFrame) -> DataFrame:
    """Payment parts, total and mean amount per method and number of installments."""
    return payments.groupBy("payment_method", "payment_installments").agg(
        F.count(F.lit(1)).alias("payments"),
        F.round(exact_sum("payment_amount"), 2).cast("double").alias("total_amount"),
        mean_half_up("payment_amount").alias("avg_amount"),
    )


def reconcile_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose paid total differs from items plus freight by more than one cent."""
    billed = items.groupBy("order_id").agg(exact_sum("total_value").alias("_items"))
    paid = payments.groupBy("order_id").agg(exact_sum("payment_amount").alias("_paid"))
    both = billed.join(paid, "order_id", "full_outer")
    items_total = F.coalesce(F.col("_items"), F.lit(0).cast("decimal(38,6)"))
    paid_total = F.coalesce(F.col("_paid"), F.lit(0).cast("decimal(38,6)"))
    diff = paid_total - items_total
    return both.where(F.abs(diff) > F.lit(0.01).cast("decimal(38,6)")).select(
        "order_id",
        F.round(items_total, 2).cast("double").alias("items_total"),
        F.round(paid_total, 2).cast("double").alias("paid_total"),
        F.round(diff, 2).cast("double").alias("difference"),
    )


def product_size_mix(products: DataFrame) -> DataFrame:
    """Products, mean weight and size-class counts per category."""
    size = F.col("product_size_category")
    return products.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("products"),
        mean_half_up("product_weight_g").alias("avg_weight_g"),
        F.count_if(size == "Small").alias("small"),
        F.count_if(size == "Medium").alias("medium"),
        F.count_if(size == "Large").alias("large"),
    )


def translated_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Cleaned products with the English category name (NULL when there is none)."""
    return products.join(translation, "product_category_name", "left").select(
        "product_id", "product_category_name", "product_category_name_english", "product_size_category"
    )


def seller_monthly_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller and purchase month: item rows, distinct orders and exact revenue.

    Each item counts once, in the month of its order's earliest purchase
    time; items of orders without a cleaned row are left out.
    """
    first_purchase = orders.groupBy("order_id").agg(F.min("order_purchase_timestamp").alias("_ts"))
    rows = items.select("order_id", "seller_id", "price").join(first_purchase, "order_id")
    return rows.groupBy("seller_id", F.year("_ts").alias("year"), F.month("_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("order_id").alias("orders"),
        F.round(exact_sum("price"), 2).cast("double").alias("revenue"),
    )
