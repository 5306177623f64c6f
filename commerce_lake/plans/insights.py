"""Dashboard datasets built on the gold marts and their joined rows."""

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
from commerce_lake.plans.gold import GRAIN, LOCATION, PERIOD, located, status_counts


def top_categories(category_sales: DataFrame, k: int = 3, by: str = "region") -> DataFrame:
    """The k best-selling categories per region (or state or city) over the whole period.

    Ties go to the smaller category name; a NULL category ranks after named
    ones with the same units.
    """
    totals = category_sales.groupBy(by, "product_category_name").agg(
        F.sum("units_sold").alias("units_sold")
    )
    ranked = top_k_per_group(
        totals,
        [by],
        [F.col("units_sold").desc(), F.col("product_category_name").asc_nulls_last()],
        k,
    )
    return ranked.select(by, "rank", "product_category_name", "units_sold")


def regional_sales(items: DataFrame, orders: DataFrame, profile: DataFrame) -> DataFrame:
    """Per region and purchase month: distinct orders, units, revenue, mean price and freight."""
    rows = located(items, orders, profile)
    return rows.groupBy("region", *PERIOD).agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count(F.lit(1)).alias("units"),
        F.round(exact_sum("price"), 2).cast("double").alias("revenue"),
        mean_half_up("price").alias("avg_price"),
        mean_half_up("freight_cost").alias("avg_freight"),
    )


def delivery_punctuality(orders: DataFrame, profile: DataFrame) -> DataFrame:
    """Early, on-time and late deliveries from calendar dates, per location and month.

    Only rows with both a delivery and an estimated date count; status is ignored.
    """
    dated = orders.where(
        F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    )
    base = dated.select(
        "customer_id",
        *PERIOD,
        calendar_day_diff("order_delivered_customer_date", "order_estimated_delivery_date").alias("_delay"),
    ).join(profile.select("customer_id", *LOCATION), "customer_id")
    delay = F.col("_delay")
    return status_counts(base, late=delay > 0, early=delay < 0, on_time=delay == 0)


def payment_preferences(payment_mix: DataFrame, by: str = "region") -> DataFrame:
    """Count, share and rank of each payment method per region (or state or city)."""
    totals = payment_mix.groupBy(by, "payment_method").agg(
        F.sum("payment_count").alias("payment_count")
    )
    place = Window.partitionBy(by)
    ordered = place.orderBy(F.col("payment_count").desc(), F.col("payment_method").asc_nulls_last())
    return totals.select(
        by,
        "payment_method",
        "payment_count",
        pct_half_up(F.col("payment_count"), F.sum("payment_count").over(place)).alias("share_pct"),
        F.row_number().over(ordered).alias("rank"),
    )


def dashboard_drilldown(category_sales: DataFrame, payment_mix: DataFrame) -> DataFrame:
    """Categories and payment methods ranked within every region, state and city over all months.

    Location columns finer than a row's level are NULL, and a NULL category is an item of its own.
    """
    topics = [
        mart.groupBy(*LOCATION, F.col(item).alias("item"))
        .agg(F.sum(measure).alias("amount"))
        .withColumn("topic", F.lit(topic))
        for topic, mart, item, measure in (
            ("category", category_sales, "product_category_name", "units_sold"),
            ("payment_method", payment_mix, "payment_method", "payment_count"),
        )
    ]
    common = ["topic", "item", "region"]
    levels = (
        topics[0].unionByName(topics[1])
        .groupingSets([common, [*common, "state"], [*common, "state", "city"]], "topic", "item", *LOCATION)
        .agg(
            F.when(F.grouping("state") == 1, "region").when(F.grouping("city") == 1, "state").otherwise("city").alias("level"),
            F.sum("amount").alias("amount"),
        )
    )
    place = Window.partitionBy("topic", "level", *LOCATION)
    ordered = place.orderBy(F.col("amount").desc(), F.col("item").asc_nulls_last())
    return levels.select(
        "topic",
        "level",
        *LOCATION,
        F.row_number().over(ordered).alias("rank"),
        "item",
        "amount",
        pct_half_up(F.col("amount"), F.sum("amount").over(place)).alias("share_pct"),
    )


def review_score_trend(reviews: DataFrame, orders: DataFrame, profile: DataFrame) -> DataFrame:
    """Monthly mean review score and five-star share per customer region."""
    rows = located(reviews.where(F.col("review_score").isNotNull()), orders, profile)
    counts = rows.groupBy("region", *PERIOD).agg(
        F.count(F.lit(1)).alias("reviews"),
        mean_half_up("review_score").alias("avg_score"),
        F.count_if(F.col("review_score") == 5).alias("_five"),
    )
    return counts.select(
        "region", *PERIOD, "reviews", "avg_score", pct_half_up("_five", "reviews").alias("five_star_pct")
    )


def category_rollup(category_sales: DataFrame) -> DataFrame:
    """Units sold per (region, state), per region and in total, labelled by level."""
    rolled = category_sales.rollup("region", "state").agg(
        F.sum("units_sold").alias("units_sold"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, "state").when(F.col("_gid") == 1, "region").otherwise("all")
    return rolled.select(level.alias("level"), "region", "state", "units_sold")


def region_category_cube(category_sales: DataFrame) -> DataFrame:
    """Units over every subset of {region, category, year}; grouping_id bits 4, 2, 1."""
    base = category_sales.groupBy("region", "product_category_name", "year").agg(
        F.sum("units_sold").alias("units_sold")
    )
    cubed = base.cube("region", "product_category_name", "year").agg(
        F.grouping_id().cast("int").alias("grouping_id"), F.sum("units_sold").alias("units_sold")
    )
    return cubed.select("grouping_id", "region", "product_category_name", "year", "units_sold")


_METHOD_COLUMNS = {
    "credit_card": "Credit Card",
    "boleto": "Boleto",
    "voucher": "Voucher",
    "debit_card": "Debit Card",
    "other": "Other",
}


def payment_method_pivot(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payment parts per purchase month with one column per method and a total."""
    rows = payments.select("order_id", "payment_method").join(
        orders.select("order_id", *PERIOD), "order_id"
    )
    method = F.col("payment_method")
    return rows.groupBy(*PERIOD).agg(
        *[F.count_if(method == label).alias(name) for name, label in _METHOD_COLUMNS.items()],
        F.count(F.lit(1)).alias("total"),
    )


def top_sellers_by_state(items: DataFrame, orders: DataFrame, profile: DataFrame, k: int = 5) -> DataFrame:
    """The k sellers with the most item revenue from customers of each state."""
    rows = located(items.select("order_id", "seller_id", "price"), orders, profile)
    revenue = rows.groupBy("state", "seller_id").agg(exact_sum("price").alias("_revenue"))
    ranked = top_k_per_group(
        revenue, ["state"], [F.col("_revenue").desc(), F.col("seller_id").asc()], k
    )
    return ranked.select(
        "state", "rank", "seller_id", F.round("_revenue", 2).cast("double").alias("revenue")
    )


def order_value_by_location(items: DataFrame, located_orders: DataFrame) -> DataFrame:
    """Mean basket value (prices plus freight) per order by location and month.

    A repeated order row counts once; orders without items are left out.
    """
    values = items.groupBy("order_id").agg(exact_sum("total_value").alias("_value"))
    placed = located_orders.select("order_id", *GRAIN).distinct()
    per_order = placed.join(values, "order_id")
    return per_order.groupBy(*GRAIN).agg(
        F.count(F.lit(1)).alias("order_count"),
        half_up_ratio(F.sum("_value"), F.count(F.lit(1))).alias("avg_order_value"),
    )


__all__ = [
    "category_rollup",
    "dashboard_drilldown",
    "delivery_punctuality",
    "order_value_by_location",
    "payment_method_pivot",
    "payment_preferences",
    "region_category_cube",
    "regional_sales",
    "review_score_trend",
    "top_categories",
    "top_sellers_by_state",
]
