"""Delivery, approval and review-timing analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commerce_lake.functions import calendar_day_diff, hours_between, mean_half_up, pct_half_up
from commerce_lake.operators import exact_median

_DATES = ["order_delivered_customer_date", "order_estimated_delivery_date"]


def _delays(orders: DataFrame) -> DataFrame:
    # Distinct (order, delivery, estimate) combinations with the calendar delay.
    return (
        orders.select("order_id", *_DATES)
        .distinct()
        .withColumn("delay_days", calendar_day_diff(*_DATES))
    )


def delivery_delay_histogram(orders: DataFrame) -> DataFrame:
    """Distinct dated orders per delay in days (negative is early)."""
    dated = _delays(orders).where(F.col("delay_days").isNotNull())
    return dated.groupBy("delay_days").agg(F.count(F.lit(1)).alias("order_count"))


def delay_band(delay) -> F.Column:
    """Delay band label; NULL delay (a date missing) is 'not_delivered'."""
    return (
        F.when(delay.isNull(), "not_delivered")
        .when(delay < 0, "early")
        .when(delay == 0, "on_time")
        .when(delay <= 3, "late_1_3")
        .when(delay <= 7, "late_4_7")
        .otherwise("late_8_plus")
    )


def review_score_by_delay(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Mean score and low-score share of reviews per delivery delay band."""
    scored = reviews.where(F.col("review_score").isNotNull()).select("order_id", "review_score")
    pairs = scored.join(_delays(orders), "order_id")
    counts = pairs.groupBy(delay_band(F.col("delay_days")).alias("band")).agg(
        F.count(F.lit(1)).alias("reviews"),
        mean_half_up("review_score").alias("avg_score"),
        F.count_if(F.col("review_score") <= 2).alias("_low"),
    )
    return counts.select("band", "reviews", "avg_score", pct_half_up("_low", "reviews").alias("low_score_pct"))


def approval_latency_by_month(orders: DataFrame) -> DataFrame:
    """Per purchase month: approvals, mean and median minutes, approvals before purchase."""
    rows = orders.where(F.col("approval_time_minutes").isNotNull())
    stats = rows.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("approved"),
        mean_half_up("approval_time_minutes").alias("avg_minutes"),
        F.count_if(F.col("approval_time_minutes") < 0).alias("negative_count"),
    )
    median = exact_median(rows, ["year", "month"], "approval_time_minutes", "median_minutes")
    return stats.join(median, ["year", "month"]).select(
        "year", "month", "approved", "avg_minutes", "median_minutes", "negative_count"
    )


def canceled_share_by_month(orders: DataFrame) -> DataFrame:
    """Per purchase month: order rows and the share canceled or unavailable."""
    status = F.col("order_status")
    counts = orders.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(status == "canceled").alias("canceled"),
        F.count_if(status == "unavailable").alias("unavailable"),
    )
    return counts.select(
        "year",
        "month",
        "orders",
        "canceled",
        "unavailable",
        pct_half_up(F.col("canceled") + F.col("unavailable"), F.col("orders")).alias("lost_pct"),
    )


def carrier_handoff_time(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: hours from purchase to carrier hand-off, mean and median."""
    handoffs = (
        orders.where(
            F.col("order_purchase_timestamp").isNotNull()
            & F.col("order_delivered_carrier_date").isNotNull()
        )
        .select("order_id", "order_purchase_timestamp", "order_delivered_carrier_date")
        .distinct()
    )
    pairs = items.select("order_id", "seller_id").distinct().join(handoffs, "order_id")
    hours = pairs.select(
        "seller_id",
        hours_between("order_purchase_timestamp", "order_delivered_carrier_date").alias("_hours"),
    )
    stats = hours.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("_hours").alias("avg_hours")
    )
    median = exact_median(hours, ["seller_id"], "_hours", "median_hours")
    return stats.join(median, "seller_id").select("seller_id", "orders", "avg_hours", "median_hours")


def review_response_time(reviews_raw: DataFrame) -> DataFrame:
    """Per month of review creation: answered reviews and mean and median answer hours."""
    rows = (
        reviews_raw.distinct()
        .where(F.col("review_creation_date").isNotNull() & F.col("review_answer_timestamp").isNotNull())
        .select(
            F.year("review_creation_date").alias("year"),
            F.month("review_creation_date").alias("month"),
            hours_between("review_creation_date", "review_answer_timestamp").alias("_hours"),
        )
    )
    stats = rows.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("answered"), F.avg("_hours").alias("avg_hours")
    )
    median = exact_median(rows, ["year", "month"], "_hours", "median_hours")
    return stats.join(median, ["year", "month"]).select(
        "year", "month", "answered", "avg_hours", "median_hours"
    )


def delivery_lead_time_by_state(orders: DataFrame, profile: DataFrame) -> DataFrame:
    """Per cleaned customer state: delivered orders and mean and median days from purchase to delivery.

    Uses distinct (order_id, purchase, delivery) combinations with both
    times present; days are exact seconds / 86400, unrounded.
    """
    delivered = (
        orders.where(F.col("order_delivered_customer_date").isNotNull())
        .select("order_id", "customer_id", "order_purchase_timestamp", "order_delivered_customer_date")
        .join(profile.select("customer_id", "state"), "customer_id")
        .select("state", "order_id", "order_purchase_timestamp", "order_delivered_customer_date")
        .distinct()
        .select(
            "state",
            (hours_between("order_purchase_timestamp", "order_delivered_customer_date") / 24).alias("_days"),
        )
    )
    stats = delivered.groupBy("state").agg(
        F.count(F.lit(1)).alias("delivered"), F.avg("_days").alias("avg_days")
    )
    median = exact_median(delivered, ["state"], "_days", "median_days")
    return stats.join(median, "state").select("state", "delivered", "avg_days", "median_days")


def late_delivery_causes(orders: DataFrame, items: DataFrame, profile: DataFrame) -> DataFrame:
    """Late orders per customer region by where the delay began.

    The seller is the cause when the carrier got the order after the deadline of
    any of its items, else the carrier; without a hand-over time or a deadline the
    cause is unknown. ``orders`` holds one row per order_id.
    """
    days = calendar_day_diff("order_delivered_customer_date", "order_estimated_delivery_date")
    late = orders.select("order_id", "customer_id", "order_delivered_carrier_date", days.alias("_days")).where("_days > 0")
    deadlines = items.groupBy("order_id").agg(F.min("shipping_deadline").alias("_deadline"))
    handed = F.col("order_delivered_carrier_date")
    cause = (
        F.when(handed.isNull() | F.col("_deadline").isNull(), "unknown")
        .when(handed > F.col("_deadline"), "seller")
        .otherwise("carrier")
    )
    counts = (
        late.join(deadlines, "order_id", "left")
        .join(profile.select("customer_id", "region"), "customer_id")
        .groupBy("region", cause.alias("cause"))
        .agg(F.count(F.lit(1)).alias("late_orders"), mean_half_up("_days").alias("avg_days_late"))
    )
    total = F.sum("late_orders").over(Window.partitionBy("region"))
    return counts.select(
        "region", "cause", "late_orders", pct_half_up(F.col("late_orders"), total).alias("share_pct"), "avg_days_late"
    )
