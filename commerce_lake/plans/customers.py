"""Person-level analyses: cohorts, repeat buying, RFM inputs and identities.

A person is a ``customer_unique_id``; each purchase creates a new
``customer_id`` record, so orders reach persons through the customer profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_lake.functions import exact_sum, pct_half_up

def _zero() -> F.Column:
    return F.lit(0).cast("bigint")


def person_orders(orders: DataFrame, profile: DataFrame) -> DataFrame:
    """Cleaned order rows with the person and cleaned state of their customer record."""
    return orders.join(profile.select("customer_id", "customer_unique_id", "state"), "customer_id")


def _month_index(ts) -> F.Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def cohort_retention(orders: DataFrame, profile: DataFrame) -> DataFrame:
    """Share of each first-purchase cohort that buys again k calendar months later."""
    rows = person_orders(orders, profile)
    first_month = orders.groupBy("order_id").agg(
        F.min(_month_index(F.col("order_purchase_timestamp"))).alias("_m")
    )
    person_months = (
        rows.select("customer_unique_id", "order_id")
        .distinct()
        .join(first_month, "order_id")
        .select("customer_unique_id", "_m")
        .distinct()
    )
    cohorts = person_months.groupBy("customer_unique_id").agg(F.min("_m").alias("_cohort"))
    activity = person_months.join(cohorts, "customer_unique_id").select(
        "customer_unique_id", "_cohort", (F.col("_m") - F.col("_cohort")).alias("month_offset")
    )
    sizes = cohorts.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = activity.groupBy("_cohort", "month_offset").agg(F.count(F.lit(1)).alias("active"))
    return active.join(sizes, "_cohort").select(
        F.floor(F.col("_cohort") / 12).cast("int").alias("cohort_year"),
        (F.pmod(F.col("_cohort"), F.lit(12)) + 1).cast("int").alias("cohort_month"),
        F.col("month_offset").cast("int").alias("month_offset"),
        "cohort_size",
        "active",
        pct_half_up("active", "cohort_size").alias("retention_pct"),
    )


def repeat_buyer_rate_by_state(orders: DataFrame, profile: DataFrame) -> DataFrame:
    """Per cleaned customer state: buyers and those with two or more distinct orders there."""
    per_person = (
        person_orders(orders, profile)
        .groupBy("state", "customer_unique_id")
        .agg(F.count_distinct("order_id").alias("_orders"))
    )
    counts = per_person.groupBy("state").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("_orders") >= 2).alias("repeat_buyers")
    )
    return counts.select(
        "state", "buyers", "repeat_buyers", pct_half_up("repeat_buyers", "buyers").alias("repeat_pct")
    )


def rfm_values(orders: DataFrame, profile: DataFrame, payments: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per person.

    Recency is counted in days to the day after the latest purchase date of
    all cleaned orders; monetary sums each payment row of the person's
    distinct orders once.
    """
    reference_day = F.date_add(
        F.to_date(orders.agg(F.max("order_purchase_timestamp")).scalar()), 1
    )
    paid = payments.groupBy("order_id").agg(exact_sum("payment_amount").alias("_paid"))
    # One row per person and order, so that orders meet customers and payments only once.
    per_order = (
        person_orders(orders, profile)
        .groupBy("customer_unique_id", "order_id")
        .agg(F.max("order_purchase_timestamp").alias("_last"))
        .join(paid, "order_id", "left")
    )
    # Orders without a person form a row of their own, which has no monetary value.
    known = F.col("customer_unique_id").isNotNull()
    persons = per_order.groupBy("customer_unique_id").agg(
        F.max("_last").alias("last_purchase"),
        F.count("order_id").alias("frequency"),
        F.sum(F.when(known, F.col("_paid"))).alias("_monetary"),
    )
    return persons.select(
        "customer_unique_id",
        "last_purchase",
        F.datediff(reference_day, F.to_date("last_purchase")).alias("recency_days"),
        "frequency",
        F.coalesce(F.round("_monetary", 2).cast("double"), F.lit(0.0)).alias("monetary"),
    )


def customer_identity_map(orders: DataFrame, profile: DataFrame) -> DataFrame:
    """Per person: customer records, distinct states, distinct orders, first and last purchase."""
    records = profile.groupBy("customer_unique_id").agg(
        F.count_distinct("customer_id").alias("customer_ids"),
        F.count_distinct("state").alias("states"),
    )
    bought = (
        person_orders(orders, profile)
        .groupBy("customer_unique_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.min("order_purchase_timestamp").alias("first_purchase"),
            F.max("order_purchase_timestamp").alias("last_purchase"),
        )
    )
    return records.join(bought, "customer_unique_id", "left").select(
        "customer_unique_id",
        "customer_ids",
        "states",
        F.coalesce("orders", _zero()).alias("orders"),
        "first_purchase",
        "last_purchase",
    )
