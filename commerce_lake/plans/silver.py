"""Silver layer: cleaned orders, items, payments, products, sellers, reviews
and the customer profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_lake.functions import (
    box_volume,
    clamp_non_negative,
    exact_sum,
    half_up_ratio,
    line_total,
    minutes_between,
    missing_to_zero,
    payment_label,
    round_half_up,
    size_class,
    state_region,
)
from commerce_lake.operators import dedupe_by_key
from commerce_lake.operators.arrival import arrival_order

UNKNOWN = "unknown"


def clean_orders(orders: DataFrame) -> DataFrame:
    """Orders with an id, a customer and a purchase time; approval latency and period added.

    No dedupe and no status filter: repeated rows stay.
    """
    ts = F.col("order_purchase_timestamp")
    # Plain IS NOT NULL predicates (rather than dropna) are pushed into the scan.
    required = F.col("order_id").isNotNull() & F.col("customer_id").isNotNull() & ts.isNotNull()
    return orders.where(required).select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        minutes_between(ts, "order_approved_at").alias("approval_time_minutes"),
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
    )


def latest_orders(orders: DataFrame) -> DataFrame:
    """One cleaned row per order_id: the last usable row of the feed in arrival order.

    ``orders`` is a direct file scan of the raw feed.
    """
    rest = [c for c in orders.columns if c != "order_id"]
    usable = arrival_order(orders).dropna(subset=["order_id", "customer_id", "order_purchase_timestamp"])
    last = usable.groupBy("order_id").agg(F.max_by(F.struct(*rest), F.col("_arrival")).alias("_last"))
    return clean_orders(last.select("order_id", "_last.*"))


def clean_order_items(items: DataFrame) -> DataFrame:
    """One row per (order_id, order_item_id); missing money is 0.0, line total added."""
    first = dedupe_by_key(
        items,
        ["order_id", "order_item_id"],
        ["product_id", "seller_id", "shipping_limit_date", "price", "freight_value"],
    )
    price = missing_to_zero("price")
    freight = missing_to_zero("freight_value")
    return first.select(
        "order_id",
        F.col("order_item_id").alias("item_id"),
        "product_id",
        "seller_id",
        F.col("shipping_limit_date").alias("shipping_deadline"),
        price.alias("price"),
        freight.alias("freight_cost"),
        line_total(price, freight).alias("total_value"),
    )


def clean_payments(payments: DataFrame) -> DataFrame:
    """One row per payment part, labelled; the sequence number is dropped."""
    first = dedupe_by_key(
        payments,
        ["order_id", "payment_sequential"],
        ["payment_type", "payment_installments", "payment_value"],
    )
    return first.select(
        "order_id",
        payment_label("payment_type").alias("payment_method"),
        round_half_up(missing_to_zero("payment_value")).alias("payment_amount"),
        F.coalesce(F.col("payment_installments"), F.lit(0).cast("bigint")).alias("payment_installments"),
    )


def clean_products(products: DataFrame) -> DataFrame:
    """One row per product with non-negative weight, box volume and size class."""
    first = dedupe_by_key(
        products,
        ["product_id"],
        [
            "product_category_name",
            "product_photos_qty",
            "product_weight_g",
            "product_length_cm",
            "product_height_cm",
            "product_width_cm",
        ],
    )
    zero = F.lit(0).cast("bigint")

    def dim(c: str):
        return F.coalesce(F.col(c), zero)

    volume = box_volume(dim("product_length_cm"), dim("product_height_cm"), dim("product_width_cm"))
    return first.select(
        "product_id",
        "product_category_name",
        clamp_non_negative(dim("product_weight_g")).alias("product_weight_g"),
        volume.alias("product_volume_cm3"),
        size_class(volume).alias("product_size_category"),
    )


def clean_sellers(sellers: DataFrame) -> DataFrame:
    """One row per seller with defaulted city and state and the state's region."""
    first = dedupe_by_key(
        sellers, ["seller_id"], ["seller_zip_code_prefix", "seller_city", "seller_state"]
    )
    state = F.coalesce(F.col("seller_state"), F.lit(UNKNOWN))
    return first.select(
        "seller_id",
        F.coalesce(F.col("seller_city"), F.lit(UNKNOWN)).alias("city"),
        state.alias("state"),
        state_region(state).alias("region"),
    )


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Distinct (review_id, order_id, review_score) triples, NULLs kept."""
    return reviews.select("review_id", "order_id", "review_score").distinct()


def unique_customers(customers: DataFrame) -> DataFrame:
    """One raw customer row per customer_id (first by person, zip, city, state)."""
    return dedupe_by_key(
        customers,
        ["customer_id"],
        ["customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"],
    )


def unique_sellers(sellers: DataFrame) -> DataFrame:
    """One raw seller row per seller_id (first by zip, city, state)."""
    return dedupe_by_key(
        sellers, ["seller_id"], ["seller_zip_code_prefix", "seller_city", "seller_state"]
    )


def customer_order_stats(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer: distinct orders and delivered order rows of the raw feed."""
    per_customer = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_if(F.col("order_status") == "delivered").alias("delivered_orders"),
    )
    ids = customers.select("customer_id").distinct()
    return ids.join(per_customer, "customer_id", "left").select(
        "customer_id",
        F.coalesce("total_orders", F.lit(0).cast("bigint")).alias("total_orders"),
        F.coalesce("delivered_orders", F.lit(0).cast("bigint")).alias("delivered_orders"),
    )


_PAYMENT_TYPES = ["credit_card", "boleto", "voucher", "debit_card"]


def _payments_per_order(payments: DataFrame) -> DataFrame:
    # Payments folded to one row per order before the join: the join then
    # never fans out, and a customer's totals are sums of order partials.
    value = F.col("payment_value")
    return payments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        exact_sum(F.when(~F.isnan(value), value)).alias("_sum"),
        F.count(value).alias("_n"),
        F.count_if(F.isnan(value)).alias("_nan"),
        *[F.count_if(F.col("payment_type") == t).alias(f"_{t}") for t in _PAYMENT_TYPES],
    )


def customer_payment_stats(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per customer id of the raw order feed (NULL included): mean payment and rows per type.

    Every order row meets every payment row of its order_id; repeats count.
    The mean is NaN when any joined value is NaN and NULL when none is present.
    """
    per_order = _payments_per_order(payments)
    joined = orders.select("customer_id", "order_id").join(per_order, "order_id")
    stats = joined.groupBy("customer_id").agg(
        F.sum("_sum").alias("_sum"),
        F.sum("_n").alias("_n"),
        F.sum("_nan").alias("_nan"),
        *[F.sum(f"_{t}").alias(f"payments_{t}") for t in _PAYMENT_TYPES],
    )
    ids = orders.select("customer_id").distinct()
    out = ids.join(stats, ids["customer_id"].eqNullSafe(stats["customer_id"]), "left")
    zero = F.lit(0).cast("bigint")
    ticket = (
        F.when(F.coalesce(F.col("_nan"), zero) > 0, F.lit(float("nan")))
        .otherwise(half_up_ratio(F.col("_sum"), F.col("_n")))
    )
    return out.select(
        ids["customer_id"],
        ticket.alias("average_ticket"),
        *[F.coalesce(F.col(f"payments_{t}"), zero).alias(f"payments_{t}") for t in _PAYMENT_TYPES],
    )


def customer_locations(customers: DataFrame) -> DataFrame:
    """Cleaned location per customer_id: the profile's columns that need no order data."""
    people = unique_customers(customers)
    state = F.coalesce(F.col("customer_state"), F.lit(UNKNOWN))
    return people.select(
        "customer_id",
        "customer_unique_id",
        F.coalesce(F.col("customer_city"), F.lit(UNKNOWN)).alias("city"),
        state.alias("state"),
        state_region(state).alias("region"),
    )


def customer_profile(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per customer_id: cleaned location plus raw order and payment statistics.

    Statistics come from the raw feeds, so dropped or repeated order rows
    still count; order customer ids unknown to customers give no row.
    """
    located = customer_locations(customers)
    paid = ["_sum", "_n", "_nan", *[f"_{t}" for t in _PAYMENT_TYPES]]
    # Orders meet their payments first: what remains for each customer then needs no second pass over the orders.
    per_order = (
        orders.where(F.col("customer_id").isNotNull())
        .select("customer_id", "order_id", (F.col("order_status") == "delivered").alias("_delivered"))
        .join(_payments_per_order(payments), "order_id", "left")
        .groupBy("order_id", "customer_id")
        .agg(F.count_if("_delivered").alias("_delivered"), *[F.sum(c).alias(c) for c in paid])
    )
    stats = per_order.groupBy("customer_id").agg(
        F.count("order_id").alias("total_orders"),
        F.sum("_delivered").alias("delivered_orders"),
        *[F.sum(c).alias(c) for c in paid[:3]],
        *[F.sum(f"_{t}").alias(f"payments_{t}") for t in _PAYMENT_TYPES],
    )
    zero = F.lit(0).cast("bigint")
    ticket = F.when(F.coalesce(F.col("_nan"), zero) > 0, F.lit(0.0)).otherwise(
        F.coalesce(half_up_ratio(F.col("_sum"), F.col("_n")), F.lit(0.0))
    )
    return (
        located.join(stats, "customer_id", "left")
        .select(
            "customer_id",
            "customer_unique_id",
            "city",
            "state",
            "region",
            F.coalesce("total_orders", zero).alias("total_orders"),
            F.coalesce("delivered_orders", zero).alias("delivered_orders"),
            ticket.alias("average_ticket"),
            *[F.coalesce(F.col(f"payments_{t}"), zero).alias(f"payments_{t}") for t in _PAYMENT_TYPES],
        )
    )
