"""Gold layer: marts by customer location and purchase month.

All marts share one shape: a fact table inner-joined to cleaned orders on
``order_id`` and to the customer profile on ``customer_id``, grouped by
``region, state, city`` [plus one dimension] ``year, month``.  Joins are plain
equi-joins: Spark's adaptive execution picks broadcast or sort-merge from
runtime sizes, and NULL keys are filtered before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commerce_lake.functions import mean_half_up, pct_half_up

LOCATION = ["region", "state", "city"]
PERIOD = ["year", "month"]
GRAIN = LOCATION + PERIOD

# Gold mart names in build order.
MARTS = [
    "freight_by_location",
    "category_sales",
    "ticket_by_location",
    "review_distribution",
    "orders_by_location",
    "payment_mix",
    "delivery_status_mix",
]


def asc_nulls_last(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def located_orders(orders: DataFrame, profile: DataFrame) -> DataFrame:
    """Each cleaned order row with its customer's region, state and city."""
    where = profile.select("customer_id", *LOCATION)
    return orders.join(where, "customer_id").select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        *LOCATION,
        *PERIOD,
    )


def located_periods(orders: DataFrame, profile: DataFrame | None) -> DataFrame:
    """The narrow (order_id, location, period) base that facts join to.

    A repeated order row stays repeated, so its facts count again. Orders that carry
    their location already need no profile.
    """
    if profile is None:
        return orders.select("order_id", *LOCATION, *PERIOD)
    return (
        orders.select("order_id", "customer_id", *PERIOD)
        .join(profile.select("customer_id", *LOCATION), "customer_id")
        .select("order_id", *LOCATION, *PERIOD)
    )


def located(facts: DataFrame, orders: DataFrame, profile: DataFrame | None) -> DataFrame:
    """Fact rows with the location and period of every matching order row."""
    return facts.join(located_periods(orders, profile), "order_id")


def mart(
    facts: DataFrame,
    dims: Sequence[str],
    measures: Mapping[str, Column],
    largest_first: str | None = None,
) -> DataFrame:
    """Group located facts by location, dimensions and period.

    With ``largest_first`` the rows come back ordered by that measure
    descending, then by the group columns ascending with NULL last.
    """
    keys = LOCATION + list(dims) + PERIOD
    out = facts.groupBy(*keys).agg(*[c.alias(n) for n, c in measures.items()])
    if largest_first is not None:
        out = out.orderBy(F.col(largest_first).desc(), *asc_nulls_last(keys))
    return out


def freight_by_location(items: DataFrame, orders: DataFrame, profile: DataFrame) -> DataFrame:
    """Mean freight per item row, exact and half-up to 2 places."""
    return mart(located(items, orders, profile), [], {"avg_freight": mean_half_up("freight_cost")})


def ticket_by_location(items: DataFrame, orders: DataFrame, profile: DataFrame) -> DataFrame:
    """Mean item price per item row, freight excluded."""
    return mart(located(items, orders, profile), [], {"avg_item_price": mean_half_up("price")})


def category_sales(
    items: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    profile: DataFrame | None,
    ordered: bool = True,
) -> DataFrame:
    """Item units per product category, largest first; items of unknown products drop out.

    ``ordered=False`` skips the final sort for callers that aggregate further.
    """
    # The orders come first: items and orders may be stored side by side.
    with_category = located(items.select("order_id", "product_id"), orders, profile).join(
        products.select("product_id", "product_category_name"), "product_id"
    )
    return mart(
        with_category,
        ["product_category_name"],
        {"units_sold": F.count(F.lit(1))},
        largest_first="units_sold" if ordered else None,
    )


def review_distribution(reviews: DataFrame, orders: DataFrame, profile: DataFrame) -> DataFrame:
    """Reviews with an id per score; a NULL score is its own group and a group can count 0."""
    return mart(
        located(reviews, orders, profile),
        ["review_score"],
        {"review_count": F.count("review_id")},
    )


def orders_by_location(orders: DataFrame, profile: DataFrame) -> DataFrame:
    """Order rows per location and month, every status and repeat counted."""
    return mart(located_periods(orders, profile), [], {"order_count": F.count(F.lit(1))})


def payment_mix(
    payments: DataFrame, orders: DataFrame, profile: DataFrame | None, ordered: bool = True
) -> DataFrame:
    """Payment parts per method, largest first (unsorted with ``ordered=False``)."""
    return mart(
        located(payments.select("order_id", "payment_method"), orders, profile),
        ["payment_method"],
        {"payment_count": F.count(F.lit(1))},
        largest_first="payment_count" if ordered else None,
    )


def status_counts(located_rows: DataFrame, late: Column, early: Column, on_time: Column) -> DataFrame:
    """Counts and half-up percentages of on-time, late and early rows per location and month."""
    counts = located_rows.groupBy(*GRAIN).agg(
        F.count_if(on_time).alias("on_time_count"),
        F.count_if(late).alias("late_count"),
        F.count_if(early).alias("early_count"),
        F.count(F.lit(1)).alias("total_count"),
    )
    return counts.select(
        *GRAIN,
        "on_time_count",
        "late_count",
        "early_count",
        "total_count",
        pct_half_up("on_time_count", "total_count").alias("on_time_pct"),
        pct_half_up("late_count", "total_count").alias("late_pct"),
        pct_half_up("early_count", "total_count").alias("early_pct"),
    )


def delivery_status_mix(orders: DataFrame, profile: DataFrame | None) -> DataFrame:
    """Shares of order rows whose status text says delivered, late or early."""
    status = F.col("order_status")
    base = orders
    if profile is not None:
        base = orders.select("customer_id", "order_status", *PERIOD).join(
            profile.select("customer_id", *LOCATION), "customer_id"
        )
    return status_counts(
        base,
        late=status == "late_delivery",
        early=status == "early_delivery",
        on_time=status == "delivered",
    )


def build_marts(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    products: DataFrame,
    profile: DataFrame | None,
    reviews: DataFrame,
) -> dict[str, DataFrame]:
    """The seven marts from silver tables, keyed by mart name in build order."""
    return {
        "freight_by_location": freight_by_location(items, orders, profile),
        "category_sales": category_sales(items, products, orders, profile),
        "ticket_by_location": ticket_by_location(items, orders, profile),
        "review_distribution": review_distribution(reviews, orders, profile),
        "orders_by_location": orders_by_location(orders, profile),
        "payment_mix": payment_mix(payments, orders, profile),
        "delivery_status_mix": delivery_status_mix(orders, profile),
    }
