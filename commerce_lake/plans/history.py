"""What was known, or under way, at a moment in the past."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commerce_lake.operators.ordered import asof_join, running_sums


def purchase_time_features(
    items: DataFrame, orders: DataFrame, raw_reviews: DataFrame, reviews: DataFrame, profile: DataFrame
) -> DataFrame:
    """One row per order and seller with the seller's reviews and the buyer's orders before the purchase.

    ``orders`` has one row per order_id. Only reviews created, and orders placed, before the
    purchase count, so a model trained on the result sees nothing that came later; the
    value to predict, ``order_score``, is the exception.
    """
    sold = items.select("order_id", "seller_id").distinct()
    filed = (
        raw_reviews.where("review_score IS NOT NULL AND review_creation_date IS NOT NULL")
        .select("review_id", "order_id", "review_score", "review_creation_date").distinct()
        .join(sold, "order_id")
        .groupBy("seller_id", F.col("review_creation_date").alias("last_review_date"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("review_score").alias("_sum"))
    )
    # One row per seller and day.
    so_far = Window.partitionBy("seller_id").orderBy("last_review_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = filed.select(
        "seller_id",
        "last_review_date",
        (F.col("_sum") / F.col("_n")).alias("last_avg_score"),
        F.sum("_n").over(so_far).alias("known_reviews"),
        (F.sum("_sum").over(so_far) / F.sum("_n").over(so_far)).alias("known_avg_score"),
    )
    persons = Window.partitionBy("customer_unique_id").orderBy("order_purchase_timestamp")
    earlier = (
        orders.select("order_id", "customer_id", "order_purchase_timestamp")
        .join(profile.select("customer_id", "customer_unique_id"), "customer_id")
        .select("order_id", (F.rank().over(persons) - 1).cast("long").alias("buyer_orders_before"))
    )
    scores = reviews.groupBy("order_id").agg(F.avg("review_score").alias("order_score"))
    placed = sold.join(orders.select("order_id", "order_purchase_timestamp"), "order_id")
    return (
        asof_join(placed, known, ["seller_id"], "order_purchase_timestamp", "last_review_date")
        .join(earlier, "order_id", "left")
        .join(scores, "order_id", "left")
        .select(
            "order_id", "seller_id", "order_purchase_timestamp",
            F.coalesce("known_reviews", F.lit(0)).alias("known_reviews"),
            "known_avg_score", "last_review_date", "last_avg_score",
            F.coalesce("buyer_orders_before", F.lit(0)).alias("buyer_orders_before"),
            "order_score",
        )
    )


def seller_transit_peaks(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: parcels, pairs of them on their way at the same time, and the first peak.

    A parcel is on its way from its hand-over to the carrier until just before its delivery.
    Sweeping over these moments counts each overlapping pair once, when the later
    parcel starts, without ever forming the pairs.
    """
    start, end = "order_delivered_carrier_date", "order_delivered_customer_date"
    parcels = items.select("order_id", "seller_id").distinct().join(orders.where(F.col(end) > F.col(start)).select("order_id", start, end), "order_id")
    moment = F.explode(F.array(*[F.struct(F.col(c).alias("at"), F.lit(n).alias("n")) for c, n in ((start, 1), (end, -1))]))
    moments = (
        parcels.select("seller_id", moment.alias("_m"))
        .groupBy("seller_id", F.col("_m.at").alias("at"))
        .agg(F.count_if(F.col("_m.n") > 0).alias("started"), F.sum("_m.n").cast("long").alias("change"))
    )
    swept = running_sums(moments, "seller_id", "at", {"change": "under_way"})
    others = F.col("under_way") - F.col("started")
    pairs = F.col("started") * others + F.floor(F.col("started") * (F.col("started") - 1) / 2)
    return swept.groupBy("seller_id").agg(
        F.sum("started").alias("parcels"),
        F.sum(pairs).alias("overlapping_pairs"),
        F.max("under_way").alias("peak_parcels"),
        F.min_by("at", F.struct(-F.col("under_way"), "at")).alias("peak_start"),
    )
