"""Geolocation: zip-prefix centres and customer-to-seller distances."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_lake.functions import haversine_km
from commerce_lake.functions.scalars import EARTH_RADIUS_KM
from commerce_lake.operators import top_k_per_group
from commerce_lake.session import cut_lineage

# Bounding box of plausible points; anything outside is junk.
LAT_RANGE = (-34.0, 5.5)
LNG_RANGE = (-74.0, -34.0)


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """One centre per zip prefix from its distinct in-country observations."""
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    kept = geolocation.distinct().where(
        lat.between(*LAT_RANGE) & lng.between(*LNG_RANGE)
    )
    return kept.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")).agg(
        F.count(F.lit(1)).alias("n_points"), F.avg(lat).alias("lat"), F.avg(lng).alias("lng")
    )


#: Sizes in degrees of the grid cells in which nearby sellers are looked for; the last ones hold the whole country.
RINGS = (0.25, 1.0, 4.0, 16.0, 64.0)
KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180


def nearest_sellers(sellers: DataFrame, centroids: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest sellers of every zip area, by distance and then seller id.

    ``sellers`` has one raw row per seller, placed at the centre of its zip area. An area is
    first compared with the sellers of its own small grid cell and the eight around it.
    If ``k`` of these are nearer than any seller outside can be, the area is done; else it looks
    again in larger cells.
    """
    centres = cut_lineage(centroids.select("zip_code_prefix", "lat", "lng"))
    placed = sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("zip_code_prefix")).join(centres, "zip_code_prefix")
    # Sellers of one area are equally far from anywhere, so the first k ids of each suffice.
    placed = cut_lineage(
        top_k_per_group(placed, ["zip_code_prefix"], [F.col("seller_id")], k)
        .select("seller_id", F.col("lat").alias("_lat"), F.col("lng").alias("_lng"))
    )
    waiting, done = centres, []
    for size in RINGS:
        cell = lambda c: F.floor(F.col(c) / size)
        around = lambda c: F.explode(F.sequence(cell(c) - 1, cell(c) + 1))
        near = (
            waiting.withColumn("_row", around("lat")).withColumn("_column", around("lng"))
            .join(placed.withColumn("_row", cell("_lat")).withColumn("_column", cell("_lng")), ["_row", "_column"])
        )
        km = F.round(haversine_km(F.col("lat"), F.col("lng"), F.col("_lat"), F.col("_lng")), 3)
        # Sellers outside are a whole cell away, to the north or south or beyond a meridian.
        east = F.asin(F.cos(F.radians("lat")) * math.sin(math.radians(min(size, 90.0)))) * EARTH_RADIUS_KM
        reach = F.lit(math.inf) if size == RINGS[-1] else F.least(F.lit(size * KM_PER_DEGREE), east) - 0.001
        ranked = top_k_per_group(
            near.select("zip_code_prefix", "seller_id", km.alias("distance_km"), reach.alias("_reach")),
            ["zip_code_prefix"], [F.col("distance_km"), F.col("seller_id")], k,
        )
        found = cut_lineage(ranked)
        if size == RINGS[-1]:
            done.append(found)
            break
        settled = found.where((F.col("rank") == k) & (F.col("distance_km") < F.col("_reach"))).select("zip_code_prefix")
        done.append(found.join(settled, "zip_code_prefix", "left_semi"))
        waiting = cut_lineage(waiting.join(settled, "zip_code_prefix", "left_anti"))
    return reduce(DataFrame.unionByName, done).select("zip_code_prefix", "rank", "seller_id", "distance_km")


def customer_seller_distance(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    profile: DataFrame,
    sellers: DataFrame,
    centroids: DataFrame,
) -> DataFrame:
    """Great-circle km between customer and seller zip centres, per cleaned customer state.

    ``customers`` and ``sellers`` are the deduplicated raw rows (one per id),
    which keep the zip prefix that the cleaned tables drop.
    """
    centre = centroids.select("zip_code_prefix", "lat", "lng")
    customer_at = (
        customers.select("customer_id", F.col("customer_zip_code_prefix").alias("zip_code_prefix"))
        .join(centre, "zip_code_prefix")
        .join(profile.select("customer_id", "state"), "customer_id")
        .select("customer_id", "state", F.col("lat").alias("_clat"), F.col("lng").alias("_clng"))
    )
    seller_at = (
        sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("zip_code_prefix"))
        .join(centre, "zip_code_prefix")
        .select("seller_id", F.col("lat").alias("_slat"), F.col("lng").alias("_slng"))
    )
    buyers = orders.select("order_id", "customer_id").distinct()
    # Item-customer pairs counted per (seller, customer) first: a large
    # seller's rows combine map-side before they meet the zip centres.
    pair_counts = (
        items.select("order_id", "seller_id")
        .join(buyers, "order_id")
        .groupBy("seller_id", "customer_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    pairs = pair_counts.join(seller_at, "seller_id").join(customer_at, "customer_id")
    km = haversine_km(F.col("_clat"), F.col("_clng"), F.col("_slat"), F.col("_slng"))
    return pairs.groupBy("state").agg(
        F.sum("_n").alias("items"),
        (F.sum(km * F.col("_n")) / F.sum("_n")).alias("avg_km"),
        F.max(km).alias("max_km"),
    )


def order_distances(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    centroids: DataFrame,
) -> DataFrame:
    """Per order_id: mean km between its customer's and its sellers' zip centres."""
    centre = centroids.select("zip_code_prefix", "lat", "lng")
    customer_at = customers.select(
        "customer_id", F.col("customer_zip_code_prefix").alias("zip_code_prefix")
    ).join(centre, "zip_code_prefix").select(
        "customer_id", F.col("lat").alias("_clat"), F.col("lng").alias("_clng")
    )
    seller_at = sellers.select(
        "seller_id", F.col("seller_zip_code_prefix").alias("zip_code_prefix")
    ).join(centre, "zip_code_prefix").select(
        "seller_id", F.col("lat").alias("_slat"), F.col("lng").alias("_slng")
    )
    # Rows of one order and seller meet the sellers once, so a busy seller brings fewer rows.
    pairs = (
        items.groupBy("order_id", "seller_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(seller_at, "seller_id")
        .join(orders.select("order_id", "customer_id").distinct(), "order_id")
        .join(customer_at, "customer_id")
    )
    km = haversine_km(F.col("_clat"), F.col("_clng"), F.col("_slat"), F.col("_slng"))
    return pairs.groupBy("order_id").agg((F.sum(km * F.col("n")) / F.sum("n")).alias("km"))
