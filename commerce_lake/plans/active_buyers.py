"""Active buyers over any period, answered from one small sketch per region and day.

A sketch of distinct buyers can be merged with others without counting anybody twice, even where
the merged periods overlap. A window of any length is therefore the union of two
stretches whose length is a power of two, and these are built by doubling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commerce_lake.plans import gold
from commerce_lake.session import cut_lineage
from commerce_lake.sources import path_exists, replace_partitions

WINDOWS = (1, 7, 30, 365)
#: Log of the sketch's registers: the standard error is 0.8%, at up to 16 KB a sketch.
LOG_REGISTERS = 14
SUMMARY = "region string, purchase_date date, buyers binary, year int, month int"


def daily_buyers(located_orders: DataFrame, profile: DataFrame) -> DataFrame:
    """One sketch of distinct persons per customer region and purchase date."""
    persons = located_orders.join(profile.select("customer_id", "customer_unique_id"), "customer_id")
    return persons.groupBy("region", F.to_date("order_purchase_timestamp").alias("purchase_date"), *gold.PERIOD).agg(
        F.hll_sketch_agg("customer_unique_id", LOG_REGISTERS).alias("buyers")
    ).select("region", "purchase_date", "buyers", *gold.PERIOD)


def add_buyers(spark: SparkSession, path: str, new: DataFrame) -> None:
    """Merge the summaries of new orders into the stored ones; only months that they touch are written."""
    new = cut_lineage(new)
    merged = new
    if path_exists(spark, path):
        stored = spark.read.schema(SUMMARY).parquet(path)
        touched = stored.join(F.broadcast(new.select(*gold.PERIOD).distinct()), gold.PERIOD, "left_semi")
        merged = cut_lineage(
            touched.unionByName(new).groupBy("region", "purchase_date", *gold.PERIOD).agg(F.hll_union_agg("buyers").alias("buyers"))
        )
    replace_partitions(merged.select("region", "purchase_date", "buyers", *gold.PERIOD), path, gold.PERIOD)


def _merged(a: Column, b: Column) -> Column:
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(F.hll_union(a, b))


def active_buyers(summaries: DataFrame, windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """Buyers in the ``window_days`` days up to each date on which a region sold anything.

    The work depends on the number of regions and days, not on the number of orders.
    """
    span = summaries.groupBy("region").agg(F.min("purchase_date").alias("first"), F.max("purchase_date").alias("last"))
    calendar = span.select("region", F.explode(F.sequence("first", "last")).alias("purchase_date"))
    days = calendar.join(summaries.select("region", "purchase_date", "buyers"), ["region", "purchase_date"], "left")
    by_day = Window.partitionBy("region").orderBy("purchase_date")
    days, length, found = days.withColumn("stretch", F.col("buyers")), 1, {}
    for window in sorted(windows):
        while 2 * length <= window:
            days = days.withColumn("stretch", _merged(F.col("stretch"), F.lag("stretch", length).over(by_day)))
            length *= 2
        rest = F.lag("stretch", window - length).over(by_day) if window > length else F.lit(None).cast("binary")
        days = days.withColumn(f"last_{window}", _merged(F.col("stretch"), rest))
        found[window] = F.struct(F.lit(window).alias("window_days"), F.hll_sketch_estimate(f"last_{window}").cast("double").alias("approx_buyers"))
    return days.where("buyers IS NOT NULL").select("region", "purchase_date", F.inline(F.array(*found.values())))
