"""Units that each product category will sell in the coming months, with a backtest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Months of history that a forecast uses, and how much a month counts against the next one in a category's share.
HISTORY = 12
FADE = 0.85
#: Months ahead.
HORIZON = 3


def monthly_units(items: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """(product_category_name, m, units): ``m`` numbers the months through all years.

    An item counts in the month in which its order was first placed.
    """
    placed = orders.groupBy("order_id").agg(F.min("order_purchase_timestamp").alias("_ts"))
    month = (F.year("_ts") * 12 + F.month("_ts") - 1).alias("m")
    return (
        items.select("order_id", "product_id")
        .join(products.select("product_id", "product_category_name"), "product_id")
        .join(placed, "order_id")
        .groupBy("product_category_name", month)
        .agg(F.count(F.lit(1)).alias("units"))
    )


def category_demand_forecast(units: DataFrame) -> DataFrame:
    """Forecasts for the last three months with units, made from earlier ones only, and for the next three.

    All sales together follow a straight line through the last ``HISTORY`` months. Each
    category gets its share of that: single categories sell too little for a trend of
    their own. ``units`` is read several times, so pass a stored table.
    """
    last = units.agg(F.max("m")).first()[0]
    known_until = F.explode(F.array(F.lit((last or 0) - HORIZON), F.lit(last or 0))).alias("known_until")
    age = F.col("known_until") - F.col("m")
    history = units.select("*", known_until).withColumn("age", age).where(F.col("age").between(0, HISTORY - 1))
    totals = history.groupBy("known_until", "age").agg(F.sum("units").alias("units"))
    trend = totals.groupBy("known_until").agg(
        # A single month has no slope.
        F.coalesce(F.regr_slope("units", -F.col("age")), F.lit(0.0)).alias("slope"),
        F.coalesce(F.regr_intercept("units", -F.col("age")), F.avg("units")).alias("level"),
        F.sum(F.col("units") * F.pow(F.lit(FADE), F.col("age"))).alias("faded_total"),
    )
    faded = history.groupBy("product_category_name", "known_until").agg(F.sum(F.col("units") * F.pow(F.lit(FADE), F.col("age"))).alias("faded"))
    # Categories with units only lately, or only long ago, have a share of 0.
    wanted = units.select("product_category_name").distinct().select("*", known_until).join(F.broadcast(trend), "known_until", "left")
    same = wanted["product_category_name"].eqNullSafe(faded["product_category_name"]) & (wanted["known_until"] == faded["known_until"])
    shares = wanted.join(faded, same, "left").select(
        wanted["product_category_name"], wanted["known_until"], "slope", "level", F.coalesce(F.col("faded") / F.col("faded_total"), F.lit(0.0)).alias("share")
    )
    rows = shares.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(HORIZON)))).withColumn("m", F.col("known_until") + F.col("ahead"))
    sold = units.select(F.col("product_category_name").alias("_category"), F.col("m").alias("_m"), "units")
    expected = F.greatest(F.coalesce(F.col("level") + F.col("slope") * F.col("ahead"), F.lit(0.0)), F.lit(0.0))
    is_backtest = F.col("known_until") < F.lit(last or 0)
    return rows.join(sold, F.col("product_category_name").eqNullSafe(F.col("_category")) & (F.col("m") == F.col("_m")), "left").select(
        "product_category_name",
        F.floor(F.col("m") / 12).cast("int").alias("year"),
        (F.col("m") % 12 + 1).cast("int").alias("month"),
        is_backtest.alias("is_backtest"),
        (expected * F.col("share")).alias("forecast_units"),
        F.when(is_backtest, F.coalesce("units", F.lit(0))).alias("actual_units"),
    )
