"""Splitting amounts to the cent: what every item of an order received of each payment method.

All arithmetic is on whole cents, so the parts always add up to the amount that was split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from commerce_lake.functions.exact import exact

_WHOLE = DecimalType(38, 0)


def _cents(amount: str) -> Column:
    return (exact(amount) * 100).cast(_WHOLE)


def payment_allocation(payments: DataFrame, items: DataFrame) -> DataFrame:
    """(order_id, payment_method, item_id, product_id, seller_id, amount) from cleaned payments and items.

    What an order paid by one method is split among its items in proportion to their total
    value. Items of negative value count as 0; if no item has a value, all get equal parts.
    Shares are rounded down, and the cents left over go to the items that lost the largest
    fractions, the lower item_id first. An order without items keeps its payment in one row
    without an item; items of orders without payments give no row.
    """
    paid = payments.groupBy("order_id", "payment_method").agg(F.sum(_cents("payment_amount")).alias("paid"))
    order = Window.partitionBy("order_id")
    value = F.greatest(_cents("total_value"), F.lit(0).cast(_WHOLE))
    weighted = (
        items.select("order_id", "item_id", "product_id", "seller_id", value.alias("value"))
        .withColumn("weight", F.when(F.sum("value").over(order) > 0, F.col("value")).otherwise(F.lit(1)).cast(_WHOLE))
        .withColumn("weights", F.sum("weight").over(order).cast(_WHOLE))
    )
    method = Window.partitionBy("order_id", "payment_method")
    product = F.col("paid").cast(_WHOLE) * F.col("weight")
    split = (
        paid.join(weighted, "order_id", "left")
        .withColumn("cut_off", F.pmod(product, F.col("weights")))
        .withColumn("share", ((product - F.col("cut_off")) / F.col("weights")).cast(_WHOLE))
        .withColumn("left_over", F.col("paid") - F.sum("share").over(method))
        .withColumn("turn", F.row_number().over(method.orderBy(F.desc("cut_off"), "item_id")))
    )
    cents = F.coalesce(F.col("share") + (F.col("turn") <= F.col("left_over")).cast("int"), F.col("paid"))
    return split.select("order_id", "payment_method", "item_id", "product_id", "seller_id", (cents / 100).cast("double").alias("amount"))
