"""Orders and their items, payments and reviews in matching parts.

All four tables are bucketed by order_id into the same number of buckets, and the orders
carry their customer's location. Marts over facts and orders then join bucket to bucket:
no row is sent over the network to meet its order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_lake.plans import gold

TABLES = ["orders", "order_items", "payments", "reviews"]


class OrderStore:
    """Four catalog tables in a database named after the lake's folder, their files in ``<lake>/order_store``."""

    def __init__(self, spark: SparkSession, lake: str):
        self.spark = spark
        self.path = f"{lake.rstrip('/')}/order_store"
        self.database = f"order_store_{lake.rstrip('/').rsplit('/', 1)[-1]}"

    def read(self, name: str) -> DataFrame:
        return self.spark.table(f"`{self.database}`.`{name}`")

    def replace(
        self, orders: DataFrame, profile: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame, parts: int | None = None
    ) -> None:
        """Store the silver tables anew; ``parts`` is the number of buckets (default: the session's shuffle partitions).

        Every run writes new folders, so a failed one leaves the stored tables readable.
        """
        parts = max(2, parts or int(self.spark.conf.get("spark.sql.shuffle.partitions")))
        located = orders.join(profile.select("customer_id", *gold.LOCATION), "customer_id", "left").select(*orders.columns, *gold.LOCATION)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        run = uuid.uuid4().hex
        for name, rows in zip(TABLES, (located, items, payments, reviews)):
            (
                # One task writes one bucket, as one file.
                rows.repartition(parts, "order_id")
                .write.bucketBy(parts, "order_id").sortBy("order_id")
                .format("parquet").mode("overwrite")
                .option("path", f"{self.path}/{run}/{name}")
                .saveAsTable(f"`{self.database}`.`{name}`")
            )

    def marts(self, products: DataFrame) -> dict[str, DataFrame]:
        """The seven gold marts, read from this store."""
        # Orders of unknown customers have no region and belong to no mart.
        orders = self.read("orders").where("region IS NOT NULL")
        return gold.build_marts(orders, self.read("order_items"), self.read("payments"), products, None, self.read("reviews"))

    def audit(self) -> DataFrame:
        """Per table: rows, distinct order_ids of each part, and rows whose order lies in the same part.

        Parts are told by the names of the files in which the rows are actually stored.
        """
        part = F.regexp_extract("_metadata.file_name", r"_(\d+)\.c\d+", 1).cast("int").alias("part")
        rows = None
        for name in TABLES:
            table = self.read(name).select(part, "order_id", F.lit(name).alias("table_name"))
            rows = table if rows is None else rows.unionByName(table)
        counts = rows.groupBy("part", "order_id").agg(*[F.count_if(F.col("table_name") == name).alias(name) for name in TABLES])
        found = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.coalesce(F.sum(name), F.lit(0)).alias("row_count"),
                F.count_if(F.col(name) > 0).alias("order_ids"),
                F.coalesce(F.sum(F.when(F.col("orders") > 0, F.col(name))), F.lit(0)).alias("matched_rows"),
            )
            for name in TABLES
        ]
        return counts.agg(F.array(*found).alias("tables")).select(F.inline("tables"))
