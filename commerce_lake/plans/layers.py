"""The three lake layers as restartable build steps.

``<lake>/bronze/<table>``, ``<lake>/silver/<table>`` and ``<lake>/gold/<mart>``
are each replaced as a whole by their step.  A run records every finished
dataset in ``<lake>/_progress``; a run that was stopped resumes after the
last finished dataset, and a finished run is followed by a fresh one.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from commerce_lake.plans import gold, quality, silver
from commerce_lake.schemas import (
    AUDIT,
    CLEAN_ORDER_ITEMS,
    CLEAN_ORDERS,
    CLEAN_PAYMENTS,
    CLEAN_PRODUCTS,
    CLEAN_REVIEWS,
    CLEAN_SELLERS,
    CUSTOMER_PROFILE,
    RAW_TABLES,
)
from commerce_lake.sources import (
    path_exists,
    publish_table,
    read_parquet,
    read_raw,
    unreadable_rows,
    write_parquet,
    write_partitioned,
)

log = logging.getLogger(__name__)

# Silver tables: name -> (declared schema, partition columns).
SILVER_TABLES = {
    "orders": (CLEAN_ORDERS, ["year", "month"]),
    "order_items": (CLEAN_ORDER_ITEMS, []),
    "payments": (CLEAN_PAYMENTS, ["payment_method"]),
    "products": (CLEAN_PRODUCTS, ["product_category_name"]),
    "sellers": (CLEAN_SELLERS, ["region", "state"]),
    "customers": (CUSTOMER_PROFILE, ["region", "state"]),
    "reviews": (CLEAN_REVIEWS, []),
}

# Marts written largest-first within each partition.
SORTED_MARTS = {"category_sales": "units_sold", "payment_mix": "payment_count"}


def layer_path(lake: str, layer: str, name: str) -> str:
    return f"{lake.rstrip('/')}/{layer}/{name}"


class Progress:
    """Finished datasets of the current run, kept as a small Parquet log."""

    def __init__(self, spark: SparkSession, lake: str):
        self.spark = spark
        self.path = f"{lake.rstrip('/')}/_progress"
        self.done: dict[tuple[str, str], int] = {}

    def _read(self) -> list[tuple[str, str, int]]:
        if not path_exists(self.spark, self.path):
            return []
        rows = self.spark.read.schema("layer string, table_name string, row_count bigint").parquet(self.path).collect()
        return [(r.layer, r.table_name, r.row_count) for r in rows]

    def finished(self) -> bool:
        """Whether the last run stored all its datasets."""
        return any(layer == "_run" for layer, _, _ in self._read())

    def start(self, resume: bool = True) -> None:
        rows = self._read()
        if resume and rows and not self.finished():
            self.done = {(layer, t): n for layer, t, n in rows}
            log.info("resuming run with %d finished datasets", len(self.done))
        else:
            self.done = {}
            self._write([], "overwrite")

    def _write(self, rows: list[tuple[str, str, int]], mode: str) -> None:
        df = self.spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")
        df.coalesce(1).write.mode(mode).parquet(self.path)

    def run(self, layer: str, name: str, step: Callable[[], int]) -> int:
        """Run ``step`` unless this run already finished it; return its row count."""
        key = (layer, name)
        if key in self.done:
            return self.done[key]
        n = step()
        self._write([(layer, name, n)], "append")
        self.done[key] = n
        return n

    def run_all(self, layer: str, steps: dict[str, Callable[[], int]]) -> dict[str, int]:
        """Like :meth:`run` for many quick steps, which are recorded together."""
        if not all((layer, name) in self.done for name in steps):
            rows = [(layer, name, step()) for name, step in steps.items()]
            self._write(rows, "append")
            self.done |= {(layer, name): n for _, name, n in rows}
        return {name: self.done[layer, name] for name in steps}

    def finish(self) -> None:
        self._write([("_run", "complete", 0)], "append")


def ingest_table(spark: SparkSession, raw_root: str, lake: str, name: str) -> int:
    """Copy one raw table unchanged to ``<lake>/bronze/<name>``; returns the rows written.

    Values of a CSV drop that do not fit their type are NULL there; see :func:`set_rejects_aside`.
    """
    set_rejects_aside(spark, raw_root, lake, name)
    return write_parquet(read_raw(spark, raw_root, name), layer_path(lake, "bronze", name))


def set_rejects_aside(spark: SparkSession, raw_root: str, lake: str, name: str) -> int:
    """Keep the rows of a CSV table that have an unreadable value, as delivered; returns their number.

    They go to ``<lake>/quarantine/<name>_unreadable`` and replace those of the last run.
    """
    unreadable = unreadable_rows(spark, raw_root, name)
    if unreadable is None:
        return 0
    rejected = write_parquet(unreadable, layer_path(lake, "quarantine", f"{name}_unreadable"))
    if rejected:
        log.warning("%d rows of %s have unreadable values", rejected, name)
    return rejected


def csv_ingest(spark: SparkSession, raw_root: str, lake: str) -> DataFrame:
    """Load a drop of CSV files into bronze; (table_name, row_count, rejected_rows) for each table.

    Every row is loaded. Those with an unreadable value are also set aside with their original text.
    """
    audit = []
    for name in RAW_TABLES:
        rejected = set_rejects_aside(spark, raw_root, lake, name)
        loaded = write_parquet(read_raw(spark, raw_root, name), layer_path(lake, "bronze", name))
        audit.append((name, loaded, rejected))
    return spark.createDataFrame(audit, "table_name string, row_count bigint, rejected_rows bigint")


def bronze_ingest(spark: SparkSession, raw_root: str, lake: str, progress: Progress | None = None) -> DataFrame:
    """Copy the nine raw tables unchanged into bronze; one audit row per table.

    Tables are read with declared schemas; counts come from the footers of the written files.
    The first failing table stops the run with its error.
    """
    audit = []
    for name in RAW_TABLES:
        def step(name=name) -> int:
            return ingest_table(spark, raw_root, lake, name)

        n = progress.run("bronze", name, step) if progress else step()
        audit.append((name, n))
    return spark.createDataFrame(audit, AUDIT)


def read_bronze(spark: SparkSession, lake: str, name: str) -> DataFrame:
    return read_parquet(spark, layer_path(lake, "bronze", name), RAW_TABLES[name])


def read_silver(spark: SparkSession, lake: str, name: str) -> DataFrame:
    schema, _ = SILVER_TABLES[name]
    return read_parquet(spark, layer_path(lake, "silver", name), schema)


def silver_frames(bronze: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
    """The seven silver tables as DataFrames over a bronze reader."""
    orders_raw = bronze("order_headers")
    return {
        "orders": silver.clean_orders(orders_raw),
        "order_items": silver.clean_order_items(bronze("order_items")),
        "payments": silver.clean_payments(bronze("order_payments")),
        "products": silver.clean_products(bronze("products")),
        "sellers": silver.clean_sellers(bronze("sellers")),
        "customers": silver.customer_profile(bronze("customers"), orders_raw, bronze("order_payments")),
        "reviews": silver.clean_reviews(bronze("order_reviews")),
    }


def silver_build(spark: SparkSession, lake: str, progress: Progress | None = None) -> DataFrame:
    """Write the seven silver tables from bronze; one audit row per table."""
    frames = silver_frames(lambda name: read_bronze(spark, lake, name))
    audit = []
    for name, df in frames.items():
        _, keys = SILVER_TABLES[name]

        def step(df=df, name=name, keys=keys) -> int:
            return write_partitioned(df, layer_path(lake, "silver", name), keys)

        n = progress.run("silver", name, step) if progress else step()
        audit.append((name, n))
    return spark.createDataFrame(audit, AUDIT)


def stored_layers(spark: SparkSession, lake: str) -> dict[str, DataFrame]:
    """Every stored dataset of the lake, named ``<layer>_<dataset>``."""
    out = {f"bronze_{name}": read_bronze(spark, lake, name) for name in RAW_TABLES}
    out |= {f"silver_{name}": read_silver(spark, lake, name) for name in SILVER_TABLES}
    return out | {f"gold_{name}": spark.read.parquet(layer_path(lake, "gold", name)) for name in gold.MARTS}


def gold_frames(read: Callable[[str], DataFrame | None]) -> dict[str, DataFrame]:
    """The seven marts (unsorted) over a silver reader; without customers, the orders carry their location."""
    orders, profile = read("orders"), read("customers")
    items, payments = read("order_items"), read("payments")
    marts = gold.build_marts(orders, items, payments, read("products"), profile, read("reviews"))
    marts["category_sales"] = gold.category_sales(items, read("products"), orders, profile, ordered=False)
    marts["payment_mix"] = gold.payment_mix(payments, orders, profile, ordered=False)
    return marts


def write_mart(name: str, df: DataFrame, path: str) -> int:
    sort = [F.col(SORTED_MARTS[name]).desc()] if name in SORTED_MARTS else []
    return write_partitioned(df, path, gold.PERIOD, sort_within=sort)


def gold_build(spark: SparkSession, lake: str, progress: Progress | None = None) -> DataFrame:
    """Write the seven marts from silver, partitioned by year and month; one audit row per mart."""
    silver_tables = {name: read_silver(spark, lake, name) for name in SILVER_TABLES}
    # Every mart joins orders with their location: this is worked out once, dealt out by order.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    located = (
        silver_tables["orders"]
        .join(silver_tables["customers"].select("customer_id", *gold.LOCATION), "customer_id")
        .select("order_id", "order_status", *gold.LOCATION, *gold.PERIOD)
        .repartition(parts, "order_id")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    marts = gold_frames((silver_tables | {"orders": located, "customers": None}).get)
    audit = []
    try:
        for name in gold.MARTS:
            df = marts[name]

            def step(df=df, name=name) -> int:
                return write_mart(name, df, layer_path(lake, "gold", name))

            n = progress.run("gold", name, step) if progress else step()
            audit.append((name, n))
    finally:
        located.unpersist()
    return spark.createDataFrame(audit, "mart_name string, row_count bigint")


def publish(spark: SparkSession, lake: str, databases: str = "") -> DataFrame:
    """Make every stored dataset a catalog table, in a database named after its layer.

    ``databases`` is put before the layer's name. Returns (layer, table_name, row_count,
    partition_columns), the rows being counted by SQL over the published table.
    """
    stored = [("bronze", name, schema, []) for name, schema in RAW_TABLES.items()]
    stored += [("silver", name, *SILVER_TABLES[name]) for name in SILVER_TABLES]
    marts = {name: spark.read.parquet(layer_path(lake, "gold", name)).schema for name in gold.MARTS}
    stored += [("gold", name, schema, gold.PERIOD) for name, schema in marts.items()]
    rows = []
    for layer, name, schema, keys in stored:
        table = publish_table(spark, f"{databases}{layer}", name, layer_path(lake, layer, name), schema, keys)
        rows.append((layer, name, spark.sql(f"SELECT COUNT(*) FROM {table}").first()[0], list(keys)))
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint, partition_columns array<string>")


def medallion_refresh(spark: SparkSession, raw_root: str, lake: str, resume: bool = True) -> DataFrame:
    """Run bronze, silver and gold in order; returns (layer, table_name, row_count).

    A stopped run, started again, skips the datasets it had finished and
    ends with exactly the datasets and counts of an uninterrupted run.
    """
    progress = Progress(spark, lake)
    progress.start(resume=resume)
    rows = []
    for layer, build in (
        ("bronze", lambda: bronze_ingest(spark, raw_root, lake, progress)),
        ("silver", lambda: silver_build(spark, lake, progress)),
        ("gold", lambda: gold_build(spark, lake, progress)),
    ):
        for r in build().collect():
            rows.append((layer, r[0], r[1]))
    progress.finish()
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


def quarantine_orders(spark: SparkSession, raw_root: str, lake: str) -> DataFrame:
    """Validate raw orders: write valid rows for cleaning and rejected rows with reasons.

    Valid rows go to ``<lake>/bronze/order_headers_valid`` and rejected rows
    to ``<lake>/quarantine/order_headers``.  Returns (table_name, row_count)
    for both.
    """
    checked = quality.validate_orders(read_raw(spark, raw_root, "order_headers"), read_raw(spark, raw_root, "customers"))
    valid = checked.where(F.size("reasons") == 0).drop("reasons")
    rejected = checked.where(F.size("reasons") > 0)
    audit = [
        ("valid", write_parquet(valid, layer_path(lake, "bronze", "order_headers_valid"))),
        ("rejected", write_parquet(rejected, layer_path(lake, "quarantine", "order_headers"))),
    ]
    return spark.createDataFrame(audit, AUDIT)


def quarantined_orders(spark: SparkSession, lake: str) -> DataFrame:
    """The rejected raw order rows of the last validation, with their reasons."""
    schema = StructType([*RAW_TABLES["order_headers"].fields, StructField("reasons", ArrayType(StringType()))])
    return read_parquet(spark, layer_path(lake, "quarantine", "order_headers"), schema)
