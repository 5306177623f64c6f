"""Marts kept current while rows stream in, and partition-wise gold refresh."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from commerce_lake.functions import exact_sum
from commerce_lake.plans import gold, silver
from commerce_lake.plans.layers import SORTED_MARTS, gold_frames
from commerce_lake.schemas import ORDER_HEADERS, ORDER_ITEMS, RAW_TABLES
from commerce_lake.sources import path_exists, read_parquet, replace_partitions
from commerce_lake.session import cut_lineage
from commerce_lake.streaming import merge
from commerce_lake.streaming.feeds import (
    BatchLog,
    latest_per_key,
    read_feed,
    run_available,
)

_S, _I, _L = StringType(), IntegerType(), LongType()

LOCATION_COUNTS = StructType(
    [StructField(c, _S) for c in gold.LOCATION]
    + [StructField("year", _I), StructField("month", _I), StructField("order_count", _L)]
)


def stream_orders_by_location(
    spark: SparkSession,
    feeds_root: str,
    customers: DataFrame,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Order rows per customer location and purchase month, updated per micro-batch.

    Each arriving order row passes the cleaning rule and meets the static
    customer locations; the running counts live in checkpointed state with
    no watermark, so rows arriving weeks late still count.  Each batch logs
    the groups it changed; the mart is the latest count of every group.
    """
    where = silver.customer_locations(customers).select("customer_id", *gold.LOCATION)
    orders = silver.clean_orders(
        read_feed(spark, feeds_root, "order_headers", max_files_per_trigger=max_files_per_trigger).drop("_arrival")
    )
    counts = (
        orders.join(where, "customer_id")
        .groupBy(*gold.GRAIN)
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    log = BatchLog(table_path, LOCATION_COUNTS)
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: log.write(batch, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return latest_per_key(log.read(spark), gold.GRAIN)


def _local_ts(value) -> F.Column:
    # A wall-clock literal built from text, so no time zone is applied.
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


WINDOW_COUNTS = StructType(
    [
        StructField("window_start", TimestampNTZType()),
        StructField("window_end", TimestampNTZType()),
        StructField("order_count", _L),
        StructField("_max_seen", TimestampNTZType()),
    ]
)


def windowed_order_counts(
    spark: SparkSession,
    feeds_root: str,
    table_path: str,
    checkpoint: str,
    window: str = "1 hour",
    watermark_hours: int = 24,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Order rows per purchase-time window, dropping rows behind a watermark.

    The watermark trails the latest purchase time of all earlier
    micro-batches by ``watermark_hours``; a row older than it is late and
    ignored, so windows behind the watermark are final.  Each batch adds its
    on-time rows to the counts of the windows it touches and logs them with
    the new latest purchase time, so a replayed batch recomputes the same
    folder and a restart resumes from the log.  From time to time a batch logs
    all windows, so that later ones need not read the whole log.
    """
    stream = read_feed(spark, feeds_root, "order_headers", max_files_per_trigger=max_files_per_trigger)
    events = stream.where(F.col("order_purchase_timestamp").isNotNull()).select(
        F.col("order_purchase_timestamp").alias("_ts")
    )
    log = BatchLog(table_path, WINDOW_COUNTS)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        earlier = log.current(spark, before=batch_id)
        seen = earlier.agg(F.max("_max_seen")).first()[0]
        if seen is not None:
            batch = batch.where(F.col("_ts") >= _local_ts(seen) - F.expr(f"INTERVAL {watermark_hours} HOURS"))
        newest = batch.agg(F.max("_ts")).first()[0]
        latest = max(v for v in (seen, newest) if v is not None) if (seen or newest) else None
        counts = batch.groupBy(F.window("_ts", window).alias("_w")).agg(F.count(F.lit(1)).alias("_new"))
        previous = latest_per_key(earlier, ["window_start"]).select(
            "window_start", "window_end", F.col("order_count").alias("_old")
        )
        merged = counts.select(
            F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "_new"
        ).join(previous, ["window_start", "window_end"], "full" if merge.is_snapshot(batch_id) else "left")
        log.write(
            merged.select(
                "window_start",
                "window_end",
                (F.coalesce("_new", F.lit(0)) + F.coalesce("_old", F.lit(0))).alias("order_count"),
                (_local_ts(latest) if latest is not None else F.lit(None).cast("timestamp_ntz")).alias("_max_seen"),
            ),
            batch_id,
        )
        if merge.is_snapshot(batch_id):
            log.mark_snapshot(spark, batch_id)

    query = (
        events.writeStream.foreachBatch(add_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return latest_per_key(log.current(spark), ["window_start"]).select("window_start", "window_end", "order_count")


DAILY_SALES = StructType(
    [
        StructField("purchase_date", DateType()),
        StructField("orders", _L),
        StructField("items", _L),
        StructField("revenue", DoubleType()),
    ]
)
# Stored layout: daily rows in one partition per purchase month.
_DAILY_STORED = StructType(list(DAILY_SALES.fields) + [StructField("year", _I), StructField("month", _I)])


def daily_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per purchase date: distinct orders, matched item rows and exact revenue.

    Items meet each distinct (order_id, purchase timestamp) of the orders.
    """
    placed = orders.select("order_id", "order_purchase_timestamp").distinct()
    rows = items.select("order_id", "price").join(placed, "order_id")
    return rows.groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items"),
        F.round(exact_sum("price"), 2).cast("double").alias("revenue"),
    )


def stream_daily_sales(
    spark: SparkSession,
    feeds_root: str,
    table_path: str,
    landing_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running daily sales from the order and item feeds, whichever arrives first.

    Both feeds run through one streaming query, so their micro-batches are
    processed one after another.  Each batch lands its rows, finds the
    purchase months its order ids touch (among orders landed so far) and
    recomputes just those months, replacing their partitions of the table.
    """
    order_cols = [f.name for f in ORDER_HEADERS.fields]
    item_cols = [f.name for f in ORDER_ITEMS.fields]
    order_type = StructType(ORDER_HEADERS.fields)
    item_type = StructType(ORDER_ITEMS.fields)
    orders = read_feed(spark, feeds_root, "order_headers", max_files_per_trigger=max_files_per_trigger).select(
        F.struct(*order_cols).alias("_order"), F.lit(None).cast(item_type).alias("_item")
    )
    items = read_feed(spark, feeds_root, "order_items", max_files_per_trigger=max_files_per_trigger).select(
        F.lit(None).cast(order_type).alias("_order"), F.struct(*item_cols).alias("_item")
    )
    order_log = BatchLog(f"{landing_path.rstrip('/')}/order_headers", ORDER_HEADERS)
    item_log = BatchLog(f"{landing_path.rstrip('/')}/order_items", ORDER_ITEMS)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        new_orders = batch.where(F.col("_order").isNotNull()).select("_order.*")
        new_items = batch.where(F.col("_item").isNotNull()).select("_item.*")
        order_log.write(new_orders, batch_id)
        item_log.write(new_items, batch_id)
        all_orders = silver.clean_orders(order_log.read(spark).drop("batch_id"))
        touched_ids = new_orders.select("order_id").unionByName(new_items.select("order_id")).distinct()
        months = all_orders.join(touched_ids, "order_id", "left_semi").select(*gold.PERIOD).distinct()
        scoped = all_orders.join(months, gold.PERIOD, "left_semi")
        # Only items of these months' orders go through the dedupe.
        sold = item_log.read(spark).drop("batch_id").join(scoped.select("order_id"), "order_id", "left_semi")
        fresh = daily_sales(scoped, silver.clean_order_items(sold)).select(
            "*", F.year("purchase_date").alias("year"), F.month("purchase_date").alias("month")
        )
        replace_partitions(fresh, table_path, gold.PERIOD)

    query = (
        orders.unionByName(items)
        .writeStream.foreachBatch(refresh)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], DAILY_SALES)
    return read_parquet(spark, table_path, _DAILY_STORED).select(*[f.name for f in DAILY_SALES.fields])


# Raw tables whose new rows can change gold marts.
GOLD_INPUTS = ["order_headers", "order_items", "order_payments", "order_reviews", "customers", "products"]


def touched_periods(new: Mapping[str, DataFrame], raw: Mapping[str, DataFrame]) -> DataFrame:
    """Purchase (year, month) partitions that new raw rows can change.

    New orders touch their own month; new items, payments and reviews touch
    the months of every order row with their order id; new customer rows
    the months of that customer's orders; new products the months of orders
    holding those products.
    """
    orders = silver.clean_orders(raw["order_headers"])
    parts = []
    if "order_headers" in new:
        parts.append(silver.clean_orders(new["order_headers"]).select(*gold.PERIOD))
    ids = [new[t].select("order_id") for t in ("order_items", "order_payments", "order_reviews") if t in new]
    if "products" in new:
        ids.append(
            raw["order_items"].join(new["products"].select("product_id"), "product_id", "left_semi").select("order_id")
        )
    if ids:
        touched_ids = ids[0]
        for more in ids[1:]:
            touched_ids = touched_ids.unionByName(more)
        parts.append(orders.join(touched_ids.distinct(), "order_id", "left_semi").select(*gold.PERIOD))
    if "customers" in new:
        parts.append(
            orders.join(new["customers"].select("customer_id"), "customer_id", "left_semi").select(*gold.PERIOD)
        )
    if not parts:
        return orders.select(*gold.PERIOD).limit(0)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


_FINISHED = StructType([StructField("touched_months", _L)])


def _finished_log(landing_path: str) -> BatchLog:
    return BatchLog(f"{landing_path.rstrip('/')}/_finished", _FINISHED)


def finished_batches(spark: SparkSession, landing_path: str) -> int:
    """How many batches :func:`incremental_gold_refresh` has finished on this landing folder."""
    last = _finished_log(landing_path).read(spark).agg(F.max("batch_id")).first()[0]
    return 0 if last is None else last + 1


def _silver_of_months(raw: Mapping[str, DataFrame], periods: DataFrame) -> dict[str, DataFrame]:
    """The silver rows that the marts of the given months need; only rows of these months' orders are cleaned."""
    orders = silver.clean_orders(raw["order_headers"]).join(periods, gold.PERIOD, "left_semi")

    def matching(table: str, key: str) -> DataFrame:
        return raw[table].join(orders.select(key), key, "left_semi")

    return {
        "orders": orders,
        "order_items": silver.clean_order_items(matching("order_items", "order_id")),
        "payments": silver.clean_payments(matching("order_payments", "order_id")),
        "reviews": silver.clean_reviews(matching("order_reviews", "order_id")),
        "customers": silver.customer_locations(matching("customers", "customer_id")),
        "products": silver.clean_products(raw["products"]),
    }


def incremental_gold_refresh(
    spark: SparkSession,
    batches: Iterable[Mapping[str, DataFrame]],
    landing_path: str,
    gold_path: str,
) -> DataFrame:
    """Land raw batches and rebuild only the gold partitions each batch touches.

    Batches are numbered on from the last finished one, also over several
    calls.  A batch that was stopped keeps its number: pass it again first
    (``finished_batches`` tells how many are done) and it replaces what it had
    landed.  Returns (mart_name, year, month, row_count) of the marts as they
    stand after the last batch.
    """
    logs = {name: BatchLog(f"{landing_path.rstrip('/')}/{name}", RAW_TABLES[name]) for name in GOLD_INPUTS}
    for batch_id, batch in enumerate(batches, finished_batches(spark, landing_path)):
        for name, log in logs.items():
            # Tables that the batch lacks get no rows, whatever a stopped attempt left there.
            log.write(batch[name] if name in batch else spark.createDataFrame([], RAW_TABLES[name]), batch_id)
        landed = {name: log.read(spark) for name, log in logs.items()}
        raw = {name: df.drop("batch_id") for name, df in landed.items()}
        new = {name: landed[name].where(F.col("batch_id") == batch_id).drop("batch_id") for name in logs if name in batch}
        periods = cut_lineage(touched_periods(new, raw))
        # The touched months' silver rows feed all seven marts: keep them
        # for the batch instead of recomputing the cleaning seven times.
        scoped = {name: df.persist(StorageLevel.MEMORY_AND_DISK) for name, df in _silver_of_months(raw, periods).items()}
        try:
            for mart, df in gold_frames(lambda name: scoped[name]).items():
                sort = [F.col(SORTED_MARTS[mart]).desc()] if mart in SORTED_MARTS else []
                path = f"{gold_path.rstrip('/')}/{mart}"
                replace_partitions(df, path, gold.PERIOD, sort_within=sort, rebuilt=periods)
        finally:
            for df in scoped.values():
                df.unpersist()
        _finished_log(landing_path).write(spark.createDataFrame([(periods.count(),)], _FINISHED), batch_id)
    parts = []
    for mart in gold.MARTS:
        path = f"{gold_path.rstrip('/')}/{mart}"
        if not path_exists(spark, path):
            continue
        counts = spark.read.schema("year int, month int").parquet(path).groupBy(
            F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")
        ).agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(counts.select(F.lit(mart).alias("mart_name"), "year", "month", "row_count"))
    if not parts:
        return spark.createDataFrame([], "mart_name string, year int, month int, row_count bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
