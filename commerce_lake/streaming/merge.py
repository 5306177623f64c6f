"""Keyed upserts of arriving feed rows into silver tables.

Each micro-batch writes the merged survivors of the keys it touches into a
folder named after its batch id; the table is the survivor of each key in
the latest batch that touched it.  Replaying a batch rewrites the same
folder with the same rows, so restarts and replays change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from commerce_lake.operators import dedupe_by_key
from commerce_lake.plans import silver
from commerce_lake.schemas import ORDER_HEADERS, ORDER_ITEMS
from commerce_lake.streaming.feeds import BatchLog, latest_per_key, read_feed, run_available

_ORDER_COLUMNS = [f.name for f in ORDER_HEADERS.fields]

# Every this many batches a merge writes the complete table, bounding what
# later batches and readers have to scan.
SNAPSHOT_EVERY = 20


def is_snapshot(batch_id: int) -> bool:
    return batch_id % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1


_ARRIVAL = StructType(
    [StructField("modified", TimestampType()), StructField("file", StringType()), StructField("row", LongType())]
)


def order_log(path: str) -> BatchLog:
    return BatchLog(path, StructType(list(ORDER_HEADERS.fields) + [StructField("_arrival", _ARRIVAL)]))


def upsert_order_status(
    spark: SparkSession,
    feeds_root: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merge the order feed into a table keyed by order_id; the latest valid row wins.

    Rows that the cleaning step would drop are skipped.  Within a batch the
    last row in arrival order wins; across batches the later batch wins.
    Returns the merged table with the derived columns of cleaned orders.
    """
    log = order_log(table_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        valid = batch.dropna(how="any", subset=["order_id", "customer_id", "order_purchase_timestamp"])
        last = valid.groupBy("order_id").agg(
            F.max_by(F.struct(*[c for c in _ORDER_COLUMNS if c != "order_id"], "_arrival"), F.col("_arrival")).alias("_r")
        ).select("order_id", "_r.*")
        if is_snapshot(batch_id):
            earlier = latest_per_key(log.current(spark, before=batch_id), ["order_id"])
            kept = earlier.join(last.select("order_id"), "order_id", "left_anti")
            log.write(kept.unionByName(last), batch_id)
            log.mark_snapshot(spark, batch_id)
        else:
            log.write(last, batch_id)

    stream = read_feed(spark, feeds_root, "order_headers", max_files_per_trigger=max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return merged_orders(spark, table_path)


def merged_orders(spark: SparkSession, table_path: str) -> DataFrame:
    """The current merged orders table: latest row per order_id, cleaned."""
    current = latest_per_key(order_log(table_path).current(spark), ["order_id"])
    return silver.clean_orders(current.select(*_ORDER_COLUMNS))


_ITEM_KEYS = ["order_id", "order_item_id"]
_ITEM_ORDER = ["product_id", "seller_id", "shipping_limit_date", "price", "freight_value"]


def item_log(path: str) -> BatchLog:
    return BatchLog(path, ORDER_ITEMS)


def merge_item_batch(spark: SparkSession, log: BatchLog, batch: DataFrame, batch_id: int) -> None:
    """Merge one batch of raw item rows: survivors of the touched keys go to the batch's folder.

    The survivor of a key over all rows seen is the smaller of its previous
    survivor and the batch's rows, so only touched keys are read and written.
    """
    rows = batch.select(*[f.name for f in ORDER_ITEMS.fields])
    previous = latest_per_key(log.current(spark, before=batch_id), _ITEM_KEYS)
    if not is_snapshot(batch_id):
        previous = previous.join(rows.select(*_ITEM_KEYS).distinct(), _ITEM_KEYS, "left_semi")
    merged = dedupe_by_key(rows.unionByName(previous.select(*rows.columns)), _ITEM_KEYS, _ITEM_ORDER)
    log.write(merged, batch_id)
    if is_snapshot(batch_id):
        log.mark_snapshot(spark, batch_id)


def merge_order_items(
    spark: SparkSession,
    feeds_root: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Upsert arriving item rows so the table always equals a full rebuild of silver items."""
    log = item_log(table_path)
    stream = read_feed(spark, feeds_root, "order_items", max_files_per_trigger=max_files_per_trigger)
    query = (
        stream.drop("_arrival")
        .writeStream.foreachBatch(lambda batch, batch_id: merge_item_batch(spark, log, batch, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return merged_items(spark, table_path)


def merged_items(spark: SparkSession, table_path: str) -> DataFrame:
    """The current merged items table, shaped like silver items."""
    current = latest_per_key(item_log(table_path).current(spark), _ITEM_KEYS)
    return silver.clean_order_items(current.select(*[f.name for f in ORDER_ITEMS.fields]))
