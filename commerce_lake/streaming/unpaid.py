"""Orders that stay unpaid, found by matching the order feed with the payment provider's notices.

Either side may arrive first, and weeks late. The stream's state therefore keeps the purchase
and payment times of every order, without a watermark that would drop late rows. Time moves
on with the latest purchase or notice seen: an order is reported by the first batch
after its time is up.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType, TimestampNTZType

from commerce_lake.plans import silver
from commerce_lake.schemas import PAYMENT_NOTICES
from commerce_lake.session import cut_lineage
from commerce_lake.streaming.feeds import BatchLog, latest_per_key, prefer_rocksdb_state, read_feed, run_available
from commerce_lake.streaming.merge import is_snapshot

_TS = TimestampNTZType()
STATES = StructType(
    [
        StructField("order_id", StringType()),
        StructField("purchases", ArrayType(_TS)),
        StructField("payments", ArrayType(_TS)),
        StructField("last_seen", _TS),
    ]
)
UNPAID = StructType([StructField("order_id", StringType()), StructField("order_purchase_timestamp", _TS), StructField("due_at", _TS)])
# A payment is in time from this long before the purchase until the order is due.
EARLY, DUE = timedelta(hours=1), timedelta(hours=72)


def _at(time: datetime | None) -> Column:
    # Built from text, so no time zone is applied.
    return F.lit(time and time.isoformat(sep=" ")).cast(_TS)


def _unpaid(states: DataFrame) -> DataFrame:
    """One row per purchase without a payment in time."""
    placed = states.select("order_id", F.explode("purchases").alias("order_purchase_timestamp"), "payments")
    bought = F.col("order_purchase_timestamp")
    paid = F.exists("payments", lambda at: (at >= bought - F.lit(EARLY)) & (at <= bought + F.lit(DUE)))
    return placed.where(~paid).select("order_id", "order_purchase_timestamp", (bought + F.lit(DUE)).alias("due_at"))


def unpaid_orders(
    spark: SparkSession, feeds_root: str, table_path: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process what both feeds hold and return every order not paid in time, as if all time were up.

    Each batch also writes the orders that it found overdue; see :func:`reported`. A later
    call goes on where the last one stopped, and a replayed batch replaces its own output.
    """
    prefer_rocksdb_state(spark)
    orders = silver.clean_orders(read_feed(spark, feeds_root, "order_headers", max_files_per_trigger=max_files_per_trigger).drop("_arrival"))
    notices = read_feed(spark, feeds_root, "payment_notices", PAYMENT_NOTICES, max_files_per_trigger)
    bought, never = F.col("order_purchase_timestamp"), F.lit(None).cast(_TS)
    events = orders.select("order_id", bought.alias("purchased_at"), never.alias("paid_at"), bought.alias("seen")).unionByName(
        notices.where("order_id IS NOT NULL").select("order_id", never.alias("purchased_at"), "paid_at", F.col("received_at").alias("seen"))
    )
    states = events.groupBy("order_id").agg(
        F.collect_set("purchased_at").alias("purchases"), F.collect_set("paid_at").alias("payments"), F.max("seen").alias("last_seen")
    )
    log, reports = BatchLog(f"{table_path}/states", STATES), BatchLog(f"{table_path}/reports", UNPAID)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        batch = cut_lineage(batch)
        earlier = latest_per_key(log.current(spark, before=batch_id), ["order_id"])
        others = earlier.join(batch.select("order_id"), "order_id", "left_anti")
        before, seen = (states.agg(F.max("last_seen")).first()[0] for states in (earlier, batch))
        clock = max((t for t in (before, seen) if t is not None), default=None)
        overdue = _unpaid(batch)
        if before is not None:
            # Other orders that were overdue by then have been reported.
            overdue = overdue.unionByName(_unpaid(others).where(F.col("due_at") > _at(before)))
        reports.write(overdue.where(F.col("due_at") <= _at(clock)), batch_id)
        log.write(others.unionByName(batch) if is_snapshot(batch_id) else batch, batch_id)
        if is_snapshot(batch_id):
            log.mark_snapshot(spark, batch_id)

    query = (
        states.writeStream.outputMode("update").foreachBatch(add_batch)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    run_available(query)
    return _unpaid(latest_per_key(log.current(spark), ["order_id"]))


def reported(spark: SparkSession, table_path: str) -> DataFrame:
    """The overdue orders that each batch reported, with its ``batch_id``. A late notice may still clear them."""
    return BatchLog(f"{table_path}/reports", UNPAID).read(spark)
