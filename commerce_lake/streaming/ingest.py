"""Continuous bronze ingest and exactly-once dedupe of the order feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from commerce_lake.schemas import AUDIT, ORDER_HEADERS, RAW_TABLES
from commerce_lake.sources import read_parquet
from commerce_lake.streaming.feeds import prefer_rocksdb_state, read_feed, run_available

# The feeds that keep growing while the shop runs.
FEEDS = ["order_headers", "order_items", "order_payments", "order_reviews"]


def stream_bronze_ingest(
    spark: SparkSession,
    feeds_root: str,
    bronze_root: str,
    checkpoint_root: str,
    tables: Sequence[str] = FEEDS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append every new file of each feed to its bronze dataset, exactly once.

    Each feed runs as its own streaming query with its own checkpoint and a
    Parquet file sink, whose commit log makes a replayed batch invisible.
    The query processes what is available and stops; calling again picks up
    new files only.  Returns (table_name, row_count) of each bronze dataset.
    """
    for name in tables:
        stream = read_feed(spark, feeds_root, name, max_files_per_trigger=max_files_per_trigger).drop("_arrival")
        query = (
            stream.writeStream.format("parquet")
            .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{name}")
            .outputMode("append")
            .trigger(availableNow=True)
            .start(f"{bronze_root.rstrip('/')}/{name}")
        )
        run_available(query)
    audit = [
        (name, read_parquet(spark, f"{bronze_root.rstrip('/')}/{name}", RAW_TABLES[name]).count())
        for name in tables
    ]
    return spark.createDataFrame(audit, AUDIT)


def dedupe_order_stream(
    spark: SparkSession,
    feeds_root: str,
    out_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Drop order rows equal in all columns to an earlier row; keep first arrivals.

    The set of seen rows lives in checkpointed streaming state (RocksDB when
    no other store was chosen), so a restart neither forgets nor repeats rows.
    """
    prefer_rocksdb_state(spark)
    columns = [f.name for f in ORDER_HEADERS.fields]
    stream = read_feed(spark, feeds_root, "order_headers", max_files_per_trigger=max_files_per_trigger)
    query = (
        stream.select(*columns)
        .dropDuplicates(columns)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(out_path)
    )
    run_available(query)
    return read_parquet(spark, out_path, ORDER_HEADERS)
