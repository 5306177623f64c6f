"""Streaming jobs over feeds that arrive as several files, with stops and restarts."""

import os
import time
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from commerce_lake import jobs
from commerce_lake.plans.layers import gold_frames, silver_frames
from commerce_lake.schemas import ORDER_HEADERS, RAW_TABLES
from commerce_lake.streaming import ingest, merge
from commerce_lake.streaming import marts as stream_marts
from tests.conftest import data_dir

ROOT = "odd"
FEEDS = ["order_headers", "order_items", "order_payments", "order_reviews"]


def split_feed(feeds_root: str, root: str, name: str, parts: int, upto: int | None = None) -> list:
    """Copy a raw table into ``parts`` consecutive files; write only the first ``upto`` of them."""
    table = pq.read_table(f"{root}/{name}.parquet")
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    os.makedirs(f"{feeds_root}/{name}", exist_ok=True)
    chunks = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    for i, chunk in enumerate(chunks[:upto]):
        pq.write_table(chunk, f"{feeds_root}/{name}/part-{i}.parquet")
        time.sleep(0.05)
    return chunks


def add_remaining(feeds_root: str, name: str, chunks: list, start: int) -> None:
    for i in range(start, len(chunks)):
        pq.write_table(chunks[i], f"{feeds_root}/{name}/part-{i}.parquet")
        time.sleep(0.05)


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_bronze_stream_is_exactly_once_across_restarts(spark, scratch):
    root = data_dir(ROOT)
    feeds = f"{scratch}/feeds"
    chunks = {name: split_feed(feeds, root, name, 3, upto=1) for name in FEEDS}
    bronze, ck = f"{scratch}/bronze", f"{scratch}/ck"
    ingest.stream_bronze_ingest(spark, feeds, bronze, ck, max_files_per_trigger=1)
    for name in FEEDS:
        add_remaining(feeds, name, chunks[name], 1)
    audit = {r.table_name: r.row_count for r in ingest.stream_bronze_ingest(spark, feeds, bronze, ck, max_files_per_trigger=1).collect()}
    again = {r.table_name: r.row_count for r in ingest.stream_bronze_ingest(spark, feeds, bronze, ck).collect()}
    lake = jobs.Lake(spark, root)
    for name in FEEDS:
        assert audit[name] == again[name] == lake.raw(name).count()
    got = spark.read.parquet(f"{bronze}/order_headers")
    assert multiset(got) == multiset(lake.raw("order_headers"))


def test_dedupe_stream_keeps_one_row_per_distinct_row(spark, scratch):
    root = data_dir(ROOT)
    feeds = f"{scratch}/feeds"
    chunks = split_feed(feeds, root, "order_headers", 3, upto=2)
    out, ck = f"{scratch}/dedupe", f"{scratch}/ck"
    ingest.dedupe_order_stream(spark, feeds, out, ck, max_files_per_trigger=1)
    add_remaining(feeds, "order_headers", chunks, 2)
    got = ingest.dedupe_order_stream(spark, feeds, out, ck, max_files_per_trigger=1)
    assert multiset(got) == multiset(jobs.Lake(spark, root).raw("order_headers").distinct())


@pytest.mark.parametrize("snapshot_every", [20, 2])
def test_upsert_keeps_last_valid_row_in_arrival_order(spark, scratch, monkeypatch, snapshot_every):
    monkeypatch.setattr(merge, "SNAPSHOT_EVERY", snapshot_every)
    root = data_dir(ROOT)
    feeds = f"{scratch}/feeds"
    chunks = split_feed(feeds, root, "order_headers", 3, upto=2)
    table, ck = f"{scratch}/orders", f"{scratch}/ck"
    merge.upsert_order_status(spark, feeds, table, ck, max_files_per_trigger=1)
    add_remaining(feeds, "order_headers", chunks, 2)
    got = merge.upsert_order_status(spark, feeds, table, ck, max_files_per_trigger=1)
    # Brute force: walk the raw rows in file order and keep the last valid row per id.
    last = {}
    for chunk in chunks:
        for row in chunk.to_pylist():
            if row["order_id"] and row["customer_id"] and row["order_purchase_timestamp"]:
                last[row["order_id"]] = row
    got_rows = {r.order_id: r for r in got.collect()}
    assert set(got_rows) == set(last)
    for oid, row in last.items():
        g = got_rows[oid]
        assert g.order_status == row["order_status"] and g.customer_id == row["customer_id"]
        assert g.order_approved_at == row["order_approved_at"]
        assert g.year == row["order_purchase_timestamp"].year
    # Replaying everything again changes nothing.
    assert multiset(merge.merged_orders(spark, table)) == multiset(got)


@pytest.mark.parametrize("reverse", [False, True])
def test_item_merge_equals_full_rebuild_in_any_batch_order(spark, scratch, reverse):
    root = data_dir(ROOT)
    raw = jobs.Lake(spark, root).raw("order_items")
    parts = [raw.where(F.pmod(F.xxhash64(*raw.columns), F.lit(3)) == i) for i in range(3)]
    if reverse:
        parts = parts[::-1]
    log = merge.item_log(f"{scratch}/items")
    for batch_id, part in enumerate(parts):
        merge.merge_item_batch(spark, log, part, batch_id)
    merge.merge_item_batch(spark, log, parts[1], 1)  # batch 1 replayed after a restart
    assert multiset(merge.merged_items(spark, f"{scratch}/items")) == multiset(jobs.clean_order_items(spark, root))


def test_stream_orders_by_location_equals_batch_mart(spark, scratch):
    root = data_dir(ROOT)
    feeds = f"{scratch}/feeds"
    chunks = split_feed(feeds, root, "order_headers", 3, upto=1)
    customers = jobs.Lake(spark, root).raw("customers")
    table, ck = f"{scratch}/mart", f"{scratch}/ck"
    stream_marts.stream_orders_by_location(spark, feeds, customers, table, ck, max_files_per_trigger=1)
    add_remaining(feeds, "order_headers", chunks, 1)
    got = stream_marts.stream_orders_by_location(spark, feeds, customers, table, ck, max_files_per_trigger=1)
    assert multiset(got) == multiset(jobs.orders_by_location(spark, root))


def test_stream_daily_sales_equals_batch(spark, scratch):
    root = data_dir(ROOT)
    feeds = f"{scratch}/feeds"
    # Items arrive before their orders.
    split_feed(feeds, root, "order_items", 2)
    orders = split_feed(feeds, root, "order_headers", 2, upto=0)
    table, landing, ck = f"{scratch}/daily", f"{scratch}/landing", f"{scratch}/ck"
    stream_marts.stream_daily_sales(spark, feeds, table, landing, ck, max_files_per_trigger=1)
    add_remaining(feeds, "order_headers", orders, 0)
    got = stream_marts.stream_daily_sales(spark, feeds, table, landing, ck, max_files_per_trigger=1)
    lake = jobs.Lake(spark, root)
    assert multiset(got) == multiset(stream_marts.daily_sales(lake.orders, lake.items))


def test_windowed_counts_drop_rows_behind_the_watermark(spark, scratch):
    feeds = f"{scratch}/feeds/order_headers"
    os.makedirs(feeds)
    day = datetime(2022, 3, 10, 8, 30)

    def write_orders(path, times):
        import pyarrow as pa

        cols = [f.name for f in ORDER_HEADERS.fields]
        arrays = [
            pa.array([f"o{i}" for i in range(len(times))]),
            pa.array(["c"] * len(times)),
            pa.array(["delivered"] * len(times)),
            pa.array(times, pa.timestamp("us")),
        ] + [pa.array([None] * len(times), pa.timestamp("us")) for _ in range(4)]
        pq.write_table(pa.table(arrays, names=cols), path)

    write_orders(f"{feeds}/a.parquet", [day, day + timedelta(minutes=10), day + timedelta(hours=1)])
    time.sleep(0.05)
    # Two days late (dropped) and one hour late (kept).
    write_orders(f"{feeds}/b.parquet", [day - timedelta(days=2), day - timedelta(hours=1)])
    got = stream_marts.windowed_order_counts(
        spark, f"{scratch}/feeds", f"{scratch}/w", f"{scratch}/ck", max_files_per_trigger=1
    )
    counts = {r.window_start: r.order_count for r in got.collect()}
    assert counts == {
        datetime(2022, 3, 10, 8): 2,
        datetime(2022, 3, 10, 9): 1,
        datetime(2022, 3, 10, 7): 1,
    }
    # The late row is gone for good, also after a restart with no new files.
    again = stream_marts.windowed_order_counts(spark, f"{scratch}/feeds", f"{scratch}/w", f"{scratch}/ck")
    assert {r.window_start: r.order_count for r in again.collect()} == counts


def test_incremental_gold_refresh_equals_full_build(spark, scratch):
    root = data_dir(ROOT)
    lake = jobs.Lake(spark, root)
    batches = []
    for b in range(2):
        batch = {}
        for name in stream_marts.GOLD_INPUTS:
            df = lake.raw(name)
            batch[name] = df.where(F.pmod(F.xxhash64(*df.columns), F.lit(2)) == b)
        batches.append(batch)
    got = stream_marts.incremental_gold_refresh(spark, batches, f"{scratch}/landing", f"{scratch}/gold")
    frames = silver_frames(lake.raw)
    for mart, want in gold_frames(lambda n: frames[n]).items():
        stored = spark.read.parquet(f"{scratch}/gold/{mart}").select(*want.columns)
        assert multiset(stored) == multiset(want), mart
    counts = {(r.mart_name, r.year, r.month): r.row_count for r in got.collect()}
    assert sum(v for (m, _, _), v in counts.items() if m == "orders_by_location") == jobs.orders_by_location(spark, root).count()


def test_item_merge_snapshots_bound_the_history(spark, scratch, monkeypatch):
    monkeypatch.setattr(merge, "SNAPSHOT_EVERY", 2)
    root = data_dir(ROOT)
    raw = jobs.Lake(spark, root).raw("order_items")
    parts = [raw.where(F.pmod(F.xxhash64(*raw.columns), F.lit(5)) == i) for i in range(5)]
    log = merge.item_log(f"{scratch}/items")
    for batch_id, part in enumerate(parts):
        merge.merge_item_batch(spark, log, part, batch_id)
    assert log.snapshot_floor(spark) == 3
    assert {r.batch_id for r in log.current(spark).select("batch_id").distinct().collect()} == {3, 4}
    assert multiset(merge.merged_items(spark, f"{scratch}/items")) == multiset(jobs.clean_order_items(spark, root))


def _order(order_id, customer, day):
    return (order_id, customer, "delivered", datetime.fromisoformat(day), None, None, None, None)


def _files(path):
    return {f: os.stat(f"{d}/{f}").st_mtime_ns for d, _, names in os.walk(path) for f in names if f.startswith("part-")}


def test_gold_refresh_continues_over_calls_and_stops(spark, scratch, monkeypatch):
    """Made-up orders of two months, refreshed call by call and once stopped half-way."""
    landing, marts = f"{scratch}/landing", f"{scratch}/gold"

    def frame(table, rows):
        return spark.createDataFrame(rows, RAW_TABLES[table])

    def refresh(batch):
        rows = stream_marts.incremental_gold_refresh(spark, [batch], landing, marts).collect()
        return {(r.mart_name, r.year, r.month): r.row_count for r in rows}

    def orders():
        rows = spark.read.parquet(f"{marts}/orders_by_location").collect()
        return {r.month: r.order_count for r in rows}

    refresh({
        "customers": frame("customers", [("c1", "u1", "01001", "sao paulo", "SP")]),
        "order_headers": frame("order_headers", [_order("o1", "c1", "2022-01-05"), _order("o2", "c1", "2022-02-05")]),
        "products": frame("products", [("p2", "toys", 1, 1, 1, 1, 1)]),
        "order_items": frame("order_items", [("o1", 1, "p2", "s1", None, 1.0, 1.0)]),
    })
    february = _files(f"{marts}/orders_by_location/year=2022/month=2")
    second = {"order_headers": frame("order_headers", [_order("o3", "c1", "2022-01-06")])}

    replace, calls = stream_marts.replace_partitions, []

    def stop_in_the_fifth_mart(*args, **kwargs):
        calls.append(args)
        if len(calls) == 5:
            raise KeyboardInterrupt
        replace(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(stream_marts, "replace_partitions", stop_in_the_fifth_mart)
        refresh(second)
    assert stream_marts.finished_batches(spark, landing) == 1
    refresh(second)
    assert stream_marts.finished_batches(spark, landing) == 2
    assert orders() == {1: 2, 2: 1}
    assert _files(f"{marts}/orders_by_location/year=2022/month=2") == february

    # The first row of an item key wins: p1 replaces p2, and as nobody knows p1 the month loses its only category.
    counts = refresh({"order_items": frame("order_items", [("o1", 1, "p1", "s1", None, 1.0, 1.0)])})
    assert ("category_sales", 2022, 1) not in counts and counts["orders_by_location", 2022, 1] == 1
