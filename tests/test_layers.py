"""Bronze, silver and gold builds on disk: audits, read-back, reruns and resumed runs."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from commerce_lake import jobs
from commerce_lake.plans import gold, layers
from commerce_lake.schemas import RAW_TABLES
from commerce_lake.session import lake_root
from commerce_lake.sources import catalog, read_raw
from tests.conftest import data_dir

ROOT = "odd"

SILVER_QUERY = {
    "orders": "clean_orders",
    "order_items": "clean_order_items",
    "payments": "clean_payments",
    "products": "clean_products",
    "sellers": "clean_sellers",
    "customers": "customer_profile",
    "reviews": "clean_reviews",
}


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_medallion_refresh_writes_every_layer(spark, scratch):
    root = data_dir(ROOT)
    lake = f"{scratch}/lake"
    audit = {(r.layer, r.table_name): r.row_count for r in layers.medallion_refresh(spark, root, lake).collect()}
    assert len(audit) == 23
    for name in RAW_TABLES:
        raw = read_raw(spark, root, name)
        assert audit[("bronze", name)] == raw.count()
        assert multiset(layers.read_bronze(spark, lake, name)) == multiset(raw)
    for name, query in SILVER_QUERY.items():
        want = getattr(jobs, query)(spark, root)
        assert audit[("silver", name)] == want.count()
        assert multiset(layers.read_silver(spark, lake, name)) == multiset(want)
    for mart in gold.MARTS:
        want = getattr(jobs, mart)(spark, root)
        got = spark.read.parquet(layers.layer_path(lake, "gold", mart)).select(*want.columns)
        assert audit[("gold", mart)] == want.count()
        assert multiset(got) == multiset(want)

    again = {(r.layer, r.table_name): r.row_count for r in layers.medallion_refresh(spark, root, lake).collect()}
    assert again == audit


def test_stopped_run_resumes_with_same_result(spark, scratch):
    root = data_dir(ROOT)
    lake = f"{scratch}/lake"
    progress = layers.Progress(spark, lake)
    progress.start()
    layers.bronze_ingest(spark, root, lake, progress)
    # Stop here: bronze is recorded, silver and gold were never written.
    audit = layers.medallion_refresh(spark, root, lake)
    fresh = layers.medallion_refresh(spark, root, f"{scratch}/other", resume=False)
    assert multiset(audit) == multiset(fresh)


def test_rebuild_removes_stale_partitions(spark, scratch):
    path = f"{scratch}/mart"
    df = spark.createDataFrame([(2020, 1, 5), (2020, 2, 6)], "year int, month int, n long")
    layers.write_mart("orders_by_location", df, path)
    layers.write_mart("orders_by_location", df.where("month = 1"), path)
    assert multiset(spark.read.parquet(path).select("year", "month", "n")) == [(2020, 1, 5)]


def test_marts_share_located_orders_and_ids_are_stored_compactly(spark, scratch, monkeypatch):
    lake, plans, write = f"{scratch}/lake", [], layers.write_mart
    layers.bronze_ingest(spark, data_dir(ROOT), lake)
    layers.silver_build(spark, lake)

    def noted(name, df, path):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write(name, df, path)

    monkeypatch.setattr(layers, "write_mart", noted)
    layers.gold_build(spark, lake)
    assert len(plans) == 7 and all("InMemoryRelation" in plan for plan in plans)
    file = pq.ParquetFile(next(Path(lake, "silver", "order_items").glob("*.parquet")))
    assert file.metadata.row_group(0).column(0).compression == "ZSTD"


def test_discover_tables_registers_and_describes(spark):
    root = data_dir("sf0.001")
    described = jobs.discover_tables(spark, root)
    tables = {r.table_name for r in described.collect()}
    assert tables == set(RAW_TABLES)
    types = {(r.table_name, r.column_name): (r.ordinal, r.data_type, r.is_partition) for r in described.collect()}
    assert types[("order_headers", "order_purchase_timestamp")] == (4, "timestamp_ntz", False)
    assert types[("order_items", "price")] == (6, "double", False)
    assert spark.table("order_items").count() == read_raw(spark, root, "order_items").count()


def test_discover_tables_finds_partition_columns(spark, scratch):
    df = spark.createDataFrame([(1, "a", 2020), (2, "b", 2021)], "id long, name string, year int")
    df.write.partitionBy("year").parquet(f"{scratch}/ds/parted")
    described = {r.column_name: r.is_partition for r in catalog.discover_tables(spark, f"{scratch}/ds").collect()}
    assert described == {"id": False, "name": False, "year": True}


def test_query_lake_runs_sql_over_registered_layers(spark):
    root = data_dir("sf0.001")
    out = jobs.query_lake(spark, root)
    assert out.count() > 0
    total = catalog.query_lake(spark, "SELECT SUM(order_count) AS n FROM gold_orders_by_location").first().n
    assert total == jobs.located_orders(spark, root).count()


def test_query_lake_scans_the_stored_datasets(spark, scratch):
    from tests.drops import EXAMPLE, write_drop

    root = write_drop(spark, EXAMPLE)
    files = jobs.query_lake(spark, root, "SELECT * FROM silver_orders").inputFiles()
    assert files and all("/silver/orders/" in f for f in files)
    assert jobs.query_lake(spark, root, "SELECT order_count FROM gold_orders_by_location WHERE month = 2").first()[0] == 1


def test_jobs_read_tables_of_the_session_catalog(spark):
    from tests.drops import EXAMPLE, write_drop

    root = write_drop(spark, EXAMPLE)
    spark.sql("CREATE DATABASE IF NOT EXISTS shop_feed")
    for name in RAW_TABLES:
        spark.sql(f"DROP TABLE IF EXISTS shop_feed.{name}")
        spark.sql(f"CREATE TABLE shop_feed.{name} USING parquet LOCATION '{root}/{name}.parquet'")
    for job in (jobs.category_sales, jobs.customer_profile, jobs.order_status_transitions):
        assert multiset(job(spark, "catalog:shop_feed")) == multiset(job(spark, root))


def test_quarantine_stores_valid_and_rejected_rows(spark, scratch):
    from tests.drops import EXAMPLE, write_drop

    root = write_drop(spark, EXAMPLE)
    rejected = {(r.order_id, *r.reasons) for r in jobs.quarantine_invalid_orders(spark, root).collect()}
    assert rejected == {("o4", "null_purchase_time")}
    lake = lake_root(spark, root)
    valid = spark.read.parquet(f"{lake}/bronze/order_headers_valid")
    assert {r.order_id for r in valid.collect()} == {"o1", "o2", "o3"}
    assert spark.read.parquet(f"{lake}/quarantine/order_headers").count() == 1


@pytest.mark.parametrize("name", ["order_payments", "order_reviews"])
def test_layers_build_with_an_empty_table(spark, scratch, name):
    from tests.drops import EXAMPLE, write_drop

    root = write_drop(spark, {**EXAMPLE, name: []})
    counts = {(r.layer, r.table_name): r.row_count for r in jobs.medallion_refresh(spark, root).collect()}
    mart = {"order_payments": "payment_mix", "order_reviews": "review_distribution"}[name]
    assert counts["bronze", name] == counts["gold", mart] == 0 and counts["gold", "orders_by_location"] == 2


def test_csv_drop_ingests_like_parquet(spark, scratch):
    """Text with quoted line breaks, doubled quotes, accents, empty fields and a bad timestamp."""
    import csv

    from tests.drops import EXAMPLE, write_drop

    parquet_root = write_drop(spark, EXAMPLE)
    csv_root = f"{scratch}/csv"
    os.makedirs(csv_root)
    for name, schema in RAW_TABLES.items():
        rows = EXAMPLE.get(name, [])
        with open(f"{csv_root}/{name}.csv", "w", newline="", encoding="utf-8") as fh:
            w = csv.writer(fh, quoting=csv.QUOTE_MINIMAL)
            w.writerow(schema.fieldNames())
            for row in rows:
                w.writerow(["" if v is None else (v.strftime("%Y-%m-%d %H:%M:%S") if hasattr(v, "strftime") else v) for v in row])
    # Made-up review text for the test: a quoted line break, a doubled quote and accents.
    with open(f"{csv_root}/order_reviews.csv", "a", newline="", encoding="utf-8") as fh:
        csv.writer(fh).writerow(["r9", "o1", "4", "", 'não chegou\n"ainda" ótimo', "not a time", ""])
    lake = f"{scratch}/lake"
    audit = {r.table_name: r.row_count for r in layers.bronze_ingest(spark, csv_root, lake).collect()}
    for name in RAW_TABLES:
        want = read_raw(spark, parquet_root, name)
        got = layers.read_bronze(spark, lake, name)
        if name == "order_reviews":
            extra = got.where("review_id = 'r9'").collect()
            assert len(extra) == 1 and extra[0].review_comment_message == 'não chegou\n"ainda" ótimo'
            assert extra[0].review_creation_date is None
            got = got.where("review_id IS NULL OR review_id <> 'r9'")
        assert multiset(got) == multiset(want), name
        assert audit[name] == want.count() + (1 if name == "order_reviews" else 0)
        unreadable = spark.read.parquet(f"{lake}/quarantine/{name}_unreadable").collect()
        assert [r.review_creation_date for r in unreadable] == ["not a time"] * (name == "order_reviews")
