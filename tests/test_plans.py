"""Plan shape: no Python evaluation or Cartesian products, and filters and
column pruning reach the Parquet scans."""

import pytest

from commerce_lake import jobs
from tests.conftest import data_dir

CORE = [
    "clean_orders",
    "clean_order_items",
    "clean_payments",
    "customer_profile",
    "freight_by_location",
    "category_sales",
    "review_distribution",
    "payment_mix",
    "delivery_status_mix",
    "top_categories",
    "regional_sales",
    "delivery_punctuality",
    "seller_performance",
    "cohort_retention",
    "review_word_counts",
    "orphan_report",
    "late_order_arrivals",
    "order_status_transitions",
    "category_copurchase_pairs",
    "customer_seller_distance",
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_plan_stays_in_the_jvm_without_cross_products(spark, name):
    plan = physical_plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} uses {op}"


def test_null_filters_and_columns_reach_the_scan(spark):
    plan = physical_plan(jobs.clean_orders(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(customer_id), IsNotNull(order_purchase_timestamp)]" in plan


def test_marts_read_only_needed_columns(spark):
    plan = physical_plan(jobs.orders_by_location(spark, data_dir("sf0.001")))
    # The order scan reads three of eight columns; statistics joins of the profile are pruned.
    assert "ReadSchema: struct<order_id:string,customer_id:string,order_purchase_timestamp:timestamp_ntz>" in plan
    assert "order_payments" not in plan


def test_period_filter_prunes_silver_partitions(spark, scratch):
    from pyspark.sql import functions as F

    from commerce_lake.plans import layers

    root = data_dir("sf0.001")
    lake = f"{scratch}/lake"
    layers.bronze_ingest(spark, root, lake)
    layers.silver_build(spark, lake)
    orders = layers.read_silver(spark, lake, "orders").where((F.col("year") == 2022) & (F.col("month") == 3))
    plan = physical_plan(orders)
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan
