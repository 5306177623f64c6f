"""The order store matches facts to orders in place, and its marts equal those of the silver tables."""

import re

from commerce_lake import jobs
from commerce_lake.plans import gold
from commerce_lake.plans.order_store import OrderStore
from commerce_lake.session import lake_root
from tests.conftest import data_dir


def test_marts_from_matching_parts(spark, scratch):
    root = data_dir("odd")
    lake = jobs.Lake(spark, root)
    for _ in range(2):  # the second run replaces the first
        audit = {r.table_name: tuple(r)[1:] for r in jobs.order_store(spark, root).collect()}
    tables = {"orders": lake.orders, "order_items": lake.items, "payments": lake.payments, "reviews": lake.reviews}
    for name, rows in tables.items():
        matched = rows.join(lake.orders.select("order_id").distinct(), "order_id", "left_semi")
        assert audit[name] == (rows.count(), rows.select("order_id").distinct().count(), matched.count()), name
    marts = OrderStore(spark, lake_root(spark, root)).marts(lake.products)
    wanted = gold.build_marts(lake.orders, lake.items, lake.payments, lake.products, lake.profile, lake.reviews)
    assert list(marts) == gold.MARTS
    for name, mart in marts.items():
        assert sorted(map(str, mart.collect())) == sorted(map(str, wanted[name].collect())), name


def test_marts_do_not_shuffle_by_order(spark, scratch):
    root = data_dir("sf0.001")
    jobs.order_store(spark, root)
    lake = jobs.Lake(spark, root)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for name, mart in OrderStore(spark, lake_root(spark, root)).marts(lake.products).items():
            plan = mart._jdf.queryExecution().executedPlan().toString()
            assert not re.search(r"Exchange hashpartitioning\(order_id", plan), name
            assert "SortMergeJoin" in plan or name in ("orders_by_location", "delivery_status_mix")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
