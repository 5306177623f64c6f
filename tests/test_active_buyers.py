"""Active buyers from daily summaries against exact counts."""

from datetime import timedelta

from pyspark.sql import functions as F

from commerce_lake import jobs
from commerce_lake.plans.active_buyers import SUMMARY, WINDOWS, active_buyers, add_buyers, daily_buyers
from tests.conftest import data_dir


def _exact(located, profile):
    bought = {}
    rows = located.join(profile, "customer_id").select(located.region, F.to_date("order_purchase_timestamp").alias("d"), "customer_unique_id")
    for region, day, person in rows.distinct().collect():
        bought.setdefault(region, {}).setdefault(day, set()).add(person)
    return {
        (region, day, w): len(set().union(*(days.get(day - timedelta(i), ()) for i in range(w))))
        for region, days in bought.items() for day in days for w in WINDOWS
    }


def test_windows_are_within_the_error_bound(spark, scratch):
    lake = jobs.Lake(spark, data_dir("sf0.01"))
    got = {tuple(r)[:3]: r.approx_buyers for r in jobs.active_buyers(spark, data_dir("sf0.01")).collect()}
    want = _exact(lake.located_orders, lake.profile.select("customer_id", "customer_unique_id"))
    assert got.keys() == want.keys() and max(want.values()) > 500
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def test_new_orders_change_only_their_own_months(spark, scratch):
    lake = jobs.Lake(spark, data_dir("odd"))
    old, new = (lake.located_orders.where(c) for c in ("order_purchase_timestamp < '2023-11-15'", "order_purchase_timestamp >= '2023-11-15'"))
    path = f"{scratch}/daily_buyers"
    add_buyers(spark, path, daily_buyers(old, lake.profile))
    files = lambda: {r[0] for r in spark.read.schema(SUMMARY).parquet(path).where("year < 2023 OR month < 11").select("_metadata.file_path").distinct().collect()}
    before = files()
    for _ in range(2):  # adding the same orders again changes no count
        add_buyers(spark, path, daily_buyers(new, lake.profile))
    assert files() == before
    got, whole = (
        {tuple(r)[:3]: r.approx_buyers for r in active_buyers(summaries).collect()}
        for summaries in (spark.read.schema(SUMMARY).parquet(path), daily_buyers(lake.located_orders, lake.profile))
    )
    # An estimate depends a little on the order in which sketches were merged.
    assert got.keys() == whole.keys() and all(abs(got[k] - whole[k]) <= 0.01 * whole[k] for k in whole)
