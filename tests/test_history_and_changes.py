"""As-of joins, sweeps, drop changes, forecasts and nearest sellers against plain Python."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from commerce_lake import jobs
from commerce_lake.operators.ordered import asof_join, running_sums
from commerce_lake.plans import changes
from commerce_lake.schemas import ORDER_HEADERS
from commerce_lake.session import lake_root
from commerce_lake.sources import read_parquet, table_path
from tests.conftest import data_dir


@pytest.mark.parametrize("inclusive", [False, True])
def test_asof_join_with_ties_and_a_hot_key(spark, inclusive):
    rng = random.Random(2)
    key = lambda: rng.choice(["hot", "hot", "hot", "a", "b", None])
    left = [(i, key(), rng.choice([None, *range(40)])) for i in range(300)]
    right = [(key(), rng.choice([None, *range(40)]), rng.randint(0, 9)) for _ in range(150)] + [("a", 3, None)]
    got = asof_join(
        spark.createDataFrame(left, "id int, k string, at int"), spark.createDataFrame(right, "k string, since int, v int"),
        ["k"], "at", "since", inclusive=inclusive, slices=7,
    )
    assert got.columns == ["id", "k", "at", "since", "v"]
    want = {}
    for i, k, at in left:
        known = [(s, -1 if v is None else v) for rk, s, v in right if None not in (k, s, at) and rk == k and (s < at or inclusive and s == at)]
        want[i] = max(known, default=(None, None))
    assert {r.id: (r.since, -1 if r.since is not None and r.v is None else r.v) for r in got.collect()} == want


def test_running_sums_over_slices(spark):
    rng = random.Random(3)
    rows = [("hot" if i % 3 else "other", i, rng.randint(-5, 5)) for i in rng.sample(range(200), 200)]
    got = running_sums(spark.createDataFrame(rows, "k string, at int, v int"), "k", "at", {"v": "total"}, slices=6)
    assert {(r.k, r.at): r.total for r in got.collect()} == {(k, at): sum(v for o, t, v in rows if o == k and t <= at) for k, at, _ in rows}


@pytest.fixture(scope="module")
def lake(spark):
    lake = jobs.Lake(spark, data_dir("odd"))
    sold = lake.items.select("order_id", "seller_id").distinct().collect()
    orders = {r.order_id: r for r in lake.latest_orders.collect()}
    return lake, sold, orders


def test_features_know_nothing_of_the_future(spark, lake):
    lake, sold, orders = lake
    sellers = defaultdict(set)
    for r in sold:
        sellers[r.order_id].add(r.seller_id)
    filed = defaultdict(list)
    for r in lake.raw("order_reviews").select("review_id", "order_id", "review_score", "review_creation_date").distinct().collect():
        if r.review_score is not None:
            for seller in sellers[r.order_id]:
                filed[seller].append((r.review_creation_date, r.review_score))
    person = {r.customer_id: r.customer_unique_id for r in lake.profile.collect()}
    placed = defaultdict(list)
    for r in orders.values():
        placed[person.get(r.customer_id)].append(r.order_purchase_timestamp)
    scores = defaultdict(list)
    for r in lake.reviews.collect():
        if r.review_score is not None:
            scores[r.order_id].append(r.review_score)
    mean = lambda values: round(sum(values) / len(values), 9) if values else None
    want = {}
    for r in sold:
        if r.order_id in orders:
            t, customer = orders[r.order_id].order_purchase_timestamp, orders[r.order_id].customer_id
            known = [(d, s) for d, s in filed[r.seller_id] if d < t]
            last = max((d for d, _ in known), default=None)
            before = sum(p < t for p in placed[person[customer]]) if customer in person else 0
            want[tuple(r)] = (t, len(known), mean([s for _, s in known]), last, mean([s for d, s in known if d == last]), before, mean(scores[r.order_id]))
    got = {}
    for r in jobs.purchase_time_features(spark, data_dir("odd")).collect():
        got[r.order_id, r.seller_id] = tuple(round(v, 9) if isinstance(v, float) else v for v in r[2:])
    assert got == want


def test_transit_peaks_match_all_pairs(spark, lake):
    _, sold, orders = lake
    spans = defaultdict(list)
    for r in sold:
        o = orders.get(r.order_id)
        if o and o.order_delivered_carrier_date and o.order_delivered_customer_date and o.order_delivered_customer_date > o.order_delivered_carrier_date:
            spans[r.seller_id].append((o.order_delivered_carrier_date, o.order_delivered_customer_date))
    want = {}
    for seller, s in spans.items():
        pairs = sum(a < d and c < b for i, (a, b) in enumerate(s) for c, d in s[:i])
        busy = {at: sum(a <= at < b for a, b in s) for at, _ in s}
        peak = max(busy.values())
        want[seller] = (len(s), pairs, peak, min(at for at, n in busy.items() if n == peak))
    got = {r.seller_id: tuple(r[1:]) for r in jobs.seller_transit_peaks(spark, data_dir("odd")).collect()}
    assert got == want and any(w[1] > 10 for w in want.values())


def test_drop_changes_turn_one_drop_into_the_next(spark, scratch):
    root = data_dir("odd")
    found = jobs.order_drop_changes(spark, root)
    before, after = (Counter(map(tuple, read_parquet(spark, table_path(root, n), ORDER_HEADERS).collect())) for n in ("order_headers", "order_headers_next"))
    old, new = ({r[0] for r in c} for c in (before, after))
    want = {
        r: (before[r], after[r], "inserted" if r[0] not in old else "deleted" if r[0] not in new else "changed")
        for r in before | after if before[r] != after[r]
    }
    assert {tuple(r)[:8]: tuple(r)[8:] for r in found.collect()} == want and len(want) > 10
    base = f"{lake_root(spark, root)}/drops/order_headers"
    table = changes.VersionedTable(spark, f"{base}/rows", ORDER_HEADERS)
    assert Counter(map(tuple, table.read().collect())) == after
    drop = read_parquet(spark, table_path(root, "order_headers_next"), ORDER_HEADERS)
    assert changes.bring_up_to_date(table, drop, "order_id", f"{base}/changes").isEmpty()


@pytest.mark.parametrize("scale", ["odd", "sf0.01", "sf0.1"])
def test_forecast_beats_repeating_the_last_month(spark, scale):
    rows = jobs.category_demand_forecast(spark, data_dir(scale)).collect()
    months = sorted({(r.year, r.month) for r in rows})
    assert len(months) == 6 and len(rows) == 6 * len({r.product_category_name for r in rows})
    assert all(math.isfinite(r.forecast_units) and r.forecast_units >= 0 for r in rows)
    assert all((r.actual_units is None) == ((r.year, r.month) in months[3:]) for r in rows)
    lake = jobs.Lake(spark, data_dir(scale))
    first = lake.orders.groupBy("order_id").agg(F.min("order_purchase_timestamp").alias("t"))
    sold = lake.items.join(lake.products, "product_id").join(first, "order_id").groupBy("product_category_name", F.year("t").alias("y"), F.month("t").alias("m"))
    units = {(r.product_category_name, r.y, r.m): r["count"] for r in sold.count().collect()}
    year, month = months[0]
    naive = lambda r: units.get((r.product_category_name, *((year, month - 1) if month > 1 else (year - 1, 12))), 0)
    tested = [r for r in rows if r.is_backtest]
    assert all(r.actual_units == units.get((r.product_category_name, r.year, r.month), 0) for r in tested)
    error, repeated = (sum(abs(f(r) - r.actual_units) for r in tested) for f in (lambda r: r.forecast_units, naive))
    assert error <= 0.9 * repeated


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_nearest_sellers_match_all_distances(spark, scale):
    lake = jobs.Lake(spark, data_dir(scale))
    centre = {r.zip_code_prefix: (math.radians(r.lat), math.radians(r.lng)) for r in lake.zip_centroids.collect()}
    sellers = [(r.seller_id, centre[r.seller_zip_code_prefix]) for r in lake.unique_sellers.collect() if r.seller_zip_code_prefix in centre]

    def km(a, b):
        h = math.sin((b[0] - a[0]) / 2) ** 2 + math.cos(a[0]) * math.cos(b[0]) * math.sin((b[1] - a[1]) / 2) ** 2
        return round(2 * 6371 * math.asin(min(1, math.sqrt(h))), 3)

    want = {(z, i): (s, d) for z, at in centre.items() for i, (d, s) in enumerate(sorted((km(at, b), s) for s, b in sellers)[:5], 1)}
    got = {(r.zip_code_prefix, r["rank"]): (r.seller_id, r.distance_km) for r in jobs.nearest_sellers(spark, data_dir(scale)).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k][1] - want[k][1]) <= 0.001 for k in want) and sum(got[k][0] != want[k][0] for k in want) <= 2


def test_no_sellers_and_few_sellers(spark):
    from commerce_lake.plans import geo

    areas = spark.createDataFrame([("a", -10.0, -50.0), ("b", 5.0, -35.0), ("c", -33.0, -73.0)], "zip_code_prefix string, lat double, lng double")
    few = spark.createDataFrame([("s1", "a"), ("s2", "b"), ("s3", "unknown")], "seller_id string, seller_zip_code_prefix string")
    assert {(r.zip_code_prefix, r["rank"], r.seller_id) for r in geo.nearest_sellers(few, areas).collect()} == {
        ("a", 1, "s1"), ("a", 2, "s2"), ("b", 1, "s2"), ("b", 2, "s1"), ("c", 1, "s1"), ("c", 2, "s2")
    }
    assert geo.nearest_sellers(few.limit(0), areas).isEmpty()
