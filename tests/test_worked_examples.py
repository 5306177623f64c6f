"""Statistics, dashboards and reports on the small hand-worked drop."""

import pytest

from commerce_lake import jobs
from tests.drops import EXAMPLE, ts, write_drop

# Query results worked out by hand from the rows of EXAMPLE.
EXPECTED = {
    "customer_order_stats": [("c1", 3, 2), ("c2", 1, 1), ("c3", 0, 0)],
    "customer_payment_stats": [("c1", 13.67, 2, 0, 1, 0), ("c2", None, 0, 0, 0, 0)],
    "clean_reviews": [("r1", "o1", 5), (None, "o3", 1)],
    "top_categories": [("Sudeste", 1, "toys", 1), ("Sudeste", 2, None, 1)],
    "regional_sales": [("Sudeste", 2018, 1, 1, 2, 20.01, 10.01, 0.5), ("Unknown", 2018, 2, 1, 1, 0.0, 0.0, 5.0)],
    "payment_preferences": [
        ("Sudeste", "Credit Card", 1, 50.0, 1),
        ("Sudeste", "Voucher", 1, 50.0, 2),
        ("Unknown", "Other", 1, 100.0, 1),
    ],
    "seller_performance": [("s1", "sp", "Unknown", 3, 2, 20.01, 3.0, 50.0)],
    "seller_customer_flows": [("sp", "SP", 2, 0.5, False), ("sp", "unknown", 1, 5.0, False)],
    "freight_share_by_category": [("toys", 1, 10.0, 1.0, 10.0), (None, 1, 10.01, 0.0, 0.0)],
    "monthly_revenue_growth": [(2018, 1, 20.01, None, None), (2018, 2, 0.0, 20.01, -100.0)],
    "top_products_by_category": [("toys", 1, "p1", 1), (None, 1, "p2", 1)],
    "order_size_distribution": [(2, 2, 1), (1, 1, 1)],
    "installment_profile": [("Credit Card", 2, 1, 20.0, 20.0), ("Voucher", 0, 1, 1.01, 1.01), ("Other", 1, 1, 0.0, 0.0)],
    "reconcile_payments": [("o3", 5.0, 0.0, -5.0)],
    "product_size_mix": [("toys", 3, 333.33, 1, 1, 1), (None, 1, 0.0, 1, 0, 0)],
    "cohort_retention": [(2018, 1, 0, 1, 1, 100.0), (2018, 1, 1, 1, 1, 100.0)],
    "repeat_buyer_rate_by_state": [("SP", 1, 1, 100.0), ("unknown", 1, 0, 0.0)],
    "rfm_values": [("u1", ts("2018-02-01 00:00:30"), 1, 3, 21.01)],
    "customer_identity_map": [
        ("u1", 2, 2, 3, ts("2018-01-05 10:00:00"), ts("2018-02-01 00:00:30")),
        ("u3", 1, 1, 0, None, None),
    ],
    "delivery_delay_histogram": [(2, 1), (0, 1)],
    "review_score_by_delay": [("late_1_3", 1, 5.0, 0.0), ("on_time", 1, 1.0, 100.0)],
    "approval_latency_by_month": [(2018, 1, 1, 1.0, 1.0, 0), (2018, 2, 1, -1.0, -1.0, 1)],
    "canceled_share_by_month": [(2018, 1, 2, 1, 0, 50.0), (2018, 2, 1, 0, 0, 0.0)],
    "category_price_bands": [("toys", "0-50", 1, 100.0), (None, "0-50", 1, 100.0)],
    "late_delivery_causes": [("Sudeste", "unknown", 1, 100.0, 2.0)],
}


@pytest.fixture(scope="module")
def root(spark):
    return write_drop(spark, EXAMPLE)


@pytest.mark.parametrize("name", EXPECTED)
def test_worked_by_hand(spark, root, name):
    got = [tuple(r) for r in getattr(jobs, name)(spark, root).collect()]
    assert sorted(got, key=str) == sorted(EXPECTED[name], key=str)


def test_sales_facts_keep_every_item(spark, root, scratch):
    for _ in range(2):
        got = {(r.order_id, r.item_id): r for r in jobs.sales_facts(spark, root).collect()}
        assert sorted(got) == [("o1", 1), ("o1", 2), ("o3", 1)]
    first, unknown = got["o1", 1], got["o3", 1]
    assert (first.delay_days, first.customer_city, first.review_score, first.total_value) == (2, "sao paulo", 5.0, 11.0)
    assert (unknown.product_id, unknown.product_category_name, unknown.year, unknown.month) == ("px", None, 2018, 2)


def test_late_deliveries_are_put_down_to_seller_or_carrier(spark):
    """Made-up orders, all two days late; a re-sent row replaces the first."""
    due, came = ts("2018-01-10"), ts("2018-01-12 08:00:00")
    bought, handed = ts("2018-01-01"), ts("2018-01-05")
    orders = [(f"o{i}", "c1", "delivered", bought, None, handed, came, due) for i in (1, 2, 3)]
    orders += [("o3", "c1", "delivered", bought, None, handed, due, due)]
    items = [("o1", 1, "p", "s", ts("2018-01-06"), 1.0, 1.0), ("o1", 2, "p", "t", ts("2018-01-04"), 1.0, 1.0)]
    items += [("o2", 1, "p", "s", handed, 1.0, 1.0)]
    root = write_drop(spark, {"customers": EXAMPLE["customers"], "order_headers": orders, "order_items": items})
    got = sorted(tuple(r) for r in jobs.late_delivery_causes(spark, root).collect())
    assert got == [("Sudeste", "carrier", 1, 50.0, 2.0), ("Sudeste", "seller", 1, 50.0, 2.0)]


def test_city_spellings_get_one_name(spark):
    names = ["São Paulo", "SAO  PAULO ", "sao-paulo", "São Paulo", "Santos", None]
    root = write_drop(
        spark,
        {
            "customers": [(f"c{i}", f"u{i}", "01001", n, "SP") for i, n in enumerate(names)],
            "sellers": [("s1", "01001", "sao paulo", "sp "), ("s2", "01001", "sao paulo", "RJ")],
        },
    )
    got = {(r.raw_city, r.raw_state): (r.city, r.state, r.region, r.row_count) for r in jobs.city_name_map(spark, root).collect()}
    # two rows each spell it "são paulo" and "sao paulo"; the latter comes first
    one = ("sao paulo", "SP", "Sudeste")
    assert got == {
        ("São Paulo", "SP"): (*one, 2),
        ("SAO  PAULO ", "SP"): (*one, 1),
        ("sao-paulo", "SP"): (*one, 1),
        ("sao paulo", "sp "): (*one, 1),
        ("sao paulo", "RJ"): ("sao paulo", "RJ", "Sudeste", 1),
        ("Santos", "SP"): ("santos", "SP", "Sudeste", 1),
    }


def test_mart_coverage_explains_every_count_and_sees_a_stale_mart(spark, scratch):
    repeated = {**EXAMPLE, "order_headers": [*EXAMPLE["order_headers"], EXAMPLE["order_headers"][0]]}
    repeated["order_items"] = [*EXAMPLE["order_items"], ("gone", 1, "p1", "s1", None, 1.0, 1.0)]
    root = write_drop(spark, repeated)
    got = {r.mart_name: tuple(r)[1:] for r in jobs.mart_coverage(spark, root).collect()}
    assert got == {
        "orders_by_location": (4, 0, 0, 4, True),
        "category_sales": (4, 2, 2, 4, True),
        "payment_mix": (3, 0, 2, 5, True),
        "review_distribution": (1, 0, 1, 2, True),
    }
    mart = f"{jobs.stored_lake(spark, root)}/gold/payment_mix"
    spark.createDataFrame([(1,)], "payment_count bigint").write.mode("append").parquet(f"{mart}/year=2018/month=1")
    stale = {r.mart_name for r in jobs.mart_coverage(spark, root).where("NOT consistent").collect()}
    assert stale == {"payment_mix"}
