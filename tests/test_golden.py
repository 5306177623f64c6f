"""Silver, gold and dashboard results on a small hand-worked example."""

import pytest

from commerce_lake import jobs
from tests.drops import EXAMPLE, write_drop

A = ("Sudeste", "SP", "sao paulo", 2018, 1)
B = ("Unknown", "unknown", "unknown", 2018, 2)


@pytest.fixture(scope="module")
def root(spark):
    return write_drop(spark, EXAMPLE)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_clean_orders(spark, root):
    got = {r.order_id: r.approval_time_minutes for r in jobs.clean_orders(spark, root).collect()}
    assert got == {"o1": 1, "o2": None, "o3": -1}


def test_clean_order_items(spark, root):
    assert sorted(r.total_value for r in jobs.clean_order_items(spark, root).collect()) == [5.0, 10.01, 11.0]


def test_clean_payments(spark, root):
    assert rows(jobs.clean_payments(spark, root)) == [
        ("o1", "Credit Card", 20.0, 2),
        ("o1", "Voucher", 1.01, 0),
        ("o3", "Other", 0.0, 1),
    ]


def test_clean_products(spark, root):
    got = {r.product_id: (r.product_weight_g, r.product_volume_cm3, r.product_size_category)
           for r in jobs.clean_products(spark, root).collect()}
    assert got == {
        "p1": (0, 1000, "Small"),
        "p2": (0, 0, "Small"),
        "p3": (500, 10000, "Medium"),
        "p4": (500, 10001, "Large"),
    }


def test_clean_sellers(spark, root):
    assert rows(jobs.clean_sellers(spark, root)) == [("s1", "unknown", "sp", "Unknown")]


def test_customer_profile(spark, root):
    got = {r.customer_id: tuple(r)[1:] for r in jobs.customer_profile(spark, root).collect()}
    assert got["c1"] == ("u1", "sao paulo", "SP", "Sudeste", 3, 2, 13.67, 2, 0, 1, 0)
    assert got["c2"] == ("u1", "unknown", "unknown", "Unknown", 1, 1, 0.0, 0, 0, 0, 0)
    assert got["c3"] == ("u3", "manaus", "AM", "Norte", 0, 0, 0.0, 0, 0, 0, 0)


def test_location_marts(spark, root):
    assert rows(jobs.freight_by_location(spark, root)) == sorted([A + (0.5,), B + (5.0,)])
    assert rows(jobs.ticket_by_location(spark, root)) == sorted([A + (10.01,), B + (0.0,)])
    assert rows(jobs.orders_by_location(spark, root)) == sorted([A + (2,), B + (1,)])


def test_category_sales_keeps_null_category_and_drops_unknown_products(spark, root):
    got = [tuple(r) for r in jobs.category_sales(spark, root).collect()]
    assert sorted(got, key=str) == sorted(
        [A[:3] + ("toys",) + A[3:] + (1,), A[:3] + (None,) + A[3:] + (1,)], key=str
    )


def test_review_distribution_counts_only_ids(spark, root):
    assert rows(jobs.review_distribution(spark, root)) == sorted(
        [A[:3] + (5,) + A[3:] + (1,), B[:3] + (1,) + B[3:] + (0,)]
    )


def test_payment_mix(spark, root):
    got = sorted(tuple(r) for r in jobs.payment_mix(spark, root).collect())
    assert got == sorted(
        [A[:3] + ("Credit Card",) + A[3:] + (1,), A[:3] + ("Voucher",) + A[3:] + (1,),
         B[:3] + ("Other",) + B[3:] + (1,)]
    )


def test_status_and_date_punctuality_differ(spark, root):
    status = {tuple(r)[:5]: tuple(r)[5:] for r in jobs.delivery_status_mix(spark, root).collect()}
    assert status[A] == (1, 0, 0, 2, 50.0, 0.0, 0.0)
    assert status[B] == (1, 0, 0, 1, 100.0, 0.0, 0.0)
    dates = {tuple(r)[:5]: tuple(r)[5:] for r in jobs.delivery_punctuality(spark, root).collect()}
    assert dates[A] == (0, 1, 0, 1, 0.0, 100.0, 0.0)
    assert dates[B] == (1, 0, 0, 1, 100.0, 0.0, 0.0)


def test_quarantine_reasons(spark, root):
    got = {r.order_id: list(r.reasons) for r in jobs.quarantine_invalid_orders(spark, root).collect()}
    assert got == {"o4": ["null_purchase_time"]}
