"""Payments split among items: rounding worked out by hand, and sums that stay exact."""

from commerce_lake.plans.allocation import payment_allocation


def allocate(spark, payments, items):
    """Rows are made up for the test: (order, method, amount) and (order, item, total value)."""
    paid = spark.createDataFrame(payments, "order_id string, payment_method string, payment_amount double")
    sold = spark.createDataFrame(
        [(o, i, f"p{i}", "s", v) for o, i, v in items], "order_id string, item_id long, product_id string, seller_id string, total_value double"
    )
    rows = payment_allocation(paid, sold).collect()
    return {(r.order_id, r.payment_method, r.item_id): r.amount for r in rows}


def test_left_over_cents_go_to_the_largest_fractions(spark):
    got = allocate(
        spark,
        [("a", "Boleto", 0.60), ("a", "Boleto", 0.40), ("b", "Voucher", 1.0), ("c", "Boleto", -1.0), ("a", "Voucher", 0.01)],
        [("a", 1, 1.0), ("a", 2, 1.0), ("a", 3, 1.0), ("b", 1, 2.0), ("b", 2, 4.0), ("c", 1, 1.0), ("c", 2, 2.0), ("d", 1, 5.0)],
    )
    assert got == {
        ("a", "Boleto", 1): 0.34, ("a", "Boleto", 2): 0.33, ("a", "Boleto", 3): 0.33,
        ("a", "Voucher", 1): 0.01, ("a", "Voucher", 2): 0.0, ("a", "Voucher", 3): 0.0,
        ("b", "Voucher", 1): 0.33, ("b", "Voucher", 2): 0.67,
        # a refund: -33.33 and -66.67 cents go down to -34 and -67, and the first lost more
        ("c", "Boleto", 1): -0.33, ("c", "Boleto", 2): -0.67,
    }


def test_items_without_value_and_orders_without_items(spark):
    got = allocate(
        spark,
        [("free", "Voucher", 0.05), ("none", "Boleto", 7.5), ("refund", "Boleto", 3.0), ("large", "Boleto", 9e12)],
        [("free", 1, 0.0), ("free", 2, -3.0), ("refund", 1, -5.0), ("refund", 2, 5.0), ("large", 1, 4e12), ("large", 2, 5e12)],
    )
    assert got == {
        ("free", "Voucher", 1): 0.03, ("free", "Voucher", 2): 0.02, ("none", "Boleto", None): 7.5,
        ("refund", "Boleto", 1): 0.0, ("refund", "Boleto", 2): 3.0, ("large", "Boleto", 1): 4e12, ("large", "Boleto", 2): 5e12,
    }
