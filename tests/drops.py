"""Small raw drops built by tests: rows are made up for the test, ids are short labels."""

from __future__ import annotations

import tempfile
from datetime import datetime

from commerce_lake.schemas import RAW_TABLES


def ts(text: str | None):
    return None if text is None else datetime.fromisoformat(text)


def write_drop(spark, tables: dict[str, list[tuple]]) -> str:
    """Write each table's rows as ``<root>/<name>.parquet``; missing tables are empty."""
    root = tempfile.mkdtemp(prefix="drop-", dir="/tmp")
    for name, schema in RAW_TABLES.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


# A hand-worked example with exact repeats, NULLs, an orphan product, a
# negative weight and an approval recorded before the purchase.
EXAMPLE = {
    "customers": [
        ("c1", "u1", "01001", "sao paulo", "SP"),
        ("c1", "u1", "01001", "sao paulo", "SP"),
        ("c2", "u1", "01002", None, None),
        ("c3", "u3", "69000", "manaus", "AM"),
    ],
    "order_headers": [
        ("o1", "c1", "delivered", ts("2018-01-05 10:00:00"), ts("2018-01-05 10:01:59"), None,
         ts("2018-01-12 18:00:00"), ts("2018-01-10 00:00:00")),
        ("o2", "c1", "canceled", ts("2018-01-20 09:00:00"), None, None, None, ts("2018-01-30 00:00:00")),
        ("o3", "c2", "delivered", ts("2018-02-01 00:00:30"), ts("2018-02-01 00:00:00"), None,
         ts("2018-02-08 15:00:00"), ts("2018-02-08 00:00:00")),
        ("o4", "c1", "delivered", None, None, None, None, None),
    ],
    "order_items": [
        ("o1", 1, "p1", "s1", None, 10.00, 1.00),
        ("o1", 1, "p1", "s1", None, 10.00, 1.00),
        ("o1", 2, "p2", "s1", None, 10.01, None),
        ("o3", 1, "px", "s1", None, None, 5.00),
    ],
    "order_payments": [
        ("o1", 1, "credit_card", 2, 20.00),
        ("o1", 1, "credit_card", 2, 20.00),
        ("o1", 2, "voucher", None, 1.01),
        ("o3", 1, None, 1, None),
    ],
    "order_reviews": [
        ("r1", "o1", 5, None, None, ts("2018-01-13 00:00:00"), None),
        (None, "o3", 1, None, None, ts("2018-02-09 00:00:00"), None),
    ],
    "products": [
        ("p1", "toys", 1, -5, 10, 10, 10),
        ("p2", None, None, None, None, 10, 10),
        ("p3", "toys", 2, 500, 10, 10, 100),
        ("p4", "toys", 2, 500, 10001, 1, 1),
    ],
    "sellers": [("s1", "01001", None, "sp")],
}
