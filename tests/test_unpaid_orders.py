"""Unpaid orders from two feeds that arrive in pieces, with a stop in between."""

from collections import defaultdict
from datetime import timedelta

from commerce_lake import jobs
from commerce_lake.schemas import PAYMENT_NOTICES
from commerce_lake.sources import read_parquet, table_path
from commerce_lake.streaming.unpaid import reported, unpaid_orders
from tests.conftest import data_dir
from tests.test_streaming import add_remaining, split_feed


def test_unpaid_orders_survive_stops_and_late_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr("commerce_lake.streaming.unpaid.is_snapshot", lambda batch_id: batch_id % 2 == 1)
    root = data_dir("odd")
    paid = defaultdict(list)
    for r in read_parquet(spark, table_path(root, "payment_notices"), PAYMENT_NOTICES).collect():
        if r.order_id is not None and r.paid_at is not None:
            paid[r.order_id].append(r.paid_at)
    want = set()
    for order_id, at in {(r.order_id, r.order_purchase_timestamp) for r in jobs.Lake(spark, root).orders.collect()}:
        due = at + timedelta(hours=72)
        if not any(at - timedelta(hours=1) <= p <= due for p in paid[order_id]):
            want.add((order_id, at, due))
    assert len(want) > 20

    feeds, table, checkpoint = f"{scratch}/feeds", f"{scratch}/table", f"{scratch}/checkpoint"
    orders = split_feed(feeds, root, "order_headers", 3, upto=1)
    notices = split_feed(feeds, root, "payment_notices", 3, upto=2)
    unpaid_orders(spark, feeds, table, checkpoint, max_files_per_trigger=1)
    early = {(r.order_id, r.order_purchase_timestamp, r.due_at) for r in reported(spark, table).collect()}
    assert early  # overdue orders are reported long before the feeds end
    add_remaining(feeds, "order_headers", orders, 1)
    add_remaining(feeds, "payment_notices", notices, 2)
    found = unpaid_orders(spark, feeds, table, checkpoint, max_files_per_trigger=1)
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert sorted(map(tuple, unpaid_orders(spark, feeds, table, checkpoint).collect())) == sorted(want)
    reports = reported(spark, table)
    last = reports.agg({"due_at": "max"}).first()[0]
    assert {w for w in want if w[2] <= last} <= {tuple(r)[:3] for r in reports.collect()}
