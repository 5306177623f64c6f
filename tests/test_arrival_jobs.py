"""Jobs over the file order of the order feed, against a brute-force walk of the file."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq

from commerce_lake import jobs
from tests.conftest import data_dir


def feed_rows(scale):
    return pq.read_table(f"{data_dir(scale)}/order_headers.parquet").to_pylist()


def test_order_status_transitions(spark):
    for scale in ("sf0.01", "odd"):
        prev, transitions, orders = {}, Counter(), defaultdict(set)
        for row in feed_rows(scale):
            oid = row["order_id"]
            if oid is None:
                continue
            if oid in prev and prev[oid] != row["order_status"]:
                transitions[(prev[oid], row["order_status"])] += 1
                orders[(prev[oid], row["order_status"])].add(oid)
            prev[oid] = row["order_status"]
        want = {k: (v, len(orders[k])) for k, v in transitions.items()}
        got = {(r.from_status, r.to_status): (r.transitions, r.orders)
               for r in jobs.order_status_transitions(spark, data_dir(scale)).collect()}
        assert got == want


def test_late_order_arrivals(spark):
    for scale in ("sf0.01", "odd"):
        seen, want = None, Counter()
        for row in feed_rows(scale):
            ts = row["order_purchase_timestamp"]
            if ts is None:
                continue
            if seen is not None and (seen - ts).total_seconds() > 24 * 3600:
                want[(row["order_id"], ts, seen, (seen - ts).total_seconds() / 3600)] += 1
            seen = ts if seen is None or ts > seen else seen
        got = Counter(tuple(r) for r in jobs.late_order_arrivals(spark, data_dir(scale)).collect())
        assert got == want
