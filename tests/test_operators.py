"""Operators checked against brute-force Python on small rows built here."""

import itertools
import math
import random
from datetime import datetime
import statistics
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from commerce_lake.functions import half_up_ratio, mean_half_up, minutes_between
from commerce_lake.operators import dedupe_by_key, exact_median
from commerce_lake.operators.arrival import running_max_before
from commerce_lake.operators.graph import pagerank
from commerce_lake.plans import baskets


def half_up(x: Decimal) -> float:
    return float(x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


# Rows of (key, a, b): small domains so keys repeat and values tie; NULLs and NaN included.
row_strategy = st.tuples(
    st.sampled_from(["k1", "k2", "k3", None]),
    st.one_of(st.none(), st.integers(-3, 3)),
    st.one_of(st.none(), st.sampled_from([0.5, -1.0, 2.25, float("nan")])),
)


def brute_first(rows):
    def order(r):
        a, b = r[1], r[2]
        b_key = (b is None, math.isnan(b) if b is not None else False, b if b is not None and not math.isnan(b) else 0)
        return (a is None, a if a is not None else 0, b_key)

    best = {}
    for r in rows:
        if r[0] not in best or order(r) < order(best[r[0]]):
            best[r[0]] = r
    return best


def norm(r):
    return tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in r)


@settings(max_examples=25, deadline=None)
@given(st.lists(row_strategy, max_size=30), st.integers(1, 4))
def test_dedupe_keeps_first_by_order_nulls_last(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, a int, b double").repartition(parts)
    got = {r.k: norm(tuple(r)) for r in dedupe_by_key(df, ["k"], ["a", "b"]).collect()}
    want = {k: norm(v) for k, v in brute_first(rows).items()}
    assert got == want


def test_dedupe_is_idempotent(spark):
    rows = [("k", 2, 1.0), ("k", 1, None), ("k", 1, 0.5), ("j", None, None)]
    df = spark.createDataFrame(rows, "k string, a int, b double")
    once = dedupe_by_key(df, ["k"], ["a", "b"])
    twice = dedupe_by_key(once, ["k"], ["a", "b"])
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.decimals(min_value=-1000, max_value=1000, places=3, allow_nan=False), min_size=1, max_size=12))
def test_mean_half_up_is_exact(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = df.agg(mean_half_up("x")).first()[0]
    exact = sum(Decimal(str(float(v))) for v in values) / len(values)
    want = float(abs(exact).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) * (1 if exact >= 0 else -1)
    assert got == want


def test_half_up_ratio_ties_and_signs(spark):
    df = spark.createDataFrame([(23, 160), (1, 8), (-1, 8), (5, 0), (2, 3)], "p long, t long")
    got = [r[0] for r in df.select(half_up_ratio("p", "t", 100)).collect()]
    assert got == [14.38, 12.5, -12.5, None, 66.67]


def test_minutes_between_floors(spark):
    from datetime import datetime

    df = spark.createDataFrame(
        [(datetime(2018, 1, 1, 0, 0, 30), datetime(2018, 1, 1, 0, 0, 0)),
         (datetime(2018, 1, 1, 0, 0, 0), datetime(2018, 1, 1, 0, 1, 59)),
         (datetime(2018, 1, 1, 0, 0, 0), None)],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(minutes_between("a", "b")).collect()] == [-1, 1, None]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["g1", "g2"]), st.one_of(st.none(), st.integers(-5, 5))), max_size=25))
def test_exact_median_matches_statistics(spark, rows):
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r.g: r.m for r in exact_median(df, ["g"], "v", "m").collect()}
    want = {}
    for g in {"g1", "g2"}:
        vals = [v for k, v in rows if k == g and v is not None]
        if vals:
            want[g] = float(statistics.median(vals))
    assert got == want


def test_running_max_before_crosses_blocks(spark, monkeypatch):
    from commerce_lake.operators import arrival

    monkeypatch.setattr(arrival, "BLOCK_ROWS", 3)
    random.seed(3)
    values = [random.randint(0, 50) for _ in range(20)]
    # two files of ten rows; the one whose name sorts last was written first
    files = [(datetime(2024, 1, 1), "z"), (datetime(2024, 1, 2), "a")]
    df = spark.createDataFrame([((*files[i // 10], i % 10), v) for i, v in enumerate(values)], "_arrival struct<modified: timestamp, file: string, row: long>, v long")
    got = {(r._arrival.file == "a") * 10 + r._arrival.row: r.m for r in running_max_before(df, "v", "m").collect()}
    want = {i: (max(values[:i]) if i else None) for i in range(len(values))}
    assert got == want


def test_pagerank_matches_power_iteration(spark):
    import numpy as np

    edges = [("a", "b", 2.0), ("b", "a", 2.0), ("b", "c", 1.0), ("c", "b", 1.0), ("c", "d", 3.0), ("d", "c", 3.0), ("e", "a", 1.0)]
    got = {r.node: r.rank for r in pagerank(spark.createDataFrame(edges, "src string, dst string, weight double")).collect()}
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for s, d, w in edges:
        m[idx[s], idx[d]] += w
    for i in range(len(nodes)):
        m[i] = m[i] / m[i].sum() if m[i].sum() else np.full(len(nodes), 1 / len(nodes))
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(1000):
        r = 0.15 / len(nodes) + 0.85 * r @ m
    r = r / r.sum()
    for n in nodes:
        assert abs(got[n] - r[idx[n]]) <= 1e-6 * r[idx[n]]


BASKETS = {
    "o1": ["a", "b", "c"],
    "o2": ["a", "b"],
    "o3": ["a", "c", "c"],
    "o4": ["b"],
    "o5": [None, "a"],
}


def basket_frames(spark):
    items = [(o, f"p_{o}_{i}") for o, cats in BASKETS.items() for i, _ in enumerate(cats)]
    products = [(f"p_{o}_{i}", c) for o, cats in BASKETS.items() for i, c in enumerate(cats)]
    return (
        spark.createDataFrame(items, "order_id string, product_id string"),
        spark.createDataFrame(products, "product_id string, product_category_name string"),
    )


def brute_sets():
    return {o: {c for c in cats if c is not None} for o, cats in BASKETS.items()}


def test_copurchase_pairs_brute_force(spark):
    items, products = basket_frames(spark)
    got = {(r.category_a, r.category_b): (r.orders_both, r.orders_a, r.orders_b)
           for r in baskets.category_copurchase_pairs(items, products).collect()}
    sets = brute_sets().values()
    cats = sorted(set().union(*sets))
    want = {}
    for a, b in itertools.combinations(cats, 2):
        both = sum(1 for s in sets if a in s and b in s)
        if both:
            want[(a, b)] = (both, sum(1 for s in sets if a in s), sum(1 for s in sets if b in s))
    assert got == want


@pytest.mark.parametrize("share", [0.001, 0.4, 0.6])
def test_frequent_sets_brute_force(spark, share):
    items, products = basket_frames(spark)
    got = {tuple(r.itemset): (r.size, r.orders) for r in baskets.frequent_category_sets(items, products, share).collect()}
    sets = [s for s in brute_sets().values() if s]
    min_count = math.ceil(share * len(sets))
    cats = sorted(set().union(*sets))
    want = {}
    for k in range(1, len(cats) + 1):
        for combo in itertools.combinations(cats, k):
            n = sum(1 for s in sets if set(combo) <= s)
            if n >= min_count:
                want[combo] = (k, n)
    assert got == want


def test_with_previous_crosses_slices_of_a_hot_key(spark):
    from commerce_lake.operators.arrival import with_previous

    random.seed(5)
    rows = [("hot" if random.random() < 0.7 else f"k{i % 4}", i, random.choice(["a", "b", None])) for i in range(60)]
    df = spark.createDataFrame(rows, "k string, pos long, s string")
    got = {r.pos: (r._has_prev, r._prev_s) for r in with_previous(df, "k", "pos", ["s"], slices=7).collect()}
    want, last = {}, {}
    for k, pos, s in rows:
        want[pos] = (k in last, last.get(k))
        last[k] = s
    assert got == want


def test_exact_median_with_many_slices(spark):
    random.seed(11)
    rows = [("big", random.randint(0, 1000)) for _ in range(400)] + [("small", 3), ("small", 8)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r.g: r.m for r in exact_median(df, ["g"], "v", "m", slices=9).collect()}
    assert got == {"big": float(statistics.median([v for g, v in rows if g == "big"])), "small": 5.5}


def test_category_pagerank_on_real_pairs(spark):
    import numpy as np

    from commerce_lake import jobs
    from tests.conftest import data_dir

    root = data_dir("sf0.001")
    pairs = jobs.category_copurchase_pairs(spark, root).collect()
    got = {r.category: r.score for r in jobs.category_pagerank(spark, root).collect()}
    nodes = sorted({p.category_a for p in pairs} | {p.category_b for p in pairs})
    assert set(got) == set(nodes)
    idx = {n: i for i, n in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for p in pairs:
        m[idx[p.category_a], idx[p.category_b]] += p.orders_both
        m[idx[p.category_b], idx[p.category_a]] += p.orders_both
    m = m / m.sum(axis=1, keepdims=True)
    n = len(nodes)
    # The exact fixed point: r = (1 - d) / n + d * r M, solved directly.
    r = np.linalg.solve(np.eye(n) - 0.85 * m.T, np.full(n, 0.15 / n))
    r = r / r.sum()
    for node in nodes:
        assert abs(got[node] - r[idx[node]]) <= 1e-4 * r[idx[node]]


def test_pagerank_spreads_ranks_of_nodes_without_exits(spark):
    # b leads nowhere: r_a = 0.075 + 0.85 r_b / 2 and r_a + r_b = 1, so r_a = 0.5 / 1.425.
    edges = spark.createDataFrame([("a", "b", 1.0)], "src string, dst string, weight double")
    got = {r.node: r.rank for r in pagerank(edges).collect()}
    assert abs(got["a"] - 0.5 / 1.425) < 1e-7 and abs(got["a"] + got["b"] - 1) < 1e-12


def test_pagerank_says_when_it_has_not_converged(spark):
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0), ("c", "a", 1.0)], "src string, dst string, weight double")
    with pytest.raises(RuntimeError, match="after 3 iterations"):
        pagerank(edges, max_iterations=3)


def test_amounts_out_of_range_raise_and_nan_counts_nowhere(spark):
    from commerce_lake.functions import mean_half_up

    def mean(*values):
        return spark.createDataFrame([(v,) for v in values], "v double").agg(mean_half_up("v")).first()[0]

    assert mean(1.0, 2.0, float("nan"), None) == 1.5
    for amount in (float("inf"), 1e33):
        with pytest.raises(Exception, match="infinite|NUMERIC_VALUE_OUT_OF_RANGE"):
            mean(1.0, amount)


def test_dense_ids_number_distinct_values_in_order(spark):
    from commerce_lake.operators.ranking import dense_ids

    random.seed(2)
    values = [random.choice("abcdef") + str(random.randint(0, 30)) if random.random() > 0.1 else None for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: r.i for r in dense_ids(df, "v", "i", slices=5).collect()}
    want = {v: i for i, v in enumerate(sorted({v for v in values if v is not None}))}
    assert got == want
