"""The search for the largest inner products against a plain comparison of everything."""

import numpy as np
import pytest

from commerce_lake.operators.inner_products import largest_inner_products


def _rows(vectors, prefix):
    return [(f"{prefix}{i:04d}", [float(x) for x in v]) for i, v in enumerate(vectors)]


@pytest.mark.parametrize("spread", [0.0, 3.0])
def test_best_items_equal_a_full_comparison(spark, spread):
    rng = np.random.default_rng(5)
    seekers = rng.normal(size=(300, 6)).astype("f4")
    # Without spread all items are about equally long, so the longest ones settle next to nothing.
    offers = (rng.normal(size=(2500, 6)) * np.exp(spread * rng.normal(size=(2500, 1)))).astype("f4")
    queries = spark.createDataFrame(_rows(seekers, "q"), "name string, features array<float>")
    items = spark.createDataFrame(_rows(offers, "i"), "item string, features array<float>")

    found = {r["name"]: r["best"] for r in largest_inner_products(queries, items, 5, leading=50).collect()}

    scores = seekers.astype("f8") @ offers.astype("f8").T
    assert len(found) == 300
    for i, row in enumerate(scores):
        best = np.argsort(-row)[:5]
        assert [b["item"] for b in found[f"q{i:04d}"]] == [f"i{j:04d}" for j in best]
        assert np.allclose([b["score"] for b in found[f"q{i:04d}"]], row[best], rtol=1e-4)


def test_queries_of_zeros_and_few_items(spark):
    queries = spark.createDataFrame([("none", [0.0, 0.0]), ("right", [1.0, 0.0])], "name string, features array<float>")
    items = spark.createDataFrame([("a", [-1.0, 0.0]), ("b", [2.0, 0.0])], "item string, features array<float>")
    found = {r["name"]: [(b["item"], b["score"]) for b in r["best"]] for r in largest_inner_products(queries, items, 5).collect()}
    assert found["right"] == [("b", 2.0), ("a", -1.0)]
    assert sorted(found["none"]) == [("a", 0.0), ("b", 0.0)]
    assert largest_inner_products(queries, items.limit(0), 5).count() == 0
