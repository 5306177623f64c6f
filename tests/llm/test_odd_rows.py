"""Corpus operators on odd rows: null keys and sources, repeated rows, and columns named like results.

All rows are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from commerce_lake.llm import decontamination, mixing, near_duplicates, sharding, toxicity


@pytest.fixture(scope="module")
def odd(spark):
    """Columns ``score``, ``items``, ``n_hit`` and ``a.b`` clash with results or need quoting."""
    long = "one two three four five six seven eight nine ten eleven twelve thirteen " * 3000
    rows = [(1, long, "a"), (1, long, "a"), (2, "", None), (3, None, "a"), (4, "one", None), (None, "one", "b")]
    return spark.createDataFrame([(*r, 7, "x", 9, 1) for r in rows], "doc_id long, text string, source string, score int, items string, n_hit int, `a.b` int")


def test_results_replace_columns_of_their_name(spark, odd):
    benchmark = spark.createDataFrame([(1, "three four"), (None, "one")], "item_id int, text string")
    found = decontamination.find_benchmark(odd, benchmark)
    assert found.columns == ["doc_id", "text", "source", "score", "a.b", "n_words", "n_hit", "items"]
    assert sorted((r.n_words, r.n_hit, len(r["items"])) for r in found.collect()) == [
        (0, 0, 0), (0, 0, 0), (1, 1, 0), (1, 1, 0), (39000, 9000, 1), (39000, 9000, 1)
    ]
    none = toxicity.train(spark.createDataFrame([], "text string, label double"))
    scored = toxicity.score(odd, none)
    assert scored.where("score BETWEEN 0 AND 1").count() == 6 and scored.where("text IS NULL").first().score == 0


def test_repeated_rows_share_a_group(odd):
    found = near_duplicates.near_duplicates(odd.where("doc_id IS NOT NULL"), percent=80, shingle=5).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == [(1, 13, 1), (1, 13, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4)]


def test_no_row_is_lost_in_mix_and_shards(odd):
    assert mixing.mix_sources(odd).count() == 6
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    dealt = sharding.assign_shards(odd, 2, size, F.col("text"), F.col("doc_id"))
    assert dealt.count() == 6 and dealt.select("shard", "slot").distinct().count() == 6
