"""All result columns of the corpus queries against plain Python, at their full window lengths.

The texts are made up for the tests.
"""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from commerce_lake.llm import mixing, queries, sharding, toxicity


@pytest.fixture(scope="module")
def texts():
    """Prose with passages of 30 to 200 words in several texts, copies, long runs, and null and empty texts."""
    rng = random.Random(12)
    words = ["été", "Ärger", *(f"w{i}" for i in range(400))]
    prose = lambda n: rng.choice(["", " ", "\n"]) + " ".join(rng.choices(words, k=n))
    passages = [prose(n).strip() for n in (30, 90, 200)]
    out = [prose(rng.randint(1, 150)) for _ in range(40)]
    out += [f"{prose(rng.randint(0, 60))} {rng.choice(passages)}\t{prose(rng.randint(0, 60))}" for _ in range(30)]
    return dict(enumerate([*out, out[3], out[50], "é" * 900, "-" * 399, "-" * 400, passages[2] * 2, "", None, "  \n"]))


@pytest.fixture(scope="module")
def root(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4).write.parquet(f"{folder}/documents.parquet")
    return folder


def _sha(data):
    return hashlib.sha256(data).hexdigest()


def test_unrepeated_strings(spark, root, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(b[j : j + 400] for b in data.values() for j in range(len(b) - 399))
    want = {}
    for i, b in data.items():
        gone = np.zeros(len(b) + 1, bool)
        for j in range(len(b) - 399):
            if seen[b[j : j + 400]] > 1:
                gone[j : j + 400] = True
        spans = int(np.count_nonzero(gone[:-1] & ~np.append(False, gone[:-2]))) if b else 0
        want[i] = (len(b), int(gone.sum()), spans, _sha(bytes(c for c, g in zip(b, gone) if not g)))
    assert sum(w[1] > 0 for w in want.values()) > 20
    assert {r[0]: tuple(r[1:]) for r in queries.unrepeated_strings(spark, root).collect()} == want


def test_unrepeated_passages(spark, root, texts):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    first = {}
    for i, w in words.items():
        for j in range(len(w) - 12):
            first.setdefault(tuple(w[j : j + 13]), i)
    want = {}
    for i, w in words.items():
        gone = {k for j in range(len(w) - 12) if first[tuple(w[j : j + 13])] < i for k in range(j, j + 13)}
        want[i] = (len(w), len(gone), _sha(" ".join(x for k, x in enumerate(w) if k not in gone).encode()))
    assert sum(w[1] > 0 for w in want.values()) > 20
    assert {r[0]: tuple(r[1:]) for r in queries.unrepeated_passages(spark, root).collect()} == want


def test_a_very_large_source_meets_its_budget():
    lengths, counts = np.array([250, 251]), np.array([10**9, 1])
    taken = mixing.fit(lengths, counts, 10**11, seed=1)
    assert taken[0] in (4 * 10**8, 4 * 10**8 - 1) and abs(int((taken * lengths).sum()) - 10**11) <= 250


def test_copies_stay_in_one_shard_unless_they_fill_more(spark):
    sizes = {"huge": (900, 100), "large": (30, 900), "pair": (2, 5000), **{f"single{i}": (1, 10 + i) for i in range(3000)}}
    rows = spark.createDataFrame([(t, n, s) for t, (n, s) in sizes.items()], "text string, n int, size long")
    rows = rows.select("text", "size", F.explode(F.sequence(F.lit(1), "n")).alias("doc_id")).cache()
    dealt = sharding.assign_shards(rows, 64, F.col("size"), F.col("text"), F.col("doc_id")).cache()
    spread = {r.text: r.n for r in dealt.groupBy("text").agg(F.count_distinct("shard").alias("n")).where("n > 1").collect()}
    assert list(spread) == ["huge"]
    filled = [r.size for r in dealt.groupBy("shard").agg(F.sum("size").alias("size")).collect()]
    assert len(filled) == 64 and max(filled) - min(filled) <= 0.02 * max(filled)
    slots = dealt.groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("last"), F.count_distinct("slot").alias("slots"))
    assert slots.where("n != slots OR n != last + 1").isEmpty()


def test_slightly_suspicious_sentences_do_not_add_up(spark):
    # "odd" stands in toxic texts a little more often than in clean ones, "awful" in toxic ones only
    rng = random.Random(6)
    rows = []
    for i in range(900):
        toxic = i % 3 == 0
        body = " ".join(rng.choices([f"w{k}" for k in range(60)], k=20))
        rows.append((f"{body}. {'odd' if rng.random() < (0.5 if toxic else 0.3) else 'even'} one. {'awful' if toxic else 'nice'}", float(toxic)))
    weights = toxicity.train(spark.createDataFrame(rows, "text string, label double"))
    texts = [("clean", "an odd w1 w2. " * 15_000), ("toxic", "an odd w1 w2. " * 15_000 + "awful")]
    scored = toxicity.score(spark.createDataFrame(texts, "name string, text string"), weights)
    assert {r.name: r.score >= 0.3 for r in scored.collect()} == {"clean": False, "toxic": True}
