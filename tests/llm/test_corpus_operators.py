"""Corpus operators against plain Python on small texts made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from commerce_lake.llm import (
    decontamination,
    embedding_duplicates,
    language,
    mixing,
    near_duplicates,
    quality,
    repeated_passages,
    repeated_strings,
    repeats,
    sharding,
    toxicity,
)
from commerce_lake.llm.embedding_duplicates import near_duplicate_vectors
from commerce_lake.llm.repeated_passages import remove_repeated_passages
from commerce_lake.llm.repeated_strings import remove_repeated_strings, suffix_array

WORDS = [f"w{i}" for i in range(60)]


@pytest.fixture(scope="module")
def texts():
    """Random prose with copies, near copies, a shared passage, a run of one letter, and null and empty texts."""
    rng = random.Random(3)
    out = [" ".join(rng.choices(WORDS, k=rng.randint(1, 80))) for _ in range(40)]
    passage = " ".join(rng.choices(WORDS, k=30))
    out += [out[0], out[1].upper(), out[2] + " tail", passage, f"a b {passage} c", f"{passage}\n\t{passage}"]
    return dict(enumerate([*out, "z" * 90, "", None, "  \n", "été Été"]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", i) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score int")


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = _words((t or "").lower() if t and t.isascii() else t)
        sets[i] = {tuple(w[j : j + 3]) for j in range(len(w) - 2)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = min(group[i], group[j])
    got = near_duplicates.near_duplicates(docs, percent=85, shingle=3).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_lose_no_link_between_blocks(spark, monkeypatch):
    """Texts that slide over one made-up passage link only to close neighbours; a jump of eight words parts them."""
    passage = [f"p{i}" for i in range(140)]
    starts = [*range(30), *range(37, 67)]
    order = random.Random(5).sample(range(60), 60)
    rows = [(100 + order[i], " ".join(passage[s : s + 60])) for i, s in enumerate(starts)]
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 400)
    monkeypatch.setattr(near_duplicates, "FEW_BLOCKS", 1)
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 85, 3).collect()
    want = {100 + order[i]: 100 + min(order[:30] if i < 30 else order[30:]) for i in range(60)}
    assert {r.doc_id: r.component_id for r in found} == want


def test_repeated_passages_match_all_windows(docs, texts):
    first = {}
    for i, t in texts.items():
        w = _words(t)
        for j in range(len(w) - 12):
            first.setdefault(tuple(w[j : j + 13]), i)
    want = {}
    for i, t in texts.items():
        w = _words(t)
        gone = {k for j in range(len(w) - 12) if first[tuple(w[j : j + 13])] < i for k in range(j, j + 13)}
        want[i] = (len(w), len(gone))
    assert {r.doc_id: (r.n_words, r.n_removed) for r in remove_repeated_passages(docs).collect()} == want


def test_repeated_strings_match_all_windows(docs, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(b[j : j + 40] for b in data.values() for j in range(len(b) - 39))
    want = {i: len({k for j in range(len(b) - 39) if seen[b[j : j + 40]] > 1 for k in range(j, j + 40)}) for i, b in data.items()}
    assert {r.doc_id: r.n_removed for r in remove_repeated_strings(docs, length=40).collect()} == want


@pytest.mark.parametrize(
    "module, sorter, remove",
    [
        (repeated_passages, "deep_nodes", remove_repeated_passages),
        (repeated_strings, "repeated_windows", lambda docs: remove_repeated_strings(docs, length=40)),
    ],
)
def test_a_banner_in_all_texts_is_not_sorted_at_once(spark, monkeypatch, module, sorter, remove):
    rng = random.Random(8)
    banner = " ".join(f"b{i}" for i in range(20))
    around = lambda: " ".join(rng.choices(WORDS[: rng.choice([2, 60])], k=rng.randint(0, 12)))
    docs = spark.createDataFrame([(i, f"{around()} {banner} {around()}") for i in range(400)], "doc_id long, text string").cache()
    want = sorted(remove(docs).collect())
    sort_group = getattr(module, sorter)

    def sort_few(spec, ids, core, left, right):
        assert np.unique(core, return_counts=True)[1].max() <= 20
        return sort_group(spec, ids, core, left, right)

    monkeypatch.setattr(repeats, "GROUP_CONTEXTS", 20)
    monkeypatch.setattr(module, sorter, sort_few)
    assert sorted(remove(docs).collect()) == want


@pytest.mark.parametrize("remove", [remove_repeated_passages, lambda docs: remove_repeated_strings(docs, length=40)])
def test_a_banner_in_all_texts_does_not_move_the_texts_twice(spark, monkeypatch, remove):
    rng = random.Random(9)
    banner = " ".join(f"b{i}" for i in range(20))
    rows = [(i, f"{' '.join(rng.choices(WORDS, k=9))} {banner} {' '.join(rng.choices(WORDS, k=9))}") for i in range(100)]
    plans, store = [], repeats.stored

    def watched(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return store(df)

    monkeypatch.setattr(repeats, "GROUP_CONTEXTS", 20)
    monkeypatch.setattr(repeats, "stored", watched)
    assert remove(spark.createDataFrame(rows, "doc_id long, text string")).count() == 100
    # only the last step may join the texts with what was found
    assert any("MapInArrow" in p for p in plans)
    assert not any("Join" in p.partition("MapInArrow")[2] for p in plans)


def test_suffix_array_sorts_suffixes():
    rng = random.Random(1)
    for _ in range(500):
        s = [rng.randint(0, rng.choice([1, 3])) for _ in range(rng.randint(1, 30))]
        assert suffix_array(np.array(s)).tolist() == sorted(range(len(s)), key=lambda i: s[i:])


def test_benchmark_windows_in_one_pass_or_several(spark, docs, texts, monkeypatch):
    items = [(1, texts[43]), (2, "Été"), (3, None), (4, "...")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    once = {r.doc_id: (r.n_hit, r["items"]) for r in decontamination.find_benchmark(docs, benchmark).collect()}
    assert once[43] == (30, ["1"]) and once[45] == (60, ["1"]) and once[50][1] == ["2"] and once[48] == (0, [])
    monkeypatch.setattr(decontamination, "PATTERN_WORDS", 1)
    assert {r.doc_id: (r.n_hit, r["items"]) for r in decontamination.find_benchmark(docs, benchmark).collect()} == once


def test_few_benchmark_passes_run_at_once(spark, docs, texts, monkeypatch, capsys):
    benchmark = spark.createDataFrame([(i, texts[i]) for i in range(5)], "item_id int, text string")
    once = sorted((r.doc_id, r.n_hit, r["items"]) for r in decontamination.find_benchmark(docs, benchmark).collect())
    monkeypatch.setattr(decontamination, "PATTERN_WORDS", 1)
    monkeypatch.setattr(decontamination, "PASSES", 2, raising=False)
    found = decontamination.find_benchmark(docs, benchmark)
    found.explain()
    assert capsys.readouterr().out.count("MapInArrow") <= 2
    assert sorted((r.doc_id, r.n_hit, r["items"]) for r in found.collect()) == once


def test_mix_comes_near_its_targets(docs):
    mixed = mixing.mix_sources(docs)
    rows = mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert all(abs(r.taken - r.target) <= 5 for r in rows) and mixed.where("taken > 2 * size").count() == 0


def test_shards_are_gapless_even_for_one_repeated_text(spark):
    rows = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("same").alias("text"), F.lit(5).alias("size"))
    out = sharding.assign_shards(rows, 4, F.col("size"), F.col("text"), F.col("doc_id")).groupBy("shard").agg(
        F.count("*").alias("n"), F.max("slot").alias("last"), F.count_distinct("slot").alias("slots")
    )
    assert all(r.n == r.slots == r.last + 1 and abs(r.n - 100) <= 2 for r in out.collect()) and out.count() == 4


def test_classifiers_learn_planted_signs(spark):
    rng = random.Random(5)
    rows = []
    for i in range(300):
        bad = i % 3 == 0
        body = " ".join(rng.choices(WORDS, k=30))
        rows.append((f"{body}. you {'awful' if bad else 'nice'} one. {body}", float(bad), "xx" if i % 2 else "yy"))
    data = spark.createDataFrame(rows, "text string, label double, lang string")
    tested = toxicity.score(data, toxicity.train(data)).where("(score >= 0.3) != (label = 1)")
    assert tested.count() == 0
    assert quality.score(data, quality.train(data)).where("(score >= 0.5) != (label = 1)").count() < 15
    tongues = data.select(F.when(F.col("lang") == "xx", F.upper("text")).otherwise(F.translate("text", "w", "é")).alias("text"), "lang")
    model = language.train(tongues)
    assert language.identify(tongues, model).where("lang != lang_pred").count() == 0
    odd = spark.createDataFrame([(None,), ("12 !",)], "text string")
    assert {r.lang_pred for r in language.identify(odd, model).collect()} == {"und"}


def test_long_clean_texts_are_not_toxic(spark):
    # made-up texts: every third one of the sample counts as toxic for one word
    rng = random.Random(6)
    rows = [(" ".join(rng.choices(WORDS, k=30)) + (". awful" if i % 3 == 0 else ". nice"), float(i % 3 == 0)) for i in range(600)]
    weights = toxicity.train(spark.createDataFrame(rows, "text string, label double"))
    prices = "\n".join(f"{i}.{i % 100}" for i in range(5000))
    texts = [("prices", prices), ("foreign", "été là. " * 5000), ("toxic", f"{prices}\nawful\n{prices}")]
    scored = toxicity.score(spark.createDataFrame(texts, "name string, text string"), weights)
    assert {r.name: r.score >= 0.3 for r in scored.collect()} == {"prices": False, "foreign": False, "toxic": True}


def test_embeddings_link_by_cosine(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.1]), (2, [0.0, 1.0]), (3, [1.0, 0.0]), (4, None), (5, [0.0, 0.0]), (6, [1.0, None]), (7, [float("nan"), 1.0])]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {
        0: (2, 0), 1: (2, 0), 3: (2, 0), **{i: (0, i) for i in (2, 4, 5, 6, 7)}
    }


def test_every_link_of_a_large_group_of_near_copies_counts(spark, monkeypatch):
    rng = np.random.default_rng(2)
    group = rng.normal(size=32) + rng.normal(size=(6000, 32)) * 0.25
    x = np.concatenate([group, rng.normal(size=(2000, 32)), group[:3]])
    table = pa.table({"vec_id": np.arange(len(x)), "embedding": pa.FixedSizeListArray.from_arrays(x.ravel(), 32).cast(pa.list_(pa.float64()))})
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.9).sum(1) - 1
    vectors = spark.createDataFrame(table)
    for part_values in (embedding_duplicates.PART_VALUES, 50_000):
        monkeypatch.setattr(embedding_duplicates, "PART_VALUES", part_values)
        got = near_duplicate_vectors(vectors).orderBy("vec_id").toArrow()["n_links"].to_numpy()
        assert got.sum() >= 0.999 * want.sum() and (got <= want).all()


def test_full_leaves_are_cut_again(spark, monkeypatch):
    """Pairs of near copies are found although the first trees leave everything in one leaf; copies in direction end."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(3000, 16))
    x = np.concatenate([x, x + rng.normal(size=x.shape) * 0.15, x[0] * 2.0 ** np.arange(1, 301)[:, None]])
    table = pa.table({"vec_id": np.arange(len(x)), "embedding": list(x)})
    for name, value in {"SAMPLE": 4, "LEAF": 32, "FULL_LEAF": 200, "LOCAL_SAMPLE": 150}.items():
        monkeypatch.setattr(embedding_duplicates, name, value)
    largest = []
    cut = embedding_duplicates.cut_full_leaves

    def measured(pieces):
        out = cut(pieces)
        largest.extend(r["count"] for r in out.groupBy("leaf").count().orderBy("count", ascending=False).collect())
        return out

    monkeypatch.setattr(embedding_duplicates, "cut_full_leaves", measured)
    got = near_duplicate_vectors(spark.createDataFrame(table)).orderBy("vec_id").toArrow()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.9).sum(1) - 1
    links = got["n_links"].to_numpy()
    assert (links <= want).all() and links.sum() >= 0.95 * want.sum()
    assert (links[:3000] > 0).sum() >= 0.95 * (want[:3000] > 0).sum()
    # only the 301 vectors of one direction, which no cut can part, may stay together
    assert np.median(largest) <= 200 and max(largest) <= 600


def test_empty_tables_give_empty_results(docs, spark):
    none = docs.limit(0)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert remove_repeated_passages(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert sharding.assign_shards(none, 4, F.lit(1), F.col("text"), F.col("doc_id")).count() == 0
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0
