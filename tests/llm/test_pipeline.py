"""The stages from raw documents to shards: what each one drops, empty tables, and columns named like results.

All texts are made up for the tests; "zorgle" stands for an insult.
"""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, source string, document string, score int, kept int, n_hit string, copies int, size int, `a.b` int, shard int"
BENCHMARK = " ".join(f"exam{i}" for i in range(20))


def write(spark, folder, documents, labels, benchmark):
    spark.createDataFrame([(*d, "x", 1, 2, "y", 3, 4, 5, 6) for d in documents], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(3)
    prose = lambda n: " ".join(rng.choices([f"word{i}" for i in range(300)], k=n))
    clean = [(i, f"{prose(30)}. {prose(30)}.", "ab"[i % 2]) for i in range(200)]
    toxic = [(i, f"{prose(20)}. you zorgle {prose(3)}. {prose(20)}.", "a") for i in range(200, 400)]
    special = [
        (400, clean[0][1] + " more", "b"),
        (401, f"{prose(10)} {BENCHMARK} {prose(10)}", None),
        (402, None, "a"),
        (403, "", None),
        (404, prose(40_000), "b"),
    ]
    return [*clean, *toxic, *special]


def test_each_stage_drops_only_its_documents(spark, documents, tmp_path):
    labels = [(i, 1, int(200 <= i < 400)) for i in range(400)]
    root = write(spark, tmp_path, documents, labels, [(1, BENCHMARK), (2, None)])
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, left = docs.columns, {d[0] for d in documents}
    drops = {"toxicity": set(range(200, 400)), "near_duplicates": {400}, "decontamination": {401}}
    for name, stage in corpus_pipeline.STAGES[:3]:
        stage(spark, docs, root).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
        left -= drops[name]
        assert docs.columns == columns, name
        assert sorted(r.doc_id for r in docs.select("doc_id").collect()) == sorted(left), name
    assert docs.where("document = 'x' AND score = 1 AND kept = 2 AND n_hit = 'y' AND copies = 3 AND size = 4 AND `a.b` = 5").count() == len(left)

    dealt = corpus_pipeline.run(spark, root)
    rows = dealt.select("doc_id", "shard", "slot").collect()
    assert {r.doc_id for r in rows} <= left and {r.shard for r in rows} <= set(range(8))
    assert len({(r.shard, r.slot) for r in rows}) == len(rows) > 0
    assert set(columns) <= set(dealt.columns) and len(set(dealt.columns)) == len(dealt.columns)


@pytest.mark.parametrize("kept", [0, 3])
def test_empty_tables(spark, documents, tmp_path, kept):
    """Without labels and benchmark nothing is toxic or contaminated; without documents nothing comes out."""
    root = write(spark, tmp_path, documents[:kept], [], [])
    assert {r.doc_id for r in corpus_pipeline.run(spark, root).collect()} <= set(range(kept))
