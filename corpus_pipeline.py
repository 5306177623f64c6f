"""From raw documents to training shards.

Each stage takes the documents that the one before it kept: toxic documents are
dropped, then near-duplicates, then documents contaminated by benchmark passages;
the rest is mixed to the sources' target weights and dealt to shards. A stage's
result is stored before the next one starts, so a lost executor never sends the
work back to the beginning.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_lake.llm import decontamination, learning, mixing, near_duplicates, queries, sharding, toxicity
from commerce_lake.llm.arrays import quoted
from commerce_lake.session import checkpoint_dir


def _packed(docs: DataFrame) -> DataFrame:
    """Documents as one column beside their text, safe from columns that a stage adds."""
    return docs.select(F.struct(*[quoted(c) for c in docs.columns]).alias("document"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold; the model learns from all labels."""
    known = queries.table(spark, root, "documents")
    sample = learning.labelled_sample(known, queries.table(spark, root, "labels"), "toxic", queries.LABELLED_SAMPLE)
    scored = toxicity.score(_packed(docs), toxicity.train(sample), keep=["document"])
    return scored.where(F.col("score") < queries.THRESHOLD).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    found = near_duplicates.near_duplicates(docs, percent=80, shingle=5)
    return docs.join(found.where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(*[quoted(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    found = decontamination.find_benchmark(_packed(docs), queries.table(spark, root, "benchmark"), keep=["document"])
    return found.where(~queries.contaminated(F.col("n_hit"), F.col("n_words"))).select("document.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix takes them: not at all, once or twice."""
    sized = _packed(docs).select("document", "document.doc_id", "document.source", "text")
    mixed = mixing.mix_sources(sized)
    return mixed.select("document", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("document.*")


def deal_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with their shard and their place in it."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    return sharding.assign_shards(docs, queries.SHARDS, size, F.col("text"), F.col("doc_id"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of ``root``; intermediate results go to the shared checkpoint folder."""
    docs = queries.table(spark, root, "documents")
    folder = f"{checkpoint_dir(spark)}/corpus_pipeline/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
