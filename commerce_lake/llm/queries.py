"""Each corpus operator applied to the tables of one folder, as (spark, root) queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from . import (
    decontamination,
    embedding_duplicates,
    language,
    learning,
    mixing,
    near_duplicates,
    quality,
    repeated_passages,
    repeated_strings,
    secrets,
    sharding,
    target_resampling,
    toxicity,
)

#: Labelled documents that a quality or toxicity model may learn from.
LABELLED_SAMPLE = 12_000
#: Documents of each language that the language model learns from, about.
LANGUAGE_SAMPLE = 600
#: Lowest score that counts as label 1.
THRESHOLD = 0.3
SHARDS = 8
#: Share of a document's words that makes it contaminated: one in this many.
CONTAMINATED_ONE_IN = 20


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _decided(scored: DataFrame, held_out) -> DataFrame:
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        *scored.columns[2:],
    )


def language_identification(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from four fifths of the labelled ones."""
    docs = table(spark, root, "documents")
    held_out = learning.fold(F.col("doc_id"), 5) == 0
    model = language.train(language.sample_by_language(docs.where(~held_out), LANGUAGE_SAMPLE))
    found = language.identify(docs, model, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is of good quality."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    held_out = learning.fold(F.col("doc_id"), 5) == 0
    sample = learning.labelled_sample(docs, labels.where(~held_out), "quality", LABELLED_SAMPLE)
    return _decided(quality.score(docs, quality.train(sample), keep=["doc_id"]), held_out)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is toxic, with the sentences that make it so."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    held_out = learning.fold(F.col("doc_id"), 4) == 2
    sample = learning.labelled_sample(docs, labels.where(~held_out), "toxic", LABELLED_SAMPLE)
    return _decided(toxicity.score(docs, toxicity.train(sample), keep=["doc_id"]), held_out)


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes, copies of a text side by side."""
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = table(spark, root, "documents").select(
        "doc_id",
        (F.octet_length(data) + 1).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    out = sharding.assign_shards(cut_lineage(rows), SHARDS, F.col("size"), F.col("text_hash"), F.col("doc_id"))
    return out.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def contaminated(n_hit, n_words):
    return (n_hit > 0) & (n_hit * CONTAMINATED_ONE_IN >= n_words)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats benchmark passages, and which items it holds."""
    docs, benchmark = table(spark, root, "documents"), table(spark, root, "benchmark")
    return decontamination.find_benchmark(docs, benchmark, keep=["doc_id"]).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    docs = table(spark, root, "documents")
    sized = cut_lineage(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    return mixing.mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return near_duplicates.near_duplicates(table(spark, root, "documents"), percent=85, shingle=3)


def unrepeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words that each document keeps once passages of earlier documents are removed."""
    return repeated_passages.remove_repeated_passages(table(spark, root, "documents"))


def unrepeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Bytes that each document keeps once strings that occur elsewhere are removed."""
    return repeated_strings.remove_repeated_strings(table(spark, root, "documents"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings that point almost the same way."""
    return embedding_duplicates.near_duplicate_vectors(table(spark, root, "embeddings"), 0.9)


def benchmark_like_sample(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents of at least 20 words, drawn so that their words resemble the benchmark's."""
    docs, benchmark = table(spark, root, "documents"), table(spark, root, "benchmark")
    drawn = target_resampling.resample(docs, benchmark, keep=["doc_id"])
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, access keys, long hexadecimal strings and private keys in every document.

    ``base_sha256`` stands for the places of the first three kinds and changes when any of them does.
    """
    found = secrets.find_secrets(table(spark, root, "documents"), keep=["doc_id"])
    base = [rule.kind for rule in secrets.RULES[:3]]

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in base],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(base))).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
