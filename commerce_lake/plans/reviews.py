"""Review text and review-feed defects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters; everything else separates words.
WORD_PATTERN = r"\p{L}+"


def review_word_counts(reviews_raw: DataFrame) -> DataFrame:
    """Per (review score, word): occurrences and reviews containing the word.

    Text is lower-cased with Unicode rules; accents are kept.  Words are
    extracted with a JVM-side regular expression over whole texts.  Every
    word is counted once per occurrence, and each text's distinct words once
    per review; both counts are aggregated before they are joined, so the
    work per text stays linear in its length.
    """
    texts = (
        reviews_raw.distinct()
        .where(F.col("review_comment_message").isNotNull())
        .select(
            "review_score",
            F.regexp_extract_all(F.lower("review_comment_message"), F.lit(WORD_PATTERN), 0).alias("_words"),
        )
    )
    occurrences = (
        texts.select("review_score", F.explode("_words").alias("word"))
        .groupBy("review_score", "word")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    reviews = (
        texts.select(F.col("review_score").alias("_score"), F.explode(F.array_distinct("_words")).alias("_word"))
        .groupBy("_score", "_word")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )
    same = occurrences["review_score"].eqNullSafe(reviews["_score"]) & (occurrences["word"] == reviews["_word"])
    return occurrences.join(reviews, same).select("review_score", "word", "occurrences", "reviews")


def duplicate_review_ids(reviews: DataFrame) -> DataFrame:
    """Review ids filed against two or more distinct orders."""
    counts = (
        reviews.where(F.col("review_id").isNotNull())
        .groupBy("review_id")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.count_distinct("review_score").alias("score_count"),
        )
    )
    return counts.where(F.col("order_count") >= 2)
