"""Resample documents so that their word features look like a target's.

Every run of up to ``max_words`` words is hashed into a bucket. A bucket's gain is the
log of how much more frequent it is in the target than in the corpus, and a text's
weight is the sum of its features' gains. Adding seeded Gumbel noise to the weights and
taking the highest scores draws without replacement in proportion to importance.

Corpora repeat many lines. A line break never lies inside a word, so the features of a
text are those of its lines and those that run over a line's end. The former are counted
once for each distinct line and multiplied by how often it occurs; only the latter are
counted text by text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from .arrays import ALNUM_BYTES, LOWER, Texts, Words, crc32_spans, map_texts, quoted, range_sums, slices, texts_of, words_of
from .storage import stored

_ADDED = ["n_words", "n_features", "weight", "score", "rank"]


def _features(texts: Texts, words: Words, max_words: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For runs of 1, 2, ... words: hash and first word of each run inside a text, and the run's length.

    The hash is the CRC-32 of the words joined by one space, A-Z in lower case.
    """
    data = LOWER[texts.data]
    space = np.full(1, ord(" "), np.uint8)
    first, crc = np.arange(len(words.start)), np.uint32(0)
    text = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    for length in range(1, max_words + 1):
        if length > 1:
            inside = first + length - 1 < len(text)
            inside[inside] = text[first[inside]] == text[first[inside] + length - 1]
            first, crc = first[inside], crc[inside]
            zero = np.zeros(len(first), np.int64)
            crc = crc32_spans(space, zero, zero + 1, crc)
        last = first + length - 1
        crc = crc32_spans(data, words.start[last], words.end[last], crc)
        yield crc, first, length


def _counter(max_words: int, buckets: int, over_line_ends: bool) -> Callable:
    """Sums (text, times) rows into one row per bucket for each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for lo, hi in slices(batch.column(0)):
                texts = texts_of(batch.column(0).slice(lo, hi - lo))
                times = batch.column(1).slice(lo, hi - lo).to_numpy()
                words = words_of(texts, ALNUM_BYTES, lower=True)
                times = np.repeat(times, np.diff(words.offsets))
                line = np.searchsorted(np.flatnonzero(texts.data == ord("\n")), words.start)
                for crc, first, length in _features(texts, words, max_words):
                    if over_line_ends:
                        crossing = line[first] != line[first + length - 1]
                        crc, first = crc[crossing], first[crossing]
                    np.add.at(total, crc % buckets, times[first])
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(total[found])], ["bucket", "n"])

    return run


def feature_counts(texts: DataFrame, text: str, max_words: int, buckets: int) -> DataFrame:
    """(bucket, n): features of all texts, each distinct line being taken apart once."""
    whole = texts.select(quoted(text).cast("string").alias("text"))
    lines = whole.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").agg(F.count("*").alias("times"))
    found = lines.mapInArrow(_counter(max_words, buckets, over_line_ends=False), "bucket long, n long")
    if max_words > 1:
        once = whole.select("text", F.lit(1).cast("long").alias("times"))
        found = found.union(once.mapInArrow(_counter(max_words, buckets, over_line_ends=True), "bucket long, n long"))
    return found.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, text: str, max_words: int, buckets: int) -> np.ndarray:
    """A thousand times the log of each bucket's frequency in the target over that in the corpus, rounded down.

    One is added to every count. The driver gets one row per bucket.
    """
    corpus = feature_counts(docs, text, max_words, buckets).withColumnRenamed("n", "s")
    wanted = feature_counts(target, text, max_words, buckets).withColumnRenamed("n", "t")
    counts = docs.sparkSession.range(buckets).withColumnRenamed("id", "bucket")
    counts = stored(counts.join(corpus, "bucket", "left").join(wanted, "bucket", "left").na.fill(0))
    in_corpus, in_target = counts.agg(F.sum("s").cast("double"), F.sum("t").cast("double")).first()
    ratio = (F.col("t") + 1) * F.lit(in_corpus + buckets) / ((F.col("s") + 1) * F.lit(in_target + buckets))
    gains = counts.orderBy("bucket").select(F.floor(1000 * F.log(ratio)).alias("gain"))
    return np.array([r["gain"] for r in gains.collect()], np.int64)


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    max_words: int = 1,
    buckets: int = 10_000,
    min_words: int = 20,
    seed: int = 2024,
    text: str = "text",
    key: str = "doc_id",
    keep: list[str] | None = None,
) -> DataFrame:
    """Add ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` to the kept columns (default: all).

    ``percent`` of the documents that have at least ``min_words`` words are drawn. They are
    ranked 1, 2, 3 and so on from the highest score down, ties going to the smaller key;
    ``rank`` is null for all others. Null, empty and wordless texts weigh 0 and are drawn
    only if ``min_words`` is 0. Rows that repeat a key get the same noise, and null keys count
    as a key of their own. Where the target or the corpus is empty, only the added ones count.
    Columns that have the name of an added one are replaced.
    """
    gains = bucket_gains(docs, target, text, max_words, buckets)

    def weigh(texts: Texts) -> list:
        words = words_of(texts, ALNUM_BYTES, lower=True)
        n_features, weight = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        for crc, first, _ in _features(texts, words, max_words):
            cut = np.searchsorted(first, words.offsets)
            n_features += np.diff(cut)
            weight += range_sums(gains[crc % buckets], cut[:-1], cut[1:]).astype(np.int64)
        return [np.diff(words.offsets), n_features, weight]

    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in _ADDED]
    packed = docs.select(F.struct(*[quoted(c) for c in kept]).alias("document"), quoted(key).alias("key"), quoted(text).alias("text"))
    weighed = map_texts(packed, "text", weigh, [StructField(c, LongType()) for c in _ADDED[:3]], keep=["document", "key"])
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296)))
    scored = weighed.withColumn("score", F.col("weight") + noise).withColumn("eligible", F.col("n_words") >= min_words)
    return _ranked(scored, percent).select("document.*", *_ADDED)


def _ranked(scored: DataFrame, percent: int) -> DataFrame:
    """Number the eligible rows from the highest score down, each range of scores in a task of its own."""
    order = [F.col("eligible").desc(), F.col("score").desc(), F.col("key").asc_nulls_last()]
    ranges = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # place: the range's number in the upper bits, then the row's number within the range
    ordered = scored.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
    placed = stored(ordered.withColumn("place", F.monotonically_increasing_id()))
    range_no = F.shiftright("place", 33)
    sizes = placed.groupBy(range_no.alias("range_no")).agg(F.count("*").alias("n"), F.count_if("eligible").alias("n_eligible"))
    earlier = Window.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "range_no", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n_eligible").over(Window.partitionBy()).alias("all_eligible")
    )
    place = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    drawn = F.col("eligible") & (place <= F.floor(F.col("all_eligible") * percent / 100))
    return placed.join(F.broadcast(starts), range_no == F.col("range_no")).withColumn("rank", F.when(drawn, place))
