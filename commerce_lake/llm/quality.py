"""Text quality: logistic regression over hashed word n-grams.

Tokens are runs of word characters or of punctuation, case kept, so shouting,
markup debris and odd suffixes are features of their own. The weights are
trained with follow-the-regularised-leader updates on a bounded labelled sample
and a text's score is one sparse dot product over its whole length.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField

from .arrays import TOKEN_BYTES, Texts, grams, map_texts, range_sums, words_of
from .learning import Ftrl, sigmoid

BITS = 18


def _features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of unigrams and bigrams, and each text's first token."""
    words = words_of(texts, TOKEN_BYTES)
    shift = np.uint64(64 - BITS)
    return (words.hash >> shift).astype(np.int32), (grams(words.hash, 2) >> shift).astype(np.int32), words.offsets


def _sample_features(texts: Texts) -> list:
    one, two, offsets = _features(texts)
    return [[np.concatenate([one[a:b], two[a : max(a, b - 1)]]) for a, b in zip(offsets, offsets[1:])]]


def train(sample: DataFrame, epochs: int = 4, alpha: float = 0.3, l1: float = 0.3) -> np.ndarray:
    """Weights from (text, label) rows; the last one is the intercept.

    The features of the sample are held on the driver, so its size must be
    bounded by the caller. Without both labels every text scores the share of
    label 1 (one half if there are no rows).
    """
    field = StructField("features", ArrayType(IntegerType()))
    rows = map_texts(sample, "text", _sample_features, [field], keep=["label"]).toArrow()
    labels, features = rows["label"].to_numpy(), rows["features"].combine_chunks()
    offsets, features = np.append(0, np.cumsum(features.value_lengths().to_numpy())), features.flatten().to_numpy()
    learner = Ftrl((1 << BITS) + 1, alpha, l1)
    if len(set(labels)) < 2:
        out = np.zeros((1 << BITS) + 1)
        share = np.clip(labels.mean() if len(labels) else 0.5, 1e-6, 1 - 1e-6)
        out[-1] = np.log(share / (1 - share))
        return out
    for epoch in range(epochs):
        for i in np.random.default_rng(epoch).permutation(len(labels)):
            at, count = np.unique(features[offsets[i] : offsets[i + 1]], return_counts=True)
            at, value = np.append(at, 1 << BITS), np.append(count / np.sqrt(max(1, count.sum())), 1.0)
            error = sigmoid(learner.weights(at) @ value) - labels[i]
            learner.update(at, error * value)
    return learner.weights(slice(None))


def score(docs: DataFrame, weights: np.ndarray, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability of label 1, to the kept columns.

    A null or empty text has no features and gets the intercept's probability.
    """
    weights = weights.astype(np.float32)

    def compute(texts: Texts) -> list:
        one, two, offsets = _features(texts)
        first, last = offsets[:-1], offsets[1:]
        before_last = np.maximum(first, last - 1)
        total = range_sums(weights[one], first, last) + range_sums(weights[two], first, before_last)
        count = (last - first) + (before_last - first)
        return [sigmoid(weights[-1] + total / np.sqrt(np.maximum(1, count)))]

    return map_texts(docs, text, compute, [StructField("score", DoubleType())], keep)
