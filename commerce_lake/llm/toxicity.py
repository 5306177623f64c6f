"""Toxicity by multiple-instance learning over sentences.

Only whole documents are labelled. A document is toxic if at least one of its
sentences is, so sentence probabilities are combined by noisy-or,
``1 - prod(1 - p)``, and the document's label trains the sentence model through
that formula. The same sentence scores then point at the offending sentences.

When texts are scored, sentences that are hardly suspicious do not add up, or any long
text would come to a high score: only the most suspicious of them counts. Of the others,
what lifts them above the prior counts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField

from .arrays import ALNUM_BYTES, Texts, map_texts, range_sums, words_of
from .learning import Ftrl, sigmoid

BITS = 22
#: Sentences that are toxic with a smaller probability do not add up.
WEAK = 0.05
#: Starting log-odds of a sentence: nearly all sentences are harmless.
PRIOR = -7.0
_BREAK = np.zeros(256, bool)
_BREAK[list(b".!?\n\r")] = True


def _sentences(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature of each word, its start, the first word of each sentence, and the texts' offsets in words."""
    words = words_of(texts, ALNUM_BYTES, lower=True)
    breaks = np.flatnonzero(_BREAK[texts.data])
    seen = np.searchsorted(breaks, words.start)
    first = np.empty(len(seen), bool)
    first[1:] = seen[1:] != seen[:-1]
    first[words.offsets[:-1][words.offsets[:-1] < len(first)]] = True
    return (words.hash >> np.uint64(64 - BITS)).astype(np.int32), words.start, np.flatnonzero(first), words.offsets


def _sample_features(texts: Texts) -> list:
    at, _, first, offsets = _sentences(texts)
    cut = np.searchsorted(first, offsets)
    ranges = list(zip(offsets, offsets[1:], cut, cut[1:]))
    return [[at[a:b] for a, b, _, _ in ranges], [(first[c:d] - a).astype(np.int32) for a, _, c, d in ranges]]


def train(sample: DataFrame, epochs: int = 8, alpha: float = 4.0, l1: float = 4.0) -> np.ndarray:
    """Word weights of the sentence model from (text, label) rows; the last one is the prior.

    The features of the sample are held on the driver, so its size must be
    bounded by the caller. Without a toxic row no word gets a weight.
    """
    ints = ArrayType(IntegerType())
    fields = [StructField("words", ints), StructField("first", ints)]
    rows = map_texts(sample, "text", _sample_features, fields, keep=["label"]).toArrow()
    docs = []
    for label, words, first in zip(rows["label"].to_pylist(), rows["words"], rows["first"]):
        words, first = (x.values.to_numpy().astype(np.int64) for x in (words, first))
        if len(words):
            sentence = np.zeros(len(words), np.int64)
            sentence[first[1:]] = 1
            # a word counts once in a sentence
            pair = np.unique(np.cumsum(sentence) << BITS | words)
            at, where = np.unique(pair & ((1 << BITS) - 1), return_inverse=True)
            docs.append((label, at.astype(np.int32), where.astype(np.int32), (pair >> BITS).astype(np.int32), len(first)))
    learner = Ftrl(1 << BITS, alpha, l1)
    for epoch in range(epochs):
        for i in np.random.default_rng(epoch).permutation(len(docs)):
            label, at, where, sentence, n = docs[i]
            logit = PRIOR + np.bincount(sentence, learner.weights(at)[where], n)
            p = sigmoid(logit)
            clean = np.exp(-np.logaddexp(0, logit).sum())
            # slope of the document's log loss by each sentence's log-odds
            slope = p if label < 0.5 else -p * clean / max(1 - clean, 1e-12)
            learner.update(at, np.bincount(where, slope[sentence], len(at)))
    return np.append(learner.weights(slice(None)), PRIOR)


def score(
    docs: DataFrame,
    weights: np.ndarray,
    text: str = "text",
    keep: list[str] | None = None,
    sentence_threshold: float = 0.2,
) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and ``toxic_sentences``.

    The latter lists every sentence whose own probability reaches
    ``sentence_threshold``, in order. A text's length alone never raises its score.
    Texts without a word, null ones included, score 0 and list nothing.
    """
    weights = weights.astype(np.float32)

    def compute(texts: Texts) -> list:
        at, start, first, offsets = _sentences(texts)
        found: list[list[str]] = [[] for _ in range(len(texts))]
        if not len(at):
            return [np.zeros(len(texts)), found]
        logit = weights[-1] + _sums_of_distinct(at, first, weights)
        above = np.logaddexp(0, np.maximum(logit, weights[-1])) - np.logaddexp(0, np.float64(weights[-1]))
        cut = np.searchsorted(first, offsets)
        highest, some = np.zeros(len(texts)), cut[1:] > cut[:-1]
        highest[some] = np.maximum.reduceat(above, cut[:-1][some])
        together = range_sums(np.where(sigmoid(logit) >= WEAK, above, 0), cut[:-1], cut[1:])
        bad = np.flatnonzero(sigmoid(logit) >= sentence_threshold)
        for s, i in zip(bad, np.searchsorted(offsets, first[bad], "right") - 1):
            end = start[first[s + 1]] if s + 1 < cut[i + 1] else texts.offsets[i + 1]
            found[i].append(texts.data[start[first[s]] : end].tobytes().decode("utf-8", "replace").strip())
        return [-np.expm1(-np.maximum(highest, together)), found]

    fields = [StructField("score", DoubleType()), StructField("toxic_sentences", ArrayType(StringType()))]
    return map_texts(docs, text, compute, fields, keep)


def _sums_of_distinct(at: np.ndarray, first: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum of the weights of each sentence's distinct words; only words with a weight need a look."""
    heavy = np.flatnonzero(weights[at])
    sentence = np.searchsorted(first, heavy, "right") - 1
    pair = np.unique(sentence << BITS | at[heavy])
    return np.bincount(pair >> BITS, weights[pair & ((1 << BITS) - 1)], len(first))
