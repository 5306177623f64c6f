"""Training rows and the online learner that the text classifiers share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: Column, folds: int) -> Column:
    """Stable fold of a row: CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """At most ``size`` labelled texts as (text, label), the same ones on every run.

    The sample takes the labels whose hashed doc_id is smallest. It is small by
    construction, so it is sent to the documents instead of shuffling them.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .select("doc_id", F.col(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(size)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


class Ftrl:
    """Follow-the-regularised-leader over hashed features (proximal, per coordinate).

    L1 keeps the weight of a feature at exactly zero until its summed gradient
    is worth more than ``l1``; rates fall per feature as its gradients add up.
    """

    def __init__(self, size: int, alpha: float, l1: float, l2: float = 1.0, beta: float = 1.0):
        self.z, self.n = np.zeros(size), np.zeros(size)
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z = self.z[at]
        rate = (self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2
        return -np.sign(z) * np.maximum(np.abs(z) - self.l1, 0) / rate

    def update(self, at: np.ndarray, gradient: np.ndarray) -> None:
        """``at`` holds each feature once."""
        n, g2 = self.n[at], gradient * gradient
        self.z[at] += gradient - (np.sqrt(n + g2) - np.sqrt(n)) / self.alpha * self.weights(at)
        self.n[at] = n + g2


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))
