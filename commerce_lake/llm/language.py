"""Language identification with error-correcting output codes.

Each language has a codeword of bits. One linear classifier per bit, over hashed
byte n-grams, says which half of the languages a text belongs to; decoding takes
the codeword with the smallest total loss, so a few wrong bits are outvoted.
A small gap to the runner-up marks a text as ambiguous.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, FloatType, StringType, StructField

from .arrays import LOWER, Texts, map_texts

BITS = 11
UNKNOWN = "und"

_BYTE = np.arange(256)
_ASCII_LETTER = ((_BYTE >= 97) & (_BYTE <= 122)) | ((_BYTE >= 65) & (_BYTE <= 90))
#: Letters in lower case; everything else in ASCII counts as a space.
_FOLDED = np.where(_ASCII_LETTER | (_BYTE >= 128), LOWER, 32)
#: Random codes of a byte as the last, middle or first of an n-gram.
_CODES = np.random.default_rng(11).integers(0, 1 << BITS, (3, 256), dtype=np.uint16)


class Model(NamedTuple):
    languages: list[str]
    #: One row per language, one column per bit, each +1 or -1.
    code: np.ndarray
    #: One row per feature and the intercept, one column per bit.
    weights: np.ndarray


def codewords(n: int, seed: int = 3) -> np.ndarray:
    """About 10 log2(n) different ways to split n languages in two, as +1 and -1."""
    length = math.ceil(10 * math.log2(max(2, n)))
    splits = 2 ** (n - 1) - 1
    if splits <= length:
        picked = list(range(1, splits + 1))
    else:
        rng, chosen = np.random.default_rng(seed), set()
        while len(chosen) < length:
            chosen.add(sum(int(b) << i for i, b in enumerate(rng.integers(0, 2, n - 1))) or 1)
        picked = sorted(chosen)
    return np.array([[1 if k >> i & 1 else -1 for k in picked] for i in range(n)], float).reshape(n, len(picked))


def _histograms(texts: Texts) -> np.ndarray:
    """Square roots of the shares of each hashed byte bigram and trigram, one row per text."""
    data = _FOLDED[texts.data]
    last, middle, start = (c[data] for c in _CODES)
    two = last.copy()
    two[1:] ^= middle[:-1]
    three = two.copy()
    three[2:] ^= start[:-2]
    out = np.zeros((len(texts), 1 << BITS), np.float32)
    for i, (a, b) in enumerate(zip(texts.offsets, texts.offsets[1:])):
        if b - a > 1:
            out[i] = np.bincount(two[a + 1 : b], minlength=1 << BITS)
            out[i] += np.bincount(three[a + 2 : b], minlength=1 << BITS)
            out[i] /= max(1, 2 * (b - a) - 3)
    return np.sqrt(out)


def sample_by_language(docs: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` (text, lang) rows of each language, picked by a hash of doc_id."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    share = {r["lang"]: min(1.0, per_language / r["count"]) for r in known.groupBy("lang").count().collect()}
    if not share:
        return known.select("text", "lang")
    rates = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return known.where(draw < rates[F.col("lang")]).select("text", "lang")


def train(sample: DataFrame, steps: int = 300, rate: float = 30.0, l2: float = 1e-5) -> Model:
    """Bit classifiers from (text, lang) rows, fitted by gradient descent on the driver.

    The sample's histograms are held on the driver, so its size must be bounded
    by the caller.
    """
    field = StructField("features", ArrayType(FloatType()))
    rows = map_texts(sample, "text", lambda t: [list(_histograms(t))], [field], keep=["lang"]).toPandas()
    languages = sorted(rows["lang"].unique()) if len(rows) else []
    code = codewords(len(languages)) if languages else np.zeros((0, 0))
    weights = np.zeros(((1 << BITS) + 1, code.shape[1]), np.float32)
    if code.size:
        x = np.ones((len(rows), (1 << BITS) + 1), np.float32)
        x[:, :-1] = np.stack(rows["features"].to_list())
        number = np.searchsorted(languages, rows["lang"].to_numpy(str))
        balance = (1 / np.bincount(number)[number] / len(languages)).astype(np.float32)[:, None]
        target, speed = code[number].astype(np.float32), np.zeros_like(weights)
        for _ in range(steps):
            slope = -target * balance / (1 + np.exp(target * (x @ weights)))
            speed = 0.9 * speed - rate * 0.1 * (x.T @ slope + l2 * weights)
            weights += speed
    return Model(languages, code, weights)


def identify(
    docs: DataFrame, model: Model, text: str = "text", keep: list[str] | None = None, ambiguous_below: float = 0.6
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and ``ambiguous`` to the kept columns.

    The score is the language's share of the likelihood over all codewords. A
    text that is null or has no letter gets ``und`` with score 0, as does every
    text if the model knows no language.
    """
    names = np.array([*model.languages, UNKNOWN], object)

    def compute(texts: Texts) -> list:
        n = len(texts)
        letters = np.concatenate([[0], np.cumsum(_ASCII_LETTER[texts.data])])[texts.offsets]
        known = letters[1:] > letters[:-1]
        for i in np.flatnonzero(~known & (texts.offsets[1:] > texts.offsets[:-1])):
            known[i] = any(c.isalpha() for c in texts.bytes_of(i).decode("utf-8", "replace"))
        if not model.languages:
            return [[UNKNOWN] * n, np.zeros(n), np.zeros(n, bool)]
        best, share = np.zeros(n, int), np.zeros(n)
        for lo in range(0, n, 512):
            margin = _histograms(Texts(texts.data[texts.offsets[lo] :], texts.offsets[lo : lo + 513] - texts.offsets[lo], texts.null))
            margin = margin @ model.weights[:-1] + model.weights[-1]
            loss = np.logaddexp(0, -model.code[None] * margin[:, None]).sum(2)
            odds = np.exp(loss.min(1, keepdims=True) - loss)
            best[lo : lo + 512], share[lo : lo + 512] = loss.argmin(1), odds.max(1) / odds.sum(1)
        best[~known], share[~known] = -1, 0
        return [names[best], share, known & (share < ambiguous_below)]

    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("ambiguous", BooleanType())]
    return map_texts(docs, text, compute, fields, keep)
