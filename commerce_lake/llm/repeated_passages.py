"""Remove passages of words that an earlier document already has.

Suffixes of the texts are filed under prefix groups that fit in memory, and each
group's suffix tree is read off its sorted suffixes: neighbours that agree in the
first ``window`` words hang under one deep internal node, and the node's smallest
document keeps the passage.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField

from .arrays import SPACED_BYTES, Texts, Words, range_sums, words_of
from .repeats import Spec, remove_repeats

WINDOW = 13
CORE = 6


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray, Words]:
    words = words_of(texts, SPACED_BYTES)
    return words.hash, words.offsets, words


def _kept_words(texts: Texts, words: Words, removed: np.ndarray) -> list:
    """Number of words, of removed words, and a digest of the rest joined by single spaces."""
    kept = np.flatnonzero(~removed)
    cut = np.searchsorted(kept, words.offsets)
    edge = np.zeros(len(texts.data) + 2, np.int8)
    edge[words.start[kept]] += 1
    spaced = np.ones(len(kept), bool)  # the last kept word of a text has no space after it
    spaced[cut[1:][cut[1:] > cut[:-1]] - 1] = False
    data = np.append(texts.data, np.uint8(32))
    data[words.end[kept][spaced]] = 32
    np.add.at(edge, words.end[kept] + spaced, -1)
    mask = np.cumsum(edge[:-1], dtype=np.int8) > 0
    text = data[mask].tobytes()
    at = np.concatenate([[0], np.cumsum(words.end[kept] - words.start[kept] + spaced)])[cut]
    digests = [hashlib.sha256(text[a:b]).hexdigest() for a, b in zip(at, at[1:])]
    count = range_sums(removed, words.offsets[:-1], words.offsets[1:]).astype(np.int64)
    return [np.diff(words.offsets), count, digests]


def deep_nodes(spec: Spec, ids: np.ndarray, core: np.ndarray, left: list[bytes], right: list[bytes]) -> list:
    """Window starts whose words a smaller document shares, as (row, first, last)."""
    width = 2 * spec.spread + 1
    rows = np.zeros((len(ids), width), np.uint64)
    lefts, rights = np.array([len(x) // 8 for x in left]), np.array([len(x) // 8 for x in right])
    for i, (a, b) in enumerate(zip(left, right)):
        rows[i, spec.spread - len(a) // 8 : spec.spread] = np.frombuffer(a, np.uint64)
        rows[i, spec.spread + 1 : spec.spread + 1 + len(b) // 8] = np.frombuffer(b, np.uint64)
    rows[:, spec.spread] = core.view(np.uint64)  # the whole core is one edge of the tree
    out = []
    for before in range(spec.spread + 1):  # suffixes that start this many words before their core
        whole = np.flatnonzero((lefts >= before) & (rights >= spec.spread - before))
        suffix = np.ascontiguousarray(rows[whole, spec.spread - before : width - before])
        order = np.lexsort((ids[whole], *suffix.T[::-1]))
        suffix, owner = suffix[order], ids[whole][order]
        node = np.flatnonzero(np.concatenate([[True], (suffix[1:] != suffix[:-1]).any(1)])) if len(order) else order
        least = np.repeat(owner[node], np.diff(np.append(node, len(order))))
        out += [(int(i), -before, -before) for i in whole[order[owner > least]]]
    return out


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, n_removed, kept_sha256) for every document.

    A word goes if it lies in ``window`` consecutive words that also start in a
    document with a smaller key; windows are judged on the original texts. Words
    are runs of anything but ASCII white space. Null and short texts lose nothing.
    ``key`` is an integer that is unique in ``docs``.
    """
    fields = [StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept_sha256", StringType())]
    core = max(1, min(CORE, window - 1))
    return remove_repeats(docs, Spec(window, core), _words, _kept_words, fields, deep_nodes, True, key, text)
