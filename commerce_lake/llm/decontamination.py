"""Benchmark passages inside documents, found by Wu-Manber multi-pattern search.

Patterns are windows of consecutive benchmark words, and the alphabet is words
rather than characters. A shift table over blocks of words tells how far a
search position may jump without missing an occurrence; where the shift is zero,
the last block of the window selects a bucket of patterns, and each of them is
compared with the text word by word. Many positions, spread over all texts of a
slice, move at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField

from .arrays import ALNUM_BYTES, Texts, grams, map_texts, quoted, range_sums, texts_of, words_of
from .storage import stored

WINDOW = 13
#: Words of a block, for patterns that have as many.
BLOCK = 3
#: Words between the first positions of neighbouring searches in one text.
LANE = 256
#: Benchmark words sent to the executors at a time, about 100 bytes of tables each.
PATTERN_WORDS = 200_000
#: Passes over the documents that run at the same time, each with its own tables.
PASSES = 8
_SHIFT_BITS = 18


class Patterns(NamedTuple):
    """All patterns of one length."""

    words: np.ndarray
    #: Patterns in the order of their last block, and those blocks.
    suffix: np.ndarray
    shift: np.ndarray
    #: Items that hold pattern i: items[owner[i]:owner[i + 1]].
    owner: np.ndarray
    items: np.ndarray


def _patterns(windows: np.ndarray, items: np.ndarray) -> Patterns:
    length = windows.shape[1]
    block = min(BLOCK, length)
    words, number = np.unique(windows, axis=0, return_inverse=True)
    blocks = np.stack([grams(words[:, i : i + block].reshape(-1), block)[::block] for i in range(length - block + 1)], 1)
    order = np.argsort(blocks[:, -1], kind="stable")
    place = np.argsort(order)[number.reshape(-1)]
    pairs = np.unique(np.stack([place, items], 1), axis=0)
    shift = np.full(1 << _SHIFT_BITS, length - block + 1, np.uint8)
    for i in range(length - block + 1):  # later blocks allow smaller jumps, so they are written last
        shift[blocks[:, i] >> np.uint64(64 - _SHIFT_BITS)] = length - block - i
    owner = np.searchsorted(pairs[:, 0], np.arange(len(words) + 1))
    return Patterns(words[order], blocks[order, -1], shift, owner, pairs[:, 1])


def _search(words: np.ndarray, offsets: np.ndarray, p: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """Starts of occurrences in the words of all texts, and the pattern of each."""
    length = p.words.shape[1]
    block = min(BLOCK, length)
    ends = grams(words, block)  # the block that ends at word i is ends[i - block + 1]
    jump = p.shift[ends >> np.uint64(64 - _SHIFT_BITS)]
    first, last = offsets[:-1] + length - 1, offsets[1:]
    lanes = np.maximum(0, -(-(last - first) // LANE))
    text = np.repeat(np.arange(len(first)), lanes)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    at = first[text] + nth * LANE
    stop = np.minimum(at + LANE, last[text])
    found = []
    while len(at):
        step = jump[at - block + 1]
        found.append(at[step == 0])
        at = at + np.maximum(step, 1)
        going = at < stop
        at, stop = at[going], stop[going]
    at = np.concatenate(found) if found else np.empty(0, np.int64)
    lo, hi = (np.searchsorted(p.suffix, ends[at - block + 1], side) for side in ("left", "right"))
    count = hi - lo
    which = np.repeat(lo, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    start = np.repeat(at - length + 1, count)
    same = np.ones(len(start), bool)
    for i in range(length):
        same &= words[start + i] == p.words[which, i]
    return start[same], which[same]


def _blocks(benchmark: DataFrame, window: int) -> Iterator[tuple[list[Patterns], list[str | None]]]:
    """Search tables for a bounded part of the benchmark at a time."""

    def tables(rows: list) -> tuple[list[Patterns], list[str | None]]:
        words = words_of(texts_of(pa.array([r["text"] for r in rows], pa.string())), ALNUM_BYTES, lower=True)
        by_length: dict[int, list] = {}
        for i, (a, b) in enumerate(zip(words.offsets, words.offsets[1:])):
            if b > a:
                length = min(window, b - a)
                seen = np.lib.stride_tricks.sliding_window_view(words.hash[a:b], length)
                by_length.setdefault(length, []).append((seen, np.full(len(seen), i)))
        return (
            [_patterns(*(np.concatenate(x) for x in zip(*parts))) for parts in by_length.values()],
            [r["item"] for r in rows],
        )

    rows, size, sent = [], 0, False
    for row in benchmark.select(quoted("item_id").cast("string").alias("item"), "text").toLocalIterator():
        rows.append(row)
        size += len(row["text"] or "") // 5 + 1
        if size >= PATTERN_WORDS:
            yield tables(rows)
            rows, size, sent = [], 0, True
    if rows or not sent:
        yield tables(rows)


def find_benchmark(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``n_words``, ``n_hit`` and ``items`` to the kept columns of every document.

    ``benchmark`` has (item_id, text). Words are runs of letters and digits, A-Z in
    lower case. Every run of ``window`` item words is searched, and a shorter item
    as a whole; an item without words is never found. ``n_hit`` counts the document
    words inside any occurrence and ``items`` lists the items that occur, in the
    order of their ids as text. Null texts have no words. An item without an id
    marks words and is not listed. A benchmark beyond ``PATTERN_WORDS`` is searched
    in several passes over the documents. After every ``PASSES`` of them the result is
    written, so the benchmark's size is not limited by memory.
    """
    fields = [
        StructField("n_words", LongType()),
        StructField("n_hit", LongType()),
        StructField("items", ArrayType(StringType())),
        StructField("hit_bits", BinaryType()),
    ]
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in {f.name for f in fields}]
    out = docs.select(*[quoted(c) for c in kept], quoted(text).alias("searched_text"))
    before: list[str] = []
    for i, (patterns, names) in enumerate(_blocks(benchmark, window)):
        if i and i % PASSES == 0:
            out = stored(out)
        out = map_texts(out, "searched_text", _marker(patterns, names), fields, using=before)
        before = ["items", "hit_bits"]
    return out.drop("searched_text", "hit_bits")


def _marker(patterns: list[Patterns], names: list[str | None]):
    def compute(texts: Texts, items: pa.Array | None = None, bits: pa.Array | None = None) -> list:
        words = words_of(texts, ALNUM_BYTES, lower=True)
        total = np.diff(words.offsets)
        edge = np.zeros(len(words.hash) + 1, np.int64)
        pairs = [np.empty((0, 2), np.int64)]
        for p in patterns:
            start, which = _search(words.hash, words.offsets, p)
            np.add.at(edge, start, 1)
            np.add.at(edge, start + p.words.shape[1], -1)
            text = np.searchsorted(words.offsets, start, "right") - 1
            text, which = np.unique(np.stack([text, which]), axis=1)
            for t, w in zip(text, which):
                own = p.items[p.owner[w] : p.owner[w + 1]]
                pairs.append(np.stack([np.full(len(own), t), own], 1))
        hit = np.cumsum(edge[:-1]) > 0
        found = [set(x) for x in items.to_pylist()] if items is not None else [set() for _ in total]
        for t, i in np.concatenate(pairs):
            if names[i] is not None:
                found[t].add(names[i])
        ranges = list(zip(words.offsets, words.offsets[1:]))
        if bits is not None:
            for (a, b), old in zip(ranges, bits.to_pylist()):
                hit[a:b] |= np.unpackbits(np.frombuffer(old, np.uint8), count=b - a).astype(bool)
        packed = [np.packbits(hit[a:b]).tobytes() for a, b in ranges]
        return [total, range_sums(hit, words.offsets[:-1], words.offsets[1:]).astype(np.int64), [sorted(x) for x in found], packed]

    return compute
