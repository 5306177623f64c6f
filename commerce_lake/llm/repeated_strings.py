"""Remove byte strings that occur more than once in a corpus, by suffix arrays.

Partly equal surroundings are joined into one string whose suffix array is built
by grouping: suffixes are first grouped by their Lyndon prefixes, from the
greatest group to the smallest, each refining the groups of the previous smaller
suffixes it hangs under; then one pass emits the order within all groups. The
time is linear and no symbol is ever renamed.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField

from .arrays import _BYTE_VALUE, Texts, range_sums
from .repeats import Spec, remove_repeats

LENGTH = 400
CORE = 350


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``symbols`` in ascending order; a prefix sorts before what extends it."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    heads = np.flatnonzero(np.diff(symbols[order], prepend=symbols[order[0]] - 1 if n else 0)) if n else order
    start_of = np.empty(n, np.int64)
    start_of[order] = np.repeat(heads, np.diff(np.append(heads, n)))
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    # plain lists: the rest handles single positions
    slots, group, place = order.tolist(), start_of.tolist(), place.tolist()
    stop = dict(zip(heads.tolist(), np.append(heads[1:], n).tolist()))
    smaller = [-1] * n
    end = n
    while end:
        start = group[slots[end - 1]]
        children: dict[int, int] = {}
        for i in slots[start:end] if end - start == 1 else sorted(slots[start:end]):
            p = i - 1
            while p >= 0 and group[p] >= start:
                p = smaller[p]
            smaller[i] = p
            if p >= 0:
                children[p] = children.get(p, 0) + 1
        if children:
            # a suffix with more children of this group sorts higher among its equals
            if len(children) == 1:
                levels = [list(children)]
            else:
                by_count: dict[int, list[int]] = {}
                for p, k in children.items():
                    by_count.setdefault(k, []).append(p)
                levels = [by_count[k] for k in sorted(by_count, reverse=True)]
            for parents in levels:
                moved: dict[int, int] = {}
                for p in parents:
                    g = group[p]
                    last = stop[g] - 1
                    other, at = slots[last], place[p]
                    slots[last], slots[at], place[p], place[other] = p, other, last, at
                    stop[g] = last
                    moved[g] = moved.get(g, 0) + 1
                for g, count in moved.items():
                    new = stop[g]
                    stop[new] = new + count
                    for k in range(new, new + count):
                        group[slots[k]] = new
        end = start
    # suffix j is its Lyndon prefix and then its next smaller suffix: once that is placed, so is j
    free, out = group[:], [0] * n
    next_slot = list(range(n + 1))
    at, i = n, -1
    while True:
        j, until = at - 1, smaller[at] if at < n else -1
        while j > until:
            g = free[j]
            out[next_slot[g]] = j
            next_slot[g] += 1
            j = smaller[j]
        i += 1
        if i == n:
            return np.array(out, np.int64)
        at = out[i]


def _shared(group: np.ndarray, strings: list[np.ndarray], width: int) -> np.ndarray:
    """Length of the longest prefix that each string shares with another one of its group."""
    rows = np.zeros((len(strings), width), np.int16)
    for i, x in enumerate(strings):
        rows[i, : len(x)] = x
    order = np.lexsort((*rows.T[::-1], group))
    rows, group = rows[order], group[order]
    same = (rows[1:] == rows[:-1]) & (rows[1:] > 0) & (group[1:] == group[:-1])[:, None]
    common = np.where(same.all(1), width, same.argmin(1))
    out = np.zeros(len(strings), np.int64)
    out[order] = np.maximum(np.append(common, 0), np.append(0, common))
    return out


def repeated_windows(spec: Spec, ids: np.ndarray, core: np.ndarray, left: list[bytes], right: list[bytes]) -> list:
    """Window starts that occur more than once, as (row, first, last).

    A core stands in the joined string as one symbol, so a window is a suffix's
    first ``spread + 1`` symbols.
    """
    names, number = np.unique(core, return_inverse=True)
    codes, order = np.sort(_BYTE_VALUE), np.argsort(_BYTE_VALUE)
    left, right = ([order[np.searchsorted(codes, np.frombuffer(x, np.uint64))] + 1 for x in side] for side in (left, right))
    # symbols that no other string with the same core shares can't be in a repeated window
    shared_left = _shared(number, [x[::-1] for x in left], spec.spread)
    shared_right = _shared(number, right, spec.spread)
    # strings left alike are sorted as one, in which every window repeats
    alike: dict[tuple[int, bytes, bytes], list[int]] = {}
    for i in np.flatnonzero(shared_left + shared_right >= spec.spread).tolist():
        a, b = left[i][len(left[i]) - shared_left[i] :], right[i][: shared_right[i]]
        alike.setdefault((int(number[i]), a.tobytes(), b.tobytes()), []).append(i)
    members = list(alike.values())
    parts, row, before = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for k, (name, a, b) in enumerate(alike):
        a, b = np.frombuffer(a, np.int64), np.frombuffer(b, np.int64)
        parts += [a, [257 + name], b, [0]]
        row.append(np.full(len(a) + len(b) + 2, k))
        before.append(np.arange(len(a), -len(b) - 2, -1))
    symbols, row, before = np.concatenate(parts).astype(np.int64), np.concatenate(row), np.concatenate(before)
    length = spec.spread + 1
    order = suffix_array(symbols)
    ends = np.flatnonzero(symbols == 0)
    room = ends[np.searchsorted(ends, order)] - order
    order = order[(room >= length) & (before[order] >= 0)]
    same = np.ones(max(0, len(order) - 1), bool)
    for k in range(length):
        same &= symbols[order[1:] + k] == symbols[order[:-1] + k]
    again = np.array([len(m) > 1 for m in members], bool)[row[order]]
    again[1:] |= same
    again[:-1] |= same
    found = np.sort(order[again])
    if not len(found):
        return []
    cut = np.flatnonzero(np.concatenate([[True], np.diff(found) > 1]))
    last = np.append(cut[1:], len(found)) - 1
    return [(i, -int(before[a]), -int(before[b])) for a, b in zip(found[cut], found[last]) for i in members[row[a]]]


def _bytes(texts: Texts) -> tuple[np.ndarray, np.ndarray, None]:
    return _BYTE_VALUE[texts.data], texts.offsets, None


def _kept_bytes(texts: Texts, _: None, removed: np.ndarray) -> list:
    """Number of bytes, of removed bytes and of removed runs, and a digest of the rest."""
    count = range_sums(removed, texts.offsets[:-1], texts.offsets[1:]).astype(np.int64)
    begins = removed.copy()
    begins[1:] &= ~removed[:-1]
    firsts = texts.offsets[:-1][texts.offsets[:-1] < len(removed)]
    begins[firsts] = removed[firsts]
    spans = range_sums(begins, texts.offsets[:-1], texts.offsets[1:]).astype(np.int64)
    rest, sizes = texts.data[~removed].tobytes(), np.diff(texts.offsets)
    at = np.concatenate([[0], np.cumsum(sizes - count)])
    return [sizes, count, spans, [hashlib.sha256(rest[a:b]).hexdigest() for a, b in zip(at, at[1:])]]


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept_sha256) for every document.

    A byte goes if it lies in a string of ``length`` bytes that also starts
    anywhere else, in the same document or another; strings are judged on the
    original texts and never span two of them. Null and short texts lose nothing.
    ``key`` is an integer that is unique in ``docs``.
    """
    fields = [StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans")] + [StructField("kept_sha256", StringType())]
    core = max(1, min(CORE, length * CORE // LENGTH))
    return remove_repeats(docs, Spec(length, core), _bytes, _kept_bytes, fields, repeated_windows, False, key, text)
