"""Secrets in texts, found by regular expressions behind a trigram index.

A search over each rule's syntax tree tells which strings of three bytes every match must
hold, as an and-or query such as ``(aki and kia)``. Each slice of texts gets an inverted
index from the trigrams that any rule asks for to the texts that hold them. A rule's query
is answered by intersecting and uniting posting lists, and only the texts that remain are
searched with the expression itself. A rule without a mandatory trigram searches all texts.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import product
from re import _constants as op
from re import _parser
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from .arrays import LOWER, Texts, map_texts


class Rule(NamedTuple):
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters are secrets of this kind."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]+", 0, 16),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)

#: Any of these sets of trigrams; all trigrams of a set must occur.
Query = frozenset[frozenset[bytes]]
ALL_TEXTS: Query = frozenset([frozenset()])
#: Strings that are followed at the same time before their trigrams are taken.
_STRINGS = 64


def _either(queries: list[Query]) -> Query:
    sets = frozenset().union(*queries)
    return frozenset(s for s in sets if not any(other < s for other in sets))


def _both(a: Query, b: Query) -> Query:
    return _either([frozenset([x | y]) for x, y in product(a, b)])


def _trigrams(strings: set[bytes]) -> Query:
    return _either([frozenset([frozenset(s[i : i + 3] for i in range(len(s) - 2))]) for s in strings])


def _spellings(item: tuple) -> set[bytes] | None:
    """All strings that a part of the syntax tree can match, in lower case; None if they are many."""
    code, value = item
    if code is op.LITERAL:
        return {chr(value).lower().encode()}
    if code is op.IN and all(c is op.LITERAL for c, _ in value):
        return {chr(v).lower().encode() for _, v in value}
    if code is op.SUBPATTERN:
        return _joined([_spellings(x) for x in value[-1]])
    if code is op.BRANCH:
        options = [_joined([_spellings(x) for x in branch]) for branch in value[1]]
        return None if None in options else set().union(*options)
    if code is op.MAX_REPEAT and value[1] <= 3:
        once = _joined([_spellings(x) for x in value[2]])
        times = [_joined([once] * n) for n in range(value[0], value[1] + 1)]
        return None if None in times else set().union(*times)
    return {b""} if code is op.AT else None


def _joined(parts: list[set[bytes] | None]) -> set[bytes] | None:
    if None in parts:
        return None
    out = {b""}
    for part in parts:
        out = {a + b for a, b in product(out, part)}
        if len(out) > _STRINGS:
            return None
    return out


def _required(items: list[tuple]) -> Query:
    """The query of a sequence: trigrams of its literal stretches, and those that its other parts require."""
    query, strings = ALL_TEXTS, {b""}
    for code, value in items:
        longer = _joined([strings, _spellings((code, value))])
        if longer is not None:
            strings = longer
            continue
        query, strings = _both(query, _trigrams(strings)), _spellings((code, value)) or {b""}
        if strings != {b""}:
            continue
        if code is op.SUBPATTERN:
            query = _both(query, _required(value[-1]))
        elif code is op.BRANCH:
            query = _both(query, _either([_required(branch) for branch in value[1]]))
        elif code is op.MAX_REPEAT and value[0] > 0:
            query = _both(query, _required(value[2]))
    return _both(query, _trigrams(strings))


def trigram_query(pattern: str) -> Query:
    """What every match of ``pattern`` must hold, in lower case."""
    return _required(list(_parser.parse(pattern)))


def _postings(texts: Texts, wanted: list[bytes]) -> dict[bytes, np.ndarray]:
    """For each wanted trigram, the texts that hold it in any case."""
    data = LOWER[texts.data].astype(np.uint32)
    codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    known = np.zeros(1 << 24, bool)
    known[[int.from_bytes(t, "big") for t in wanted]] = True
    at = np.flatnonzero(known[codes]) if len(data) > 2 else np.empty(0, np.int64)
    text = np.searchsorted(texts.offsets, at, "right") - 1
    inside = at + 3 <= texts.offsets[text + 1]
    found = np.unique(codes[at[inside]].astype(np.int64) << 32 | text[inside]) if len(at) else at
    return {t: found[slice(*np.searchsorted(found >> 32, [code, code + 1]))] & 0xFFFFFFFF for t in wanted for code in [int.from_bytes(t, "big")]}


def candidates(query: Query, postings: dict[bytes, np.ndarray], n: int) -> np.ndarray:
    """Numbers of the texts, of ``n`` in all, that may hold a match."""
    if ALL_TEXTS <= query:
        return np.arange(n)
    either = [reduce(np.intersect1d, [postings[t] for t in every]) for every in query]
    return reduce(np.union1d, either)


def find_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``secrets`` to the kept columns (default: all): an array of (kind, start, end).

    A rule's matches are the leftmost ones that do not overlap; those of different rules
    may. ``start`` and ``end`` count code points, the end excluded. Secrets are sorted by
    start, then by the order of the rules. Letters and digits in patterns are ASCII ones, also
    where case is ignored. Null and empty texts hold no secrets. A column named ``secrets``
    is replaced.
    """
    queries = [trigram_query(r.pattern) for r in rules]
    wanted = sorted({t for q in queries for every in q for t in every})
    patterns = [r.pattern.encode() for r in rules]

    def compute(texts: Texts) -> list:
        postings = _postings(texts, wanted)
        found: list[list[tuple]] = [[] for _ in range(len(texts))]
        for place, (rule, pattern, query) in enumerate(zip(rules, patterns, queries)):
            search = re.compile(pattern).finditer
            for i in candidates(query, postings, len(texts)):
                for match in search(texts.bytes_of(i)):
                    if match.end(rule.group) - match.start(rule.group) >= rule.least:
                        found[i].append((match.start(), place, match.end()))
        return [[_in_code_points(texts, i, spans, rules) for i, spans in enumerate(found)]]

    span = StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())])
    return map_texts(docs, text, compute, [StructField("secrets", ArrayType(span))], keep)


def _in_code_points(texts: Texts, i: int, spans: list[tuple], rules: tuple[Rule, ...]) -> list[dict]:
    if not spans:
        return []
    data = texts.data[texts.offsets[i] : texts.offsets[i + 1]]
    points = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
    return [{"kind": rules[place].kind, "start": points[start], "end": points[end]} for start, place, end in sorted(spans)]
