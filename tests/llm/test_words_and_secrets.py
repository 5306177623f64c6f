"""Resampling, spelling variants and secret scans against plain Python, on texts made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from commerce_lake.llm import queries, secrets, spelling_variants
from commerce_lake.llm.arrays import crc32_spans
from commerce_lake.llm.target_resampling import resample


def test_crc_of_spans_goes_on_from_what_came_before():
    data = np.random.default_rng(0).integers(0, 256, 5000, dtype=np.uint8)
    starts = np.array([0, 0, 5, 5, 100, 1000, 4990])
    ends = np.array([0, 3, 5, 69, 170, 4000, 5000])
    want = [zlib.crc32(data[a:b].tobytes(), 7) for a, b in zip(starts, ends)]
    assert crc32_spans(data, starts, ends, 7).tolist() == want
    assert len(crc32_spans(data, starts[:0], ends[:0])) == 0


# Resampling --------------------------------------------------------------------


def _features(text, max_words):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i : i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1)]


def _resampled(docs, target, percent, max_words, buckets, min_words):
    def bucket(f):
        return zlib.crc32(f.encode()) % buckets

    s, t = (Counter(bucket(f) for x in texts for f in _features(x, max_words)[1]) for texts in (docs.values(), target))
    ratio = lambda b: (t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))
    rows = {}
    for i, text in docs.items():
        words, found = _features(text, max_words)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(math.floor(1000 * math.log(ratio(bucket(f)))) for f in found)
        rows[i] = [len(words), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    eligible = sorted((i for i in rows if rows[i][0] >= min_words), key=lambda i: (-rows[i][3], i))
    for place, i in enumerate(eligible[: len(eligible) * percent // 100], 1):
        rows[i][4] = place
    return {i: tuple(r) for i, r in rows.items()}


@pytest.mark.parametrize("max_words", [1, 3])
def test_resampling_draws_the_highest_scores(spark, max_words):
    rng = random.Random(4)
    pool = [f"w{i}" for i in range(40)] + ["Été", "été", "ÉTÉ", "x" * 70]
    lines = [" ".join(rng.choices(pool, k=rng.randint(0, 6))) for _ in range(30)]
    docs = {i: "\n".join(rng.choices(lines, k=rng.randint(1, 12))) for i in range(80)}
    docs |= {80: None, 81: "", 82: "\n\n", 83: docs[0], 84: "one. TWO\r\nthree"}
    target = [*lines[:3], None]
    rows = spark.createDataFrame([(i, t, 5) for i, t in docs.items()], "doc_id long, text string, rank int").repartition(5)
    drawn = resample(rows, spark.createDataFrame([(t,) for t in target], "text string"), 30, max_words, 50, 10)
    assert drawn.columns == ["doc_id", "text", "n_words", "n_features", "weight", "score", "rank"]
    got = {r.doc_id: (r.n_words, r.n_features, r.weight, r.score, r["rank"]) for r in drawn.collect()}
    assert got == _resampled(docs, target, 30, max_words, 50, 10)


def test_resampling_with_empty_tables_and_odd_keys(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample(none, none).count() == 0
    twice = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b")], "doc_id long, text string")
    found = resample(twice, none, percent=100, min_words=0).collect()
    assert sorted(r["rank"] for r in found) == [1, 2, 3]


# Spelling variants ---------------------------------------------------------------


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _variants(texts, min_length, min_count):
    runs = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    n = {w: c for w, c in Counter(runs).items() if len(w) >= min_length and c >= min_count}
    near = {w: [v for v in n if _one_edit(v, w)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    out = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n[w], len(near[w]), n.get(form[w]))
    return out


@pytest.mark.parametrize("block_words, tile", [(8192, 256), (20, 7)])
def test_variants_match_all_pairs(spark, monkeypatch, block_words, tile):
    monkeypatch.setattr(spelling_variants, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(spelling_variants, "TILE", tile)
    rng = random.Random(9)
    words = ["".join(rng.choices("abÉé", k=rng.randint(2, 6))) for _ in range(900)]
    words += [w for k in (1, 2, 5, 12, 30) for w in ["receive"[: 7 - k % 2] + "ß" * (k % 3)] * k]
    words += ["z" * 300, "z" * 301, "z" * 301] * 2
    texts = [" ".join(rng.choices(words, k=200)) for _ in range(30)] + [None, "", "Ĕ1-2", " ".join(words)]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(4)
    found = spelling_variants.spelling_variants(docs, min_length=3, min_count=2)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found.collect()}
    assert got == _variants(texts, 3, 2)


def test_no_words_have_no_variants(spark):
    assert spelling_variants.spelling_variants(spark.createDataFrame([], "text string")).count() == 0


# Secrets -----------------------------------------------------------------------------

# These credentials are made up for the tests and open nothing.
KEY = "AKIA" + "Q7" * 8
TEXTS = [
    f"Password = 'abcdefghijkl' and {KEY}",
    "é PASSWD:short token=0123456789abcdef0123",
    "api_key: aaaaaaaaaaaa\napikey\": \"bbbbbbbbbbbb\" api-key=cccccccccccc",
    "password: token = abcdefghijklmnop",
    "Key toKen=abcdefghijklmnop",
    "AKIA" + "A" * 13,
    "deadbeefdeadbee" + "DEADBEEF",
    "-----BEGIN RSA PRIVATE KEY-----",
    "toke", "n=abcdefghijklmnop", "", None, KEY * 2000,
]


def test_secrets_match_a_full_scan(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, secrets string")
    found = secrets.find_secrets(docs)
    assert found.columns == ["doc_id", "text", "secrets"]
    want = {}
    for i, text in enumerate(TEXTS):
        spans = [
            (m.start(), place, m.end())
            for place, rule in enumerate(secrets.RULES)
            for m in re.finditer(rule.pattern, text or "", re.ASCII)
            if len(m[rule.group]) >= rule.least
        ]
        want[i] = [(secrets.RULES[place].kind, a, b) for a, place, b in sorted(spans)]
    assert {r.doc_id: [tuple(s) for s in r.secrets] for r in found.collect()} == want
    assert [len(want[i]) for i in range(9)] == [2, 2, 2, 0, 0, 0, 0, 1, 0]
    assert secrets.find_secrets(docs.limit(0)).count() == 0


@pytest.mark.parametrize(
    "pattern, query",
    [
        ("abcd", [{b"abc", b"bcd"}]),
        ("(ABC|xyz)+1", [{b"abc"}, {b"xyz"}]),
        ("ab?cd", [{b"abc", b"bcd"}, {b"acd"}]),
        ("(abc)?[0-9]+", [set()]),
        ("a.bcd.e", [{b"bcd"}]),
    ],
)
def test_trigrams_that_every_match_holds(pattern, query):
    assert secrets.trigram_query(pattern) == frozenset(map(frozenset, query))


def test_span_lists(spark, tmp_path):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in queries.secret_spans(spark, str(tmp_path)).collect()}
    assert (rows[0].n_assign, rows[0].n_access, rows[0].n_hex) == (1, 1, 0)
    assert rows[0].spans == f"assign:0:24,access:30:{30 + len(KEY)}"
    assert rows[0].base_sha256 == hashlib.sha256(rows[0].spans.encode()).hexdigest()
    assert rows[7].spans == "private_key:0:31" and rows[7].base_sha256 == rows[10].base_sha256 == hashlib.sha256(b"").hexdigest()
