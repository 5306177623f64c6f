"""Group the spelling variants of words: each word's likely intended form.

Two words are near if one inserted, deleted or replaced character turns one into the
other. That holds exactly if their common prefix and common suffix together reach the
longer length minus one, so one of the two covers half of the longer word. Words are
filed under their halves, and within a file the characters of many words at a time,
padded to a matrix, are compared with those of many others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from .arrays import LOWER, Texts, latin_letters, map_texts, words_of
from .storage import stored

#: A file with more words is cut into blocks of about this size, and pairs of blocks are compared on their own.
BLOCK_WORDS = 8192
#: Words of one side of a matrix comparison.
TILE = 256
_FILE = ["length", "side", "half", "low_block", "high_block"]


def count_words(docs: DataFrame, text: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n): runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case, and their number."""

    def compute(texts: Texts) -> dict:
        words = words_of(texts, latin_letters, lower=True)
        wide = np.concatenate([[0], np.cumsum(texts.data == 0xC3)])
        letters = words.end - words.start - (wide[words.end] - wide[words.start])
        long = np.flatnonzero(letters >= min_length)
        _, first, n = np.unique(words.hash[long], return_index=True, return_counts=True)
        data, at = LOWER[texts.data].tobytes(), long[first]
        found = [data[a:b] for a, b in zip(words.start[at].tolist(), words.end[at].tolist())]
        return {"rows": np.zeros(len(n), np.int64), "columns": [pa.array(found, pa.binary()).cast(pa.string()), n]}

    found = map_texts(docs, text, compute, [StructField("word", StringType()), StructField("n", LongType())], keep=[])
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _filed(words: DataFrame) -> DataFrame:
    """Each word under its first and last half, once as the longer word of a pair and once as the shorter one."""
    length = F.length("word")
    filed = (
        words.select("word", "n", F.explode(F.array(length, length + 1)).alias("length"))
        .withColumn("size", F.floor(F.col("length") / 2).cast("int"))
        .select("word", "n", "length", F.posexplode(F.array(F.expr("left(word, size)"), F.expr("right(word, size)"))).alias("side", "half"))
    )
    files = ["length", "side", "half"]
    large = filed.groupBy(*files).agg(F.ceil(F.count("*") / BLOCK_WORDS).alias("blocks")).where("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1))
    return (
        filed.join(large, files, "left")
        .withColumn("block", F.pmod(F.xxhash64("word"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select("word", "n", *files, "block", F.least("block", "other").alias("low_block"), F.greatest("block", "other").alias("high_block"))
    )


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of every row of ``a`` with every row of ``b``."""
    same = np.ones((len(a), len(b)), bool)
    out = np.zeros(same.shape, np.min_scalar_type(2 * a.shape[1]))
    for x, y in zip(a.T, b.T):
        same &= x[:, None] == y
        if not same.any():
            break
        out += same
    return out


def _near_pairs(words: list[bytes], length: int, side: np.ndarray, file: np.ndarray, across: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Pairs (i, j), i < j, of near words whose longer one has ``length`` characters; rows of a file are neighbours."""
    ahead = np.array(words, f"S{length}").view(np.uint8).reshape(-1, length)
    back = np.array([w[::-1] for w in words], f"S{length}").view(np.uint8).reshape(-1, length)
    longest = ahead[:, -1] > 0
    end = np.searchsorted(file, file, "right")
    found = [np.empty((0, 2), np.int64)]
    for a in range(0, len(words), TILE):
        b = min(a + TILE, len(words))
        rows, others = slice(a, b), slice(a, int(end[b - 1]))
        prefix, suffix = _shared(ahead[rows], ahead[others]), _shared(back[rows], back[others])
        i, j = np.nonzero(prefix + suffix >= length - 1)
        # what shares the first half is found under it, and not again under the last half
        new = (i < j) & ((side[a + i] == 0) | (prefix[i, j] < length // 2))
        i, j = a + i[new], a + j[new]
        right = (file[i] == file[j]) & (longest[i] | longest[j]) & (~across[i] | (block[i] != block[j]))
        found.append(np.stack([i[right], j[right]], 1))
    return np.concatenate(found)


def _compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """For the words of whole files: number of near words and the commonest of them."""
    lengths = rows["length"].to_numpy()
    cuts = np.flatnonzero(np.diff(lengths, prepend=-1, append=-1))
    for a, b in zip(cuts, cuts[1:]):
        part = rows.slice(a, b - a)
        words = [w.encode("latin-1") for w in part["word"].to_pylist()]
        n, side, block, low, high = (part[c].to_numpy() for c in ("n", "side", "block", "low_block", "high_block"))
        half = part["half"].combine_chunks().dictionary_encode().indices.to_numpy()
        changed = [np.diff(x, prepend=x[:1]) != 0 for x in (side, half, low, high)]
        pairs = _near_pairs(words, int(lengths[a]), side, np.cumsum(np.any(changed, 0)), low != high, block)
        if not len(pairs):
            continue
        word, near = np.concatenate([pairs, pairs[:, ::-1]]).T
        spelling = np.argsort(np.argsort(np.array(words)))
        order = np.lexsort([spelling[near], -n[near], word])
        word, near = word[order], near[order]
        at, first, count = np.unique(word, return_index=True, return_counts=True)
        text, best = part["word"].combine_chunks(), near[first]
        yield pa.RecordBatch.from_arrays(
            [text.take(pa.array(at)), pa.array(count, pa.int64()), text.take(pa.array(best)), pa.array(n[best])],
            ["word", "n_near", "near", "near_n"],
        )


def _compare_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows come in batches; a file that goes on in the next batch waits for its rest."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = batch.slice(batch.num_rows - 1)
        same = np.all([np.asarray(batch[c].to_numpy(zero_copy_only=False) == last[c][0].as_py()) for c in _FILE], 0)
        rest = int(np.argmax(same))
        if rest or (waiting and any(waiting[-1][c][-1] != last[c][0] for c in _FILE)):
            yield from _compare(pa.Table.from_batches([*waiting, batch.slice(0, rest)]))
            waiting = []
        waiting.append(batch.slice(rest))
    if waiting:
        yield from _compare(pa.Table.from_batches(waiting))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near, near_n) for every word with a near one: their number and the commonest of them.

    ``words`` has distinct words of Latin-1 letters and their number ``n``. Ties go to the
    first word in code-point order.
    """
    filed = _filed(words)
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_files = filed.repartition(tasks, *_FILE).sortWithinPartitions(*_FILE)
    found = sorted_files.mapInArrow(_compare_files, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    return (
        found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
        .select("word", "n_near", "best.near", (-F.col("best.less")).alias("near_n"))
    )


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last form that is reached from each word; every round doubles the steps taken."""
    reached = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        reached = stored(reached.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.isnotnull("further").alias("moved")))
        if reached.where("moved").isEmpty():
            return reached.select("word", "root")


def spelling_variants(docs: DataFrame, text: str = "text", min_length: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of at least ``min_length`` letters and ``min_count`` uses.

    ``form`` is the near word that is used most, provided that it is used at least ``times``
    as often as the word itself, else null; ``form_n`` is its number of uses. ``root`` is
    where following the forms ends, which is the word itself if it has no form. ``times``
    must exceed 1, so that forms never lead in a circle. Only texts matter: null and empty
    ones hold no words, repeated rows count again, and other columns are ignored.
    """
    words = stored(count_words(docs, text, min_length, min_count))
    near = words.join(near_words(words), "word", "left")
    is_form = F.col("near_n") >= times * F.col("n")
    forms = stored(
        near.select(
            "word", F.when(is_form, F.col("near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near_n")).alias("form_n"),
        )
    )
    roots = _roots(forms.where("form IS NOT NULL"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
