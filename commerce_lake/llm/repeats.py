"""Find every window of text that occurs again, without comparing or moving all windows.

Texts are sequences of symbols (words or bytes). A repeated window of ``window``
symbols has the same *core* at the same place wherever it occurs: the run of
``core`` symbols inside it with the smallest hash. Only cores are counted over
the corpus, a small share of all positions. For a core that occurs again, its
surroundings - all windows around it - are compared by hash; where these agree,
all their windows repeat. Only surroundings that agree in part are cut out of
the texts and handed, in groups that fit in memory, to a suffix structure. Those of
a very frequent core are first dealt out by the symbols next to it; they are cut where
the texts are read, so that the texts themselves are shuffled only once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField

from .arrays import Texts, map_texts, mix, powers, prefix_hashes, quoted
from .storage import stored

#: Partly equal surroundings that one task sorts at a time, about; of one core, at most.
GROUP_CONTEXTS = 5_000
_PIECE = 1 << 20
#: Bits of the filter that tells cores seen once from the rest; always 32 MB at most.
FILTER_BITS = 28
#: Stands for a null key.
_NO_KEY = -(1 << 63)


class Spec(NamedTuple):
    window: int
    core: int

    @property
    def spread(self) -> int:
        """Symbols by which a window may extend beyond either side of its core."""
        return self.window - self.core


class Cores(NamedTuple):
    """Cores of consecutive texts: position of each, hash of it, and hash of its surroundings."""

    at: np.ndarray
    key: np.ndarray
    around: np.ndarray
    text: np.ndarray


def find_cores(symbols: np.ndarray, offsets: np.ndarray, spec: Spec) -> Cores:
    """The core of every window of every text; ``symbols`` are 64-bit values."""
    parts = []
    for lo in range(0, max(1, len(symbols) - spec.window + 1), _PIECE):
        # what lies around the first and last cores of a piece belongs to it as well
        start, stop = max(0, lo - spec.spread), min(len(symbols), lo + _PIECE + 2 * spec.window)
        values = symbols[start:stop]
        if len(values) < spec.window:
            break
        up, down = powers(len(values) + 1)
        sums = prefix_hashes(values, up)
        keys = mix((sums[spec.core :] - sums[: -spec.core]) * down[: len(sums) - spec.core])
        low = np.uint64((1 << 24) - 1)
        least, span, width = keys & ~low | np.arange(len(keys), dtype=np.uint64), 1, spec.spread + 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
        first = np.arange(lo - start, min(len(least), lo - start + _PIECE))
        text = np.searchsorted(offsets, first + start, "right") - 1
        inside = first + start + spec.window <= offsets[text + 1]
        at, text = (least[first[inside]] & low).astype(np.int64), text[inside]
        new = np.flatnonzero(np.diff(at, prepend=-1))
        at, text = at[new], text[new]
        left = np.maximum(at - spec.spread, offsets[text] - start)
        right = np.minimum(at + spec.window, offsets[text + 1] - start)
        around = mix((sums[right] - sums[left]) * down[left] + (at - left).astype(np.uint64))
        parts.append(Cores(at + start, keys[at], around, text))
    if not parts:
        empty = np.empty(0, np.int64)
        return Cores(empty, empty.astype(np.uint64), empty.astype(np.uint64), empty)
    out = Cores(*(np.concatenate(x) for x in zip(*parts)))
    once = np.flatnonzero(np.diff(out.at, prepend=-1))
    return Cores(*(x[once] for x in out))


def _filter_of(cores: DataFrame) -> np.ndarray:
    """Bits set for the leading bits of every core; its size does not depend on the data.

    A core without its bit is certainly not among ``cores``. In a larger corpus
    more bits are set and less is filtered, but nothing is lost.
    """
    place = F.shiftrightunsigned("core", 64 - FILTER_BITS)
    words = (
        cores.select(F.shiftright(place, 6).alias("word"), F.expr("shiftleft(1L, CAST(shiftrightunsigned(core, 36) & 63 AS INT))").alias("bits"))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .toArrow()
    )
    out = np.zeros(1 << FILTER_BITS - 6, np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out.view(np.uint64)


def _split(contexts: DataFrame, spread: int, earlier_only: bool) -> tuple[DataFrame, DataFrame]:
    """Deal out the surroundings of frequent cores by what equal windows share besides the core.

    Windows that start ``low`` to ``high`` symbols before a core all hold the last
    ``low`` symbols on its left and the first ``spread - high`` on its right, so only
    surroundings that agree in these need to meet. The range is halved until at most
    ``GROUP_CONTEXTS`` surroundings agree. Where it is down to one window, all that
    agree hold the same one, and their number and smallest id decide.

    Returns the surroundings, each under a core of its own for what it shares, and
    (id, around, first, last) ranges of the windows decided here.
    """
    rows, width = contexts.withColumns({"low": F.lit(0), "high": F.lit(spread)}), spread + 1
    few, decided = [], []
    while True:
        sizes = rows.groupBy("core").agg(F.count("*").alias("n"), F.min("id").alias("least"))
        # at most one core in GROUP_CONTEXTS rows
        many = stored(sizes.where(F.col("n") > GROUP_CONTEXTS))
        rest = rows.join(F.broadcast(many), "core", "left_anti").select(contexts.columns)
        few.append(stored(rest.join(sizes.where("n > 1"), "core", "left_semi")))
        frequent = rows.join(F.broadcast(many), "core")
        start = -F.col("low").cast("long")
        equal = frequent.where("low = high").where("id > least" if earlier_only else "true")
        decided.append(equal.select("id", "around", start.alias("first"), start.alias("last")))
        if width == 1 or many.isEmpty():
            break
        width = (width + 1) // 2
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        halves = F.array(
            F.struct(F.col("low").alias("low"), middle.alias("high")), F.struct((middle + 1).alias("low"), F.col("high").alias("high"))
        )
        # symbols have 8 bytes
        low, high = 8 * F.col("half.low"), 8 * F.col("half.high")
        shared = [F.substring("left", -low, low), F.substring("right", F.lit(1), 8 * spread - high)]
        rows = stored(
            frequent.where("low < high")
            .withColumn("half", F.explode(halves))
            .where((F.length("left") >= low) & (F.length("right") >= 8 * spread - high))
            .select(
                "id",
                F.xxhash64("core", "half.low", "half.high", *shared).alias("core"),
                "around",
                F.substring("left", -high, high).alias("left"),
                F.substring("right", F.lit(1), 8 * spread - low).alias("right"),
                "half.low",
                "half.high",
            )
        )
    return reduce(DataFrame.unionByName, few), reduce(DataFrame.unionByName, decided)


def remove_repeats(
    docs: DataFrame,
    spec: Spec,
    symbols_of: Callable[[Texts], tuple[np.ndarray, np.ndarray, object]],
    digest: Callable[[Texts, object, np.ndarray], list],
    fields: list[StructField],
    sort_group: Callable[..., list[tuple[int, int, int]]],
    earlier_only: bool,
    key: str,
    text: str,
) -> DataFrame:
    """One row per document with its key and ``fields``, which ``digest`` makes from the covered symbols.

    ``symbols_of`` turns texts into symbols, the texts' offsets among them, and
    anything that ``digest`` needs. ``sort_group`` gets partly equal surroundings
    of the same cores and returns (row, first, last) ranges of repeated window
    starts, relative to the core. With ``earlier_only`` a window counts as
    repeated where it also starts in a document with a smaller key; else where it
    starts anywhere else.
    """
    # a key that can't be null lets both joins with the texts share one shuffle
    known = F.coalesce(quoted(key).cast("long"), F.lit(_NO_KEY))
    source = docs.select(known.alias("id"), quoted(text).alias("text"))
    longs = [StructField("core", LongType()), StructField("around", LongType())]

    def cores(wanted: np.ndarray | None) -> DataFrame:
        def compute(texts: Texts) -> dict:
            symbols, offsets, _ = symbols_of(texts)
            found = find_cores(symbols, offsets, spec)
            if wanted is not None:
                place = found.key >> np.uint64(64 - FILTER_BITS)
                some = wanted[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) > 0
                found = Cores(*(x[some] for x in found))
            return {"rows": found.text, "columns": [found.key.view(np.int64), found.around.view(np.int64)]}

        return map_texts(source, "text", compute, longs, ["id"])

    again = cores(None).groupBy("core").count().where("count > 1")
    repeated = stored(cores(_filter_of(again)))
    around = stored(repeated.groupBy("core", "around").agg(F.count("*").alias("n"), F.min("id").alias("first_id")))
    variants = around.groupBy("core").count()
    # at most one core in GROUP_CONTEXTS surroundings
    frequent = variants.where(F.col("count") > GROUP_CONTEXTS).select("core").toArrow()["core"].to_numpy()
    partly = variants.where(F.col("count").between(2, GROUP_CONTEXTS)).select("core", F.lit(True).alias("partly"))
    whole = (F.col("first_id") < F.col("id")) if earlier_only else (F.col("n") > 1)
    # What only partly equals others is cut out of the first document that has it.
    opened = F.coalesce(F.col("partly") & (F.col("first_id") == F.col("id")), F.lit(False))
    replies = stored(
        repeated.join(around.join(partly, "core", "left").where("n > 1 OR partly"), ["core", "around"])
        .withColumns({"whole": whole, "opened": opened})
        .where("whole OR opened")
        .groupBy("id")
        .agg(
            F.collect_set(F.when(F.col("whole"), F.col("around"))).alias("whole"),
            F.collect_set(F.when(F.col("opened"), F.col("around"))).alias("opened"),
        )
    )
    n_opened = replies.agg(F.sum(F.size("opened"))).first()[0] or 0

    def covered(found: Cores | None, text_ranges: np.ndarray, n: int, replies: np.ndarray) -> np.ndarray:
        """Symbols inside repeated windows; ``replies`` has (text, around, first, last) rows."""
        edge = np.zeros(n + 1, np.int64)
        if len(replies):
            order = np.lexsort((found.around.view(np.int64), found.text))
            pairs = np.stack([found.text, found.around.view(np.int64)], 1)[order]
            # both sides numbered alike, so that equal (text, around) pairs meet
            both, number = np.unique(np.concatenate([pairs, replies[:, :2]]), axis=0, return_inverse=True)
            mine, theirs = number.reshape(-1)[: len(pairs)], number.reshape(-1)[len(pairs) :]
            lo, hi = np.searchsorted(mine, theirs), np.searchsorted(mine, theirs, "right")
            count = hi - lo
            which = np.repeat(lo, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            at, t = found.at[order][which], found.text[order][which]
            first = np.maximum(at + np.repeat(replies[:, 2], count), text_ranges[t])
            last = np.minimum(at + np.repeat(replies[:, 3], count), text_ranges[t + 1] - spec.window)
            good = first <= last
            np.add.at(edge, first[good], 1)
            np.add.at(edge, last[good] + spec.window, -1)
        return np.cumsum(edge[:-1]) > 0

    def rows_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Text number and value of all entries of an array column, nulls as empty."""
        column = column.fill_null([]) if column.null_count else column
        lengths = np.diff(column.offsets.to_numpy())
        return np.repeat(np.arange(len(column)), lengths), column.flatten()

    def context(symbols: np.ndarray, offsets: np.ndarray, found: Cores, i: int) -> tuple[int, int, bytes, bytes]:
        """Core i, the hash of its surroundings, and the symbols on its left and right."""
        t, at = int(found.text[i]), int(found.at[i])
        left = symbols[max(at - spec.spread, offsets[t]) : at]
        right = symbols[at + spec.core : min(at + spec.window, offsets[t + 1])]
        return int(found.key[i].view(np.int64)), int(found.around[i].view(np.int64)), left.tobytes(), right.tobytes()

    def cut_contexts(texts: Texts, opened: pa.Array) -> dict:
        symbols, offsets, _ = symbols_of(texts)
        found, (text, value) = find_cores(symbols, offsets, spec), rows_of(opened)
        wanted = set(zip(text.tolist(), value.to_pylist()))
        surroundings = found.around.view(np.int64)
        rows, columns = [], []
        for i in np.flatnonzero(np.isin(surroundings, value.to_numpy())).tolist():
            t, a = int(found.text[i]), int(surroundings[i])
            if (t, a) in wanted:
                wanted.discard((t, a))
                rows.append(t)
                columns.append(context(symbols, offsets, found, i))
        return {"rows": rows, "columns": list(zip(*columns)) if columns else [[]] * 4}

    def cut_frequent(texts: Texts, ids: pa.Array) -> dict:
        symbols, offsets, _ = symbols_of(texts)
        found = find_cores(symbols, offsets, spec)
        found = Cores(*(x[np.isin(found.key.view(np.int64), frequent)] for x in found))
        # of equal surroundings, those with the smallest id
        order = np.lexsort((ids.to_numpy()[found.text], found.around, found.key))
        key, around = found.key[order], found.around[order]
        first = order[np.concatenate([[True], (key[1:] != key[:-1]) | (around[1:] != around[:-1])])] if len(order) else order
        columns = [context(symbols, offsets, found, i) for i in first.tolist()]
        return {"rows": found.text[first], "columns": list(zip(*columns)) if columns else [[]] * 4}

    def resolve(table: pa.Table) -> pa.Table:
        ids, core = table["id"].to_numpy(), table["core"].to_numpy()
        found = sort_group(spec, ids, core, table["left"].to_pylist(), table["right"].to_pylist())
        row, first, last = np.array(found, np.int64).reshape(-1, 3).T
        return pa.table({"id": ids[row], "around": table["around"].to_numpy()[row], "first": first, "last": last})

    sides = [StructField("left", BinaryType()), StructField("right", BinaryType())]
    opened_texts = source.join(replies.where(F.size("opened") > 0).select("id", "opened"), "id")
    contexts, decided = map_texts(opened_texts, "text", cut_contexts, [*longs, *sides], ["id"], ["opened"]), None
    if len(frequent):
        many = map_texts(source, "text", cut_frequent, [*longs, *sides], ["id"], ["id"]).groupBy("core", "around")
        many = many.agg(F.min("id").alias("id"), F.first("left").alias("left"), F.first("right").alias("right"))
        dealt, decided = _split(stored(many), spec.spread, earlier_only)
        contexts = contexts.unionByName(dealt)
        n_opened += dealt.count()
    ranges = (
        contexts.withColumn("part", F.pmod("core", F.lit(max(1, n_opened // GROUP_CONTEXTS))))
        .groupBy("part")
        .applyInArrow(resolve, "id long, around long, first long, last long")
    )
    solved = (
        (ranges.union(decided) if decided else ranges)
        .groupBy("id")
        .agg(F.collect_list(F.struct("around", "first", "last")).alias("solved"))
    )

    def finish(texts: Texts, whole: pa.Array, solved: pa.Array) -> list:
        symbols, offsets, more = symbols_of(texts)
        text, value = rows_of(whole)
        full = np.stack([text, value.to_numpy(), np.full(len(text), -spec.spread), np.zeros(len(text), np.int64)], 1)
        text, value = rows_of(solved)
        part = np.stack([text, *(value.field(i).to_numpy() for i in range(3))], 1)
        ranges = np.concatenate([full, part])
        found = find_cores(symbols, offsets, spec) if len(ranges) else None
        return digest(texts, more, covered(found, offsets, len(symbols), ranges))

    verdicts = replies.select("id", "whole").join(solved, "id", "full")
    out = map_texts(source.join(verdicts, "id", "left"), "text", finish, fields, ["id"], ["whole", "solved"])
    return out.withColumn("id", F.when(F.col("id") != _NO_KEY, F.col("id"))).withColumnRenamed("id", key)
