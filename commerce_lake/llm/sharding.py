"""Shards of near-equal size from sampled splitters.

Rows have an order that keeps equal texts together. A sample of keys, drawn in
proportion to row sizes, gives quantile boundaries that cut this order into many
small ranges; ranges that turn out overfull are sampled and cut again. Whole
ranges are then dealt, in order, to the shards.
"""

from __future__ import annotations

from bisect import bisect_right
from heapq import heappop, heappush

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges for each shard, and keys sampled for each range.
RANGES = 128
SAMPLE = 16
#: A range this many times the intended size is cut again.
OVERFULL = 1.5
_LOWEST = -(1 << 63)

Key = tuple[int, int]


def _longs(values: list[int]) -> Column:
    """A constant array, however many values it has."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _range_of(splitters: list[Key]) -> Column:
    """Number of the range that holds a row, by binary search in the sorted splitters."""
    width = 1 << len(splitters).bit_length()
    # beyond the last splitter F.get gives null, which counts as not reached
    parts = [_longs([s[i] for s in splitters]) for i in (0, 1)]
    steps = F.lit([width >> i for i in range(1, width.bit_length())] or [0])

    def step(at: Column, by: Column) -> Column:
        high, low = (F.get(p, at + by - 1) for p in parts)
        reached = (F.col("group_key") > high) | ((F.col("group_key") == high) & (F.col("row_key") >= low))
        return F.when(reached, at + by).otherwise(at)

    return F.aggregate(steps, F.lit(0), step) if splitters else F.lit(0)


def _sampled(rows: DataFrame, size: float, keys: int) -> list[tuple[Key, float]]:
    """About ``keys`` keys of ``rows``, which hold ``size`` in all, each with the size it stands for."""
    step = max(size / keys, 1.0)
    draw = F.pmod(F.xxhash64("row_key", "group_key", F.lit("draw")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    picked = rows.where(draw * step < F.col("row_size")).select("group_key", "row_key", "row_size").collect()
    return sorted(((r["group_key"], r["row_key"]), max(r["row_size"], step)) for r in picked)


def _cuts(sample: list[tuple[Key, float]], width: float, above: Key | None) -> list[Key]:
    """A splitter after every ``width`` of sampled size.

    Splitters fall between texts, and inside a text's copies only where these
    alone fill the range.
    """
    out, filled = [], 0.0
    for key, size in sample:
        if filled >= width:
            cut = (key[0], _LOWEST)
            if above is not None and cut <= above:
                cut = key
            if above is None or cut > above:
                out.append(cut)
                above, filled = cut, 0.0
        filled += size
    return out


def _deal(splitters: list[Key], sizes: list[int], shards: int) -> list[int]:
    """Shard of each range: the largest go first, each to the emptiest shard.

    Ranges that hold one text's copies go together, unless they fill more than a shard.
    """
    units: list[list[int]] = [[0]]
    for k, (_, row_key) in enumerate(splitters, 1):
        if row_key > _LOWEST:  # this splitter falls between copies
            units[-1].append(k)
        else:
            units.append([k])
    share = sum(sizes) / shards
    parts = [p for u in units for p in ([u] if sum(sizes[k] for k in u) <= share else [[k] for k in u])]
    out, filled = [0] * len(sizes), [(0, shard) for shard in range(shards)]
    for part in sorted(parts, key=lambda p: -sum(sizes[k] for k in p)):
        size, shard = heappop(filled)
        heappush(filled, (size + sum(sizes[k] for k in part), shard))
        for k in part:
            out[k] = shard
    return out


def assign_shards(rows: DataFrame, shards: int, size: Column, group: Column, row: Column) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    ``size`` is each row's positive size; ``group`` is a value that equal texts
    share and ``row`` tells rows of a group apart; both may be null. A group that fits
    in a shard stays together, as do rows that agree in both. The shards' sizes differ by
    about one part in ``RANGES``, or by one row or group where single ones are larger.

    The driver sees the sampled keys and one row per range, never more than a
    fixed number for each shard. ``rows`` is read several times, so pass a table
    that is stored, not one that is costly to compute.
    """
    keyed = rows.withColumns(
        {"group_key": F.xxhash64(group), "row_key": F.xxhash64(row, group), "row_size": size.cast("long")}
    )
    total = keyed.agg(F.sum("row_size")).first()[0] or 0
    width = total / (shards * RANGES)
    splitters = _cuts(_sampled(keyed, total, shards * RANGES * SAMPLE), width, None) if total else []
    while True:
        ranged = keyed.withColumn("range_no", _range_of(splitters))
        sizes = {
            r["range_no"]: r
            for r in ranged.groupBy("range_no")
            .agg(F.sum("row_size").alias("size"), F.count("*").alias("n"), F.max("row_size").alias("largest"))
            .collect()
        }
        over = [k for k, r in sizes.items() if r["size"] > OVERFULL * width and r["size"] > r["largest"]]
        if not over:
            break
        size_over = sum(sizes[k]["size"] for k in over)
        again = _sampled(ranged.where(F.col("range_no").isin(over)), size_over, max(len(over), int(size_over / width)) * SAMPLE)
        found: dict[int, list] = {k: [] for k in over}
        bounds = [None, *splitters]
        for key, weight in again:
            found[bisect_right(splitters, key)].append((key, weight))
        new = [cut for k in over for cut in _cuts(found[k], width, bounds[k])]
        if not new:
            break
        splitters = sorted({*splitters, *new})
    held = [sizes.get(k) for k in range(len(splitters) + 1)]
    shard_of = _deal(splitters, [r["size"] if r else 0 for r in held], shards)
    first_slot, filled = [], [0] * shards
    for shard, r in zip(shard_of, held):
        first_slot.append(filled[shard])
        filled[shard] += r["n"] if r else 0
    nth = F.row_number().over(Window.partitionBy("range_no").orderBy("group_key", "row_key"))
    return (
        ranged.withColumn("nth", nth)
        .withColumn("shard", F.get(_longs(shard_of), F.col("range_no")).cast("int"))
        .withColumn("slot", F.get(_longs(first_slot), F.col("range_no")) + F.col("nth") - 1)
        .drop("range_no", "group_key", "row_key", "row_size", "nth")
    )
