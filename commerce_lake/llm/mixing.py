"""Mix sources to target weights by fitting documents into word budgets.

Each source has a budget of words. Its documents are counted by exact length;
the budget is first filled evenly from all lengths, and a bounded-knapsack
programme over the remaining counts closes what is left. Which documents of a
length are taken is decided by a seeded hash, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
#: Copies of a document that the mix may take, at most.
COPIES = 2
#: Average documents' worth of words that is left to the exact programme.
SLACK = 20


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: Sequence[float], weights: Sequence[float] = WEIGHTS, share: float = SHARE) -> list[float]:
    """Words to take from each source, weights repeating over the sources in order.

    Together the targets hold ``share`` of all words. A target stops at ``COPIES``
    times its source's size and the excess goes to the others by weight.
    """
    sizes = np.asarray(sizes, float)
    weight = np.resize(np.asarray(weights, float), len(sizes))
    out, free = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    left = min(share, COPIES) * sizes.sum()
    while free.any():
        out[free] = left * weight[free] / weight[free].sum()
        full = free & (out >= COPIES * sizes)
        if not full.any():
            break
        out[full] = COPIES * sizes[full]
        left = max(0.0, left - out[full].sum())
        free &= ~full
    return out.tolist()


def fit(lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int) -> np.ndarray:
    """How many documents of each length to take so that their words come to ``budget``."""
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    # Python's integers: the products may exceed 64 bits
    taken = np.array([int(n) * budget // max(total, 1) for n in counts], np.int64)
    left = budget - int((lengths * taken).sum())
    slack = SLACK * total // max(1, int(counts.sum()))
    spare = np.flatnonzero((counts > taken) & (lengths > 0))
    spare = spare[np.random.default_rng(seed).permutation(len(spare))]
    whole = spare[np.cumsum(lengths[spare]) <= left - slack]
    taken[whole] += 1
    left -= int(lengths[whole].sum())

    # reachable[i]: bit s is set if the first i parts can hold s words
    reachable, parts, mask = [1], [], (1 << (left + 1)) - 1
    for i in spare:
        n, part = min(int(counts[i] - taken[i]), left // int(lengths[i])), 1
        while n > 0 and not reachable[-1] >> left & 1:
            part = min(part, n)
            parts.append((i, part))
            reachable.append((reachable[-1] | reachable[-1] << part * int(lengths[i])) & mask)
            n, part = n - part, 2 * part
    at = reachable[-1].bit_length() - 1
    for (i, part), before in zip(reversed(parts), reversed(reachable[:-1])):
        if not before >> at & 1:
            taken[i] += part
            at -= part * int(lengths[i])
    return taken


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    seed: int = 17,
    key: str = "doc_id",
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` to every row of ``docs``.

    ``docs`` has ``key``, ``source`` and either ``text`` or a ready ``size`` in words.
    ``taken`` is the number of words the mix takes from the document, repeats
    counted: 0, 1 or 2 times its size. Sources are ordered by code point, null last
    and as a source of its own. Rows that repeat a key within a source and length
    are taken or left together.

    One row per source reaches the driver, and the programme for one source sees
    one row per distinct length.
    """
    size = F.col("size") if "size" in docs.columns else word_count(F.col("text"))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 40))
    rows = docs.withColumns({"size": size, "mix_draw": draw})
    small = cut_lineage(rows.select("source", "size", "mix_draw"))
    counts = small.groupBy("source", "size").count()
    sources = small.groupBy("source").agg(F.sum("size").alias("total")).collect()
    sources.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode("utf-8")))
    goal = targets([r["total"] for r in sources], weights, share)
    plan = docs.sparkSession.createDataFrame(
        [(r["source"], i, int(r["total"]), t) for i, (r, t) in enumerate(zip(sources, goal))],
        "plan_source string, source_no int, source_size long, target double",
    )

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        lengths, number = group["size"].to_numpy(np.int64), group["count"].to_numpy(np.int64)
        target, whole = round(group["target"].iloc[0]), int(group["source_size"].iloc[0])
        base = int(target >= whole > 0)
        more = fit(lengths, number, target - base * whole, seed + int(group["source_no"].iloc[0]))
        return group[["source_no", "size"]].assign(base=base, more=more, count=number)

    chosen = cut_lineage(
        counts.join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
        .groupBy("source_no")
        .applyInPandas(choose, "source_no int, size long, base int, more long, count long")
    )

    # The draw of the last document taken of each length. A length may hold a large part of
    # all documents, so its draws are counted by range first and only one range is ranked.
    draws = small.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).select(
        "source_no", "size", "mix_draw", F.shiftright("mix_draw", 30).alias("span")
    )
    by_length = Window.partitionBy("source_no", "size").orderBy("span")
    spans = (
        draws.groupBy("source_no", "size", "span")
        .agg(F.count("*").alias("n"))
        .withColumn("upto", F.sum("n").over(by_length))
        .join(chosen, ["source_no", "size"])
        .where("more > upto - n AND more <= upto")
        .select("source_no", "size", "span", (F.col("more") - F.col("upto") + F.col("n")).alias("rank"))
    )
    ranked = Window.partitionBy("source_no", "size", "span").orderBy("mix_draw")
    last = (
        draws.join(spans, ["source_no", "size", "span"])
        .withColumn("nth", F.row_number().over(ranked))
        .where("nth = rank")
        .select("source_no", "size", F.col("mix_draw").alias("last_draw"))
    )
    decided = chosen.join(last, ["source_no", "size"], "left").select(
        F.col("source_no").alias("d_source"), F.col("size").alias("d_size"), "base", F.coalesce("last_draw", F.lit(-1)).alias("last_draw")
    )
    copies = F.col("base") + (F.col("mix_draw") <= F.col("last_draw")).cast("int")
    return (
        rows.join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
        .join(decided, (F.col("source_no") == F.col("d_source")) & (F.col("size") == F.col("d_size")))
        .withColumn("copies", copies)
        .withColumn("taken", F.col("size") * F.col("copies"))
        .drop("plan_source", "source_no", "d_source", "d_size", "base", "last_draw", "mix_draw")
    )
