"""Near-duplicate documents by SetSketch registers.

A document is its set of word shingles. Every register of a sketch keeps the
minimum of one hash over the set, rounded down on an exponential scale, so equal
registers are likely between similar sets and sketches of parts can be merged by
maximum. Documents that agree on a band of registers are candidates; the
likelihood of the registers of two candidates says whether they can be similar
enough, and the full sets decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from ..session import cut_lineage
from .arrays import SPACED_BYTES, Texts, grams, map_texts, mix, quoted, words_of
from .components import connected_components

BANDS, BAND_SIZE = 28, 5
REGISTERS = BANDS * BAND_SIZE
#: Spacing of register values: each step is a minimum smaller by this factor.
BASE = 1.05
#: Largest minimum that is told apart is BASE ** ORIGIN.
ORIGIN = 64
#: Estimates this far below the threshold are still verified: four standard errors.
MARGIN = 0.12
#: Shingles that one task compares at a time.
BLOCK_SHINGLES = 1 << 20
#: Blocks of one group of candidates that are compared pair by pair.
FEW_BLOCKS = 6

_FACTORS = np.random.default_rng(23).integers(0, 1 << 31, REGISTERS, dtype=np.uint32) * 2 + 1


def shingle_sets(texts: Texts, size: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles; a shorter text is one shingle."""
    words = words_of(texts, SPACED_BYTES, lower=True)
    shingles, out = grams(words.hash, size), []
    for a, b in zip(words.offsets, words.offsets[1:]):
        found = shingles[a : b - size + 1] if b - a >= size else grams(words.hash[a:b], b - a) if b > a else shingles[:0]
        found = np.sort(found)
        out.append(found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found)
    return out


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers per non-empty set."""
    sizes = np.array([len(s) for s in sets])
    if not len(sizes):
        return np.zeros((0, REGISTERS), np.uint16)
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum(sizes) - sizes
    least = np.stack([np.minimum.reduceat(values * f, starts) for f in _FACTORS], 1)
    exponential = -np.log1p(-(least + 0.5) / 2**32)
    return np.maximum(0, np.floor(ORIGIN - np.log(exponential) / np.log(BASE))).astype(np.uint16)


def _sketch(texts: Texts, shingle: int) -> list:
    sets = shingle_sets(texts, shingle)
    sizes = np.array([len(s) for s in sets])
    some = np.flatnonzero(sizes)
    kept = registers([sets[i] for i in some]).astype(np.uint64).reshape(-1, BANDS, BAND_SIZE)
    keys = np.full((len(some), BANDS), 1, np.uint64) * np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(BAND_SIZE):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + kept[:, :, i])
    bands: list = [[] for _ in sets]
    for i, row in zip(some, keys.view(np.int64)):
        bands[i] = row
    # two independent sums identify a set
    first = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64)
    second = np.array([mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64) for s in sets], np.uint64)
    return [sizes, first.view(np.int64), second.view(np.int64), bands]


def similar(counts: np.ndarray, size: int, sizes: np.ndarray, at: float) -> np.ndarray:
    """Whether the likeliest Jaccard similarity of a set to others reaches ``at``.

    ``counts`` holds, for each other set, how many of its registers are smaller,
    larger and equal. The log likelihood is concave in the similarity, so its
    maximum lies at or above ``at`` just if its slope there is not negative.
    """
    u = size / (size + sizes)
    v = 1 - u
    c, log = (BASE - 1) / BASE, np.log(BASE)
    x, y = np.maximum(u - v * at, 1e-9), np.maximum(v - u * at, 1e-9)
    p, q = -np.log1p(-x * c) / log, -np.log1p(-y * c) / log  # chances of a larger and of a smaller register
    dp, dq = v * c / (1 - x * c) / log, u * c / (1 - y * c) / log
    less, more, equal = counts
    return equal * (dp + dq) / np.maximum(1 - p - q, 1e-9) >= less * dp / p + more * dq / q


def link_sets(
    sets: list[np.ndarray], rows: np.ndarray, percent: int, known: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Group number of each set after linking all with ``percent`` similarity, and how many looked similar.

    A pair is compared in full unless its sets are already in one group. Groups that
    are ``known`` from earlier links are given as the place of one member for each set.
    """
    sizes = np.array([len(s) for s in sets])
    group = np.arange(len(sets)) if known is None else known.copy()
    degree = np.zeros(len(sets), np.int64)
    for i in range(1, len(sets)):
        fits = 100 * np.minimum(sizes[:i], sizes[i]) >= percent * np.maximum(sizes[:i], sizes[i])
        near = np.flatnonzero(fits if known is None else fits & (group[:i] != group[i]))
        if not len(near):
            continue
        less, equal = (rows[near] < rows[i]).sum(1), (rows[near] == rows[i]).sum(1)
        looks = similar((less, REGISTERS - less - equal, equal), sizes[i], sizes[near], percent / 100 - MARGIN)
        near = near[looks][np.argsort(-equal[looks], kind="stable")]
        degree[near] += 1
        degree[i] += len(near)
        step = 4
        while len(near := near[group[near] != group[i]]):
            some, near = near[:step], near[step:]
            step *= 4
            other = np.concatenate([sets[j] for j in some])
            place = np.minimum(np.searchsorted(sets[i], other), sizes[i] - 1)
            shared = np.add.reduceat(sets[i][place] == other, np.cumsum(sizes[some]) - sizes[some], dtype=np.int64)
            for j in some[100 * shared >= percent * (sizes[some] + sizes[i] - shared)]:
                if group[j] != group[i]:
                    low, high = sorted((group[i], group[j]))
                    group[group == high] = low
    return group, degree


def _by_id(table: pa.Table) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Order of the rows by id, and their sets and registers in that order."""
    order = np.argsort(table["id"].to_numpy())
    data, kept = table["shingles"].to_pylist(), table["registers"].to_pylist()
    sets = [np.frombuffer(data[i], np.uint64) for i in order]
    return order, sets, np.frombuffer(b"".join(kept[i] for i in order), np.uint16).reshape(-1, REGISTERS)


def _links(percent: int):
    schema = "id long, linked long, passed boolean"

    def compare(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        order, sets, rows = _by_id(table)
        group, degree = link_sets(sets, rows, percent)
        # of each group, a quarter stands for all when it is compared with other blocks
        rank = np.lexsort((-degree, group))
        first = np.searchsorted(group[rank], group)
        nth = np.empty(len(rank), np.int64)
        nth[rank] = np.arange(len(rank))
        size = np.bincount(group, minlength=len(group))[group]
        ids = ids[order]
        return pa.table({"id": ids, "linked": ids[group], "passed": 4 * (nth - first) < size})

    return compare, schema


def _links_between_groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(id, linked) for similar sets that share a band but not yet a group.

    ``members`` has id, n_shingles, band and the group found so far. The largest group of
    a band is never compared with itself, so a band full of copies costs little more
    than its strays.
    """
    sizes = members.groupBy("band", "group").agg(F.sum("n_shingles").alias("n"))
    bands = cut_lineage(
        sizes.groupBy("band")
        .agg(F.max(F.struct("n", "group")).alias("main"), F.sum("n").alias("n"), F.count("*").alias("groups"))
        .where("groups > 1")
        .select(
            "band",
            F.col("main.group").alias("main"),
            F.ceil((F.col("n") - F.col("main.n")) / BLOCK_SHINGLES).alias("strays"),
            F.ceil(F.col("main.n") / BLOCK_SHINGLES).alias("blocks"),
        )
    )
    in_main, spread = F.col("group") == F.col("main"), F.xxhash64("id")
    # blocks of strays come first; they meet each other and the blocks of the largest group
    block = F.when(in_main, F.col("strays") + F.pmod(spread, "blocks")).otherwise(F.pmod(spread, "strays"))
    last = F.when(in_main, F.col("strays")).otherwise(F.col("strays") + F.col("blocks")) - 1
    paired = (
        members.join(bands, "band")
        .select("id", "group", "band", block.alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("other"))
        .select("id", "group", "band", F.least("block", "other").alias("low_block"), F.greatest("block", "other").alias("high_block"))
    )

    def compare(table: pa.Table) -> pa.Table:
        order, found, rows = _by_id(table)
        ids = table["id"].to_numpy()[order]
        _, first, nth = np.unique(table["group"].to_numpy()[order], return_index=True, return_inverse=True)
        group, _ = link_sets(found, rows, percent, known=first[nth])
        new = group != first[nth]
        return pa.table({"id": ids[new], "linked": ids[group[new]]})

    return (
        paired.join(sets.select("id", "shingles", "registers"), "id")
        .groupBy("band", "low_block", "high_block")
        .applyInArrow(compare, "id long, linked long")
    )


def near_duplicates(
    docs: DataFrame, percent: int = 80, shingle: int = 5, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(key, n_shingles, component_id, kept) for every row of ``docs``.

    Documents whose sets of ``shingle``-word shingles have a Jaccard similarity of at least ``percent``
    are linked; ``component_id`` is the smallest key that links lead to and
    ``kept`` marks the document that has it. Empty and null texts have no shingles
    and link with nothing. ``key`` is an integer; rows that repeat a key should
    repeat its text.

    Copies of one set are folded into one before anything is compared. Groups of
    candidates too large for one task are compared in blocks, all pairs of
    blocks where they are few. Where there are more, each block first links its
    own documents and then sends on a quarter of each of its groups; at the end
    documents that share a band are compared wherever their groups still differ,
    so no link is lost.
    """
    source = docs.select(quoted(key).cast("long").alias("id"), quoted(text).alias("text"))
    fields = [StructField(n, LongType()) for n in ("n_shingles", "set_a", "set_b")]
    fields.append(StructField("bands", ArrayType(LongType())))
    sketches = cut_lineage(map_texts(source, "text", lambda t: _sketch(t, shingle), fields, ["id"]))
    distinct = cut_lineage(
        sketches.where("n_shingles > 0")
        .groupBy("set_a", "set_b")
        .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    )
    keys = distinct.select("id", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    candidates = connected_components(keys.join(shared, "band").where("id > first").select("id", "first"))
    candidates = candidates.join(distinct.select(F.col("id").alias("node"), "n_shingles"), "node")

    def full_sets(texts: Texts) -> list:
        sets = shingle_sets(texts, shingle)
        return [[s.tobytes() for s in sets], [r.tobytes() for r in registers(sets)]]

    binary = [StructField("shingles", BinaryType()), StructField("registers", BinaryType())]
    sets = left = cut_lineage(
        map_texts(
            source.join(candidates.withColumnRenamed("node", "id"), "id"), "text", full_sets, binary, ["id", "component", "n_shingles"]
        )
    )
    compare, schema = _links(percent)
    links = thinned = None
    while True:
        blocks = left.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
        blocked = left.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        most = blocks.agg(F.max("blocks")).first()[0] or 0
        if most <= FEW_BLOCKS:
            # every block meets every other block of its group, and itself, once
            paired = blocked.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
                "*", F.least("block", "other").alias("low_block"), F.greatest("block", "other").alias("high_block")
            )
            found = paired.groupBy("component", "low_block", "high_block").applyInArrow(compare, schema)
            links = found if links is None else links.union(found)
            break
        if thinned is None:
            thinned = blocked.where("blocks > 1").select("id", "n_shingles")
        found = cut_lineage(blocked.groupBy("component", "block").applyInArrow(compare, schema))
        links = found if links is None else links.union(found)
        passed = left.join(found.where("passed").select("id"), "id")
        if passed.count() > 0.9 * left.count():
            break
        left = cut_lineage(passed)
    links = links.select("id", "linked")
    linked = connected_components(links)
    if thinned is not None:
        so_far = linked.select(F.col("node").alias("id"), F.col("component").alias("group"))
        members = thinned.join(keys, "id").join(so_far, "id", "left").withColumn("group", F.coalesce("group", "id"))
        between = _links_between_groups(cut_lineage(members), sets, percent)
        linked = connected_components(so_far.select("id", F.col("group").alias("linked")).union(between))
    groups = distinct.join(linked.withColumnRenamed("node", "id"), "id", "left").select(
        "set_a", "set_b", F.coalesce("component", "id").alias("component_id")
    )
    return (
        sketches.join(groups, ["set_a", "set_b"], "left")
        .withColumn("component_id", F.coalesce("component_id", "id"))
        .select(F.col("id").alias(key), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
    )
