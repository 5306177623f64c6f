"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree cuts the vectors in two at the middle of a random projection, again and
again; vectors close to a cut go to both sides. The first cuts are fitted on one
sample; leaves that are still too full then get further cuts, each fitted on a sample
of its own leaf, so leaves stay small however large the table is. Vectors are compared
within leaves, by exact cosine, and the links of all trees are united into groups.

Cuts also go through large groups, whose members then miss each other in many leaves.
So links are counted afterwards, between all members of each group. In a large group,
vectors within half the permitted angle of its centre are all linked with each other
and need no comparison. The others are dealt into parts, and each pair of parts is
compared on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .components import connected_components

TREES = 10
#: Vectors of a leaf, about.
LEAF = 256
#: Distinct vectors that the cuts are fitted on, at most.
SAMPLE = 50_000
#: A leaf with more vectors than this is cut again, into about 2**MORE_CUTS leaves.
FULL_LEAF = 16 * LEAF
MORE_CUTS = 4
#: Vectors of a leaf or group that its cuts or centre are fitted on, about.
LOCAL_SAMPLE = 1_000
#: Share of a node's vectors on each side of its cut that go to both sides.
SPILL = 0.05
#: Values of the vectors that a part of a group holds, about.
PART_VALUES = 1 << 21
#: Vectors compared at a time with all others of a leaf or part.
_ROWS = 256


class Tree(NamedTuple):
    """One projection per level; the cuts of level i are numbered as its nodes are."""

    directions: np.ndarray
    low: list[np.ndarray]
    high: list[np.ndarray]


def grow(sample: np.ndarray, depth: int, seed: int, spill: float = SPILL) -> Tree:
    """A tree whose cuts halve the sample at every level."""
    directions = np.random.default_rng(seed).normal(size=(sample.shape[1], depth))
    node, low, high = np.zeros(len(sample), np.int64), [], []
    for level in range(depth):
        projected = sample @ directions[:, level]
        order = np.lexsort((projected, node))
        start = np.searchsorted(node[order], np.arange(2**level + 1))
        size = np.diff(start)
        cut = [projected[order][np.minimum(start[:-1] + (size * q).astype(int), len(order) - 1)] for q in (0.5 - spill, 0.5, 0.5 + spill)]
        low.append(cut[0])
        high.append(cut[2])
        node = 2 * node + (projected >= cut[1][node])
    return Tree(directions, low, high)


def leaves(tree: Tree, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, leaf) pairs; a row near a cut has several leaves.

    Where a cut falls on a value that many rows share, those rows go to one side only.
    """
    row, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
    projected = vectors @ tree.directions
    for level, (low, high) in enumerate(zip(tree.low, tree.high)):
        p = projected[row, level]
        left, right = (p <= high[node]) & ((low < high)[node] | (p < low[node])), p >= low[node]
        row = np.concatenate([row[left], row[right]])
        node = np.concatenate([2 * node[left], 2 * node[right] + 1])
    return row, node


def unit(column: pa.Array) -> np.ndarray:
    """Vectors of length 1 in double precision, from a list column without nulls."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _usable(vector: Column) -> Column:
    value = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, value) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _sampled(n: str) -> Column:
    """About ``LOCAL_SAMPLE`` of ``n`` rows, chosen by their id."""
    return F.pmod(F.xxhash64("id", F.lit("sample")), F.col(n)) < LOCAL_SAMPLE


def _fit_leaf(table: pa.Table) -> pa.Table:
    leaf = table["leaf"][0].as_py()
    tree = grow(unit(table["vector"].combine_chunks()), MORE_CUTS, leaf % 2**63)
    return pa.table({"leaf": [leaf], "low": [np.concatenate(tree.low)], "high": [np.concatenate(tree.high)]})


def _cut_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    levels = np.cumsum(2 ** np.arange(MORE_CUTS - 1))
    for batch in batches:
        leaf = batch["leaf"].to_numpy()
        for old in np.unique(leaf).tolist():
            part = batch.filter(pa.array(leaf == old))
            x = unit(part["vector"])
            directions = np.random.default_rng(old % 2**63).normal(size=(x.shape[1], MORE_CUTS))
            low, high = (np.split(np.array(part[side][0].as_py()), levels) for side in ("low", "high"))
            row, node = leaves(Tree(directions, low, high), x)
            some = part.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([some["id"], some["vector"], pa.array(np.full(len(row), old)), pa.array(node)], names=["id", "vector", "leaf", "node"])


def cut_full_leaves(pieces: DataFrame) -> DataFrame:
    """(id, vector, leaf) with leaves of more than ``FULL_LEAF`` vectors cut again until they are small.

    Vectors that no cut can tell apart stay in one leaf.
    """
    done, rounds = [], None
    while True:
        full = cut_lineage(pieces.groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") > FULL_LEAF))
        largest = full.agg(F.max("n")).first()[0] or 0
        if rounds is None:
            rounds = 2 + int(np.log2(max(largest / LEAF, 1)) / (MORE_CUTS - 1))
        if not largest or not rounds:
            break
        rounds -= 1
        done.append(pieces.join(full, "leaf", "left_anti").select("id", "vector", "leaf"))
        large = pieces.join(full, "leaf")
        cuts = large.where(_sampled("n")).groupBy("leaf").applyInArrow(_fit_leaf, "leaf long, low array<double>, high array<double>")
        cut = large.select("id", "vector", "leaf").join(cuts, "leaf").mapInArrow(_cut_leaves, "id long, vector array<double>, leaf long, node long")
        pieces = cut_lineage(cut.select("id", "vector", F.xxhash64("leaf", "node").alias("leaf")))
    for small in done:
        pieces = pieces.union(small)
    return pieces


def _near_centre(members: DataFrame, at_least: float) -> DataFrame:
    """``members`` of large groups with ``near``: within half the permitted angle of the group's centre."""

    def centre(table: pa.Table) -> pa.Table:
        mean = unit(table["vector"].combine_chunks()).mean(0)
        return pa.table({"component": table["component"][:1], "centre": [mean / max(np.linalg.norm(mean), 1e-300)]})

    centres = members.where(_sampled("n")).groupBy("component").applyInArrow(centre, "component long, centre array<double>")
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
    cosine = F.try_divide(total(F.zip_with("vector", "centre", lambda x, y: x * y)), F.sqrt(total(F.transform("vector", lambda x: x * x))))
    # a little inside the bound, so that rounding cannot link a pair below it
    near = cosine.between(np.cos(np.arccos(at_least) / 2) + 1e-9, 2.0)
    return members.join(centres, "component", "left").withColumn("near", F.coalesce(near, F.lit(False))).drop("centre")


def near_duplicate_vectors(
    vectors: DataFrame, at_least: float = 0.9, key: str = "vec_id", vector: str = "embedding", seed: int = 5
) -> DataFrame:
    """(key, n_links, component_id, kept) for every row of ``vectors``.

    Vectors whose cosine is at least ``at_least`` are linked if links found in the
    leaves of any tree lead from one to the other, which they do for nearly all such
    pairs. ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the smallest key that links lead to, and
    ``kept`` marks its row. A vector that is null, empty or zero, or that holds a
    null or a non-finite number, links with nothing; so do vectors of different
    length with each other. ``key`` is an integer that is unique in ``vectors``.

    Copies of a vector are folded into one and counted. The cuts are fitted on the
    driver on at most ``SAMPLE`` distinct vectors per length.
    """
    column = F.col(f"`{vector}`").cast("array<double>")
    rows = vectors.select(F.col(f"`{key}`").cast("long").alias("id"), F.when(_usable(column), column).alias("vector"))
    rows = cut_lineage(rows.select("id", "vector", F.xxhash64("vector").alias("a"), F.xxhash64(F.reverse("vector")).alias("b")))
    distinct = cut_lineage(
        rows.where("vector IS NOT NULL")
        .groupBy("a", "b")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    )
    forests, values = {}, 0
    for size, n in distinct.groupBy(F.size("vector")).count().collect():
        values += n * size
        same = distinct.where(F.size("vector") == size)
        sample = unit(same.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks())
        depth = max(0, int(np.ceil(np.log2(min(n / LEAF, len(sample) / 4)))))
        forests[size] = [grow(sample, depth, seed + i) for i in range(TREES)]

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                x = unit(part["vector"])
                found = [leaves(tree, x) for tree in forests[int(size)]]
                row = np.concatenate([r for r, _ in found])
                leaf = np.concatenate([(int(size) * TREES + i << 32) + node for i, (_, node) in enumerate(found)])
                order = np.argsort(row, kind="stable")
                offsets = np.searchsorted(row[order], np.arange(len(part) + 1)).astype(np.int32)
                all_leaves = pa.ListArray.from_arrays(pa.array(offsets), pa.array(leaf[order]))
                yield pa.RecordBatch.from_arrays([part["id"], part["vector"], all_leaves], names=["id", "vector", "leaves"])

    def compare(table: pa.Table) -> pa.Table:
        """A spanning forest of the links within a leaf."""
        table = table.sort_by("id").combine_chunks()
        ids, x = table["id"].to_numpy(), unit(table["vector"].combine_chunks())
        least = np.arange(len(ids))
        for lo in range(0, len(ids), _ROWS):
            near = x[lo : lo + _ROWS] @ x.T >= at_least
            for i, others in enumerate(near, lo):
                # each group points straight at its first vector
                met = np.unique(least[np.flatnonzero(others[:i])])
                if len(met) and (len(met) > 1 or met[0] != least[i]):
                    least[np.isin(least, np.append(met, least[i]))] = min(met[0], least[i])
        linked = np.flatnonzero(least != np.arange(len(ids)))
        return pa.table({"id": ids[linked], "linked": ids[least[linked]]})

    def count_links(table: pa.Table) -> pa.Table:
        """Links within the groups of a pack, or between two parts of one group."""
        table = table.sort_by("component").combine_chunks()
        x, copies = unit(table["vector"].combine_chunks()), table["copies"].to_numpy().astype(np.float64)
        component, part = table["component"].to_numpy(), table["part"].to_numpy()
        crossing = table["low"][0] != table["high"][0]
        links = np.zeros(len(x))
        starts = np.flatnonzero(np.diff(component, prepend=component[0] - 1))
        for start, stop in zip(starts, np.append(starts[1:], len(x))):
            rows = others = np.arange(start, stop)
            if crossing:
                rows, others = rows[part == part.min()], rows[part != part.min()]
            theirs = x[others].T
            for lo in range(0, len(rows), _ROWS):
                some = rows[lo : lo + _ROWS]
                near = (x[some] @ theirs >= at_least).astype(np.float64)
                if crossing:
                    links[others] += copies[some] @ near
                else:
                    near[np.arange(len(some)), np.arange(lo, lo + len(some))] = 0
                links[some] += near @ copies[others]
        return pa.table({"id": table["id"], "links": links.astype(np.int64)})

    planted = cut_lineage(distinct.select("id", "vector").mapInArrow(plant, "id long, vector array<double>, leaves array<long>"))
    pieces = cut_full_leaves(planted.select("id", "vector", F.explode("leaves").alias("leaf")))
    found = pieces.groupBy("leaf").applyInArrow(compare, "id long, linked long")
    groups = connected_components(found).withColumnRenamed("node", "id")
    members = distinct.select("id", "copies", "vector").join(groups, "id")
    sizes = members.groupBy("component").agg(F.count("*").alias("n"), F.sum(F.size("vector")).alias("values"))
    large = F.broadcast(sizes.where(F.col("values") > PART_VALUES))
    # small groups are packed, a sixteenth of a part at a time
    packs = 1 + 16 * values // PART_VALUES
    packed = members.join(large, "component", "left_anti").select(
        "id", "copies", "vector", "component", F.pmod(F.xxhash64("component"), F.lit(packs)).alias("pack"), *[F.lit(-1).alias(c) for c in ("part", "other")]
    )
    placed = cut_lineage(_near_centre(members.join(large, "component"), at_least))
    parts = lambda near: F.ceil(F.coalesce(F.sum(F.when(near, F.size("vector"))), F.lit(0)) / PART_VALUES).cast("int")
    split = placed.groupBy("component").agg(
        parts(~F.col("near")).alias("far_parts"), parts(F.col("near")).alias("near_parts"), F.sum(F.when(F.col("near"), F.col("copies"))).alias("near_copies")
    )
    placed = placed.join(F.broadcast(split), "component")
    # far members meet all parts, near ones only the parts of far members
    far, near, part = F.col("far_parts"), F.col("near_parts"), F.xxhash64("id")
    meets = F.when(~F.col("near"), F.sequence(F.lit(0), far + near - 1)).when(far > 0, F.sequence(F.lit(0), far - 1))
    dealt = placed.select(
        "id", "copies", "vector", "component", F.col("component").alias("pack"),
        F.when(F.col("near"), far + F.pmod(part, near)).otherwise(F.pmod(part, far)).cast("int").alias("part"),
        F.explode(meets).alias("other"),
    )
    links = (
        packed.union(dealt)
        .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other"), "length": F.size("vector")})
        .groupBy("length", "pack", "low", "high")
        .applyInArrow(count_links, "id long, links long")
        .union(placed.where("near").select("id", F.col("near_copies") - F.col("copies")))
        .groupBy("id")
        .agg(F.sum("links").alias("links"))
    )
    counted = (
        distinct.select("a", "b", "id", "copies")
        .join(groups, "id", "left")
        .join(links, "id", "left")
        .select(
            "a", "b", F.coalesce("component", "id").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
        )
    )
    usable = F.when(F.col("vector").isNotNull(), F.col("a"))
    return (
        rows.select("id", usable.alias("a"), "b")
        .join(counted, ["a", "b"], "left")
        .select(
            F.col("id").alias(key),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
            (F.coalesce("component_id", "id") == F.col("id")).alias("kept"),
        )
    )
