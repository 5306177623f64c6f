"""Exact search for the items with the largest inner products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StructField, StructType

from commerce_lake.operators.ranking import top_k_per_group
from commerce_lake.session import cut_lineage

# Inner products are rounded to 32 bits, so a bound counts as reached a little before it is.
_SLACK = 1 + 1e-5
_ROWS = 1024


def _length() -> Column:
    return F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))


def _best(scores: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``k`` largest scores of at least ``least``, best and then leftmost first."""
    if scores.shape[1] > k:
        least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
    rows, cols = np.nonzero(scores >= least[:, None])
    order = np.lexsort((cols, -scores[rows, cols], rows))
    rows, cols = rows[order], cols[order]
    keep = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[keep], cols[keep]


def _directions(features: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors scaled to length 1 (zeros stay), and their lengths."""
    vectors = features.flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(len(features), -1)
    lengths = np.sqrt((vectors**2).sum(axis=1))
    return (vectors / np.where(lengths > 0, lengths, 1)[:, None]).astype("f4"), lengths


def largest_inner_products(queries: DataFrame, items: DataFrame, k: int, leading: int = 4096) -> DataFrame:
    """``queries`` with ``best`` in place of ``features``: their ``k`` items of largest inner product, best first.

    Both sides hold vectors of one size in ``features`` (array<float>), items also their id in
    ``item``. ``best`` is an array of (item, score).

    An inner product is never larger than the product of both lengths. So all queries meet the
    ``leading`` longest items, and the rest only where one is long enough to reach a query's
    ``k`` best. Queries without a direction (all zeros) get the longest items.
    """
    pair = StructType([StructField("item", items.schema["item"].dataType), StructField("score", FloatType())])
    # Both are read more than once, and a retried task must see the same vectors again.
    items = cut_lineage(items.select("item", "features", _length().alias("_length")))
    queries = cut_lineage(queries)
    first = items.orderBy(F.desc("_length"), "item").limit(max(leading, k)).toArrow().combine_chunks()
    if not first.num_rows:
        return queries.limit(0).drop("features").withColumn("best", F.lit(None).cast(ArrayType(pair)))
    ids = first["item"].combine_chunks()
    vectors = np.array(first["features"].to_pylist(), dtype="f4")
    shortest, last = first["_length"][-1].as_py(), ids[-1].as_py()

    found = StructType([*queries.schema.fields, StructField("best", ArrayType(pair)), StructField("_least", FloatType())])

    def meet_leading(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                directions, lengths = _directions(part["features"])
                scores = directions @ vectors.T
                rows, cols = _best(scores, np.full(len(scores), -np.inf, "f4"), k)
                ends = np.searchsorted(rows, np.arange(len(scores) + 1)).astype("i4")
                values = scores[rows, cols]
                best = pa.StructArray.from_arrays([ids.take(pa.array(cols)), pa.array((values * lengths[rows]).astype("f4"))], ["item", "score"])
                # What an item's length must reach to matter; nothing matters to a query without direction.
                least = np.where(lengths > 0, values[ends[1:] - 1], np.inf).astype("f4")
                columns = [*part.columns, pa.ListArray.from_arrays(pa.array(ends), best), pa.array(least)]
                yield pa.RecordBatch.from_arrays(columns, names=found.fieldNames())

    met = queries.mapInArrow(meet_leading, found)
    names = [c for c in queries.columns if c != "features"]
    rest = items.where((F.col("_length") < shortest) | ((F.col("_length") == shortest) & (F.col("item") > F.lit(last))))
    longest = rest.agg(F.max("_length")).first()[0]
    if longest is None:
        return met.select(*names, "best")
    is_open = F.col("_least") <= longest * _SLACK
    settled = met.where(~is_open).select(*names, "best")
    unsettled = cut_lineage(met.where(is_open).withColumn("_query", F.monotonically_increasing_id()))
    if unsettled.isEmpty():
        return settled
    more = _meet_rest(unsettled, rest, k, pair)
    candidates = unsettled.select("_query", F.inline("best")).unionByName(more)
    ranked = top_k_per_group(candidates, ["_query"], [F.desc("score"), F.col("item")], k, "_rank")
    best = ranked.groupBy("_query").agg(F.sort_array(F.collect_list(F.struct("_rank", "item", "score"))).alias("_best"))
    again = F.transform("_best", lambda b: F.struct(b["item"].alias("item"), b["score"].alias("score")))
    return settled.unionByName(unsettled.drop("best").join(best, "_query").select(*names, again.alias("best")))


def _blocks(rows: DataFrame, order: str, key: str, bound: Column) -> DataFrame:
    """Rows of similar ``order`` in blocks of at most ``_ROWS``: keys, vectors, their ``order`` and a bound of it."""
    parts = rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    numbered = (
        rows.repartitionByRange(int(parts), order)
        .sortWithinPartitions(order, key)
        .withColumn("_block", F.floor(F.monotonically_increasing_id() / _ROWS))
    )
    members = F.collect_list(F.struct(F.col(key).alias("key"), "features", F.col(order).alias("order")))
    return numbered.groupBy("_block").agg(members.alias(f"_{key}s"), bound.alias(f"_{key}_bound")).drop("_block")


def _meet_rest(unsettled: DataFrame, rest: DataFrame, k: int, pair: StructType) -> DataFrame:
    """(item, score, _query) of the ``k`` best items of every block that may matter to a query."""
    queries = _blocks(unsettled, "_least", "_query", F.min("_least"))
    others = _blocks(rest, "_length", "item", F.max("_length"))
    met = StructType([StructField("_query", unsettled.schema["_query"].dataType), *pair.fields])

    def meet(seekers: list, offers: list) -> list:
        offers = sorted(offers, key=lambda o: o["key"])
        vectors = np.array([s["features"] for s in seekers], dtype="f8")
        lengths = np.sqrt((vectors**2).sum(axis=1))
        scores = (vectors / lengths[:, None]).astype("f4") @ np.array([o["features"] for o in offers], dtype="f4").T
        least = np.array([s["order"] for s in seekers], dtype="f4")
        # A score that is equal but for its rounding still counts.
        rows, cols = _best(scores, least - np.abs(least) * np.float32(_SLACK - 1), k)
        values = scores[rows, cols] * lengths[rows]
        return [(seekers[r]["key"], offers[c]["key"], float(v)) for r, c, v in zip(rows, cols, values)]

    pairs = queries.join(others, F.col("__query_bound") <= F.col("_item_bound") * _SLACK)
    score = F.udf(meet, ArrayType(met), useArrow=False)
    return pairs.select(F.inline(score("__querys", "_items")))
