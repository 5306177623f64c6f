"""Keyed dedupe with a deterministic survivor.

The survivor of each key is the first row when rows are ordered by the given
columns ascending, NaN above every number and NULL last.  It is computed as
``min(struct(...))`` in a grouped aggregate, not with a window: the aggregate
combines rows map-side before the shuffle, so a key that holds a large share
of all rows costs one row per input partition instead of one huge sorted
window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the first by ``order_by`` ascending, NULL last.

    NULL keys form a group of their own.  Columns keep their order and types.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    ranking = []
    for i, c in enumerate(order_by):
        ranking.append(F.col(c).isNull().alias(f"_null{i}"))
        ranking.append(F.col(c).alias(f"_value{i}"))
    if set(rest) <= set(order_by):
        # The ordering already carries every column: no separate payload.
        survivor = F.min(F.struct(*ranking)).alias("_first")
        position = {c: i for i, c in enumerate(order_by)}
        values = [F.col(f"_first._value{position[c]}").alias(c) for c in rest]
    else:
        survivor = F.min(F.struct(*ranking, F.struct(*rest).alias("_row"))).alias("_first")
        values = [F.col(f"_first._row.{c}").alias(c) for c in rest]
    picked = df.groupBy(*keys).agg(survivor)
    return picked.select(*keys, *values).select(*df.columns)
