"""As-of joins and running sums that cut a key's rows into consecutive slices.

Rows are range-partitioned by key and time. A window works inside each slice, and the
slice's start takes over what the earlier slices of its key came to, which is one row per
slice. A key with a third of all rows is thus spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commerce_lake.session import cut_lineage


def _sliced(rows: DataFrame, order: Sequence[str], slices: int | None) -> DataFrame:
    slices = slices or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Materialised so that the slice number of every row is fixed once.
    return cut_lineage(rows.repartitionByRange(slices, *order).withColumn("_slice", F.spark_partition_id()))


def asof_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_time: str,
    right_time: str,
    inclusive: bool = False,
    slices: int | None = None,
) -> DataFrame:
    """Every row of ``left`` with the columns of the latest earlier row of ``right`` that has the same keys.

    Earlier means before ``left_time``, or at that time too if ``inclusive``. Among rows of
    the same time the one with the greatest values wins, compared column by column. Where there is
    none, or a key or time is NULL, the columns of ``right`` are NULL.
    """
    on, added = list(on), [c for c in right.columns if c not in on]
    known = right.dropna(subset=[*on, right_time])
    found = F.struct(*[F.col(c) for c in added])
    events = left.select(
        *on, F.col(left_time).alias("_time"), F.lit(0 if not inclusive else 1).alias("_turn"), F.struct(*left.columns).alias("_row")
    ).unionByName(
        known.select(*on, F.col(right_time).alias("_time"), F.lit(1 if not inclusive else 0).alias("_turn"), found.alias("_found")),
        allowMissingColumns=True,
    )
    order = ["_time", "_turn", "_found"]
    sliced = _sliced(events, [*on, *order], slices)
    so_far = Window.partitionBy("_slice", *on).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = sliced.where("_found IS NOT NULL").groupBy("_slice", *on).agg(F.max(F.struct(*order)).alias("_last"))
    # Slices without a row of the right table need what came before them, too.
    earlier = Window.partitionBy(*on).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        sliced.select("_slice", *on).distinct().join(last, ["_slice", *on], "left")
        .select("_slice", *on, F.last("_last._found", ignorenulls=True).over(earlier).alias("_carried"))
    )
    return (
        sliced.withColumn("_here", F.last("_found", ignorenulls=True).over(so_far))
        .where("_row IS NOT NULL")
        .join(carried, ["_slice", *on], "left")
        .withColumn("_match", F.coalesce("_here", "_carried"))
        .select("_row.*", *[F.col(f"_match.{c}").alias(c) for c in added])
    )


def running_sums(rows: DataFrame, key: str, order: str, columns: dict[str, str], slices: int | None = None) -> DataFrame:
    """Add the sum of each column over its key's rows up to this one; ``columns`` maps columns to new names.

    ``key`` and ``order`` together are unique in ``rows``.
    """
    sliced = _sliced(rows, [key, order], slices)
    so_far = Window.partitionBy("_slice", key).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = sliced.groupBy("_slice", key).agg(*[F.sum(c).alias(f"_sum_{c}") for c in columns])
    starts = totals.select("_slice", key, *[F.coalesce(F.sum(f"_sum_{c}").over(earlier), F.lit(0)).alias(f"_before_{c}") for c in columns])
    return sliced.join(starts, ["_slice", key]).select(
        *rows.columns, *[(F.col(f"_before_{c}") + F.sum(c).over(so_far)).alias(new) for c, new in columns.items()]
    )
