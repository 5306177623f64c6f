"""Exact medians that stay distributed, even for one huge group.

Values are counted per (group, value) first, which collapses repeats.  The
counts are then range-partitioned by (group, value), so a large group is cut
into consecutive slices held by different tasks.  A prefix sum over the few
per-slice totals gives each slice's starting rank, a window inside each
slice gives every value's rank, and the one or two middle values are picked.
No task ever holds more than one slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commerce_lake.session import cut_lineage


def exact_median(
    df: DataFrame, group: Sequence[str], value: str, out: str, slices: int | None = None
) -> DataFrame:
    """Per group, the middle non-NULL value, or the mean of the two middle values.

    Returns ``group`` columns plus ``out`` (double); groups whose values are
    all NULL are absent.  ``slices`` is the number of range partitions
    (default: the session's shuffle partitions).
    """
    group = list(group)
    spark = df.sparkSession
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*group, value)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    # Materialised so that the slice number of every row is fixed once.
    sliced = cut_lineage(
        counts.repartitionByRange(slices, *group, value).withColumn("_slice", F.spark_partition_id())
    )
    per_slice = sliced.groupBy("_slice", *group).agg(F.sum("_n").alias("_slice_n"))
    by_group = Window.partitionBy(*group)
    slice_order = by_group.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_slice.select(
        "_slice",
        *group,
        F.coalesce(F.sum("_slice_n").over(slice_order), F.lit(0)).alias("_start"),
        F.sum("_slice_n").over(by_group).alias("_total"),
    )
    in_slice = Window.partitionBy("_slice", *group).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = sliced.join(starts, ["_slice", *group]).select(
        *group,
        F.col(value).cast("double").alias("_v"),
        (F.col("_start") + F.sum("_n").over(in_slice) - F.col("_n")).alias("_before"),
        (F.col("_start") + F.sum("_n").over(in_slice)).alias("_through"),
        "_total",
    )
    # 0-based positions of the two middle values (equal when the count is odd).
    lo = F.floor((F.col("_total") - 1) / 2)
    hi = F.floor(F.col("_total") / 2)
    covers_lo = (F.col("_before") <= lo) & (lo < F.col("_through"))
    covers_hi = (F.col("_before") <= hi) & (hi < F.col("_through"))
    return ranked.where(covers_lo | covers_hi).groupBy(*group).agg(
        ((F.max(F.when(covers_lo, F.col("_v"))) + F.max(F.when(covers_hi, F.col("_v")))) / 2).alias(out)
    )
