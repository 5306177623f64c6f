"""Top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order), rank without gaps.

    ``row_number() <= k`` lets Spark insert a map-side group limit before the
    shuffle, so each input partition sends at most k rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def dense_ids(df: DataFrame, col: str, out: str, slices: int | None = None) -> DataFrame:
    """Distinct values of ``col`` numbered 0, 1, 2, ... in value order, as ``out`` (int).

    The values are range-partitioned into slices; each slice numbers its own
    rows and adds the total size of the slices before it, so no task sees
    more than one slice.  The result is checkpointed, so a retried task can
    never renumber values.
    """
    from commerce_lake.session import cut_lineage

    spark = df.sparkSession
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    sliced = cut_lineage(values.repartitionByRange(slices, col).withColumn("_slice", F.spark_partition_id()))
    sizes = sliced.groupBy("_slice").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select(
        "_slice",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_start"),
    )
    within = Window.partitionBy("_slice").orderBy(col)
    numbered = sliced.join(starts, "_slice").select(
        col, (F.col("_start") + F.row_number().over(within) - 1).cast("int").alias(out)
    )
    return cut_lineage(numbered)
