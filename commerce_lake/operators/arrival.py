"""Arrival (file) order of a dataset and running maxima over it.

A feed's arrival order is the order of its files by modification time (then
path) and of rows within each file.  Spark exposes both through the hidden ``_metadata``
column of file scans, so no row ever has to pass through one task to be
numbered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows per block when a running maximum is split into per-block work.
BLOCK_ROWS = 1 << 20


def arrival_order(df: DataFrame) -> DataFrame:
    """Add ``_arrival``: a struct (file time, file path, row index) that sorts in arrival order.

    ``df`` must be a direct file scan, so that ``_metadata`` is available.
    """
    return df.withColumn(
        "_arrival",
        F.struct(
            F.col("_metadata.file_modification_time").alias("modified"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ),
    )


def running_max_before(rows: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over all earlier rows in arrival order.

    Rows are cut into blocks of consecutive arrivals.  Each block's maximum
    is computed in parallel; a prefix maximum over the (few) block maxima
    gives what came before each block, and a window within each block adds
    the earlier rows of the same block.
    """
    blocked = rows.withColumn("_file", F.struct("_arrival.modified", "_arrival.file")).withColumn(
        "_block", F.floor(F.col("_arrival.row") / BLOCK_ROWS)
    )
    block_max = blocked.groupBy("_file", "_block").agg(F.max(value).alias("_block_max"))
    before_block = block_max.select(
        "_file",
        "_block",
        F.max("_block_max")
        .over(
            Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
        )
        .alias("_prefix"),
    )
    within = Window.partitionBy("_file", "_block").orderBy("_arrival").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        blocked.withColumn("_inner", F.max(value).over(within))
        .join(before_block, ["_file", "_block"])
        .withColumn(out, F.greatest("_prefix", "_inner"))
        .drop("_file", "_block", "_inner", "_prefix")
    )


def with_previous(
    df: DataFrame, key: str, order: str, columns: list[str], slices: int | None = None
) -> DataFrame:
    """Add ``_prev_<c>`` for each column and ``_has_prev``: the previous row of the same key by ``order``.

    Rows are range-partitioned by (key, order) into slices, so a key with a
    huge number of rows is cut into consecutive slices on different tasks.
    Inside a slice a window supplies the previous row; the first row of a
    slice takes the last row of the key's preceding slice, found among the
    per-slice last rows (at most one per slice and key).
    """
    from commerce_lake.session import cut_lineage

    spark = df.sparkSession
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = cut_lineage(df.repartitionByRange(slices, key, order).withColumn("_slice", F.spark_partition_id()))
    w = Window.partitionBy("_slice", key).orderBy(order)
    local = sliced.select(
        "*",
        *[F.lag(c).over(w).alias(f"_local_{c}") for c in columns],
        (F.row_number().over(w) == 1).alias("_slice_first"),
    )
    last = sliced.groupBy("_slice", key).agg(F.max_by(F.struct(*columns), F.col(order)).alias("_last"))
    carry = last.select(
        "_slice", key, F.lag("_last").over(Window.partitionBy(key).orderBy("_slice")).alias("_carry")
    )
    joined = local.join(carry, ["_slice", key], "left")
    first = F.col("_slice_first")
    return joined.select(
        *df.columns,
        *[F.when(first, F.col(f"_carry.{c}")).otherwise(F.col(f"_local_{c}")).alias(f"_prev_{c}") for c in columns],
        (~first | F.col("_carry").isNotNull()).alias("_has_prev"),
    )
