"""Data-quality checks over the raw feeds: orphans, column profiles,
validation with quarantine, status transitions and late arrivals."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from commerce_lake.operators.arrival import arrival_order, running_max_before, with_previous

# (left table, column, right table, column) of every reference between raw tables.
REFERENCES = [
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "order_headers", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "order_headers", "order_id"),
    ("order_reviews", "order_id", "order_headers", "order_id"),
]


def orphan_counts(left: DataFrame, left_col: str, right: DataFrame, right_col: str) -> DataFrame:
    """Checked rows, orphan rows and orphan values of one reference.

    Left values are counted per value first (map-side), so a hot value costs
    one row per partition before the join with the distinct right keys.
    """
    per_value = (
        left.where(F.col(left_col).isNotNull())
        .groupBy(F.col(left_col).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    known = right.where(F.col(right_col).isNotNull()).select(
        F.col(right_col).alias("_v"), F.lit(True).alias("_known")
    ).distinct()
    flagged = per_value.join(known, "_v", "left")
    orphan = F.col("_known").isNull()
    return flagged.agg(
        F.coalesce(F.sum("_n"), F.lit(0).cast("bigint")).alias("checked_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0).cast("bigint")).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_values"),
    )


def orphan_report(read: Callable[[str], DataFrame]) -> DataFrame:
    """One row per raw reference: rows checked, orphan rows and distinct orphan values."""
    parts = []
    for lt, lc, rt, rc in REFERENCES:
        counts = orphan_counts(read(lt), lc, read(rt), rc)
        parts.append(counts.select(F.lit(f"{lt}.{lc}->{rt}.{rc}").alias("relation"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_profile(name: str, df: DataFrame) -> DataFrame:
    """Per column of one table: rows, NULLs, NaNs, distinct values and repeated rows."""
    measures = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        measures.append(F.count_if(c.isNull()).alias(f"_null{i}"))
        if isinstance(f.dataType, (DoubleType, FloatType)):
            measures.append(F.count_if(F.isnan(c)).alias(f"_nan{i}"))
        else:
            measures.append(F.lit(0).cast("bigint").alias(f"_nan{i}"))
        measures.append(F.count_distinct(c).alias(f"_distinct{i}"))
    stats = df.agg(*measures)
    distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("_whole")).scalar()
    per_column = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"_null{i}").alias("null_count"),
                F.col(f"_nan{i}").alias("nan_count"),
                F.col(f"_distinct{i}").alias("distinct_count"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return stats.select(
        F.lit(name).alias("table_name"),
        F.col("_rows").alias("row_count"),
        (F.col("_rows") - distinct_rows).alias("repeated_rows"),
        F.inline(per_column),
    ).select(
        "table_name", "column_name", "row_count", "null_count", "nan_count", "distinct_count", "repeated_rows"
    )


def raw_quality_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Column profiles of several tables, one row per table and column."""
    parts = [column_profile(name, df) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Validation reasons, in reporting order.
REASONS = ["null_order_id", "null_customer_id", "null_purchase_time", "unknown_customer"]


def validate_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Raw order rows with ``reasons``: the list of failed checks, empty when valid."""
    known = customers.select("customer_id", F.lit(True).alias("_known")).distinct()
    checked = orders.join(known, "customer_id", "left").select(*orders.columns, "_known")
    checks = [
        F.col("order_id").isNull(),
        F.col("customer_id").isNull(),
        F.col("order_purchase_timestamp").isNull(),
        F.col("customer_id").isNotNull() & F.col("_known").isNull(),
    ]
    reasons = F.array_compact(
        F.array(*[F.when(cond, F.lit(r)) for cond, r in zip(checks, REASONS)])
    )
    return checked.select(*orders.columns, reasons.alias("reasons"))


def order_status_transitions(orders_raw: DataFrame) -> DataFrame:
    """Status changes between consecutive arrivals of the same order id."""
    rows = arrival_order(orders_raw).where(F.col("order_id").isNotNull()).select(
        "order_id", "order_status", "_arrival"
    )
    steps = with_previous(rows, "order_id", "_arrival", ["order_status"]).select(
        "order_id",
        F.col("_prev_order_status").alias("from_status"),
        F.col("order_status").alias("to_status"),
        "_has_prev",
    )
    changed = steps.where(F.col("_has_prev") & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return changed.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("order_id").alias("orders")
    )


LATE_AFTER_SECONDS = 24 * 3600


def late_order_arrivals(orders_raw: DataFrame) -> DataFrame:
    """Order rows that arrive more than a day after a newer purchase was already seen."""
    rows = arrival_order(orders_raw).where(F.col("order_purchase_timestamp").isNotNull())
    seen = running_max_before(rows, "order_purchase_timestamp", "max_seen")
    lag_secs = F.timestamp_diff("SECOND", F.col("order_purchase_timestamp"), F.col("max_seen"))
    return seen.where(lag_secs > LATE_AFTER_SECONDS).select(
        "order_id",
        "order_purchase_timestamp",
        "max_seen",
        (lag_secs / F.lit(3600.0)).alias("lateness_hours"),
    )
