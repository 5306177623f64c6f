"""Differences between two full drops of a table, and tables kept up to date by them alone."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_lake.sources import path_exists, read_parquet


def drop_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Distinct whole rows that come more or fewer times in ``after`` than in ``before``.

    Adds ``copies_before``, ``copies_after`` and ``change``: 'inserted' or 'deleted' if only
    one drop has the row's key, else 'changed'. NULLs are equal to each other, the key's too.
    """
    columns = before.columns
    tagged = before.select(*columns, F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
        after.select(*columns, F.lit(0).alias("_old"), F.lit(1).alias("_new"))
    )
    counted = tagged.groupBy(*columns).agg(F.sum("_old").alias("copies_before"), F.sum("_new").alias("copies_after"))
    keys = counted.groupBy(F.col(key).alias("_key")).agg(F.max("copies_before").alias("_had"), F.max("copies_after").alias("_has"))
    change = F.when(F.col("_had") == 0, "inserted").when(F.col("_has") == 0, "deleted").otherwise("changed")
    return (
        counted.where("copies_before != copies_after")
        .join(keys, F.col(key).eqNullSafe(F.col("_key")))
        .select(*columns, "copies_before", "copies_after", change.alias("change"))
    )


def apply_changes(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """``rows`` with the copies added and taken away that :func:`drop_changes` found."""
    columns = rows.columns
    moved = rows.select(*columns, F.lit(1).cast("long").alias("_n")).unionByName(
        changes.select(*columns, (F.col("copies_after") - F.col("copies_before")).alias("_n"))
    )
    left = moved.groupBy(*columns).agg(F.sum("_n").cast("int").alias("_n")).where("_n > 0")
    return left.select(*columns, F.explode(F.array_repeat(F.lit(1), F.col("_n"))).alias("_copy")).drop("_copy")


class VersionedTable:
    """A stored table whose every update is a new folder; the latest complete one is current."""

    def __init__(self, spark: SparkSession, path: str, schema):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self._log = f"{self.path}/_versions"

    def _current(self) -> tuple[int, str] | None:
        if not path_exists(self.spark, self._log):
            return None
        last = self.spark.read.schema("version int, folder string").parquet(self._log).agg(F.max(F.struct("version", "folder"))).first()[0]
        return tuple(last) if last else None

    def read(self) -> DataFrame:
        return read_parquet(self.spark, f"{self.path}/{self._current()[1]}", self.schema)

    def replace(self, rows: DataFrame) -> None:
        """Readers see the old version until the new one is complete."""
        last, folder = self._current(), uuid.uuid4().hex
        rows.write.parquet(f"{self.path}/{folder}")
        version = self.spark.createDataFrame([(last[0] + 1 if last else 0, folder)], "version int, folder string")
        version.coalesce(1).write.mode("append").parquet(self._log)


def bring_up_to_date(table: VersionedTable, drop: DataFrame, key: str, changes_path: str) -> DataFrame:
    """Store what ``drop`` changes in ``table``, apply these changes, and return them.

    Bringing the same drop again finds no changes and leaves the table as it is.
    """
    found = drop_changes(table.read(), drop, key)
    found.write.mode("overwrite").parquet(changes_path)
    changes = read_parquet(table.spark, changes_path, found.schema)
    if not changes.isEmpty():
        table.replace(apply_changes(table.read(), changes))
    return changes
