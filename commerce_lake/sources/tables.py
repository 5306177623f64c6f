"""Parquet and CSV scans with declared schemas, and overwriting sinks.

A dataset named ``name`` under a root lives at ``<root>/<name>.parquet``
(the raw drop) or ``<root>/<name>`` (datasets this library writes).  Any
Hadoop-compatible URI works as a root, and so does ``catalog:<database>`` for
raw tables that are registered in the session catalog.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from commerce_lake.schemas import RAW_TABLES
from commerce_lake.session import cut_lineage

log = logging.getLogger(__name__)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible filesystem."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def table_path(root: str, name: str) -> str:
    """Location of a raw table inside a data drop."""
    return f"{root.rstrip('/')}/{name}.parquet"


CATALOG = "catalog:"
# Column that holds the whole text of a CSV row with too many or too few fields.
MALFORMED = "_malformed"
# Stands for an unquoted empty CSV field while a file is read, so that "" stays an empty string.
_NULL = "\x00null"
# Most stored bytes are ids of random digits, which this codec holds in about half the space of the default.
COMPRESSION = "zstd"
# What a CSV value must look like to count as a number or a time.
_NUMBER = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity)\s*$"
_TIME = r"^\s*\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?\s*$"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one of the nine raw tables with its declared schema.

    A drop holds ``<name>.parquet``; a drop of headed CSV files
    (``<name>.csv``, a file or a folder) is read instead when no Parquet
    dataset is present.  With ``catalog:<database>`` as root the table comes
    from the session catalog.
    """
    if root.startswith(CATALOG):
        table = read_catalog_table(spark, root.removeprefix(CATALOG), name)
        return table.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_TABLES[name].fields])
    if csv := _csv_path(spark, root, name):
        return read_csv(spark, csv, RAW_TABLES[name])
    return read_parquet(spark, table_path(root, name), RAW_TABLES[name])


def _csv_path(spark: SparkSession, root: str, name: str) -> str | None:
    csv = f"{root.rstrip('/')}/{name}.csv"
    return csv if not path_exists(spark, table_path(root, name)) and path_exists(spark, csv) else None


def unreadable_rows(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Rows of a raw CSV table with a value that does not fit its type, all fields as delivered.

    Rows with too many or too few fields are among them, with their whole text in
    ``_malformed``. None for tables in other formats, whose values are typed already.
    """
    if root.startswith(CATALOG) or not (csv := _csv_path(spark, root, name)):
        return None
    unreadable = F.col(MALFORMED).isNotNull()
    for field in RAW_TABLES[name].fields:
        unreadable |= F.col(field.name).isNotNull() & parsed(field).isNull()
    return _csv_text(spark, csv, RAW_TABLES[name]).where(unreadable)


def read_catalog_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Scan a table registered in the session catalog as ``database.table``."""
    try:
        return spark.table(f"{database}.{table}")
    except Exception:
        log.error("could not read catalog table %s.%s", database, table)
        raise


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Scan a Parquet dataset, partition folders included.

    With a schema, columns come back in the declared order and types, also
    for partition columns that Spark would otherwise move to the end and
    re-type.  A failed read is logged with its path and re-raised.
    """
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(path)
    except Exception:
        log.error("could not read dataset at %s", path)
        raise
    if schema is not None and df.schema != schema:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def parsed(field: StructField) -> Column:
    """A text column as the field's type; NULL where the text does not fit it."""
    text, kind = F.col(field.name), field.dataType
    if isinstance(kind, StringType):
        return text
    fits = text.rlike(_TIME if isinstance(kind, TimestampNTZType) else _NUMBER)
    return F.when(fits, text.try_cast(kind)).alias(field.name)


def _csv_text(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All fields of headed CSV files as text, and ``_malformed``."""
    fields = [StructField(name, StringType()) for name in [*schema.fieldNames(), MALFORMED]]
    return (
        spark.read.schema(StructType(fields))
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", _NULL)
        .option("emptyValue", "")
        .option("maxColumns", len(fields) + 100)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", MALFORMED)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Scan headed CSV files whose columns stand in the order of ``schema``.

    An unquoted empty field is NULL and ``""`` is an empty string. A value that does not
    fit its type (an unreadable timestamp, say) is NULL, so cleaning rules see it as
    missing; see :func:`unreadable_rows`. Quoted line breaks stay, which means that
    one task reads one file: deliver large tables in many files. Timestamps are local
    wall-clock times (``timestamp_ntz``), independent of the session zone.
    """
    return _csv_text(spark, path, schema).select(*[parsed(f) for f in schema.fields])


def committed_rows(spark: SparkSession, path: str, schema: StructType) -> int:
    """Rows of a written Parquet dataset, read from the file footers only.

    The schema is needed where no row was written, as there is no file to infer it from.

    Counting what the commit left on disk is exactly what readers will see,
    and it reads no column data.  (Spark's ``Observation`` would count during
    the write, but once used it leaves the session unserializable for ML
    models that keep a training summary.)
    """
    return spark.read.schema(schema).parquet(path).count()


def write_parquet(df: DataFrame, path: str) -> int:
    """Replace an unpartitioned dataset; returns the rows written."""
    df.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
    return committed_rows(df.sparkSession, path, df.schema)


def write_partitioned(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    sort_within: Sequence = (),
) -> int:
    """Replace a dataset partitioned by ``keys``, stale partitions included.

    Rows are rebalanced on the partition keys first, so each task writes few
    files per partition value, and optionally sorted within each file.
    Returns the rows written.
    """
    keys = list(keys)
    if not keys:
        return write_parquet(df, path)
    _write_partitions(df, path, keys, sort_within, "static")
    return committed_rows(df.sparkSession, path, df.schema)


def replace_partitions(
    df: DataFrame, path: str, keys: Sequence[str], sort_within: Sequence = (), rebuilt: DataFrame | None = None
) -> None:
    """Replace only the partitions of ``path`` that receive rows; keep all others.

    ``rebuilt`` lists the partitions (whole-number keys) that ``df`` was computed
    for: one of them that receives no rows is emptied.
    """
    keys = list(keys)
    if rebuilt is None:
        _write_partitions(df, path, keys, sort_within, "dynamic")
        return
    df = cut_lineage(df)
    _write_partitions(df, path, keys, sort_within, "dynamic")
    without_rows = rebuilt.select(*keys).join(df.select(*keys), keys, "left_anti")
    stored = df.sparkSession.read.schema(df.schema).parquet(path).select(*keys)
    for partition in stored.join(without_rows, keys, "left_semi").distinct().collect():
        folder = "/".join(f"{key}={partition[key]}" for key in keys)
        df.drop(*keys).limit(0).write.mode("overwrite").parquet(f"{path}/{folder}")


def _write_partitions(df: DataFrame, path: str, keys: list[str], sort_within: Sequence, mode: str) -> None:
    shaped = df.hint("rebalance", *keys)
    if sort_within:
        shaped = shaped.sortWithinPartitions(*keys, *sort_within)
    (
        shaped.write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .option("compression", COMPRESSION)
        .partitionBy(*keys)
        .parquet(path)
    )
