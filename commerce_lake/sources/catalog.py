"""Dataset discovery and ad-hoc SQL over registered datasets."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

DISCOVERY_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), True),
        StructField("column_name", StringType(), True),
        StructField("ordinal", IntegerType(), True),
        StructField("data_type", StringType(), True),
        StructField("is_partition", BooleanType(), True),
    ]
)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_datasets(spark: SparkSession, root: str) -> dict[str, str]:
    """Datasets directly under ``root``: name (file name without extension) -> path.

    Hidden entries (``_`` or ``.`` prefix) are skipped.
    """
    fs, hroot = _fs(spark, root)
    found = {}
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        table = name
        for ext in (".parquet", ".csv"):
            if name.endswith(ext):
                table = name[: -len(ext)]
        found[table] = status.getPath().toString()
    return dict(sorted(found.items()))


def _partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Keys of the dataset's ``key=value`` folders, found by following one of them down."""
    fs, folder = _fs(spark, path)
    keys = []
    while folder is not None:
        entries, folder = fs.listStatusIterator(folder), None
        while entries.hasNext():
            entry = entries.next()
            name = entry.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            if entry.isDirectory() and "=" in name:
                keys.append(name.split("=", 1)[0])
                folder = entry.getPath()
            break
    return keys


def discover_tables(
    spark: SparkSession, root: str, names: Iterable[str] | None = None
) -> DataFrame:
    """Register each Parquet dataset under ``root`` as a view and describe its columns.

    Types come from the Parquet footers (headed ``.csv`` datasets are
    sampled to infer them); ``key=value`` folders become partition columns.
    Returns table_name, column_name, ordinal, data_type, is_partition.
    """
    datasets = list_datasets(spark, root)
    if names is not None:
        wanted = set(names)
        datasets = {k: v for k, v in datasets.items() if k in wanted}
    rows = []
    for table, path in datasets.items():
        if path.endswith(".csv"):
            df = spark.read.option("header", True).option("inferSchema", True).csv(path)
        else:
            df = spark.read.parquet(path)
        df.createOrReplaceTempView(table)
        parts = set(_partition_columns(spark, path))
        for i, field in enumerate(df.schema.fields, start=1):
            rows.append((table, field.name, i, field.dataType.simpleString(), field.name in parts))
    return spark.createDataFrame(rows, DISCOVERY_SCHEMA)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def publish_table(
    spark: SparkSession, database: str, name: str, path: str, schema: StructType, keys: Sequence[str] = ()
) -> str:
    """Make the Parquet dataset at ``path`` the catalog table ``database.name``; returns its quoted name.

    An earlier publication under that name is replaced, so its partitions are forgotten
    and those on disk are found anew; the files stay as they are. A table that holds its own data is
    never replaced: that raises an error.
    """
    table = f"{_quoted(database)}.{_quoted(name)}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(database)}")
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} holds data of its own and can't be replaced by {path}")
        spark.sql(f"DROP TABLE {table}")
    columns = ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    parts = f"PARTITIONED BY ({', '.join(map(_quoted, keys))})" if keys else ""
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {table} ({columns}) USING PARQUET {parts} LOCATION '{location}'")
    if keys:
        spark.sql(f"MSCK REPAIR TABLE {table}")
    return table


def register_views(frames: Mapping[str, DataFrame]) -> None:
    """Register DataFrames as temporary views under the given names."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def query_lake(spark: SparkSession, sql: str, args: Mapping | None = None) -> DataFrame:
    """Run ad-hoc SQL over the registered views; ``args`` binds named parameters."""
    return spark.sql(sql, args=dict(args) if args else None)
