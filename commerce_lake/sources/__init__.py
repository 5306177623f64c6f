"""Readers and writers for the raw, bronze, silver and gold layers."""

from commerce_lake.sources.catalog import publish_table
from commerce_lake.sources.tables import (
    path_exists,
    read_catalog_table,
    read_csv,
    read_parquet,
    read_raw,
    replace_partitions,
    table_path,
    unreadable_rows,
    write_parquet,
    write_partitioned,
)

__all__ = [
    "path_exists",
    "publish_table",
    "read_catalog_table",
    "read_csv",
    "read_parquet",
    "read_raw",
    "replace_partitions",
    "table_path",
    "unreadable_rows",
    "write_parquet",
    "write_partitioned",
]
