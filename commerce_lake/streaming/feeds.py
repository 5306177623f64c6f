"""Streaming sources over arriving Parquet files, and per-batch logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from commerce_lake.operators.arrival import arrival_order
from commerce_lake.schemas import RAW_TABLES
from commerce_lake.sources import path_exists, read_parquet

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Spark skips files older than this, counted from the newest file seen; a late file must not be lost.
MAX_FILE_AGE = "36500d"
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state in RocksDB (on local disk, spilling) unless a provider was chosen.

    Only takes effect for queries whose checkpoint does not exist yet.
    """
    current = spark.conf.get(_PROVIDER_KEY, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_PROVIDER_KEY, ROCKSDB_PROVIDER)


def read_feed(
    spark: SparkSession,
    root: str,
    name: str,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files of one feed with a declared schema.

    A feed is a folder of Parquet files ``<root>/<name>`` or
    ``<root>/<name>.parquet``; a single file ``<root>/<name>.parquet`` is
    read through its folder with a file-name filter.  Rows carry
    ``_arrival`` (see :func:`arrival_order`), which orders them as they arrived.
    A file is read however old it is when it turns up.
    """
    schema = schema or RAW_TABLES[name]
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder = f"{root.rstrip('/')}/{name}"
    single = f"{folder}.parquet"
    if path_exists(spark, folder):
        df = reader.parquet(folder)
    elif _is_dir(spark, single):
        df = reader.parquet(single)
    else:
        df = reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return arrival_order(df)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


class BatchLog:
    """A folder of per-batch datasets, ``<path>/batch_id=<n>``.

    Writing a batch replaces that batch's folder only, so replaying a batch
    after a restart is harmless; readers see every batch with its id.  A
    batch may be marked as a snapshot (its folder then holds the complete
    table), after which readers only need that batch and later ones: the
    ``batch_id`` filter prunes older folders from the scan.
    """

    def __init__(self, path: str, schema: StructType):
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(
            f"{self.path}/batch_id={batch_id}"
        )

    def _full_schema(self) -> StructType:
        return StructType(list(self.schema.fields) + [StructField("batch_id", LongType(), True)])

    def read(self, spark: SparkSession, since: int | None = None, before: int | None = None) -> DataFrame:
        """Logged rows with their ``batch_id`` in ``[since, before)``; empty before the first batch."""
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], self._full_schema())
        df = read_parquet(spark, self.path, self._full_schema())
        if since is not None:
            df = df.where(F.col("batch_id") >= since)
        if before is not None:
            df = df.where(F.col("batch_id") < before)
        return df

    def mark_snapshot(self, spark: SparkSession, batch_id: int) -> None:
        """Record that batch ``batch_id`` holds the complete table."""
        spark.createDataFrame([(batch_id,)], "snapshot long").coalesce(1).write.mode("overwrite").parquet(
            f"{self.path}/_snapshots/at={batch_id}"
        )

    def snapshot_floor(self, spark: SparkSession, before: int | None = None) -> int | None:
        """The latest snapshot batch id (below ``before`` if given), or None."""
        marks = f"{self.path}/_snapshots"
        if not path_exists(spark, marks):
            return None
        ids = spark.read.schema("snapshot long, at long").parquet(marks)
        if before is not None:
            ids = ids.where(F.col("snapshot") < before)
        return ids.agg(F.max("snapshot")).first()[0]

    def current(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Rows from the latest snapshot on (all rows when there is none)."""
        return self.read(spark, since=self.snapshot_floor(spark, before), before=before)


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """For each key, the row of the highest batch id (keys must be unique within a batch).

    Computed as a grouped ``max_by``, which combines map-side before the shuffle.
    """
    rest = [c for c in log.columns if c not in keys and c != "batch_id"]
    picked = log.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col("batch_id")).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def run_available(query) -> None:
    """Wait for an ``availableNow`` query to process everything present, then stop."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
