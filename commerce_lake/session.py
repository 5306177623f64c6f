"""Session-level helpers: where this library may write, and lineage cuts."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (for example "
            "on HDFS or object storage) before running jobs that write state"
        )
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def lake_root(spark: SparkSession, raw_root: str) -> str:
    """Default lake folder for the layers built from one raw drop.

    ``spark.commerce_lake.root`` wins when set; otherwise a folder under the
    shared checkpoint directory, one per raw drop.
    """
    explicit = spark.conf.get("spark.commerce_lake.root", None)
    base = explicit.rstrip("/") if explicit else f"{checkpoint_dir(spark)}/commerce_lake"
    tag = hashlib.sha1(raw_root.rstrip("/").encode()).hexdigest()[:12]
    return f"{base}/{tag}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and forget its plan.

    Reliable checkpoints survive the loss of executors, unlike cached or
    locally checkpointed data.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
