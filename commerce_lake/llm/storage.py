"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ..session import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as compressed Parquet and read it back, which also cuts its lineage."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/corpus/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
