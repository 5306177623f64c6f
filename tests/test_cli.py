"""The command-line runner writes a job's result where asked."""

import tempfile

from commerce_lake.__main__ import job_names, main
from tests.conftest import data_dir


def test_cli_writes_job_result(spark):
    assert {"freight_by_location", "medallion_refresh", "stream_daily_sales"} <= set(job_names())
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/sizes"
    assert main(["product_size_mix", data_dir("sf0.001"), out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["product_category_name", "products", "avg_weight_g", "small", "medium", "large"]
    assert written.count() > 0
