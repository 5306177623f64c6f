"""Run one job from the command line.

    spark-submit --py-files commerce_lake.zip -m commerce_lake JOB RAW_ROOT [OUTPUT]
    python -m commerce_lake JOB RAW_ROOT [OUTPUT]

Without OUTPUT the first rows are printed; with it the result is written
there as Parquet, replacing what was there.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from commerce_lake import jobs
from commerce_lake.sources import write_parquet


def job_names() -> list[str]:
    skip = {"register_lake"}
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if callable(fn) and getattr(fn, "__module__", "") == jobs.__name__ and not name.startswith("_")
        and name not in skip and not isinstance(fn, type)
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="commerce_lake", description="Run one commerce_lake job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("root", help="folder of the raw drop (<root>/<table>.parquet or .csv)")
    parser.add_argument("output", nargs="?", help="write the result here as Parquet instead of printing")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without an output path")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"commerce_lake {args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.root)
    if args.output:
        print(f"{args.job}: {write_parquet(result, args.output)} rows written to {args.output}")
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
