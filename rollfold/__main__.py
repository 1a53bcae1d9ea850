"""Run one ready-made job from the command line.

    python -m rollfold <module>.<job> <input folder> [--out <parquet path>] [--show N]

The session is built from the usual Spark configuration (``spark-submit``
options or ``spark-defaults.conf``); ``spark.checkpoint.dir`` must name a
shared folder for jobs that write.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rollfold", description="Run a rollfold job over a folder of tables.")
    parser.add_argument("job", help="module and function in rollfold.jobs, such as spend_loads.spend_daily_refresh")
    parser.add_argument("folder", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    module, _, name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"rollfold.jobs.{module}"), name)
    spark = SparkSession.builder.appName(f"rollfold {args.job}").getOrCreate()
    result = job(spark, args.folder)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
