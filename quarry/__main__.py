"""Run one job over a folder of tables and store its result.

    python -m quarry plans.census.district_totals_job /data/tables /out/district_totals
    spark-submit --py-files quarry.zip quarry/__main__.py plans.logs.top_hosts_job /data/tables /out/hosts --format csv

The job is named by its module path below ``quarry`` and must be a
``*_job(spark, tables_dir)`` function. The result replaces ``output``.
"""

from __future__ import annotations

import argparse
import importlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession


def resolve(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job function ``quarry.<module>.<function>`` for ``<module>.<function>``."""
    module, _, function = name.rpartition(".")
    if not module or not function.endswith("_job"):
        raise SystemExit(f"not a job name: {name!r} (expected <module>.<name>_job)")
    try:
        job = getattr(importlib.import_module(f"quarry.{module}"), function)
    except (ModuleNotFoundError, AttributeError):
        raise SystemExit(f"unknown job: {name!r}") from None
    return job


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, run the named job and write its result."""
    parser = argparse.ArgumentParser(prog="python -m quarry", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job path, such as plans.census.district_totals_job")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", help="folder the result is written to (replaced)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "orc"])
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"quarry {args.job}").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    try:
        spark.sparkContext.setJobDescription(f"quarry {args.job} -> {args.output}")
    except Exception:
        pass
    writer = job(spark, args.tables_dir).write.mode("overwrite").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.save(args.output)


if __name__ == "__main__":
    main()
