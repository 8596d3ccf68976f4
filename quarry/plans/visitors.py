"""Distinct visitors over any range of days, from one small summary per day instead of the log.

A summary is a HyperLogLog sketch of the day's hosts. Sketches can be merged, so
a host seen on several days counts once, and the hosts of a range follow from
its days' sketches alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.logs import parse
from quarry.session import fresh_path, read_table
from quarry.sources import files

#: A sketch has 2 to this power counters, one byte each. Its standard error is then 0.8%.
SKETCH_BITS = 14
RANGES = (7, 30)


def add_days(logs: DataFrame, path: str) -> None:
    """Add a summary for every day in parsed ``logs`` to those stored at ``path``.

    Lines that arrive later for a day already there get a summary of their own.
    """
    # Sketches leave out empty texts, but '' is a host like others.
    host = F.concat(F.lit("host "), F.col("host"))
    days = logs.where("date is not null").groupBy(F.to_date("date").alias("day")).agg(F.hll_sketch_agg(host, SKETCH_BITS).alias("hosts"))
    files.write(days, path, "parquet", mode="append")


def range_visitors(days: DataFrame, ranges: Sequence[int] = RANGES) -> DataFrame:
    """Estimate the distinct hosts in each range of days that ends with a day that has lines.

    ``days`` (day, hosts) are the stored summaries; days without one add nothing.
    """
    days = days.groupBy("day").agg(F.hll_union_agg("hosts").alias("hosts"))
    spread = days.select("hosts", "day", F.explode(F.lit([*ranges])).alias("n_days"))
    spread = spread.select("hosts", "n_days", F.explode(F.sequence("day", F.date_add("day", F.col("n_days") - 1))).alias("last_day"))
    there = days.select(F.col("day").alias("last_day"))
    merged = spread.join(there, "last_day", "left_semi").groupBy("last_day", "n_days").agg(F.hll_union_agg("hosts").alias("hosts"))
    return merged.select("last_day", "n_days", F.hll_sketch_estimate("hosts").cast("double").alias("approx_hosts"))


def range_visitors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    path = fresh_path(spark, "visitors")
    add_days(parse(read_table(spark, source_dir, "access_log")), path)
    return range_visitors(files.read_parquet(spark, path, schema="day date, hosts binary"))
