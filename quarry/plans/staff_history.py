"""A staff history kept from snapshots: periods open and close as people join, change or leave.

The history lies in one folder. Each snapshot adds a part to it, with the
periods that were open after that day and those that it closed. Earlier parts
are only read, so taking a snapshot again writes the same part again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.files import open_together
from quarry.streaming.runner import read_result

OPEN_END = date(9999, 1, 1)
VALUES = ("dept_no", "title", "salary")
SCHEMA = "emp_no bigint, dept_no string, title string, salary int, valid_from date, valid_to date, day date, is_open boolean"


def _parts(spark: SparkSession, path: str) -> DataFrame:
    return read_result(spark, path, spark.createDataFrame([], SCHEMA).schema)


def take_snapshot(spark: SparkSession, snapshot: DataFrame, day: date, path: str) -> None:
    """Compare the staff on ``day`` (one row per emp_no) with the history at ``path``, and add what changed.

    A period closes on ``day`` if the employee is gone or any of ``VALUES``
    differs; NULL equals NULL. Snapshots must come in order of their days.
    """
    parts = _parts(spark, path)
    last, before = parts.agg(F.max("day"), F.max(F.when(F.col("day") < day, F.col("day")))).first()
    if last and last > day:
        raise ValueError(f"the history already goes to {last}")
    known = parts.where((F.col("day") == F.lit(before)) & F.col("is_open")).select("emp_no", F.struct(*VALUES).alias("old"), "valid_from")
    now = snapshot.select("emp_no", F.struct(*VALUES).alias("new"))
    both = known.join(now, "emp_no", "full")
    same = F.col("old").eqNullSafe(F.col("new"))
    goes_on = F.struct(F.col("old").alias("of"), "valid_from", F.lit(OPEN_END).alias("valid_to"))
    ends = F.when(F.col("old").isNotNull(), F.struct(F.col("old").alias("of"), "valid_from", F.lit(day).alias("valid_to")))
    begins = F.when(F.col("new").isNotNull(), F.struct(F.col("new").alias("of"), F.lit(day).alias("valid_from"), F.lit(OPEN_END).alias("valid_to")))
    periods = both.select("emp_no", F.explode(F.array_compact(F.when(same, F.array(goes_on)).otherwise(F.array(ends, begins)))).alias("p"))
    part = periods.select("emp_no", "p.of.*", "p.valid_from", "p.valid_to", (F.col("p.valid_to") == F.lit(OPEN_END)).alias("is_open"))
    with open_together(spark, 2):
        part.write.mode("overwrite").partitionBy("is_open").parquet(f"{path}/day={day}")


def history(spark: SparkSession, path: str) -> DataFrame:
    """All periods: those that any snapshot closed, and those open after the last one."""
    parts = _parts(spark, path)
    last = parts.agg(F.max("day")).first()[0]
    return parts.where(~F.col("is_open") | (F.col("day") == F.lit(last))).select("emp_no", *VALUES, "valid_from", "valid_to")
