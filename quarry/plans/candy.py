"""Candy colour tallies per state: counts, maxima and summary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import read_table
from quarry.sources import files

KEYS = ("state", "color")


def _one_state(df: DataFrame, state: str | None) -> DataFrame:
    return df if state is None else df.where(F.col("state") == F.lit(state))


def counts(df: DataFrame, state: str | None = None) -> DataFrame:
    """Observations (non-NULL counts) per state and colour, most first."""
    out = _one_state(df, state).groupBy(*KEYS).agg(F.count("count").alias("total"))
    return out.orderBy(F.desc("total"), *KEYS)


def maxima(df: DataFrame, state: str | None = None) -> DataFrame:
    """Largest count per state and colour, smallest maxima first."""
    out = _one_state(df, state).groupBy(*KEYS).agg(F.max("count").alias("max_count"))
    return out.orderBy(F.asc("max_count"), *KEYS)


def summary(df: DataFrame, state: str | None = None) -> DataFrame:
    """Maximum, minimum, mean and number of counts per state and colour, highest mean first."""
    out = _one_state(df, state).groupBy(*KEYS).agg(
        F.max("count").alias("max_count"),
        F.min("count").alias("min_count"),
        F.avg("count").alias("avg_count"),
        F.count("count").alias("total"),
    )
    return out.orderBy(F.desc_nulls_last("avg_count"), *KEYS)


def read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A candy CSV with a header: names from the header, types inferred from the values."""
    df = files.read_csv(spark, path, header=True)
    return df.select(*[F.col(c).alias(c.lower()) for c in df.columns])


def counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return counts(read_table(spark, source_dir, "candy_tally"))


def maxima_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return maxima(read_table(spark, source_dir, "candy_tally"))


def summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return summary(read_table(spark, source_dir, "candy_tally"))


COUNTS_SQL = (
    "SELECT state, color, count(count) AS total FROM candy_tally GROUP BY ALL ORDER BY total DESC, state, color"
)
MAXIMA_SQL = (
    "SELECT state, color, max(count) AS max_count FROM candy_tally GROUP BY ALL ORDER BY max_count, state, color"
)
SUMMARY_SQL = (
    "SELECT state, color, max(count) AS max_count, min(count) AS min_count, avg(count) AS avg_count, "
    "count(count) AS total FROM candy_tally GROUP BY ALL ORDER BY avg_count DESC, state, color"
)
TALLY_SQL = "SELECT state, color, count FROM candy_tally"
