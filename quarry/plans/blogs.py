"""Blog posts: per-post metrics and typed reading of JSON posts with a list column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import read_table
from quarry.sources import files

# Declared schema of a post; campaigns is a list of tags.
SCHEMA = (
    "id BIGINT, first STRING, last STRING, url STRING, published STRING, hits INT, campaigns ARRAY<STRING>"
)


def metrics(df: DataFrame, threshold: int = 10000) -> DataFrame:
    """Doubled hits, hits plus id, a big-hitter flag and the author id text per post."""
    hits = F.col("hits").cast("bigint")
    return df.select(
        "id",
        (hits * 2).alias("hits_doubled"),
        (hits + F.col("id")).alias("hits_plus_id"),
        (F.col("hits") > F.lit(threshold)).alias("big_hitter"),
        F.concat(F.col("first"), F.col("last"), F.col("id").cast("string")).alias("authors_id"),
    )


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines posts read with the declared schema (no inference pass)."""
    return files.read_json(spark, path, schema=SCHEMA)


def metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics(read_table(spark, source_dir, "blog_posts"))


METRICS_SQL = (
    "SELECT id, hits::BIGINT * 2 AS hits_doubled, hits::BIGINT + id AS hits_plus_id, hits > 10000 AS big_hitter, "
    "first || last || CAST(id AS VARCHAR) AS authors_id FROM blog_posts"
)
POSTS_SQL = "SELECT id, first, last, url, published, hits, campaigns FROM blog_posts"
