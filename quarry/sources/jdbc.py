"""Relational database sources read over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    split_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read a database table; with ``split_column`` the read is split into ranges.

    Each of ``num_partitions`` tasks reads one stride of ``split_column``
    between ``bounds`` (the first and last strides are open-ended, so no
    row is lost when the bounds are approximate). Without a split column a
    single task reads the whole table.
    """
    if split_column is None:
        return spark.read.jdbc(url, table, properties=dict(properties))
    if bounds is None:
        bounds = _bounds(spark, url, table, split_column, properties)
    low, high = bounds
    return spark.read.jdbc(
        url,
        table,
        column=split_column,
        lowerBound=int(low),
        upperBound=int(high) + 1,
        numPartitions=max(1, int(num_partitions)),
        properties=dict(properties),
    )


def _bounds(
    spark: SparkSession, url: str, table: str, column: str, properties: Mapping[str, str]
) -> tuple[int, int]:
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b"
    row = spark.read.jdbc(url, query, properties=dict(properties)).first()
    lo, hi = (row[0], row[1]) if row is not None else (None, None)
    return (int(lo or 0), int(hi or 0))


def snapshot(
    spark: SparkSession,
    url: str,
    tables: Mapping[str, str | None],
    properties: Mapping[str, str],
    out_dir: str,
    num_partitions: int = 8,
) -> DataFrame:
    """Copy database tables to Parquet under ``out_dir/<table>``.

    ``tables`` maps each table to its split column (or None for a single
    read). Returns one row per table: ``table_name, n_rows`` counted from
    the written copy.
    """
    counts = []
    for table, split in tables.items():
        df = read_jdbc(spark, url, table, properties, split, num_partitions=num_partitions)
        target = f"{out_dir.rstrip('/')}/{table}"
        df.write.mode("overwrite").parquet(target)
        counts.append(
            spark.read.parquet(target).groupBy().count().selectExpr(f"'{table}' AS table_name", "count AS n_rows")
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
