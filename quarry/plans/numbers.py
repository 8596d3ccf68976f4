"""External tables over folders of delimited files that keep receiving new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources import tables

# Declared columns of the numbers files (header-less CSV).
SCHEMA = "n1 INT, n2 INT, n3 INT"


def external_refresh(spark: SparkSession, table_folder: str, new_files: str, table: str) -> DataFrame:
    """Keep an external table over ``table_folder`` current as files are loaded into it.

    Declares ``table`` over the files already in ``table_folder``, appends
    the files at ``new_files`` to it (they stay where they are), refreshes
    it so every file shows, and returns its rows. The name is dropped again;
    an external table keeps its files, so the rows stay readable.
    """
    tables.external_table(spark, table, table_folder, SCHEMA, "csv", header=False)
    tables.load_into(spark, table, new_files, "csv", header=False)
    tables.refresh(spark, table)
    rows = spark.table(table)
    rows.schema  # resolves the table's files before its name is gone
    tables.drop_table(spark, table)
    return rows
