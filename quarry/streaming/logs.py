"""Streaming versions of the log jobs: continuous ingestion and running hourly status counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.logs import PARSE_SQL, parse
from quarry.session import fresh_path
from quarry.streaming.runner import add_changes, file_stream, read_changes, read_result, run_available, table_folder

# Raw log lines: one text column.
LINE_SCHEMA = "value STRING"


def ingest(
    spark: SparkSession, lines_folder: str, out_path: str, checkpoint: str, glob: str | None = None
) -> DataFrame:
    """Parse log lines as they arrive and append the records to a Parquet table.

    The file sink commits each micro-batch atomically through its own log,
    so a restart from ``checkpoint`` neither loses nor duplicates a line.
    Returns the table's rows.
    """
    records = parse(file_stream(spark, lines_folder, glob=glob, schema=LINE_SCHEMA))
    run_available(records.writeStream.format("parquet").option("path", out_path).outputMode("append"), checkpoint)
    return read_result(spark, out_path, records.schema)


def hourly_status(
    spark: SparkSession,
    lines_folder: str,
    out_path: str,
    checkpoint: str,
    glob: str | None = None,
    lateness: str | None = None,
) -> DataFrame:
    """Running request counts per (hour, status) while lines arrive.

    Without ``lateness`` a line counts in its own hour however late it
    arrives: counts are kept in checkpointed state with no watermark (one
    row per hour and status seen, growing with the time span covered, not
    with the number of lines), and each micro-batch adds the counts that it
    changed to ``out_path``.

    With ``lateness`` (such as ``"2 hours"``) the stream keeps a watermark
    that far behind the newest line: state for an hour is dropped once the
    watermark passes it, each closed hour is appended to ``out_path``
    exactly once, and lines arriving after their hour closed are ignored.
    """
    records = parse(file_stream(spark, lines_folder, glob=glob, schema=LINE_SCHEMA)).where(F.col("date").isNotNull())
    if lateness is None:
        counts = records.groupBy(F.date_trunc("hour", "date").alias("window_start"), "status").agg(
            F.count(F.lit(1)).alias("n_logs")
        )
        run_available(counts.writeStream.outputMode("update").foreachBatch(add_changes(out_path)), checkpoint)
        return read_changes(spark, out_path, counts.schema, ["window_start", "status"])
    counts = (
        records.withWatermark("date", lateness)
        .groupBy(F.window("date", "1 hour").alias("w"), "status")
        .agg(F.count(F.lit(1)).alias("n_logs"))
        .select(F.col("w.start").alias("window_start"), "status", "n_logs")
    )
    run_available(counts.writeStream.outputMode("append").format("parquet").option("path", out_path), checkpoint)
    return read_result(spark, out_path, counts.schema)


def ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest(
        spark, table_folder(source_dir, "access_log"), fresh_path(spark, "logs_stream"), fresh_path(spark, "logs_stream_ckpt")
    )


def hourly_status_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return hourly_status(
        spark, table_folder(source_dir, "access_log"), fresh_path(spark, "logs_hourly"), fresh_path(spark, "logs_hourly_ckpt")
    )


HOURLY_STATUS_SQL = (
    "SELECT date_trunc('hour', date) AS window_start, status, count(*) AS n_logs "
    f"FROM ({PARSE_SQL}) WHERE date IS NOT NULL GROUP BY ALL"
)
