"""Streaming device alerts: high-CO2 readings per country in ten-minute event-time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quarry.operators.windows import with_last_known
from quarry.plans.devices import SCHEMA
from quarry.session import fresh_path
from quarry.streaming.runner import add_changes, file_stream, read_changes, read_result, run_available, table_folder

WINDOW_MS = 600_000
DAY_MS = 86_400_000
# What decides between readings of one device with the same time.
TIE_ORDER = ("c02_level", "temp", "humidity", "battery_level", "device_name")


def co2_alerts(
    spark: SparkSession,
    readings_folder: str,
    out_path: str,
    checkpoint: str,
    above: int = 1400,
    glob: str | None = None,
    lateness_ms: int | None = None,
) -> DataFrame:
    """Count readings with CO2 above ``above`` per country and ten-minute window as they arrive.

    ``window_start`` is the epoch-millisecond start of the reading's own
    window. Without ``lateness_ms`` a late reading still counts where it
    belongs: counts live in checkpointed state (one row per window and
    country) and each micro-batch adds the counts that it changed to
    ``out_path``. With ``lateness_ms`` the stream keeps a watermark that far
    behind the newest reading, drops state for closed windows, appends each
    closed window once, and ignores readings that arrive after their window
    closed.
    """
    readings = file_stream(spark, readings_folder, glob=glob, schema=SCHEMA)
    alerts = readings.where(F.col("c02_level") > F.lit(above))
    window_start = (F.floor(F.col("timestamp") / F.lit(WINDOW_MS)) * F.lit(WINDOW_MS)).cast("bigint")
    if lateness_ms is None:
        counts = alerts.groupBy(window_start.alias("window_start"), "cca3").agg(F.count(F.lit(1)).alias("n_alerts"))
        run_available(counts.writeStream.outputMode("update").foreachBatch(add_changes(out_path)), checkpoint)
        return read_changes(spark, out_path, counts.schema, ["window_start", "cca3"])
    event_time = F.timestamp_millis(F.col("timestamp"))
    counts = (
        alerts.withColumn("_event", event_time)
        .withWatermark("_event", f"{int(lateness_ms)} milliseconds")
        .groupBy(F.window("_event", "10 minutes").alias("w"), "cca3")
        .agg(F.count(F.lit(1)).alias("n_alerts"))
        .select(F.unix_millis(F.col("w.start")).alias("window_start"), "cca3", "n_alerts")
    )
    run_available(counts.writeStream.outputMode("append").format("parquet").option("path", out_path), checkpoint)
    return read_result(spark, out_path, counts.schema)


def latest_readings(spark: SparkSession, readings_folder: str, out_path: str, checkpoint: str) -> DataFrame:
    """Keep the latest reading of every device as readings arrive.

    The state is one reading per device, so late and repeated readings change
    nothing. Of readings with the same time, the one with the greatest CO2,
    temperature, humidity, battery level and name wins, NULL being lowest.
    Each micro-batch adds the rows that it changed to ``out_path``.
    """
    readings = file_stream(spark, readings_folder, schema=SCHEMA)
    # Structs compare field by field, in this order.
    latest = readings.groupBy("device_id").agg(F.max(F.struct("timestamp", *TIE_ORDER)).alias("r"))
    current = latest.select("device_id", *(f"r.{c}" for c in ("timestamp", "device_name", *TIE_ORDER[:-1])))
    run_available(current.writeStream.outputMode("update").foreachBatch(add_changes(out_path)), checkpoint)
    return read_changes(spark, out_path, current.schema, ["device_id"])


def alarms(readings: DataFrame, above: int = 1400, below: int = 1000) -> DataFrame:
    """The CO2 alarms in ``readings`` (device_id, timestamp, c02_level), one row for each device and time.

    An alarm opens at a reading above ``above`` and closes at the next one below
    ``below``; ``closed_at`` is NULL while it is open. ``n_readings`` and
    ``max_c02_level`` cover the readings from its opening to before its closing.
    """
    level = F.col("c02_level")
    signals = readings.select("device_id", "timestamp", "c02_level", F.floor(F.col("timestamp") / DAY_MS).alias("day"))
    signals = signals.withColumn("high", F.when(level > above, True).when(level < below, False))
    judged = with_last_known(signals, "device_id", "timestamp", "day", "high", "was_high", current=False)
    was_open = F.coalesce("was_high", F.lit(False))
    judged = judged.select("device_id", "timestamp", "c02_level", "day", F.coalesce("high", was_open).alias("is_open"), was_open.alias("was_open"))
    judged = judged.where("is_open or was_open").withColumn("opens", F.when(~F.col("was_open"), F.col("timestamp")))
    placed = with_last_known(judged, "device_id", "timestamp", "day", "opens", "opened_at")
    return placed.groupBy("device_id", "opened_at").agg(
        F.max(F.when(~F.col("is_open"), F.col("timestamp"))).alias("closed_at"),
        F.count_if("is_open").alias("n_readings"),
        F.max(F.when(F.col("is_open"), F.col("c02_level"))).alias("max_c02_level"),
    )


def stream_alarms(spark: SparkSession, readings_folder: str, out_path: str, checkpoint: str, above: int = 1400, below: int = 1000) -> DataFrame:
    """Raise and end CO2 alarms as readings arrive, in the order of their times, however late they come.

    A late reading may open, close, split or join alarms already reported. So
    readings are stored at ``out_path``, and each micro-batch works out anew the
    alarms of the devices it has readings of. Of readings of a device with the
    same time, the highest counts. Returns the alarms as they are now.
    """
    seen, found = f"{out_path}/readings", f"{out_path}/alarms"
    schema = StructType([SCHEMA[c] for c in ("device_id", "timestamp", "c02_level")])
    highest = lambda rows: rows.groupBy("device_id", "timestamp").agg(F.max("c02_level").alias("c02_level"))
    columns = ["opened_at", "closed_at", "n_readings", "max_c02_level"]

    def take(batch: DataFrame, batch_id: int) -> None:
        add_changes(seen)(highest(batch), batch_id)
        stored = read_result(batch.sparkSession, seen, StructType([*schema, StructField("batch", LongType())]))
        devices = stored.where(F.col("batch") == batch_id).select("device_id").distinct()
        current = alarms(highest(stored.join(devices, "device_id", "left_semi")), above, below)
        listed = current.groupBy("device_id").agg(F.collect_list(F.struct(*columns)).alias("alarms"))
        # A device whose alarms are gone gets an empty list.
        add_changes(found)(devices.join(listed, "device_id", "left"), batch_id)

    run_available(file_stream(spark, readings_folder, schema=SCHEMA).writeStream.foreachBatch(take), checkpoint)
    kind = f"device_id bigint, alarms array<struct<{', '.join(f'{c}: bigint' for c in columns)}>>"
    latest = read_changes(spark, found, spark.createDataFrame([], kind).schema, ["device_id"])
    return latest.select("device_id", F.inline("alarms"))


def alarms_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stream_alarms(spark, table_folder(source_dir, "device_readings"), fresh_path(spark, "device_alarms"), fresh_path(spark, "device_alarms_ckpt"))


def latest_readings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_readings(
        spark,
        table_folder(source_dir, "device_readings"),
        fresh_path(spark, "device_latest"),
        fresh_path(spark, "device_latest_ckpt"),
    )


def co2_alerts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return co2_alerts(
        spark,
        table_folder(source_dir, "device_readings"),
        fresh_path(spark, "device_alerts"),
        fresh_path(spark, "device_alerts_ckpt"),
    )


CO2_ALERTS_SQL = (
    "SELECT (floor(timestamp / 600000) * 600000)::BIGINT AS window_start, cca3, count(*) AS n_alerts "
    "FROM device_readings WHERE c02_level > 1400 GROUP BY ALL"
)
LATEST_READINGS_SQL = (
    "SELECT device_id, timestamp, device_name, c02_level, temp, humidity, battery_level FROM device_readings "
    "QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY timestamp DESC NULLS LAST, c02_level DESC NULLS LAST, "
    "temp DESC NULLS LAST, humidity DESC NULLS LAST, battery_level DESC NULLS LAST, device_name DESC NULLS LAST) = 1"
)
ALARMS_SQL = """
    WITH r AS (SELECT device_id, timestamp AS t, max(c02_level) AS level FROM device_readings GROUP BY ALL),
    s AS (SELECT *, CASE WHEN level > 1400 THEN 1 WHEN level < 1000 THEN 0 END AS high FROM r),
    o AS (
        SELECT *, coalesce(last_value(high IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
            coalesce(last_value(high IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS now
        FROM s WINDOW w AS (PARTITION BY device_id ORDER BY t)
    ), n AS (SELECT *, sum((now = 1 AND before = 0)::INT) OVER (PARTITION BY device_id ORDER BY t) AS no FROM o)
    SELECT device_id, min(t) FILTER (now = 1) AS opened_at, max(t) FILTER (now = 0) AS closed_at,
        count(*) FILTER (now = 1) AS n_readings, max(level) FILTER (now = 1) AS max_c02_level
    FROM n WHERE now = 1 OR before = 1 GROUP BY device_id, no
"""
