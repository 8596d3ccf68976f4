"""Streaming jobs: input arriving in steps, restarts on the same checkpoint, late rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from quarry.streaming import devices as device_stream
from quarry.streaming import logs as log_stream
from tests.support import normalise, spark_rows

# Made-up access-log lines; the last batch holds a line for an hour seen earlier.
FIRST = [
    'a - - [01/Jul/2024:10:00:00 -0400] "GET /x HTTP/1.0" 200 10',
    'b - - [01/Jul/2024:10:30:00 -0400] "GET /y HTTP/1.0" 404 -',
    "garbage",
]
SECOND = [
    'c - - [01/Jul/2024:11:05:00 -0400] "GET /x HTTP/1.0" 200 5',
    'a - - [01/Jul/2024:10:59:59 -0400] "GET /x HTTP/1.0" 200 10',
    'a - - [01/Jul/2024:10:59:59 -0400] "GET /x HTTP/1.0" 200 10',
]


def _drop(spark, folder, name, lines):
    spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1).write.parquet(os.path.join(folder, name))


def test_hourly_status_counts_late_lines_and_survives_restarts(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, d) for d in ("landing", "out", "ckpt"))
    os.makedirs(landing)
    _drop(spark, landing, "batch1", FIRST)
    log_stream.hourly_status(spark, os.path.join(landing, "*"), out, ckpt)
    _drop(spark, landing, "batch2", SECOND)
    log_stream.hourly_status(spark, os.path.join(landing, "*"), out, ckpt)
    got = log_stream.hourly_status(spark, os.path.join(landing, "*"), out, ckpt)
    rows = sorted((r[0].hour, r[1], r[2]) for r in got.collect())
    assert rows == [(10, 200, 3), (10, 404, 1), (11, 200, 1)]


def test_device_alerts_match_batch_counts(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, d) for d in ("landing", "out", "ckpt"))
    schema = "device_id bigint, c02_level bigint, cca3 string, timestamp bigint"
    base = 1_719_792_000_000
    first = [(1, 1500, "USA", base + 1), (2, 1300, "USA", base + 2), (3, 1600, None, base + 700_000)]
    second = [(4, 1401, "USA", base + 599_999), (5, 1500, "ESP", base + 600_000)]
    os.makedirs(landing)
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(os.path.join(landing, "b1"))
    device_stream.co2_alerts(spark, os.path.join(landing, "*"), out, ckpt)
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(os.path.join(landing, "b2"))
    got = device_stream.co2_alerts(spark, os.path.join(landing, "*"), out, ckpt)
    everything = spark.createDataFrame(first + second, schema).where(F.col("c02_level") > 1400)
    want = everything.groupBy(
        (F.floor(F.col("timestamp") / 600000) * 600000).cast("bigint").alias("w"), "cca3"
    ).count()
    assert normalise(spark_rows(got)) == normalise(spark_rows(want))
    assert sorted(r[2] for r in got.collect()) == [1, 1, 2]


def test_hourly_status_with_bounded_lateness_appends_closed_hours(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, d) for d in ("landing", "out", "ckpt"))
    os.makedirs(landing)
    # Made-up lines: hours 10 and 11 first, then a line at 14 moves the watermark past them,
    # then a line for hour 10 arrives too late to count.
    _drop(spark, landing, "batch1", FIRST + SECOND)
    log_stream.hourly_status(spark, os.path.join(landing, "*"), out, ckpt, lateness="1 hour")
    _drop(spark, landing, "batch2", ['d - - [01/Jul/2024:14:00:00 -0400] "GET /z HTTP/1.0" 200 1'])
    log_stream.hourly_status(spark, os.path.join(landing, "*"), out, ckpt, lateness="1 hour")
    _drop(spark, landing, "batch3", ['e - - [01/Jul/2024:10:10:00 -0400] "GET /x HTTP/1.0" 200 1'])
    got = log_stream.hourly_status(spark, os.path.join(landing, "*"), out, ckpt, lateness="1 hour")
    rows = sorted((r[0].hour, r[1], r[2]) for r in got.collect())
    assert rows == [(10, 200, 3), (10, 404, 1), (11, 200, 1)]


def test_device_alerts_with_bounded_lateness_append_closed_windows(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, d) for d in ("landing", "out", "ckpt"))
    schema = "device_id bigint, c02_level bigint, cca3 string, timestamp bigint"
    base = 1_719_792_000_000
    os.makedirs(landing)
    batches = [
        [(1, 1500, "USA", base + 1), (2, 1500, "USA", base + 2), (3, 1500, "ESP", base + 700_000)],
        [(4, 1500, "USA", base + 5_000_000)],
        [(5, 1500, "USA", base + 3)],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(landing, f"b{i}"))
        got = device_stream.co2_alerts(spark, os.path.join(landing, "*"), out, ckpt, lateness_ms=600_000)
    assert sorted(tuple(r) for r in got.collect()) == [(base, "USA", 2), (base + 600_000, "ESP", 1)]


def test_log_ingest_starts_on_an_empty_landing_folder(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, d) for d in ("landing", "out", "ckpt"))
    os.makedirs(landing)
    pattern = os.path.join(landing, "*")
    assert log_stream.ingest(spark, pattern, out, ckpt).count() == 0
    _drop(spark, landing, "batch1", FIRST)
    assert log_stream.ingest(spark, pattern, out, ckpt).count() == 3


def test_counters_on_an_empty_landing_folder_return_no_rows(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    hourly = log_stream.hourly_status(spark, landing, os.path.join(scratch, "h"), os.path.join(scratch, "hc"))
    alerts = device_stream.co2_alerts(spark, landing, os.path.join(scratch, "a"), os.path.join(scratch, "ac"))
    assert hourly.count() == 0 and hourly.columns == ["window_start", "status", "n_logs"]
    assert alerts.count() == 0 and alerts.columns == ["window_start", "cca3", "n_alerts"]
