"""Gap-based sessions per key, resistant to a key that holds most of the rows.

A plain ``lag() OVER (PARTITION BY key ORDER BY ts)`` sorts every row of a
key inside one task. Here the work is split in two stages instead:

1. Time is cut into slices no longer than the gap. Two rows of a key in the
   same slice are at most one gap apart, so a (key, slice) cell always lies
   inside one session, and a plain aggregation reduces each cell to its
   first time, last time and row count. The aggregation combines rows
   inside each task before the shuffle, so a key with a third of all rows
   ships one small row per slice and task, and no row is sorted.
2. The cells of each key are chained in time order: a cell starts a new
   session only when it begins more than the gap after the latest end seen
   so far. A key has at most one cell per slice it is active in, so this
   stage stays small whatever the row count.

The result is exactly the single-pass answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(df: DataFrame, key: str, ts: str, gap_seconds: float) -> DataFrame:
    """Split each key's rows into sessions.

    A session is a maximal run of rows, in ``ts`` order, where each row is
    at most ``gap_seconds`` after the previous one (inclusive). Rows with a
    NULL ``ts`` are ignored. Returns ``key, session_start, session_end,
    n_rows``.
    """
    gap_us = int(round(gap_seconds * 1_000_000))
    slice_us = max(gap_us, 1)
    t = F.unix_micros(F.col(ts))
    # Exact integer floor to the slice start, also for times before 1970.
    cells = (
        df.select(F.col(key).alias("_k"), t.alias("_t"))
        .groupBy("_k", (F.col("_t") - F.pmod(F.col("_t"), F.lit(slice_us))).alias("_slice"))
        .agg(F.min("_t").alias("_start"), F.max("_t").alias("_end"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_start").isNotNull())
    )

    along_key = Window.partitionBy("_k").orderBy("_start")
    latest_end = F.max("_end").over(along_key.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(latest_end.isNull() | (F.col("_start") - latest_end > gap_us), 1).otherwise(0)
    sessions = (
        cells.withColumn("_new", starts)
        .withColumn("_sid", F.sum("_new").over(along_key.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("_k", "_sid")
        .agg(F.min("_start").alias("_start"), F.max("_end").alias("_end"), F.sum("_n").alias("_n"))
    )
    return sessions.select(
        F.col("_k").alias(key),
        F.timestamp_micros("_start").alias("session_start"),
        F.timestamp_micros("_end").alias("session_end"),
        F.col("_n").cast("bigint").alias("n_rows"),
    )
