"""Ordering helpers: top-k with a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def top(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order``.

    Spark plans this as a per-partition top-k followed by one merge of
    ``k`` rows per partition, never a full sort. Callers pass enough
    tie-breaking keys for the order to be total, so the result is the
    same on every run.
    """
    return df.orderBy(*order).limit(k)
