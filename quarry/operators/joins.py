"""Joins on an equal key with period conditions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_value_in_force(
    events: DataFrame,
    periods: DataFrame,
    key: str,
    at: str,
    value: str,
    period: tuple[str, str] = ("from_date", "to_date"),
) -> DataFrame:
    """Add to each event the ``value`` in force at its time ``at``, and the ``next_`` one.

    A period is in force from its start up to, not including, its end; of
    several, the one that started last counts. The next value is that of the
    first period to start after the event. Either is NULL if there is none.
    Events that are equal in every column become one.
    """
    start, end = (F.col(f"_{c}") for c in period)
    known = periods.select(F.col(key).alias("_key"), *(F.col(c).alias(f"_{c}") for c in period), F.col(value).alias("_value"))
    met = events.join(known, F.col(key) == F.col("_key"), "left")
    here = F.when((start <= F.col(at)) & (F.col(at) < end), F.struct(start.alias("start"), "_value"))
    later = F.when(start > F.col(at), F.struct(start.alias("start"), "_value"))
    out = met.groupBy(*events.columns).agg(F.max(here).alias("_here"), F.min(later).alias("_later"))
    return out.select(*events.columns, F.col("_here._value").alias(value), F.col("_later._value").alias(f"next_{value}"))


def join_contained(
    outer: DataFrame,
    inner: DataFrame,
    keys: Sequence[str],
    outer_period: tuple[str, str],
    inner_period: tuple[str, str],
) -> DataFrame:
    """Inner join on equal ``keys`` where the inner period lies within the outer one.

    Both ends are inclusive: ``inner.from >= outer.from`` and
    ``inner.to <= outer.to``. The key equality drives the join (hash
    partitioning or broadcast); the period test is a residual condition,
    so only rows sharing a key are compared. Both inputs must already
    carry distinct column names apart from ``keys``.
    """
    o, i = outer.alias("_outer"), inner.alias("_inner")
    cond = [F.col(f"_outer.{k}") == F.col(f"_inner.{k}") for k in keys]
    cond.append(F.col(f"_inner.{inner_period[0]}") >= F.col(f"_outer.{outer_period[0]}"))
    cond.append(F.col(f"_inner.{inner_period[1]}") <= F.col(f"_outer.{outer_period[1]}"))
    inner_cols = [F.col(f"_inner.{c}") for c in inner.columns if c not in keys]
    return o.join(i, cond, "inner").select("_outer.*", *inner_cols)
