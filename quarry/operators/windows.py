"""Per-group values attached to every row: group totals and latest values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import fresh_path


def _attach(
    df: DataFrame,
    per_group: DataFrame,
    keys: list[str],
    names: list[str],
    keep_null_keys: bool,
) -> DataFrame:
    """Join one-row-per-group values back onto every row of ``df``.

    The values are written to the shared folder first, so that Spark plans
    the join by their size in bytes: small ones are broadcast and the rows
    of ``df`` not shuffled; for large ones both sides are shuffled on the
    keys and adaptive execution splits a partition that a hot key makes too
    large. NULL keys match each other when ``keep_null_keys``.
    """
    path = fresh_path(df.sparkSession, "group_values")
    per_group.write.parquet(path)
    small = df.sparkSession.read.schema(per_group.schema).parquet(path).alias("_grp")
    if keep_null_keys:
        cond = [F.col(f"_row.{k}").eqNullSafe(F.col(f"_grp.{k}")) for k in keys]
    else:
        cond = [F.col(f"_row.{k}") == F.col(f"_grp.{k}") for k in keys]
    return df.alias("_row").join(small, cond, "inner").select("_row.*", *[F.col(f"_grp.{n}") for n in names])


def with_group_total(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    name: str,
    keep_null_keys: bool = True,
    method: str = "join",
) -> DataFrame:
    """Attach to every row the bigint sum of ``measure`` over its group.

    ``keep_null_keys`` decides what happens to rows with a NULL key:
    kept, with NULL grouped like any other value (window semantics), or
    dropped (inner join-back semantics).

    ``method="join"`` aggregates first (partial aggregation, one small
    shuffle) and joins the totals back, by broadcast or by shuffling as
    their size in bytes suggests.
    ``method="window"`` evaluates ``sum() OVER (PARTITION BY keys)``, which
    keeps each group in one task and only suits bounded groups.
    """
    keys = list(keys)
    if method == "window":
        out = df.withColumn(name, F.sum(F.col(measure).cast("bigint")).over(Window.partitionBy(*keys)))
        if not keep_null_keys:
            for k in keys:
                out = out.where(F.col(k).isNotNull())
        return out
    if method != "join":
        raise ValueError(f"unknown method {method!r}")
    group_totals = df.groupBy(*keys).agg(F.sum(F.col(measure).cast("bigint")).alias(name))
    return _attach(df, group_totals, keys, [name], keep_null_keys)


def with_latest(
    df: DataFrame,
    key: str | Sequence[str],
    spec: Mapping[str, tuple[str, str]],
    method: str = "join",
) -> DataFrame:
    """Attach each entity's latest value of several columns to all its rows.

    ``spec`` maps an output name to ``(value_column, order_column)``: the
    value on the entity's row with the greatest order value; among rows
    tied on that order value, the greatest value. Rows with a NULL key
    form one entity.

    ``method="join"`` finds all latest values in one aggregation (a max
    over ``(order, value)`` pairs, combined inside each task before the
    shuffle) and joins them back as ``with_group_total`` does, so an
    entity with a very large share of the rows never sits in one task.
    ``method="window"`` uses one window partitioned by the key with an
    unordered frame: a single shuffle and no sort, for bounded entities.
    """
    keys = [key] if isinstance(key, str) else list(key)
    pairs = {name: F.struct(F.col(order).alias("o"), F.col(value).alias("v")) for name, (value, order) in spec.items()}
    if method == "window":
        w = Window.partitionBy(*keys)
        return df.withColumns({name: F.max(pair).over(w).getField("v") for name, pair in pairs.items()})
    if method != "join":
        raise ValueError(f"unknown method {method!r}")
    latest = df.groupBy(*keys).agg(*[F.max(pair).getField("v").alias(name) for name, pair in pairs.items()])
    return _attach(df, latest, keys, list(spec), True)


def with_last_known(df: DataFrame, key: str, order: str, part: str, value: str, to: str, current: bool = True) -> DataFrame:
    """Add ``to``: the latest non-NULL ``value`` of the same ``key`` in ``order``, of this row or an earlier one.

    Without ``current`` only earlier rows count. ``part`` numbers stretches of the
    order, such as days. Rows are sorted within a part, and the last value of each
    part is carried to the later ones, so a key with most of the rows is spread over its parts.
    """
    known = F.max(F.when(F.col(value).isNotNull(), F.struct(order, value)))[value]
    earlier = Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = df.groupBy(key, part).agg(known.alias("_last")).select(key, part, F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    within = Window.partitionBy(key, part).orderBy(order).rowsBetween(Window.unboundedPreceding, 0 if current else -1)
    found = F.coalesce(F.last(value, ignorenulls=True).over(within), F.col("_before"))
    return df.join(parts, [key, part]).withColumn(to, found).drop("_before")
