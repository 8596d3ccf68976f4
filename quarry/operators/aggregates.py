"""Grouped and global aggregations.

All of these compile to Spark's two-phase hash aggregation: a partial
aggregate inside each map task, one shuffle of the partial results on the
group keys, and a final merge. A hot group therefore costs one partial row
per map task on the shuffle, not its full row count.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import count_blank

_STAT_FUNCTIONS = {
    "avg": F.avg,
    "max": F.max,
    "min": F.min,
    "count": F.count,
    "sum": F.sum,
}

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def frequency(df: DataFrame, keys: Sequence[str | Column], name: str = "n") -> DataFrame:
    """Rows per group; NULL keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def totals(df: DataFrame, keys: Sequence[str | Column], measures: Iterable[str]) -> DataFrame:
    """Sum several measures per group at once, widened to bigint; NULLs are ignored."""
    return df.groupBy(*keys).agg(*[F.sum(F.col(m).cast("bigint")).alias(m) for m in measures])


def stats(
    df: DataFrame,
    keys: Sequence[str | Column],
    spec: Mapping[str, Sequence[str]],
    by_function: bool = True,
) -> DataFrame:
    """Apply named statistics (avg, max, min, count, sum) to columns per group.

    Output columns are ``<function>_<column>``; with ``by_function`` they are
    ordered function by function (all averages, then all maxima, ...),
    otherwise column by column. ``count`` counts non-NULL values.
    """
    pairs = [(fn, c) for c, fns in spec.items() for fn in fns]
    if by_function:
        rank = {fn: i for i, fn in enumerate(dict.fromkeys(fn for fn, _ in pairs))}
        pairs = sorted(pairs, key=lambda p: rank[p[0]])
    aggs = [_STAT_FUNCTIONS[fn](F.col(c)).alias(f"{fn}_{c}") for fn, c in pairs]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def average_all(df: DataFrame, keys: Sequence[str], prefix: str = "avg_") -> DataFrame:
    """Mean of every numeric column that is not a key, named ``<prefix><column>``."""
    numeric = [
        f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC) and f.name not in keys
    ]
    return df.groupBy(*keys).agg(*[F.avg(c).alias(prefix + c) for c in numeric])


def pivot_sum(
    df: DataFrame,
    row: str,
    column: str,
    values: Sequence[str],
    measure: str,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Contingency table: one row per ``row`` value, one bigint sum per listed ``column`` value.

    The value list is required, so Spark skips the extra job that would
    discover it. A cell with no rows (or only NULL measures) is NULL.
    """
    names = list(names or values)
    out = df.groupBy(row).pivot(column, list(values)).agg(F.sum(F.col(measure).cast("bigint")))
    return out.select(row, *[F.col(f"`{v}`").alias(n) for v, n in zip(values, names)])


def row_shares(df: DataFrame, columns: Sequence[str], names: Sequence[str], scale: int = 2) -> DataFrame:
    """Each column as a percentage of the row's sum over ``columns``, rounded half away from zero.

    A NULL cell, or a zero row total, makes every share of that row NULL.
    """
    total = None
    for c in columns:
        total = F.col(c) if total is None else total + F.col(c)
    shares = [
        F.when(total != 0, F.round(F.col(c).cast("double") * 100.0 / total.cast("double"), scale)).alias(n)
        for c, n in zip(columns, names)
    ]
    return df.select("*", *shares)


def blank_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Number of empty-string values in each column, as rows (column_name, n_blank).

    One pass over the data: a single global aggregate, then unpivoted.
    """
    counts = df.agg(*[count_blank(c).cast("bigint").alias(c.lower()) for c in columns])
    return counts.unpivot([], [c.lower() for c in columns], "column_name", "n_blank")


def distinct_counts(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Exact number of distinct non-NULL values of each column, in one row."""
    return df.agg(*[F.count_distinct(c).cast("bigint").alias(name) for name, c in columns.items()])
