"""Binding untyped tables to declared record types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def _compatible(source: T.DataType, target: T.DataType) -> bool:
    """Whether values of ``source`` fit ``target`` without loss of meaning."""
    if isinstance(source, T.NullType):
        return True
    if type(source) is type(target):
        if isinstance(target, T.ArrayType):
            return _compatible(source.elementType, target.elementType)
        if isinstance(target, T.StructType):
            return _missing_or_mistyped(source, target) == []
        return True
    if isinstance(target, _INTEGRAL):
        return isinstance(source, _INTEGRAL) and _width(source) <= _width(target)
    if isinstance(target, _FRACTIONAL):
        return isinstance(source, _INTEGRAL + _FRACTIONAL)
    return False


def _width(t: T.DataType) -> int:
    return {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8}[type(t)]


def _missing_or_mistyped(actual: T.StructType, declared: T.StructType) -> list[str]:
    by_name = {f.name.lower(): f for f in actual.fields}
    problems = []
    for field in declared.fields:
        found = by_name.get(field.name.lower())
        if found is None:
            problems.append(f"missing field {field.name}")
        elif not _compatible(found.dataType, field.dataType):
            problems.append(
                f"field {field.name} is {found.dataType.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    return problems


def check_schema(actual: T.StructType, declared: T.StructType) -> None:
    """Raise ``ValueError`` naming every declared field that is absent or has an incompatible type."""
    problems = _missing_or_mistyped(actual, declared)
    if problems:
        raise ValueError("input does not fit the record type: " + "; ".join(problems))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind ``df`` to a record type by field name, in the record's column order.

    Fails at plan time, before any row is produced, if a field is missing
    or its type cannot widen into the declared one.
    """
    check_schema(df.schema, schema)
    return df.to(schema)


def filter_map(df: DataFrame, cond: Column, schema: T.StructType) -> DataFrame:
    """Keep rows matching ``cond`` and map them to the narrower record ``schema``."""
    return conform(df.where(cond), schema)
