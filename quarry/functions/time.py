"""Timestamp parsing and calendar expressions.

Parsing never fails a job: text in another form, or naming an impossible
date, gives NULL (``try_to_timestamp``), so the jobs behave the same whether
or not the session runs in ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: ColumnOrName, fmt: str) -> Column:
    """Wall-clock timestamp from text in ``fmt`` (Spark datetime pattern); NULL if unreadable."""
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def parse_yearless(c: ColumnOrName, fmt: str, year: int, digits: int | None = None) -> Column:
    """Timestamp from text that carries no year, such as ``MMddHHmm``.

    ``year`` supplies the year, which decides whether 29 February exists.
    With ``digits`` set, only text of exactly that many decimal digits is read.
    """
    c = _col(c)
    parsed = F.try_to_timestamp(F.concat(F.lit(f"{year:04d}"), c), F.lit("yyyy" + fmt))
    if digits is None:
        return parsed
    return F.when(c.rlike(f"^[0-9]{{{digits}}}$"), parsed)


def date_parts(c: ColumnOrName, parts: tuple[str, ...] = ("year", "month", "day")) -> list[Column]:
    """Calendar parts of a timestamp as int columns named after the parts."""
    c = _col(c)
    makers = {
        "year": F.year,
        "month": F.month,
        "day": F.dayofmonth,
        "hour": F.hour,
        "week": F.weekofyear,
    }
    return [makers[p](c).cast("int").alias(p) for p in parts]


def days_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Whole days from ``start`` to ``end`` after truncating both to dates."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))
