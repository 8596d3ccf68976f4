"""Text cleaning and extraction expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A whole number written in decimal digits with an optional sign, padded by spaces.
WHOLE_NUMBER_PATTERN = r"^ *[+-]?[0-9]+ *$"

# Every character above code point 127.
NON_ASCII_PATTERN = r"[^\x00-\x7F]"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: ColumnOrName, data_type: str = "int") -> Column:
    """Parse text holding a whole number; anything else (blank, '1.5', 'N/A') is NULL.

    Surrounding spaces are ignored. Values out of range for ``data_type`` are NULL.
    """
    c = _col(c)
    return F.when(c.rlike(WHOLE_NUMBER_PATTERN), F.trim(c).try_cast(data_type))


def blank_as(c: ColumnOrName, default: str) -> Column:
    """Replace NULL and zero-length strings by ``default`` (other text is kept)."""
    c = _col(c)
    return F.when(c.isNull() | (F.length(c) == 0), F.lit(default)).otherwise(c)


def ascii_only(c: ColumnOrName, replacement: str = "N") -> Column:
    """Replace each code point outside ASCII by ``replacement``."""
    return F.regexp_replace(_col(c), NON_ASCII_PATTERN, replacement)


def extract(c: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Capture group ``group`` of the first match of ``pattern``; '' when nothing matches."""
    return F.regexp_extract(_col(c), pattern, group)


def extract_backwards(c: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Capture group ``group`` of the last match; ``pattern`` is written backwards. '' when nothing matches.

    The text is read from its end, so what stands near the end is found at once.
    """
    return F.reverse(F.regexp_extract(F.reverse(_col(c)), pattern, group))


def count_blank(c: ColumnOrName) -> Column:
    """Aggregate: number of rows whose value is the empty string (NULL is not blank)."""
    return F.count_if(_col(c) == F.lit(""))
