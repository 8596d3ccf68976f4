"""Column expressions: every function returns a ``Column`` evaluated inside the JVM."""

from quarry.functions.text import (
    ascii_only,
    blank_as,
    count_blank,
    extract,
    extract_backwards,
    whole_number,
)
from quarry.functions.time import date_parts, days_between, parse_timestamp, parse_yearless

__all__ = [
    "ascii_only",
    "blank_as",
    "count_blank",
    "date_parts",
    "days_between",
    "extract",
    "extract_backwards",
    "parse_timestamp",
    "parse_yearless",
    "whole_number",
]
