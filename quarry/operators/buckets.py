"""Labelling rows by ordered rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """The label of the first rule whose condition holds, else ``default``.

    A condition that evaluates to NULL does not hold, so NULL inputs fall
    through to later rules and finally to ``default``.
    """
    expr = None
    for cond, label in rules:
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(default) if expr is None else expr.otherwise(default)
