"""Reusable ``DataFrame -> DataFrame`` operators, usable with ``DataFrame.transform``."""

from quarry.operators.aggregates import (
    average_all,
    blank_counts,
    distinct_counts,
    frequency,
    pivot_sum,
    row_shares,
    stats,
    totals,
)
from quarry.operators.buckets import bucket
from quarry.operators.graphs import components, shortest_ways
from quarry.operators.joins import join_contained, with_value_in_force
from quarry.operators.ordering import top
from quarry.operators.records import check_schema, conform, filter_map
from quarry.operators.sessions import sessionize
from quarry.operators.windows import with_group_total, with_last_known, with_latest

__all__ = [
    "average_all",
    "blank_counts",
    "bucket",
    "check_schema",
    "components",
    "conform",
    "distinct_counts",
    "filter_map",
    "frequency",
    "join_contained",
    "pivot_sum",
    "row_shares",
    "sessionize",
    "shortest_ways",
    "stats",
    "top",
    "totals",
    "with_group_total",
    "with_last_known",
    "with_latest",
    "with_value_in_force",
]
