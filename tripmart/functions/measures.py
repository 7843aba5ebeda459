"""Measures shared by all marts, computed directly or from additive partial aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each average measure to its source trip column.
_AVG_SOURCE_COLUMNS = {
    "avg_distance": "trip_distance",
    "avg_fare": "fare_amount",
    "avg_tip": "tip_amount",
    "avg_total": "total_amount",
}

MEASURE_COLUMNS = {
    "trip_count": "bigint",
    **dict.fromkeys(_AVG_SOURCE_COLUMNS, "double"),
    "total_revenue": "double",
}

PARTIAL_COLUMNS = {
    "trip_count": "bigint",
    **{f"{name}_sum": "double" for name in _AVG_SOURCE_COLUMNS.values()},
    **{f"{name}_count": "bigint" for name in _AVG_SOURCE_COLUMNS.values()},
}


def trip_count() -> Column:
    return F.expr("count(*) AS trip_count")


def total_revenue() -> Column:
    return F.expr("sum(total_amount) AS total_revenue")


def measures() -> list[Column]:
    """Return aggregates for trip count, unrounded averages (ignoring nulls) and revenue."""
    averages = [
        F.expr(f"avg({name}) AS {alias}") for alias, name in _AVG_SOURCE_COLUMNS.items()
    ]
    return [trip_count(), *averages, total_revenue()]


def partial_measures() -> list[Column]:
    """Return partial sums and counts that `merged_measures` can roll up across groups."""
    sums = [
        F.expr(f"sum({name}) AS {name}_sum") for name in _AVG_SOURCE_COLUMNS.values()
    ]
    counts = [
        F.expr(f"count({name}) AS {name}_count")
        for name in _AVG_SOURCE_COLUMNS.values()
    ]
    return [trip_count(), *sums, *counts]


def merged_measures() -> list[Column]:
    """Roll up `partial_measures` rows into the same aggregates as `measures`."""
    averages = [
        F.expr(f"try_divide(sum({name}_sum), sum({name}_count)) AS {alias}")
        for alias, name in _AVG_SOURCE_COLUMNS.items()
    ]
    return [
        *sum_columns("trip_count"),
        *averages,
        F.expr("sum(total_amount_sum) AS total_revenue"),
    ]


def sum_columns(*names: str) -> list[Column]:
    """Sum each named column, keeping its original name."""
    return [F.expr(f"sum({name}) AS {name}") for name in names]
