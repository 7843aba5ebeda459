"""Validation rules that determine which records are staged, and which of those are valid trips.

A *staged* trip has a non-negative fare. A *valid* trip passes every rule and gets a fact row.
The predicates never return null and work on both raw and conformed records: Spark orders NaN
above every number, so they reject it explicitly. They compare untransformed columns to allow
predicate pushdown to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.schema import DROPOFF, PICKUP


def _amount(name: str, comparison: str) -> str:
    return f"{name} IS NOT NULL AND NOT isnan({name}) AND {name} {comparison}"


# Predicates a valid trip must satisfy, keyed by rejection reason, in order of precedence.
RULES = {
    "bad_fare": _amount("fare_amount", ">= 0"),
    "missing_time": f"{PICKUP} IS NOT NULL AND {DROPOFF} IS NOT NULL",
    "time_order": f"{PICKUP} IS NULL OR {DROPOFF} IS NULL OR {DROPOFF} > {PICKUP}",
    "bad_distance": _amount("trip_distance", "> 0"),
    "bad_total": _amount("total_amount", "> 0"),
}

# Columns referenced by the rules.
RULE_COLUMNS = (PICKUP, DROPOFF, "trip_distance", "fare_amount", "total_amount")


def passes_rules(*rules: str) -> Column:
    """Check whether a record passes all the named `RULES`."""
    return F.expr(" AND ".join(f"({RULES[rule]})" for rule in rules))


def has_non_negative_fare() -> Column:
    """Check whether the fare is non-negative. Filters source records loaded into the lake."""
    return passes_rules("bad_fare")


def is_valid() -> Column:
    """Check whether a record passes every rule."""
    return passes_rules(*RULES)


def rejection_reason() -> Column:
    """Return the name of the first rule that a record fails, or null for a valid trip."""
    cases = " ".join(
        f"WHEN NOT ({predicate}) THEN '{rule}'" for rule, predicate in RULES.items()
    )
    return F.expr(f"CASE {cases} END")


def is_charge() -> Column:
    """Check for a non-negative fare and a positive total, whether or not the trip is valid."""
    return passes_rules("bad_fare", "bad_total")


def is_reversal() -> Column:
    """Check whether a record reverses a charge, indicated by a negative fare and total."""
    return F.expr(
        f"{_amount('fare_amount', '< 0')} AND {_amount('total_amount', '< 0')}"
    )


def all_not_null(*names: str) -> Column:
    """Check whether all the named columns are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in names))
