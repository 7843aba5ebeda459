"""Repair paid trips excluded from the fact table for an invalid distance or dropoff time.

A *paid* trip has a pickup time, a non-negative fare and a positive total. Invalid paid trips are
imputed with the exact median distance or duration of the valid paid trips on the same route (the
lower median for even counts). Imputed values are never used to impute other values.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import trip, wallclock
from tripmart.functions.rules import all_not_null, is_charge, is_valid, passes_rules
from tripmart.operators import quantiles
from tripmart.operators.frames import broadcast_if_small, cut_lineage, run_concurrently
from tripmart.schema import (
    DROPOFF,
    DROPOFF_ZONE,
    PICKUP,
    PICKUP_ZONE,
    TRIP_COLUMNS,
    declared,
)
from tripmart.sources.database import Database
from tripmart.sources.table import Table

_ROUTE_KEYS = [PICKUP_ZONE, DROPOFF_ZONE]

REPAIRED_TRIPS = Table(
    "repaired_trips",
    "The valid trips, and the paid ones that estimates from their route make valid",
    {
        **TRIP_COLUMNS,
        "distance_estimated": "boolean",
        "dropoff_estimated": "boolean",
        "recorded_distance": "double",
        "recorded_dropoff": "timestamp_ntz",
        "pickup_date": "date",
    },
    partition_by=("pickup_date",),
    cluster_by=(PICKUP_ZONE,),
    keeps_repeats=True,
    notes={
        "recorded_distance": "The value that an estimate replaced; null in all other rows",
        "recorded_dropoff": "The value that an estimate replaced; null in all other rows",
    },
)

UNREPAIRED_TRIPS = Table(
    "unrepaired_trips",
    "Paid trips that need an estimate, but lack a zone or any donor on their route",
    {**TRIP_COLUMNS, "problem": "string"},
)


def repair_trips(database: Database, raw_df: DataFrame) -> None:
    """Overwrite the repaired trips and quarantine tables, leaving the fact table unchanged."""
    paid_df = declared(raw_df.filter(is_charge() & all_not_null(PICKUP)))
    valid_df = paid_df.filter(is_valid())
    invalid_df = paid_df.filter(~is_valid()).join(
        broadcast_if_small(compute_route_medians(valid_df)), _ROUTE_KEYS, "left"
    )
    invalid_df = cut_lineage(invalid_df)
    has_medians = all_not_null("median_distance")

    default_flags = dict.fromkeys(
        ("distance_estimated", "dropoff_estimated"), F.lit(False)
    )
    repaired_df = _with_estimates(invalid_df.filter(has_medians)).unionByName(
        valid_df.withColumns(default_flags), allowMissingColumns=True
    )
    failure_reason = F.when(all_not_null(*_ROUTE_KEYS), "no_donors").otherwise(
        "no_route"
    )
    write_tasks = (
        partial(
            database.replace,
            REPAIRED_TRIPS,
            repaired_df.select("*", trip.pickup_date()),
        ),
        partial(
            database.replace,
            UNREPAIRED_TRIPS,
            invalid_df.filter(~has_medians).withColumn("problem", failure_reason),
        ),
    )
    run_concurrently(database.spark, write_tasks)


def compute_route_medians(valid_df: DataFrame) -> DataFrame:
    """Compute each route's `median_distance` and `median_micros` without a single-task sort."""
    metrics_df = valid_df.filter(all_not_null(*_ROUTE_KEYS)).select(
        *_ROUTE_KEYS,
        F.col("trip_distance").alias("distance"),
        wallclock.elapsed_micros(PICKUP, DROPOFF).alias("micros"),
    )

    def compute_medians(column: str) -> DataFrame:
        median_rank = {f"median_{column}": quantiles.percentile_rank(50)}
        return quantiles.values_at_ranks(
            metrics_df, _ROUTE_KEYS, column, median_rank
        ).drop("value_count")

    tasks = (partial(compute_medians, column) for column in ("distance", "micros"))
    distances_df, durations_df = run_concurrently(valid_df.sparkSession, tasks)
    return cut_lineage(distances_df.join(durations_df, _ROUTE_KEYS))


def _with_estimates(invalid_df: DataFrame) -> DataFrame:
    needs_distance = ~passes_rules("bad_distance")
    needs_dropoff = ~passes_rules("missing_time", "time_order")
    distance = F.col("trip_distance")
    dropoff = F.col(DROPOFF)
    imputed_dropoff = wallclock.from_micros(
        wallclock.micros(PICKUP) + F.col("median_micros")
    )
    return invalid_df.withColumns(
        {
            "distance_estimated": needs_distance,
            "dropoff_estimated": needs_dropoff,
            "recorded_distance": F.when(needs_distance, distance),
            "recorded_dropoff": F.when(needs_dropoff, dropoff),
            "trip_distance": F.when(needs_distance, F.col("median_distance")).otherwise(
                distance
            ),
            DROPOFF: F.when(needs_dropoff, imputed_dropoff).otherwise(dropoff),
        }
    )
