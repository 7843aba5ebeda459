"""The trip fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmart.functions import trip, wallclock
from tripmart.functions.keys import trip_id
from tripmart.functions.rules import is_valid
from tripmart.schema import DROPOFF, PICKUP


def fact_rows(staged_trips: DataFrame, *extra_columns: str) -> DataFrame:
    """Build one row per valid trip, with its id, dimension keys, pickup date and duration.

    Duplicates are preserved, and there is no shuffle. Only the id is computed in Python, and it is
    pruned from queries that do not use it. `extra_columns` names additional input columns to pass
    through.
    """
    return staged_trips.filter(is_valid()).select(
        trip_id().alias("trip_id"),
        wallclock.hour_key(PICKUP).alias("pickup_datetime_id"),
        wallclock.hour_key(DROPOFF).alias("dropoff_datetime_id"),
        *trip.route(),
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "total_amount",
        trip.pickup_date(),
        trip.whole_duration(wallclock.MINUTE).alias("trip_duration_minutes"),
        *extra_columns,
    )
