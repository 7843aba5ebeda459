"""Columns derived from a trip record, aliased to the names used in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions import wallclock
from tripmart.functions.numbers import div
from tripmart.schema import DROPOFF, DROPOFF_ZONE, PICKUP, PICKUP_ZONE

# Zone column names used in the fact table and in reports.
ZONE = "pickup_location_id"
ROUTE = (ZONE, "dropoff_location_id")


def pickup_zone() -> Column:
    return F.col(PICKUP_ZONE).alias(ZONE)


def dropoff_zone() -> Column:
    return F.col(DROPOFF_ZONE).alias("dropoff_location_id")


def route() -> list[Column]:
    """Return the pickup and dropoff zone columns. Routes are directional."""
    return [pickup_zone(), dropoff_zone()]


def pickup_date() -> Column:
    return wallclock.date_of(PICKUP).alias("pickup_date")


def month_start() -> Column:
    """Return the first day of the pickup month."""
    return wallclock.month_start(PICKUP).alias("month_start")


def pickup_month() -> Column:
    """Format the `month_start` column as yyyy-MM. Apply this after grouping."""
    return wallclock.month_key("month_start").alias("pickup_month")


def pickup_hour() -> Column:
    """Return the `wallclock.hour_number` of the pickup time."""
    return wallclock.hour_number(PICKUP).alias("hour_number")


def hour_of_day() -> Column:
    return wallclock.hour_of_day(PICKUP).alias("hour_of_day")


def is_weekend() -> Column:
    return wallclock.is_weekend(PICKUP).alias("is_weekend")


def duration(unit: int) -> Column:
    """Return the fractional trip duration in a unit such as `wallclock.MINUTE`."""
    return wallclock.elapsed_micros(PICKUP, DROPOFF) / unit


def whole_duration(unit: int) -> Column:
    """Return the trip duration truncated to whole units, so a short trip can be 0 minutes."""
    return div(wallclock.elapsed_micros(PICKUP, DROPOFF), unit)


def explode_trip_events() -> Column:
    """Explode each trip into pickup and dropoff rows with `location_id`, `time` and `is_pickup`."""
    events = (
        F.struct(
            F.col(zone_col).alias("location_id"),
            F.col(time_col).alias("time"),
            F.lit(time_col == PICKUP).alias("is_pickup"),
        )
        for zone_col, time_col in ((PICKUP_ZONE, PICKUP), (DROPOFF_ZONE, DROPOFF))
    )
    return F.inline(F.array(*events))


def count_trip_events() -> list[Column]:
    """Count the `pickups` and `dropoffs` in a group of `explode_trip_events` rows."""
    is_pickup = F.col("is_pickup")
    return [
        F.count_if(is_pickup).alias("pickups"),
        F.count_if(~is_pickup).alias("dropoffs"),
    ]
