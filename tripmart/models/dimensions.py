"""The zone and calendar dimensions.

Both are built from staged trips, so they also cover records that the fact table rejects. Each
takes one scan, and only the distinct values of each task are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions import wallclock
from tripmart.functions.zones import BOROUGH_RANGES, placeholder_borough, zone_label
from tripmart.schema import DROPOFF, DROPOFF_ZONE, PICKUP, PICKUP_ZONE


def observed_zones(staged_trips: DataFrame) -> DataFrame:
    """Return each distinct pickup or dropoff `location_id`, including null if present."""
    return _distinct_endpoint_values(
        staged_trips, F.col(PICKUP_ZONE), F.col(DROPOFF_ZONE), "location_id"
    )


def observed_dates(staged_trips: DataFrame) -> DataFrame:
    """Return each distinct pickup or dropoff `date`, including null. Gaps are not filled."""
    return _distinct_endpoint_values(
        staged_trips, wallclock.date_of(PICKUP), wallclock.date_of(DROPOFF), "date"
    )


def zones(
    staged_trips: DataFrame,
    borough_ranges: Mapping[str, tuple[int, int]] = BOROUGH_RANGES,
) -> DataFrame:
    """Build the dimension of observed zones, with labels and placeholder boroughs by id range."""
    return build_zone_rows(observed_zones(staged_trips), borough_ranges)


def build_zone_rows(
    location_ids: DataFrame,
    borough_ranges: Mapping[str, tuple[int, int]] = BOROUGH_RANGES,
) -> DataFrame:
    """Build a zone dimension row for each `location_id`."""
    return location_ids.withColumns(
        {
            "borough": placeholder_borough("location_id", borough_ranges),
            "zone": zone_label("location_id"),
        }
    )


def build_zones_from_lookup(staged_trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Enrich the observed non-null zones from the zone lookup, keeping unmatched zones."""
    location_ids = observed_zones(staged_trips).dropna()
    return location_ids.join(
        lookup, F.col("location_id") == F.col("locationid"), "left"
    ).select(
        "location_id",
        "borough",
        F.col("zone_name").alias("zone"),
        "service_zone",
        F.col("locationid").isNotNull().alias("in_lookup"),
    )


def build_calendar(staged_trips: DataFrame) -> DataFrame:
    """Build the calendar dimension: 24 hours per observed date, even on DST transition days."""
    return expand_to_hours(observed_dates(staged_trips))


def expand_to_hours(dates: DataFrame) -> DataFrame:
    """Expand each `date` into 24 hourly calendar dimension rows."""
    return (
        dates.withColumn("hour", F.expr("explode(sequence(0L, 23L))"))
        .withColumn("datetime_timestamp", wallclock.add_hours("date", "hour"))
        .select(
            wallclock.hour_key("datetime_timestamp").alias("datetime_id"),
            "hour",
            *(
                F.expr(f"bigint({part}(date)) AS {part}")
                for part in ("day", "month", "year")
            ),
            wallclock.weekday("date").alias("weekday"),
            wallclock.is_weekend("date").alias("is_weekend"),
            "datetime_timestamp",
        )
    )


def _distinct_endpoint_values(
    staged_trips: DataFrame, pickup: Column, dropoff: Column, alias: str
) -> DataFrame:
    return staged_trips.select(
        F.explode(F.array(pickup, dropoff)).alias(alias)
    ).distinct()
