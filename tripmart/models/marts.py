"""Data marts: aggregates of the fact table that dashboards read.

Each mart aggregates before joining its dimension. Dimension keys are unique, so this is equivalent
to joining every trip, but the fact table is never shuffled or joined, and a skewed zone or hour
costs only one partial aggregate row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import wallclock
from tripmart.functions.measures import (
    MEASURE_COLUMNS,
    measures,
    merged_measures,
    partial_measures,
)
from tripmart.functions.trip import ROUTE, ZONE

# Lower bound of each trip distance band, in miles. The last band has no upper bound.
DISTANCE_BANDS = (0, 1, 2, 5, 10, 20, 50)


def daily(fact: DataFrame) -> DataFrame:
    """Aggregate measures for each pickup date that has trips."""
    return fact.groupBy("pickup_date").agg(*measures())


def hourly(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate measures for each pickup hour that has trips, and join calendar attributes."""
    hourly_measures = fact.groupBy(
        F.col("pickup_datetime_id").alias("datetime_id")
    ).agg(*measures())
    return hourly_measures.join(calendar, "datetime_id").select(
        "year",
        "month",
        "day",
        F.col("hour").alias("hour_of_day"),
        wallclock.date_of("datetime_timestamp").alias("pickup_date"),
        *MEASURE_COLUMNS,
        "is_weekend",
    )


def by_location(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate measures by pickup zone. Trips without one are excluded from this mart only."""
    return _with_zone_names(fact.groupBy(ZONE).agg(*measures()), zones)


def zone_day_sums(fact: DataFrame) -> DataFrame:
    """Pre-aggregate by date and zone, so a refresh can rebuild marts without scanning all trips."""
    return fact.groupBy("pickup_date", ZONE).agg(*partial_measures())


def daily_from_sums(partial_sums: DataFrame) -> DataFrame:
    return partial_sums.groupBy("pickup_date").agg(*merged_measures())


def by_location_from_sums(partial_sums: DataFrame, zones: DataFrame) -> DataFrame:
    return _with_zone_names(partial_sums.groupBy(ZONE).agg(*merged_measures()), zones)


def by_route(fact: DataFrame) -> DataFrame:
    """Aggregate measures and average duration by (pickup zone, dropoff zone) pair."""
    avg_duration = F.avg("trip_duration_minutes").alias("avg_duration_minutes")
    return fact.dropna(subset=ROUTE).groupBy(*ROUTE).agg(*measures(), avg_duration)


def by_distance_band(
    fact: DataFrame, lower_bounds: Sequence[int] = DISTANCE_BANDS
) -> DataFrame:
    """Aggregate measures and fare per mile by distance band. Lower bounds are inclusive."""
    distance = F.col("trip_distance")
    band = F.coalesce(
        *(
            F.when(distance >= bound, bound)
            for bound in sorted(lower_bounds, reverse=True)
        )
    )
    fare_per_mile = (F.sum("fare_amount") / F.sum(distance)).alias("fare_per_mile")
    return fact.groupBy(band.cast("long").alias("band_start_miles")).agg(
        *measures(), fare_per_mile
    )


def _with_zone_names(zone_measures: DataFrame, zones: DataFrame) -> DataFrame:
    joined = zone_measures.join(zones, F.col(ZONE) == F.col("location_id"))
    return joined.select(ZONE, "borough", "zone", *MEASURE_COLUMNS)
