"""Queries that back the dashboard.

Stored tables do not preserve row order, so sorting is applied here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.measures import sum_columns, measures
from tripmart.functions.numbers import sum_or_zero
from tripmart.functions.trip import ZONE
from tripmart.functions.wallclock import Period


def sort_by_date(daily_mart: DataFrame) -> DataFrame:
    return daily_mart.orderBy("pickup_date")


def sort_by_hour(hourly_mart: DataFrame) -> DataFrame:
    return hourly_mart.orderBy("pickup_date", "hour_of_day")


def sort_by_trip_count(location_mart: DataFrame) -> DataFrame:
    return location_mart.orderBy(F.desc("trip_count"), ZONE)


def trips_per_day(daily_mart: DataFrame) -> DataFrame:
    """Return trip counts per day for the time series tile."""
    return sort_by_date(daily_mart.select("pickup_date", "trip_count"))


def trips_per_borough(location_mart: DataFrame) -> DataFrame:
    """Return trip counts per borough for the categorical tile."""
    return location_mart.groupBy("borough").agg(*sum_columns("trip_count"))


def summary_kpis(daily_mart: DataFrame) -> DataFrame:
    """Aggregate the daily mart into one row of totals and averages weighted by trip count.

    The average tip is omitted: tips can be null, so the trip count is the wrong weight for them.
    """
    trip_count = F.col("trip_count")
    weighted_averages = (
        (F.sum(F.col(column) * trip_count) / F.sum(trip_count)).alias(column)
        for column in ("avg_distance", "avg_fare", "avg_total")
    )
    return daily_mart.agg(
        sum_or_zero(trip_count).alias("trip_count"),
        *sum_columns("total_revenue"),
        *weighted_averages,
    )


def drilldown(
    fact: DataFrame, period: Period, first_zone: int, last_zone: int
) -> DataFrame:
    """Aggregate measures by date and zone within inclusive date and zone ranges.

    On the stored fact table, the date filter prunes partitions and the zone filter enables data
    skipping within files.
    """
    in_range = period.holds("pickup_date") & F.col(ZONE).between(first_zone, last_zone)
    return fact.filter(in_range).groupBy("pickup_date", ZONE).agg(*measures())
