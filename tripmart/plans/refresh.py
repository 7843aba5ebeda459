"""Incrementally refresh the stored models for pickup dates whose trips have changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.models import dimensions, marts
from tripmart.models.fact import fact_rows
from tripmart.models.tables import (
    DIM_DATETIME,
    DIM_ZONES,
    FACT_TRIPS,
    MART_DAILY,
    MART_HOURLY,
    MART_LOCATION,
    ZONE_DAY_SUMS,
)
from tripmart.sources.database import Database
from tripmart.sources.table import Dates


def refresh_models(database: Database, dates: Dates, staged_df: DataFrame) -> None:
    """Refresh the fact table and any other existing models for the given pickup dates.

    `staged_df` must contain all staged trips for these dates. Other dates are not rewritten, and
    dates with no remaining trips are removed. Dimensions are insert-only. The location mart spans
    all dates but is rebuilt from stored partial aggregates, to avoid scanning other dates' trips.
    """
    if database.is_stored(DIM_ZONES):
        database.insert_missing(DIM_ZONES, dimensions.zones(staged_df), ["location_id"])
    if database.is_stored(DIM_DATETIME):
        database.insert_missing(
            DIM_DATETIME, dimensions.build_calendar(staged_df), ["datetime_id", "hour"]
        )

    dates = set(dates) - {None}
    database.replace_dates(FACT_TRIPS, dates, fact_rows(staged_df))
    fact_df = database.read(FACT_TRIPS)
    changed_df = fact_df.filter(FACT_TRIPS.on_dates(dates))
    if database.is_stored(MART_DAILY):
        database.replace_dates(MART_DAILY, dates, marts.daily(changed_df))
    if database.is_stored(MART_HOURLY):
        hourly_df = marts.hourly(changed_df, database.read(DIM_DATETIME))
        database.replace_dates(MART_HOURLY, dates, hourly_df)
    if database.is_stored(MART_LOCATION):
        sums_df = marts.zone_day_sums(fact_df)
        if database.is_stored(ZONE_DAY_SUMS):
            is_affected = F.coalesce(FACT_TRIPS.on_dates(dates), F.lit(False))
            unchanged_sums_df = database.read(ZONE_DAY_SUMS).filter(~is_affected)
            sums_df = unchanged_sums_df.unionByName(marts.zone_day_sums(changed_df))
        database.replace(ZONE_DAY_SUMS, sums_df)
        location_df = marts.by_location_from_sums(
            database.read(ZONE_DAY_SUMS), database.read(DIM_ZONES)
        )
        database.replace(MART_LOCATION, location_df)
