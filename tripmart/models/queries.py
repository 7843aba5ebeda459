"""Entry points that build each model and dashboard tile from a data directory.

Queries that materialise a table write it to a scratch database and return the rows read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.wallclock import Period
from tripmart.models import dashboard, dimensions, marts, provisional, tables
from tripmart.models.fact import fact_rows
from tripmart.sources.database import Database
from tripmart.sources.datasets import (
    raw_trips,
    read_table,
    read_staged_trips,
    zone_lookup,
)
from tripmart.sources.feed import parse_messages
from tripmart.sources.table import Table

DRILLDOWN_WEEK = Period(dt.date(2023, 2, 6), dt.date(2023, 2, 12))
DRILLDOWN_ZONES = (101, 150)


def dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension of staged pickup and dropoff zones, with placeholder borough and label."""
    return _stored(
        tables.DIM_ZONES, dimensions.zones(read_staged_trips(spark, data_dir))
    )


def dim_zones_from_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone dimension with boroughs and names from the zone lookup."""
    zones = dimensions.build_zones_from_lookup(
        read_staged_trips(spark, data_dir), zone_lookup(spark, data_dir)
    )
    return _stored(tables.LISTED_DIM_ZONES, zones)


def dim_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calendar dimension, with every hour of each staged pickup or dropoff date."""
    return _stored(
        tables.DIM_DATETIME,
        dimensions.build_calendar(read_staged_trips(spark, data_dir)),
    )


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of valid trips, with id, dimension keys, pickup date and duration."""
    return _stored(tables.FACT_TRIPS, _fact(spark, data_dir))


def mart_daily_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, averages and revenue per pickup date, earliest first."""
    return dashboard.sort_by_date(
        _stored(tables.MART_DAILY, marts.daily(_fact(spark, data_dir)))
    )


def mart_hourly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, averages and revenue per pickup hour, earliest first."""
    staged_trips = read_staged_trips(spark, data_dir)
    mart = marts.hourly(
        fact_rows(staged_trips), dimensions.build_calendar(staged_trips)
    )
    return dashboard.sort_by_hour(_stored(tables.MART_HOURLY, mart))


def mart_location_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, averages and revenue per pickup zone, by descending trip count."""
    return dashboard.sort_by_trip_count(
        _stored(tables.MART_LOCATION, _location_mart(spark, data_dir))
    )


def route_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, averages, revenue and average duration per route."""
    return _stored(tables.MART_ROUTE, marts.by_route(_fact(spark, data_dir)))


def distance_band_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, averages, revenue and fare per mile for each distance band."""
    return marts.by_distance_band(_fact(spark, data_dir))


def provisional_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the up-to-date daily mart, including trips seen only in the live feed so far."""
    feed_messages = parse_messages(
        read_table(spark, data_dir, "trip_feed"), provisional.FEED_COLUMNS
    )
    return dashboard.sort_by_date(
        provisional.daily(feed_messages, raw_trips(spark, data_dir))
    )


def daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's trip counts per day."""
    return dashboard.trips_per_day(marts.daily(_fact(spark, data_dir)))


def trips_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's trip counts per pickup borough."""
    return dashboard.trips_per_borough(_location_mart(spark, data_dir))


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's KPIs: trip count, revenue, and average distance, fare and total."""
    return dashboard.summary_kpis(marts.daily(_fact(spark, data_dir)))


def date_zone_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the stored fact table for one week's measures over a range of zones."""
    return dashboard.drilldown(
        fact_trips(spark, data_dir), DRILLDOWN_WEEK, *DRILLDOWN_ZONES
    )


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_rows(read_staged_trips(spark, data_dir))


def _location_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    staged_trips = read_staged_trips(spark, data_dir)
    return marts.by_location(fact_rows(staged_trips), dimensions.zones(staged_trips))


def _stored(table: Table, df: DataFrame) -> DataFrame:
    database = Database.scratch(df.sparkSession)
    database.replace(table, df)
    return database.read(table)
