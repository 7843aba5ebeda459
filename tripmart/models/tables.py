"""Table definitions for the star schema: columns, partitioning and clustering."""

from __future__ import annotations

from tripmart.functions.measures import MEASURE_COLUMNS, PARTIAL_COLUMNS
from tripmart.schema import PICKUP_ZONE, TRIP_COLUMNS
from tripmart.sources.table import Table

EXTERNAL_TRIPS = Table(
    "external_yellow_tripdata",
    "The listed months of the lake, read in place",
    {**TRIP_COLUMNS, "source_month": "string"},
    partition_by=("source_month",),
)

STAGED_TRIPS = Table(
    "yellow_tripdata",
    "Every record of the listed months with a fare of zero or more",
    {**TRIP_COLUMNS, "pickup_date": "date"},
    partition_by=("pickup_date",),
    cluster_by=(PICKUP_ZONE,),
    keeps_repeats=True,
)

DIM_ZONES = Table(
    "dim_zones",
    "Each zone seen at either end of a staged trip",
    {"location_id": "bigint", "borough": "string", "zone": "string"},
    notes={
        "location_id": "Key; one null row stands for trips without a zone",
        "borough": "A placeholder by id range, unless built from the zone list",
        "zone": "A label for reports",
    },
)

LISTED_DIM_ZONES = DIM_ZONES.with_columns(service_zone="string", in_lookup="boolean")

# About 8,760 rows a year: too few to be worth partitioning.
DIM_DATETIME = Table(
    "dim_datetime",
    "The 24 hours of each date on which a staged trip starts or ends",
    {
        "datetime_id": "string",
        "hour": "bigint",
        "day": "bigint",
        "month": "bigint",
        "year": "bigint",
        "weekday": "bigint",
        "is_weekend": "boolean",
        "datetime_timestamp": "timestamp_ntz",
    },
    notes={
        "datetime_id": "Key, as yyyyMMddHH; 24 null rows stand for trips without a time",
        "weekday": "From 1 (Sunday) to 7 (Saturday)",
        "datetime_timestamp": "The start of the hour, wall-clock",
    },
)

FACT_TRIPS = Table(
    "fact_trips",
    "One row per valid trip record, repeats included",
    {
        "trip_id": "string",
        "pickup_datetime_id": "string",
        "dropoff_datetime_id": "string",
        "pickup_location_id": "bigint",
        "dropoff_location_id": "bigint",
        "passenger_count": "bigint",
        "trip_distance": "double",
        "fare_amount": "double",
        "tip_amount": "double",
        "total_amount": "double",
        "pickup_date": "date",
        "trip_duration_minutes": "bigint",
    },
    partition_by=("pickup_date",),
    cluster_by=("pickup_location_id",),
    keeps_repeats=True,
    notes={
        "trip_id": "Derived from vendor, pickup and zones; the key checks report repeats and nulls",
        "pickup_datetime_id": "Joins dim_datetime",
        "dropoff_datetime_id": "Joins dim_datetime",
        "pickup_location_id": "Joins dim_zones",
        "dropoff_location_id": "Joins dim_zones",
        "trip_distance": "In miles",
        "total_amount": "What was billed; the marts call its sum revenue",
        "trip_duration_minutes": "Whole minutes elapsed, so it can be 0",
    },
)

MART_DAILY = Table(
    "mart_daily_trips",
    "Volume, averages and revenue per pickup date",
    {"pickup_date": "date", **MEASURE_COLUMNS},
    partition_by=("pickup_date",),
    is_summary=True,
)

MART_HOURLY = Table(
    "mart_hourly_trips",
    "Volume, averages and revenue per pickup date and hour",
    {
        "year": "bigint",
        "month": "bigint",
        "day": "bigint",
        "hour_of_day": "bigint",
        "pickup_date": "date",
        **MEASURE_COLUMNS,
        "is_weekend": "boolean",
    },
    partition_by=("pickup_date",),
    cluster_by=("hour_of_day",),
    is_summary=True,
)

MART_LOCATION = Table(
    "mart_location_trips",
    "Volume, averages and revenue per pickup zone",
    {
        "pickup_location_id": "bigint",
        "borough": "string",
        "zone": "string",
        **MEASURE_COLUMNS,
    },
    cluster_by=("pickup_location_id", "borough"),
)

MART_ROUTE = Table(
    "mart_route_trips",
    "Volume, averages, revenue and duration per pickup and dropoff zone",
    {
        "pickup_location_id": "bigint",
        "dropoff_location_id": "bigint",
        **MEASURE_COLUMNS,
        "avg_duration_minutes": "double",
    },
    cluster_by=("pickup_location_id", "dropoff_location_id"),
)

ZONE_DAY_SUMS = Table(
    "zone_day_sums",
    "The sums of the fact table per date and zone, from which two of the marts are merged",
    {"pickup_date": "date", "pickup_location_id": "bigint", **PARTIAL_COLUMNS},
)

DAILY_SUMS = Table(
    "daily_sums_by_month",
    "What each folded month adds to each date of the daily mart",
    {"pickup_date": "date", **PARTIAL_COLUMNS, "source_month": "string"},
    partition_by=("source_month",),
)
