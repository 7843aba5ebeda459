"""Merge one month into the daily mart and dimensions without rescanning earlier trips."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import wallclock
from tripmart.functions.measures import partial_measures
from tripmart.models import dimensions, marts
from tripmart.models.fact import fact_rows
from tripmart.models.tables import (
    DAILY_SUMS,
    DIM_DATETIME,
    DIM_ZONES,
    FACT_TRIPS,
    MART_DAILY,
)
from tripmart.operators.frames import cut_lineage, run_concurrently
from tripmart.plans.ingest import get_registered_lake
from tripmart.plans.reissue import replace_months
from tripmart.sources import filesystem
from tripmart.sources.database import Database
from tripmart.sources.table import Dates, Table

DIMENSION_MEMBERS = Table(
    "dimension_members",
    "The load that first brought each zone and date",
    {"dimension": "string", "member_key": "string", "first_source_month": "string"},
)


def merge_into_daily_mart(
    database: Database, month: str, staged_df: DataFrame
) -> Dates:
    """Merge one month's trips into the daily mart and return the recomputed dates.

    Late-arriving trips let several months share a date, and averages are not additive, so partial
    sums are stored per month and re-aggregated for the affected dates. Rerunning a month overwrites
    its sums, which prevents double counting even after an interrupted run.

    If a fact table exists, it must be the mart's only source, or later corrections and reissues
    would miss the month. The trips are then loaded through the lake and stored tables instead.
    Raises ValueError if a streaming job maintains the mart.
    """
    if filesystem.exists(database.spark, f"{database.location}/_progress/daily_mart"):
        raise ValueError(
            "A stream keeps this daily mart; let the month land in its folder instead"
        )
    if database.is_stored(FACT_TRIPS):
        if (lake := get_registered_lake(database)) is None:
            raise ValueError(
                "This fact table was not loaded through a lake; rebuild it instead"
            )
        return replace_months(database, lake, {month: staged_df})

    sums_df = fact_rows(staged_df).groupBy("pickup_date").agg(*partial_measures())
    database.create(DAILY_SUMS)
    previous_df = database.read(DAILY_SUMS).filter(F.col("source_month") == month)
    # Keep a row with null sums for each date removed from the month, so a rerun still finds it.
    sums_df = cut_lineage(
        sums_df.join(previous_df.select("pickup_date"), "pickup_date", "full")
    )
    dates = MART_DAILY.dates_in(sums_df)
    database.overwrite_partitions(
        DAILY_SUMS, sums_df.withColumn("source_month", F.lit(month))
    )
    affected_df = (
        database.read(DAILY_SUMS)
        .filter(MART_DAILY.on_dates(dates))
        .filter("trip_count > 0")
    )
    database.replace_dates(MART_DAILY, dates, marts.daily_from_sums(affected_df))
    return dates


def insert_new_dimension_members(
    database: Database, month: str, staged_df: DataFrame
) -> None:
    """Insert a month's new zones and dates into the dimensions. Existing rows are never updated."""
    dimension_dfs = (dimensions.zones(staged_df), dimensions.build_calendar(staged_df))
    zones_df, calendar_df = run_concurrently(
        database.spark, (partial(cut_lineage, df) for df in dimension_dfs)
    )
    members_df = (
        _build_dimension_members(zones_df, calendar_df)
        .distinct()
        .withColumn("first_source_month", F.lit(month))
    )
    inserts = (
        (DIM_ZONES, zones_df, ["location_id"]),
        (DIM_DATETIME, calendar_df, ["datetime_id", "hour"]),
        (DIMENSION_MEMBERS, members_df, ["dimension", "member_key"]),
    )
    run_concurrently(
        database.spark,
        (partial(database.insert_missing, *insert) for insert in inserts),
    )


def get_member_history(database: Database) -> DataFrame:
    """Return each stored zone and date with the source month that inserted it and its row count."""
    database.create(DIM_ZONES, DIM_DATETIME, DIMENSION_MEMBERS)
    stored_df = _build_dimension_members(
        database.read(DIM_ZONES), database.read(DIM_DATETIME)
    )
    return (
        stored_df.withColumn("is_stored", F.lit(True))
        .unionByName(database.read(DIMENSION_MEMBERS), allowMissingColumns=True)
        .groupBy("dimension", "member_key")
        .agg(
            F.min("first_source_month").alias("first_source_month"),
            F.count("is_stored").alias("stored_rows"),
        )
    )


def _build_dimension_members(zones_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Return the `dimension` and `member_key` of each dimension row."""
    zone = F.col("location_id")
    date = wallclock.date_of("datetime_timestamp")
    return (
        zones_df.select(F.lit("zone"), zone.cast("string"))
        .union(calendar_df.select(F.lit("date"), date.cast("string")))
        .toDF("dimension", "member_key")
    )
