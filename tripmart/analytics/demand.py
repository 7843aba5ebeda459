"""Pickup demand by zone and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import trip, wallclock
from tripmart.functions.measures import sum_columns, trip_count
from tripmart.functions.trip import ZONE
from tripmart.functions.wallclock import Period
from tripmart.operators.frames import cut_lineage
from tripmart.schema import PICKUP, PICKUP_ZONE

# Lag columns of the demand grid, mapped to their offsets in hours.
LAGS = {"trips_hour_before": 1, "trips_day_before": 24, "trips_week_before": 168}


def count_pickups_by_zone_hour(valid_df: DataFrame, period: Period) -> DataFrame:
    """Return `trip_count` per non-null pickup zone and `hour_number`, omitting empty hours."""
    filtered_df = valid_df.filter(period.holds(PICKUP)).dropna(subset=PICKUP_ZONE)
    return filtered_df.groupBy(trip.pickup_zone(), trip.pickup_hour()).agg(trip_count())


def build_demand_grid(valid_df: DataFrame, period: Period) -> DataFrame:
    """Build a zero-filled hourly series of pickups per zone over the period, with lag features.

    A lag is null if it falls before the start of the period.
    """
    counts_df = cut_lineage(count_pickups_by_zone_hour(valid_df, period))
    zeros_df = (
        counts_df.select(ZONE)
        .distinct()
        .select(ZONE, wallclock.explode_hours(period.hours), F.lit(0))
    )
    grid_df = (
        counts_df.union(zeros_df)
        .groupBy(ZONE, "hour_number")
        .agg(*sum_columns("trip_count"))
    )

    zone_window = Window.partitionBy(ZONE).orderBy("hour_number")
    has_24h_history = F.col("hour_number") >= period.hours[0] + 24
    trips_prior_24h = F.sum("trip_count").over(zone_window.rowsBetween(-24, -1))
    return grid_df.select(
        ZONE,
        _hour_start(),
        "trip_count",
        *(
            F.lag("trip_count", hours).over(zone_window).alias(name)
            for name, hours in LAGS.items()
        ),
        F.when(has_24h_history, trips_prior_24h).alias("trips_prior_24h"),
    )


def find_high_demand_periods(valid_df: DataFrame, period: Period) -> DataFrame:
    """Find runs of two or more consecutive hours with at least twice the zone's mean demand."""
    zone_window = Window.partitionBy(ZONE)
    hourly_df = count_pickups_by_zone_hour(valid_df, period).withColumn(
        "zone_total", F.sum("trip_count").over(zone_window)
    )
    high_demand_df = hourly_df.filter(
        F.col("trip_count") * len(period.hours) >= 2 * F.col("zone_total")
    )

    # Gaps and islands: the hour minus its row number is constant across consecutive hours.
    run_id = F.col("hour_number") - F.row_number().over(
        zone_window.orderBy("hour_number")
    )
    by_run = high_demand_df.withColumn("run", run_id).groupBy(ZONE, "run")
    return (
        by_run.agg(
            wallclock.hour_start(F.min("hour_number")).alias("spell_start"),
            F.count("*").alias("spell_hours"),
            *sum_columns("trip_count"),
            F.max("trip_count").alias("peak_trips"),
        )
        .filter(F.col("spell_hours") >= 2)
        .drop("run")
    )


def compute_weekly_profile(valid_df: DataFrame, period: Period) -> DataFrame:
    """Compute total, mean and peak trips per weekday and hour, counting empty hours as 0."""
    counts_df = (
        valid_df.filter(period.holds(PICKUP)).groupBy(trip.pickup_hour()).count()
    )
    hours_df = valid_df.sparkSession.range(period.hours.start, period.hours.stop).toDF(
        "hour_number"
    )
    series_df = (
        hours_df.join(counts_df, "hour_number", "left")
        .select(_hour_start(), "count")
        .fillna(0)
    )
    return series_df.groupBy(
        wallclock.weekday("hour_start").alias("weekday"),
        wallclock.hour_of_day("hour_start").alias("hour_of_day"),
    ).agg(
        F.sum("count").alias("trip_count"),
        F.avg("count").alias("avg_trips"),
        F.max("count").alias("max_trips"),
    )


def get_top_zones(valid_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the busiest pickup zones per day type and hour, breaking ties by lowest zone id."""
    by_zone_hour = valid_df.groupBy(
        trip.is_weekend(), trip.hour_of_day(), trip.pickup_zone()
    )
    slot_window = Window.partitionBy("is_weekend", "hour_of_day")
    rank = F.row_number().over(slot_window.orderBy(F.desc("trip_count"), ZONE))
    return (
        by_zone_hour.agg(trip_count())
        .dropna(subset=ZONE)
        .select(
            "is_weekend",
            "hour_of_day",
            rank.cast("long").alias("zone_rank"),
            ZONE,
            "trip_count",
            (F.col("trip_count") / F.sum("trip_count").over(slot_window)).alias(
                "share_of_slot"
            ),
        )
        .filter(F.col("zone_rank") <= top_n)
    )


def compute_monthly_growth(valid_df: DataFrame) -> DataFrame:
    """Compute each zone's monthly trips, rank and growth over the previous calendar month."""
    counts_df = valid_df.groupBy(trip.pickup_zone(), trip.month_start()).agg(
        trip_count()
    )
    month_number = F.year("month_start") * 12 + F.month("month_start")
    previous_month_window = (
        Window.partitionBy(ZONE).orderBy(month_number).rangeBetween(-1, -1)
    )
    previous_count = F.sum("trip_count").over(previous_month_window)
    rank = F.rank().over(
        Window.partitionBy("month_start").orderBy(F.desc("trip_count"))
    )
    return counts_df.dropna(subset=ZONE).select(
        ZONE,
        trip.pickup_month(),
        "trip_count",
        F.zeroifnull(previous_count).alias("previous_count"),
        (F.col("trip_count") / previous_count).alias("growth_ratio"),
        rank.cast("long").alias("month_rank"),
    )


def compute_net_flow(valid_df: DataFrame) -> DataFrame:
    """Compute dropoffs minus pickups per zone and hour of day, with a running total."""
    counts_df = (
        valid_df.select(trip.explode_trip_events())
        .dropna(subset="location_id")
        .groupBy("location_id", wallclock.hour_of_day("time").alias("hour_of_day"))
        .agg(*trip.count_trip_events())
    )
    net_inflow = F.col("dropoffs") - F.col("pickups")
    running_window = Window.partitionBy("location_id").orderBy("hour_of_day")
    return counts_df.withColumns(
        {
            "net_inflow": net_inflow,
            "running_inflow": F.sum(net_inflow).over(running_window),
        }
    )


def _hour_start() -> Column:
    return wallclock.hour_start("hour_number").alias("hour_start")
