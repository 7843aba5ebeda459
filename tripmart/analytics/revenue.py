"""Revenue breakdowns and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import trip, wallclock
from tripmart.functions.measures import sum_columns, total_revenue, trip_count
from tripmart.functions.numbers import sum_or_zero
from tripmart.functions.trip import ROUTE, ZONE
from tripmart.functions.zones import UNKNOWN_BOROUGH, placeholder_borough
from tripmart.operators.frames import join_null_safe
from tripmart.operators.quantiles import medians
from tripmart.schema import CHARGE_COLUMNS

ROLLUP_LABEL = "ALL"


def with_borough(
    df: DataFrame, lookup: DataFrame, zone_col: str, borough_col: str
) -> DataFrame:
    """Add the borough of `zone_col` from the zone lookup, defaulting to 'Unknown'."""
    boroughs_df = lookup.select(
        F.col("locationid").alias(zone_col), F.col("borough").alias(borough_col)
    )
    return df.join(boroughs_df, zone_col, "left").fillna({borough_col: UNKNOWN_BOROUGH})


def compute_borough_flows(valid_df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute each borough pair's trips, revenue and share of the pickup borough's trips."""
    routes_df = valid_df.groupBy(*trip.route()).agg(trip_count(), total_revenue())
    borough_cols = ("pickup_borough", "dropoff_borough")
    for zone_col, borough_col in zip(ROUTE, borough_cols):
        routes_df = with_borough(routes_df, lookup, zone_col, borough_col)
    total_pickups = F.sum("trip_count").over(Window.partitionBy("pickup_borough"))
    flows_df = routes_df.groupBy(*borough_cols).agg(
        *sum_columns("trip_count", "total_revenue")
    )
    return flows_df.withColumn("share_of_pickups", F.col("trip_count") / total_pickups)


def cube(valid_df: DataFrame) -> DataFrame:
    """Aggregate trips, revenue, mean fare and distinct routes by month, borough and day type.

    Every subtotal is included, with 'ALL' in the rolled-up dimensions. Trips are pre-aggregated
    by route, so the cube's 8x row expansion applies to route totals, not individual trips.
    """
    routes_df = valid_df.groupBy(
        trip.month_start(), trip.is_weekend(), *trip.route()
    ).agg(trip_count(), total_revenue(), F.sum("fare_amount").alias("fares"))
    dimensions = {
        "pickup_month": trip.pickup_month(),
        "borough": placeholder_borough(ZONE),
        "day_type": F.when(F.col("is_weekend"), "weekend").otherwise("weekday"),
    }
    by_dimensions = routes_df.withColumns(dimensions).cube(*dimensions)
    return by_dimensions.agg(
        *sum_columns("trip_count", "total_revenue"),
        (F.sum("fares") / F.sum("trip_count")).alias("avg_fare"),
        F.count_distinct(*ROUTE).alias("route_count"),
    ).fillna(ROLLUP_LABEL, list(dimensions))


def compute_daily_trend(valid_df: DataFrame) -> DataFrame:
    """Compute daily revenue with its 7-day moving average, 7-day lag and month-to-date total.

    The window frames range over calendar dates, not rows, so a date without trips contributes 0.
    There is only one row per date, so an unpartitioned window is acceptable.
    """
    date_window = Window.orderBy(F.unix_date("pickup_date"))
    month_window = Window.partitionBy(wallclock.month_start("pickup_date")).orderBy(
        "pickup_date"
    )
    revenue_sum = F.sum("total_revenue")
    daily_df = valid_df.groupBy(trip.pickup_date()).agg(total_revenue())
    return daily_df.withColumns(
        {
            "revenue_7d_avg": revenue_sum.over(date_window.rangeBetween(-6, 0)) / 7,
            "revenue_week_before": revenue_sum.over(date_window.rangeBetween(-7, -7)),
            "revenue_month_to_date": revenue_sum.over(month_window),
        }
    )


def compute_revenue_breakdown(valid_df: DataFrame) -> DataFrame:
    """Split each vendor's monthly revenue into its seven charge components."""
    components = [
        F.struct(
            F.lit(charge_col).alias("component"),
            sum_or_zero(charge_col).alias("amount"),
            F.count_if(F.col(charge_col) > 0).alias("charged_trips"),
        )
        for charge_col in CHARGE_COLUMNS
    ]
    by_month_vendor = valid_df.groupBy(trip.month_start(), "vendorid")
    return (
        by_month_vendor.agg(F.array(*components).alias("parts"), total_revenue())
        .select(trip.pickup_month(), "vendorid", F.inline("parts"), "total_revenue")
        .withColumn("share_of_revenue", F.col("amount") / F.col("total_revenue"))
        .drop("total_revenue")
    )


def compute_tip_rates(valid_df: DataFrame) -> DataFrame:
    """Compute tipped trip counts and tip rates by payment type and hour of day.

    The overall and exact median rates only include trips with a non-zero fare and non-null tip.
    """
    group_cols = ["payment_type", "hour_of_day"]
    fare = F.col("fare_amount")
    tip = F.col("tip_amount")
    trips_df = valid_df.select(
        "*", trip.hour_of_day(), F.try_divide(tip, fare).alias("rate")
    )
    has_tip_rate = F.col("rate").isNotNull()
    totals_df = trips_df.groupBy(*group_cols).agg(
        trip_count(),
        F.count_if(tip > 0).alias("tipped_count"),
        (F.sum(F.when(has_tip_rate, tip)) / F.sum(F.when(has_tip_rate, fare))).alias(
            "tip_rate"
        ),
    )
    medians_df = medians(trips_df, group_cols, "rate", "median_tip_rate").drop(
        "value_count"
    )
    return join_null_safe(totals_df, medians_df, group_cols, "left")


def compute_zone_concentration(valid_df: DataFrame) -> DataFrame:
    """Rank pickup zones by trip count, with their cumulative share of trips and revenue.

    There is only one row per zone, so unpartitioned windows are acceptable.
    """
    zones_df = (
        valid_df.groupBy(trip.pickup_zone())
        .agg(trip_count(), total_revenue())
        .dropna(subset=ZONE)
    )
    running_window = Window.orderBy(F.desc("trip_count"), ZONE)
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    trip_sum = F.sum("trip_count")
    revenue_sum = F.sum("total_revenue")
    return zones_df.select(
        ZONE,
        F.row_number().over(running_window).cast("long").alias("zone_rank"),
        "trip_count",
        "total_revenue",
        (trip_sum.over(running_window) / trip_sum.over(total_window)).alias(
            "cumulative_trip_share"
        ),
        (revenue_sum.over(running_window) / revenue_sum.over(total_window)).alias(
            "cumulative_revenue_share"
        ),
    )
