"""Entry points that run each analytics report on the valid trips in a data directory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripmart.analytics import demand, fleet, network, revenue, summaries, travel
from tripmart.functions.wallclock import Period
from tripmart.sources.database import Database
from tripmart.sources.datasets import valid_trips, zone_lookup

# Reports that include empty hours need a fixed range; outlier dates would extend it by years.
REPORT_PERIOD = Period(dt.date(2023, 1, 1), dt.date(2023, 3, 31))


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips and revenue by pickup and dropoff borough, using the zone lookup."""
    return revenue.compute_borough_flows(
        valid_trips(spark, data_dir), zone_lookup(spark, data_dir)
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips, revenue and distinct routes by month, borough and day type, with subtotals."""
    return revenue.cube(valid_trips(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with its 7-day moving average, 7-day lag and month-to-date total."""
    return revenue.compute_daily_trend(valid_trips(spark, data_dir))


def revenue_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each vendor's monthly revenue into fare, extras, tax, tips, tolls and surcharges."""
    return revenue.compute_revenue_breakdown(valid_trips(spark, data_dir))


def tip_rates_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tipped trip counts and tip rates by payment type and hour of day."""
    return revenue.compute_tip_rates(valid_trips(spark, data_dir))


def zone_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative share of trips and revenue for pickup zones ranked by trip count."""
    return revenue.compute_zone_concentration(valid_trips(spark, data_dir))


def zone_hour_demand_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a zero-filled hourly series of pickups per zone, with lag features for prediction."""
    return demand.build_demand_grid(valid_trips(spark, data_dir), REPORT_PERIOD)


def zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's runs of consecutive hours with at least twice its mean demand."""
    return demand.find_high_demand_periods(valid_trips(spark, data_dir), REPORT_PERIOD)


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, mean and peak trips for each weekday and hour."""
    return demand.compute_weekly_profile(valid_trips(spark, data_dir), REPORT_PERIOD)


def top_zones_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest pickup zones for each hour of weekdays and weekends."""
    return demand.get_top_zones(valid_trips(spark, data_dir))


def zone_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pickup zone's monthly trips, rank and month-over-month growth."""
    return demand.compute_monthly_growth(valid_trips(spark, data_dir))


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net vehicle inflow (dropoffs minus pickups) by zone and hour of day."""
    return demand.compute_net_flow(valid_trips(spark, data_dir))


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact p50 and p90 travel times for every route, on weekdays and weekends."""
    return travel.compute_route_time_quantiles(valid_trips(spark, data_dir))


def zone_speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pickup zone's median speed by hour of day, compared with its all-day median."""
    return travel.compute_zone_speeds(valid_trips(spark, data_dir))


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak number of concurrent trips, a lower bound on fleet size."""
    return fleet.compute_daily_peak_concurrency(valid_trips(spark, data_dir))


def occupied_time_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return occupied time per hour, splitting each trip across the clock hours it overlaps."""
    return fleet.compute_occupied_time(valid_trips(spark, data_dir), REPORT_PERIOD)


def poolable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips per zone that could have been pooled with another on the same route."""
    return fleet.count_poolable_trips(valid_trips(spark, data_dir))


def dropoff_to_next_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's mean wait from a dropoff to the next pickup in that zone."""
    return fleet.compute_wait_times(valid_trips(spark, data_dir))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p50, p90 and p99 fares for every pickup zone."""
    return summaries.estimate_fare_quantiles(valid_trips(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct routes per day, per month and overall from stored daily sketches."""
    database = Database.scratch(spark)
    sketches_df = summaries.daily_route_sketches(valid_trips(spark, data_dir))
    database.replace(summaries.ROUTE_SKETCHES, sketches_df)
    return summaries.estimate_distinct_routes(database.read(summaries.ROUTE_SKETCHES))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.1% of trips with both zones."""
    return summaries.find_frequent_routes(valid_trips(spark, data_dir))


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted 1% sample of each day's trips for exploratory analysis."""
    return summaries.sample_daily_trips(valid_trips(spark, data_dir))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's PageRank, with routes weighted by trip count."""
    return network.compute_zone_pagerank(valid_trips(spark, data_dir))


def fastest_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shortest travel times between zones over observed routes, including indirect paths."""
    return network.find_fastest_paths(valid_trips(spark, data_dir))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into service areas by trip volume, as a data-driven alternative to boroughs."""
    return network.detect_service_areas(valid_trips(spark, data_dir))
