"""Hourly pickup forecasts per zone, with zone ranking, busy-hour prediction and clustering.

The model assumes each zone has a constant demand level and separate weekday and weekend hourly
profiles, scaled by citywide day-of-week seasonality. Low-volume zones have too few trips for a
reliable profile, so each zone's profile is shrunk toward the citywide one.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.analytics.demand import count_pickups_by_zone_hour
from tripmart.functions import trip, wallclock
from tripmart.functions.trip import ZONE
from tripmart.functions.wallclock import Period
from tripmart.operators.frames import cut_lineage
from tripmart.operators.kmeans import kmeans
from tripmart.schema import PICKUP_ZONE

# Prior weight, in trips, of the citywide profile in each zone's blended profile.
CITY_WEIGHT = 60

# An hour is busy if its pickups exceed this percentile of the zone's hourly training counts.
BUSY_PERCENTILE = 90

# Coefficient of variation of a zone's underlying pickup rate across comparable hours.
_RATE_VARIATION = 0.1

MIN_PROFILE_TRIPS = 20

# `hour_number` 0 is Thursday 00:00. The offset aligns weeks to start on Sunday.
HOURS_PER_WEEK = 168
WEEK_OFFSET = 4 * 24
_HOUR_OF_WEEK = np.arange(HOURS_PER_WEEK)
_DAY_OF_WEEK = _HOUR_OF_WEEK // 24
_IS_WEEKEND = np.isin(_DAY_OF_WEEK, (0, 6)).astype(int)

# A slot is an hour of day on a weekday (0 to 23) or on a weekend (24 to 47).
_NUM_SLOTS = 48
_SLOT_BY_HOUR = 24 * _IS_WEEKEND + _HOUR_OF_WEEK % 24


def predict_pickups(
    hourly_df: DataFrame, train_hours: range, forecast_hours: range
) -> DataFrame:
    """Return `predicted_trips` per forecast hour for each zone with a pickup in `train_hours`.

    `hourly_df` has a `trip_count` per zone and `hour_number`; only `train_hours` are used.
    """
    history_df = hourly_df.filter(
        F.col("hour_number").between(train_hours[0], train_hours[-1])
    )
    city_counts = np.zeros(HOURS_PER_WEEK)
    for hour_index, num_trips in (
        history_df.groupBy(hour_of_week()).sum("trip_count").collect()
    ):
        city_counts[hour_index] = num_trips
    city_share, hour_weight = (
        F.lit(values)[hour_of_week()]
        for values in compute_city_profile(city_counts, train_hours)
    )

    slot_counts_df = history_df.groupBy(ZONE, hour_slot().alias("slot")).agg(
        F.sum("trip_count").alias("trips")
    )
    slot_trips = F.zeroifnull(F.try_element_at("rhythm", hour_slot()))
    prediction = blend_with_city_profile(
        F.col("total"), slot_trips, city_share, hour_weight
    )
    return (
        _build_zone_profiles(slot_counts_df)
        .select("*", wallclock.explode_hours(forecast_hours))
        .select(ZONE, "hour_number", prediction.alias("predicted_trips"))
    )


def hour_of_week() -> Column:
    """Return the hour of the week (0 to 167) for `hour_number`."""
    return F.pmod(F.col("hour_number") + WEEK_OFFSET, HOURS_PER_WEEK).cast("int")


def hour_slot() -> Column:
    """Return the weekday or weekend slot (0 to 47) for `hour_number`."""
    return F.lit(_SLOT_BY_HOUR)[hour_of_week()]


def blend_with_city_profile(
    zone_total: Column, slot_trips: Column, city_share: Column, hour_weight: Column
) -> Column:
    """Estimate hourly pickups by blending a zone's counts with `compute_city_profile` output."""
    return (
        zone_total
        * (slot_trips + CITY_WEIGHT * city_share)
        / (zone_total + CITY_WEIGHT)
        * hour_weight
    )


def forecast(
    valid_df: DataFrame, train_period: Period, test_period: Period
) -> DataFrame:
    """Return predicted and actual pickups for each zone and hour of the holdout period."""
    return _predict_holdout(
        _count_hourly_pickups(valid_df, train_period, test_period),
        train_period,
        test_period,
    )


def predict_top_zones(
    valid_df: DataFrame, train_period: Period, test_period: Period, top_n: int = 10
) -> DataFrame:
    """Return the top zones by predicted pickups for each holdout hour, with actual counts."""
    rank_window = Window.partitionBy("hour_start").orderBy(
        F.desc("predicted_trips"), ZONE
    )
    ranked_df = forecast(valid_df, train_period, test_period).withColumn(
        "zone_rank", F.row_number().over(rank_window)
    )
    return ranked_df.filter(F.col("zone_rank") <= top_n).select(
        "hour_start", F.col("zone_rank").cast("long"), ZONE, "actual_trips"
    )


def predict_busy_hours(
    valid_df: DataFrame, train_period: Period, test_period: Period
) -> DataFrame:
    """Return the actual busy label and predicted probability for each zone and holdout hour."""
    hourly_df = _count_hourly_pickups(valid_df, train_period, test_period)

    # Hours without pickups have no row, so index the percentile in descending order.
    hours_above = len(train_period.hours) - math.ceil(
        len(train_period.hours) * BUSY_PERCENTILE / 100
    )
    counts_desc = F.sort_array(F.collect_list("trip_count"), asc=False)
    thresholds_df = (
        hourly_df.filter(
            F.col("hour_number").between(train_period.hours[0], train_period.hours[-1])
        )
        .groupBy(ZONE)
        .agg(F.zeroifnull(F.get(counts_desc, hours_above)).alias("threshold"))
    )
    holdout_df = _predict_holdout(hourly_df, train_period, test_period).join(
        thresholds_df, ZONE
    )
    return holdout_df.select(
        ZONE,
        "hour_start",
        (F.col("actual_trips") > F.col("threshold")).alias("is_busy"),
        _exceedance_probability(F.col("predicted_trips"), F.col("threshold")).alias(
            "busy_probability"
        ),
    )


def cluster_zones(valid_df: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster zones by demand profile, using each cluster's lowest zone id as its cluster id.

    A zone's profile is the share of its pickups in each slot. Low-volume zones are excluded.
    """
    slot = (24 * trip.is_weekend().cast("long") + trip.hour_of_day()).alias("slot")
    by_zone_slot = valid_df.dropna(subset=PICKUP_ZONE).groupBy(trip.pickup_zone(), slot)
    zones_df = _build_zone_profiles(by_zone_slot.agg(F.count("*").alias("trips")))
    profile = F.transform(
        F.sequence(F.lit(0).cast("long"), F.lit(_NUM_SLOTS - 1)),
        lambda slot: F.zeroifnull(F.try_element_at("rhythm", slot)) / F.col("total"),
    )
    profiles_df = zones_df.filter(F.col("total") >= MIN_PROFILE_TRIPS).select(
        ZONE, F.col("total").alias("trip_count"), profile.alias("profile")
    )
    return kmeans(profiles_df, "profile", num_clusters).select(
        ZONE,
        "trip_count",
        F.min(ZONE).over(Window.partitionBy("cluster")).alias("cluster_id"),
        F.col("distance").alias("centre_distance"),
    )


def _count_hourly_pickups(
    valid_df: DataFrame, train_period: Period, test_period: Period
) -> DataFrame:
    return cut_lineage(
        count_pickups_by_zone_hour(
            valid_df, Period(train_period.first, test_period.last)
        )
    )


def _predict_holdout(
    hourly_df: DataFrame, train_period: Period, test_period: Period
) -> DataFrame:
    predictions_df = predict_pickups(hourly_df, train_period.hours, test_period.hours)
    return predictions_df.join(hourly_df, [ZONE, "hour_number"], "left").select(
        ZONE,
        wallclock.hour_start("hour_number").alias("hour_start"),
        F.zeroifnull("trip_count").alias("actual_trips"),
        "predicted_trips",
    )


def _build_zone_profiles(slot_counts_df: DataFrame) -> DataFrame:
    """Return each zone's `total` trips and a `rhythm` column mapping slot to trip count."""
    trips_by_slot = F.map_from_entries(F.collect_list(F.struct("slot", "trips")))
    return slot_counts_df.groupBy(ZONE).agg(
        F.sum("trips").alias("total"), trips_by_slot.alias("rhythm")
    )


def compute_city_profile(
    city_counts: np.ndarray, train_hours: range
) -> tuple[np.ndarray, np.ndarray]:
    """Return two arrays indexed by hour of week: the slot's share of all trips, and the fraction
    of the slot's training trips allocated to a single occurrence of that hour."""
    occurrences = np.bincount(
        (np.array(train_hours, int) + WEEK_OFFSET) % HOURS_PER_WEEK,
        minlength=HOURS_PER_WEEK,
    )

    def sum_by_group(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
        return np.bincount(groups, values)[groups]

    def estimate_rate(groups: np.ndarray) -> np.ndarray:
        return (sum_by_group(city_counts, groups) + 1) / (
            sum_by_group(occurrences, groups) + 1
        )

    slot_share = sum_by_group(city_counts, _SLOT_BY_HOUR) / max(city_counts.sum(), 1)
    return slot_share, estimate_rate(_DAY_OF_WEEK) / estimate_rate(
        _IS_WEEKEND
    ) / np.maximum(sum_by_group(occurrences, _SLOT_BY_HOUR), 1)


def _exceedance_probability(rate: Column, threshold: Column) -> Column:
    """Approximate the probability that a count with mean `rate` exceeds `threshold`.

    The signed square root of the Poisson deviance is approximately normal for both small and large
    counts. It is scaled for overdispersion because the rate itself varies. The final expression is
    Page's approximation of the normal CDF.
    """
    min_count = threshold + 1
    rate = F.greatest(rate, F.lit(1e-12))
    deviance = 2 * (rate - min_count - min_count * F.log(rate / min_count))
    signed_root = F.signum(rate - min_count) * F.sqrt(F.abs(deviance)) + 1 / (
        3 * F.sqrt(min_count)
    )
    z = signed_root / F.sqrt(1 + _RATE_VARIATION**2 * rate)
    return 1 / (1 + F.exp(-1.5976 * z - 0.070566 * z**3))
