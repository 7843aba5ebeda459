"""Predict trip duration from features available at pickup time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions import trip, wallclock
from tripmart.operators.effects import EffectsModel, Stage
from tripmart.quality.vendors import MAX_HOURS, MAX_MPH
from tripmart.schema import DROPOFF_ZONE, PICKUP, PICKUP_ZONE, TRIP_KEY

# Distance bounds in miles. Values outside them are treated as odometer errors and clamped.
_SHORTEST, _LONGEST = 0.1, 200.0

# Pace varies by distance (long trips are faster), time (rush hours are slower) and route.
_STAGES = (
    Stage(["distance_step"], ["log_pace"]),
    Stage(["is_weekend", "hour_of_day"], ["log_pace"], prior=5),
    Stage([PICKUP_ZONE, DROPOFF_ZONE], ["log_pace"], prior=20),
)


def is_plausible() -> Column:
    """Return a training filter that excludes excessive durations (meter left on) and speeds."""
    hours = trip.duration(wallclock.HOUR)
    return (hours <= MAX_HOURS) & (F.col("trip_distance") <= MAX_MPH * hours)


def with_features(trips_df: DataFrame) -> DataFrame:
    """Add time-of-week features, 19%-wide distance buckets and `log_pace` (log minutes/mile)."""
    return trips_df.select(
        "*",
        trip.is_weekend(),
        trip.hour_of_day(),
        F.floor(4 * F.log2(_clamped_distance())).alias("distance_step"),
        F.log(trip.duration(wallclock.MINUTE) / _clamped_distance()).alias("log_pace"),
    )


def fit(valid_df: DataFrame) -> EffectsModel:
    """Fit a model of trip pace by distance, time of week and route."""
    return EffectsModel.fit(with_features(valid_df.filter(is_plausible())), _STAGES)


def predict(model: EffectsModel, trips_df: DataFrame) -> DataFrame:
    """Add `predicted_minutes`. Null or unseen zones fall back to the distance and time effects."""
    prediction = F.exp("expected_log_pace") * _clamped_distance()
    return model.predict(with_features(trips_df)).select(
        *trips_df.columns, prediction.alias("predicted_minutes")
    )


def backtest(valid_df: DataFrame, cutoff: dt.date) -> DataFrame:
    """Train on trips before `cutoff` and predict the duration of trips on or after it."""
    is_training = wallclock.date_of(PICKUP) < cutoff
    return predict(
        fit(valid_df.filter(is_training)), valid_df.filter(~is_training)
    ).select(
        *TRIP_KEY,
        "trip_distance",
        trip.duration(wallclock.MINUTE).alias("actual_minutes"),
        "predicted_minutes",
    )


def _clamped_distance() -> Column:
    return F.least(F.greatest("trip_distance", F.lit(_SHORTEST)), F.lit(_LONGEST))
