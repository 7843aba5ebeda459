"""Anomaly scores based on deviation from the expected values for a route, time and distance."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.rules import is_valid, rejection_reason
from tripmart.operators.effects import EffectsModel, Stage
from tripmart.prediction.duration import is_plausible, with_features
from tripmart.schema import (
    CHARGE_COLUMNS,
    DROPOFF,
    DROPOFF_ZONE,
    PICKUP_ZONE,
    TRIP_KEY,
    conform,
)

# Maps each signal's output name to the feature whose residual it measures.
SIGNALS = {
    "distance": "log_distance",
    "duration": "log_pace",
    "fare": "log_fare",
    "tip": "tip_share",
    "total": "unbilled_share",
}

_STAGES = (
    Stage(["ratecodeid", "distance_step"], ["log_pace", "log_fare"]),
    Stage(
        ["is_weekend", "hour_of_day", "payment_type"],
        ["log_pace", "log_fare", "tip_share"],
        5,
    ),
    Stage(
        [PICKUP_ZONE, DROPOFF_ZONE], ["log_distance", "log_pace", "unbilled_share"], 2
    ),
)

# Scores are in standard deviations. Records that fail validation score at least this value.
AUDIT_THRESHOLD = 6.0

# Lower bound on a signal's standard deviation, so differences of a few cents are negligible.
_MIN_SPREAD = 0.03

# Ratio of standard deviation to mean absolute deviation for a normal distribution.
_MEAN_ABS_DEV_TO_STDDEV = math.sqrt(math.pi / 2)

# Larger residuals are excluded when estimating the standard deviation, so outliers do not
# inflate the scale used to detect them.
_MAX_TYPICAL_ERROR = 1.0


def score_anomalies(raw_df: DataFrame) -> DataFrame:
    """Score every record and report its failed validation rule or strongest signal.

    The model is trained on plausible valid trips. Each signal is a standardized residual, and the
    score is their L2 norm, plus `AUDIT_THRESHOLD` for invalid records.
    """
    features_df = _with_signals(conform(raw_df))
    training_df = features_df.filter(is_valid() & is_plausible())
    model = EffectsModel.fit(training_df, _STAGES)

    residuals = {
        name: F.col(feature) - F.col(f"expected_{feature}")
        for name, feature in SIGNALS.items()
    }
    mae_df = model.predict(training_df).select(
        *(
            F.avg(F.when(F.abs(r) <= _MAX_TYPICAL_ERROR, F.abs(r)))
            for r in residuals.values()
        )
    )
    deviations = {
        name: residuals[name] / max((mae or 0) * _MEAN_ABS_DEV_TO_STDDEV, _MIN_SPREAD)
        for name, mae in zip(residuals, mae_df.first())
    }
    abs_deviations = {
        name: F.zeroifnull(F.abs(f"{name}_deviation")) for name in SIGNALS
    }
    top_signal = F.greatest(
        *(F.struct(dev, F.lit(name)) for name, dev in abs_deviations.items())
    )["col2"]
    l2_norm = F.sqrt(sum(dev * dev for dev in abs_deviations.values()))
    score = F.when(is_valid(), l2_norm).otherwise(AUDIT_THRESHOLD + l2_norm)
    return (
        model.predict(features_df)
        .withColumns({f"{name}_deviation": value for name, value in deviations.items()})
        .select(
            *TRIP_KEY,
            DROPOFF,
            "trip_distance",
            "fare_amount",
            "tip_amount",
            "total_amount",
            *(f"{name}_deviation" for name in SIGNALS),
            score.alias("anomaly_score"),
            F.coalesce(rejection_reason(), top_signal).alias("main_reason"),
            (score >= AUDIT_THRESHOLD).alias("needs_audit"),
        )
    )


def _with_signals(trips_df: DataFrame) -> DataFrame:
    charge_columns = [
        name for name in (*CHARGE_COLUMNS, "airport_fee") if name in trips_df.columns
    ]
    unbilled_amount = F.col("total_amount") - sum(
        F.zeroifnull(name) for name in charge_columns
    )
    return with_features(trips_df).withColumns(
        {
            "log_distance": F.log("trip_distance"),
            "log_fare": F.log1p("fare_amount"),
            "tip_share": _damped_ratio(F.col("tip_amount"), F.col("fare_amount")),
            "unbilled_share": _damped_ratio(unbilled_amount, F.col("total_amount")),
        }
    )


def _damped_ratio(numerator: Column, denominator: Column) -> Column:
    """Return a ratio damped to limit the effect of small denominators and large numerators."""
    return F.asinh(numerator / (F.abs(denominator) + 1))
