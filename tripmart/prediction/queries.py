"""Entry points that fit and apply each model to the trips in a data directory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.wallclock import Period
from tripmart.prediction import anomalies, demand, duration, tariffs
from tripmart.sources.datasets import raw_trips, valid_trips

# The first quarter of 2023, with its last two weeks held out.
TRAINING = Period(dt.date(2023, 1, 1), dt.date(2023, 3, 17))
TESTING = Period(dt.date(2023, 3, 18), dt.date(2023, 3, 31))


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual hourly pickups per zone for the two-week holdout period."""
    return demand.forecast(valid_trips(spark, data_dir), TRAINING, TESTING)


def busy_hour_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of unusually high demand for each zone and holdout hour."""
    return demand.predict_busy_hours(valid_trips(spark, data_dir), TRAINING, TESTING)


def high_demand_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten zones by predicted pickups for each holdout hour, to guide dispatch."""
    return demand.predict_top_zones(valid_trips(spark, data_dir), TRAINING, TESTING)


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by hourly demand profile."""
    return demand.cluster_zones(valid_trips(spark, data_dir))


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual duration in minutes for each trip after the training period."""
    return duration.backtest(valid_trips(spark, data_dir), TESTING.first)


def fare_tariff_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vendor's monthly base fare, price per mile and price per minute."""
    return tariffs.fit_tariffs(valid_trips(spark, data_dir))


def fare_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and size of each vendor's most significant fare change for similar trips."""
    return tariffs.detect_fare_changes(valid_trips(spark, data_dir))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's anomaly score with its failed validation rule or strongest signal."""
    return anomalies.score_anomalies(raw_trips(spark, data_dir))
