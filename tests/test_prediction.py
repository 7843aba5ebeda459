"""Tests for the prediction models: holdout accuracy, data leakage and edge cases."""

import math

import numpy as np
import pytest

from tests.support import NAN, assert_same_rows, day, create_df, rows, trip
from tripmart.analytics.demand import build_demand_grid
from tripmart.functions import trip as derived
from tripmart.functions.wallclock import MINUTE
from tripmart.prediction import anomalies, demand, duration, queries, tariffs
from tripmart.prediction.queries import TESTING, TRAINING
from tripmart.schema import DROPOFF, PICKUP
from tripmart.sources.datasets import raw_trips, valid_trips

ZONE = "pickup_location_id"


def training_hours(spark, data_dir):
    """Return training-period pickup counts, pivoted to one row per hour and one column per zone."""
    grid = build_demand_grid(valid_trips(spark, data_dir), TRAINING).toPandas()
    return grid.pivot(index="hour_start", columns=ZONE, values="trip_count")


@pytest.mark.parametrize(
    ("size", "error_share", "least_auc"),
    [("sf0.01", 0.95, 0.70), ("sf0.1", 0.60, 0.78)],
)
def test_demand_models_outperform_baselines(
    spark, data_root, size, error_share, least_auc
):
    data_dir = str(data_root / size)
    history = training_hours(spark, data_dir)
    forecast = queries.zone_demand_forecast(spark, data_dir).toPandas()
    assert len(forecast) == 336 * len(history.columns)
    errors = forecast.actual_trips - forecast.predicted_trips
    baseline_errors = forecast.actual_trips - forecast[ZONE].map(history.mean())
    assert (errors**2).sum() <= error_share * (baseline_errors**2).sum()

    scored = queries.busy_hour_classifier(spark, data_dir).toPandas().merge(forecast)
    thresholds = history.apply(lambda counts: np.sort(counts)[1641])
    assert (
        scored.is_busy == (scored.actual_trips > scored[ZONE].map(thresholds))
    ).all()
    ranks = scored.busy_probability.rank()
    positives = scored.is_busy.sum()
    auc = (ranks[scored.is_busy].mean() - (positives + 1) / 2) / (
        len(scored) - positives
    )
    assert auc >= least_auc
    assert scored.busy_probability.mean() == pytest.approx(
        scored.is_busy.mean(), rel=0.2
    )

    top_zones = queries.high_demand_zones(spark, data_dir).toPandas()
    assert (
        len(top_zones.drop_duplicates(["hour_start", ZONE])) == len(top_zones) == 3360
    )
    baseline_top_zones = forecast[forecast[ZONE].isin(history.sum().nlargest(10).index)]
    assert top_zones.actual_trips.sum() >= 1.05 * baseline_top_zones.actual_trips.sum()


def test_forecasts_ignore_held_out_trips(spark):
    train = [
        trip(f"2023-03-{date:02} 08:15", pulocationid=date % 2) for date in range(1, 18)
    ]
    holdout = [trip("2023-03-18 00:00", pulocationid=zone) for zone in (0, 0, 5, None)]
    without_holdout_df = demand.forecast(create_df(spark, train), TRAINING, TESTING)
    with_holdout_df = demand.forecast(
        create_df(spark, train + holdout), TRAINING, TESTING
    )
    assert_same_rows(
        rows(without_holdout_df.drop("actual_trips")),
        rows(with_holdout_df.drop("actual_trips")),
    )
    assert rows(with_holdout_df.where("actual_trips > 0"), ZONE, "actual_trips") == [
        (0, 2)
    ]
    assert {
        row.hour_start.hour
        for row in without_holdout_df.where("predicted_trips > 0").collect()
    } == {8}


def test_models_without_training_trips(spark):
    holdout_df = create_df(spark, [trip("2023-03-20")])
    assert demand.predict_busy_hours(holdout_df, TRAINING, TESTING).count() == 0
    assert demand.cluster_zones(holdout_df).count() == 0
    assert math.isfinite(
        duration.backtest(holdout_df, TESTING.first).first().predicted_minutes
    )


def test_zone_clusters_converge_to_fixed_point(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    group_cols = (derived.pickup_zone(), derived.is_weekend(), derived.hour_of_day())
    trips = valid_trips(spark, data_dir).select(*group_cols).dropna().toPandas()
    counts = trips.value_counts().unstack(["is_weekend", "hour_of_day"], fill_value=0)
    counts = counts[counts.sum(axis=1) >= 20]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    clusters = (
        queries.zone_demand_clusters(spark, data_dir)
        .toPandas()
        .set_index(ZONE)
        .sort_index()
    )
    assert clusters.trip_count.to_dict() == counts.sum(axis=1).to_dict()
    assert sorted(clusters.cluster_id.unique()) == list(
        clusters.cluster_id.drop_duplicates().index
    )
    centroids = profiles.groupby(clusters.cluster_id).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert len(centroids) == 4
    assert clusters.centre_distance.to_numpy() == pytest.approx(distances.min(axis=1))
    assert list(centroids.index[distances.argmin(axis=1)]) == list(clusters.cluster_id)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_duration_model_halves_error_of_median_baseline(spark, data_root, size):
    data_dir = str(data_root / size)
    valid_df = valid_trips(spark, data_dir)
    train_df = valid_df.where(f"date({PICKUP}) < '{TESTING.first}'").select(
        derived.duration(MINUTE)
    )
    scored = queries.trip_duration_model(spark, data_dir).toPandas()
    assert len(scored) == valid_df.count() - train_df.count()
    baseline_error = (
        (scored.actual_minutes - np.median(train_df.collect())).abs().median()
    )
    assert (
        scored.actual_minutes - scored.predicted_minutes
    ).abs().median() <= baseline_error / 2


def test_duration_model_uses_only_features_known_at_pickup(spark):
    train = [
        trip(seconds=300 * miles, trip_distance=miles) for miles in (1.0, 2.0, 4.0)
    ] * 5
    holdout = [
        trip("2023-03-20", seconds, fare_amount=seconds) for seconds in (60, 6000)
    ]
    holdout += [
        trip("2023-03-20", vendorid=None, pulocationid=None, trip_distance=1e300)
    ]
    scored = duration.backtest(
        create_df(spark, train + holdout), TESTING.first
    ).collect()
    predictions = sorted(row.predicted_minutes for row in scored)
    assert predictions[0] == predictions[1] == pytest.approx(10)
    assert math.isfinite(predictions[2])


def test_tariff_fit_recovers_coefficients_unless_rank_deficient(spark):
    def make_trip(vendor, miles, minutes):
        fare = 3 + 2.5 * miles + 0.5 * minutes
        return trip(
            seconds=60 * minutes, vendorid=vendor, trip_distance=miles, fare_amount=fare
        )

    records = [make_trip(1, 1 + i % 7, 5 + i % 11) for i in range(30)]
    records += [make_trip(2, 0.1 * i, 3 * i + 1) for i in range(1, 31)]
    records += [make_trip(3, 1.1, i) for i in range(1, 31)]
    records += [make_trip(4, 1 + i, 9) for i in range(29)]
    fits = {
        row.vendorid: row[3:]
        for row in tariffs.fit_tariffs(create_df(spark, records)).collect()
    }
    assert fits == {
        1: pytest.approx((3, 2.5, 0.5, 0), abs=1e-6),
        2: (None,) * 4,
        3: (None,) * 4,
    }


def test_detects_fare_change_point_and_ignores_distance_shift(spark):
    def make_trip(vendor, date, miles, multiplier=1.0):
        fare = multiplier * (3 + 2.5 * miles)
        return trip(
            f"2023-01-{date:02}", vendorid=vendor, trip_distance=miles, fare_amount=fare
        )

    days = range(1, 21)
    miles = (1.0, 2.0, 3.0, 4.0) * 5
    records = [make_trip(1, d, m, 1.1 if d >= 14 else 1) for d in days for m in miles]
    records += [make_trip(2, d, m + (10 if d < 8 else 12)) for d in days for m in miles]
    records += [make_trip(None, d, 1.0) for d in days]
    records += [make_trip(1, 3, 1.0, 1000), make_trip(1, 4, 1.0, 0)]
    changes = {
        row.vendorid: row
        for row in tariffs.detect_fare_changes(create_df(spark, records)).collect()
    }

    assert changes.keys() == {1, 2}
    assert changes[1].is_significant and changes[1].change_date == day("2023-01-14")
    assert changes[1].fare_ratio == pytest.approx(1.1, abs=0.005)
    assert not changes[2].is_significant


def test_large_fare_change_estimates_are_robust_to_outliers_and_rare_distances(spark):
    rng = np.random.default_rng(0)
    ratios = {1: 0.5, 2: 1.5, 3: 2.0}

    def make_trip(vendor, date):
        miles = rng.choice([1.0, 2.0, 3.0, rng.uniform(5, 90)])
        multiplier = (ratios[vendor] if date >= 9 else 1) * rng.choice(
            [1, 0.01, 500], p=[0.9, 0.05, 0.05]
        )
        fare = multiplier * (3 + 2.5 * miles) * rng.uniform(0.98, 1.02)
        return trip(
            f"2023-01-{date:02}", vendorid=vendor, trip_distance=miles, fare_amount=fare
        )

    records = [
        make_trip(vendor, date)
        for vendor in ratios
        for date in range(1, 21)
        for _ in range(40)
    ]
    changes = tariffs.detect_fare_changes(create_df(spark, records)).collect()
    assert {row.vendorid: row.fare_ratio for row in changes} == pytest.approx(
        ratios, rel=0.02
    )
    assert {
        (row.change_date, row.trips_before, row.trips_after) for row in changes
    } == {(day("2023-01-09"), 320, 480)}


def test_injected_anomalies_are_flagged_with_correct_reason(spark, data_root):
    raw_df = raw_trips(spark, str(data_root / "sf0.01"))
    defaults = {
        "fare_amount": 11.5,
        "tip_amount": 2.5,
        "total_amount": 14.0,
        "trip_distance": 2.0,
    }
    cases = {
        "none": {},
        "duration": {"seconds": 5 * 3600},
        "fare": {"fare_amount": 400.0, "tip_amount": 80.0, "total_amount": 480.0},
        "tip": {"tip_amount": 100.0, "total_amount": 111.5},
        "total": {"total_amount": 90.0},
        "bad_fare": {"fare_amount": NAN},
        "missing_time": {DROPOFF: None},
    }
    records = [
        trip(vendorid=100 + i, **defaults | overrides)
        for i, overrides in enumerate(cases.values())
    ]
    scores = anomalies.score_anomalies(
        raw_df.unionByName(create_df(spark, records))
    ).toPandas()

    assert len(scores) == raw_df.count() + len(cases)
    assert np.isfinite(scores.anomaly_score).all() and scores.needs_audit.mean() < 0.08
    normal, *anomalous = (
        scores[scores.vendorid >= 100].sort_values("vendorid").itertuples()
    )
    assert not normal.needs_audit and all(row.needs_audit for row in anomalous)
    assert [row.main_reason for row in anomalous] == list(cases)[1:]
