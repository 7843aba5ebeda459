"""Tests that compare approximate aggregates and stratified samples with exact results."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import create_df, rows, trip
from tripmart.analytics import queries, summaries
from tripmart.functions import trip as derived
from tripmart.schema import PICKUP
from tripmart.sources.datasets import valid_trips


@pytest.fixture(params=["odd", "sf0.1"])
def folder(request, odd_folder, data_root):
    return odd_folder if request.param == "odd" else str(data_root / request.param)


def test_fare_quantile_rank_error_is_within_half_a_percent(spark, folder):
    trips = (
        valid_trips(spark, folder)
        .select("pulocationid", "fare_amount")
        .dropna()
        .toPandas()
    )
    fares = {
        zone: group.to_numpy()
        for zone, group in trips.groupby("pulocationid").fare_amount
    }
    estimates = queries.approx_fare_quantiles(spark, folder).collect()
    assert {row[0]: row.trip_count for row in estimates} == {
        z: len(f) for z, f in fares.items()
    }
    for row in estimates:
        for name, q in summaries.FARE_QUANTILES.items():
            zone_fares = fares[row.pickup_location_id]
            assert (
                np.mean(zone_fares < row[name]) - 0.005
                <= q
                <= np.mean(zone_fares <= row[name]) + 0.005
            )


def test_approx_distinct_routes_are_within_five_percent(spark, folder):
    trips = (
        valid_trips(spark, folder)
        .select(derived.pickup_date(), *derived.route())
        .dropna()
    )
    route_counts = {}
    for date, *route in trips.collect():
        for period in (("day", str(date)), ("month", f"{date:%Y-%m}"), ("all", "ALL")):
            route_counts.setdefault(period, Counter())[tuple(route)] += 1
    estimates = {
        row[:2]: row[2:] for row in rows(queries.approx_distinct_routes(spark, folder))
    }
    assert estimates.keys() == route_counts.keys()
    for period, (trip_count, estimate) in estimates.items():
        assert trip_count == route_counts[period].total()
        assert estimate == pytest.approx(len(route_counts[period]), rel=0.05, abs=2)


def test_sample_meets_daily_quotas_and_is_representative(spark, folder):
    valid_df = valid_trips(spark, folder)
    population = Counter(rows(valid_df, *summaries.SAMPLED_COLUMNS))
    daily_counts = Counter(record[1].date() for record in population.elements())
    sample = summaries.sample_daily_trips(valid_df).collect()

    assert not Counter(tuple(row[1:-1]) for row in sample) - population
    sample_counts = Counter(row.pickup_date for row in sample)
    assert sample_counts == {
        date: -(-count // 100) for date, count in daily_counts.items()
    }
    assert all(
        row.weight == daily_counts[row.pickup_date] / sample_counts[row.pickup_date]
        for row in sample
    )
    morning_count = sum(
        count for record, count in population.items() if record[1].hour < 12
    )
    estimate = sum(row.weight for row in sample if row[PICKUP].hour < 12)
    assert (
        abs(estimate - morning_count) / daily_counts.total() <= 3 / len(sample) ** 0.5
    )

    repartitioned_sample = summaries.sample_daily_trips(
        valid_df.repartition(7, F.rand(1))
    )
    assert Counter(repartitioned_sample.collect()) == Counter(sample)


def test_heavily_duplicated_records_are_sampled_proportionally(spark, monkeypatch):
    monkeypatch.setattr(summaries, "_COPIES_PER_TASK", 4)
    records = [trip("2023-01-05 08:00")] * 900 + [trip("2023-01-05 20:00")] * 100
    sample = summaries.sample_daily_trips(create_df(spark, records))
    assert Counter(row[PICKUP].hour for row in sample.collect()) == {8: 9, 20: 1}


def test_sample_size_is_exact_when_distinct_records_share_a_timestamp(spark):
    fares = [0.0, -0.0] * 500 + [cents / 100 for cents in range(1, 2001)]
    sample = summaries.sample_daily_trips(
        create_df(spark, [trip(fare_amount=fare) for fare in fares])
    )
    sampled_fares = [fare for (fare,) in rows(sample, "fare_amount")]
    assert len(sampled_fares) == 30 and sampled_fares.count(0) == 10


def test_trips_have_equal_inclusion_probability(spark):
    dates = np.arange("2020-01-01", "2022-01-01", dtype="datetime64[D]")
    records = [trip(f"{date} 0{hour}:00") for date in dates for hour in (1, 2, 2, 3)]
    sample = summaries.sample_daily_trips(create_df(spark, records))
    sample_counts = Counter(row[PICKUP].hour for row in sample.collect())
    shares = {hour: count / len(dates) for hour, count in sample_counts.items()}
    assert shares == pytest.approx({1: 0.25, 2: 0.5, 3: 0.25}, abs=0.06)
