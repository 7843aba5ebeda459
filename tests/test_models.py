"""Tests for the star schema, marts and dashboard, using 18 records with known results."""

import datetime as dt

import pytest

from tests.support import NAN, at, day, create_df, get_physical_plan, rows, trip
from tripmart.functions.rules import has_non_negative_fare
from tripmart.functions.wallclock import Period
from tripmart.models import dashboard, dimensions, marts, queries
from tripmart.models.fact import fact_rows
from tripmart.models.tables import FACT_TRIPS, MART_DAILY, MART_HOURLY, MART_LOCATION
from tripmart.plans import build, ingest
from tripmart.quality import keys
from tripmart.schema import DROPOFF, conform
from tripmart.sources.database import Database

FIELDS = ("vendorid", "trip_distance", "pulocationid", "dolocationid")
FIELDS += ("fare_amount", "tip_amount", "total_amount")

# Synthetic records: pickup time, duration in seconds, then the values of FIELDS.
RECORDS = [
    ("2023-01-01 00:00:50", 20, 1, 1, 1, 50, 10, 2, 12),
    ("2023-01-01 00:30", 959, 2, 3, 1, 51, 20, None, 20),
    ("2023-01-02 08:00", 600, 1, 2, 1, 23, 0, 1, 4),
    ("2023-01-02 08:00", 1200, 1, 4, 12, 3, 16, 3, 20),
    ("2023-01-07 12:00", 300, None, 1, 100, 101, 5, 0, 6),
    ("2023-01-31 23:50", 1200, 2, 5, None, 150, 25, 5, 30),
    ("2023-02-10 09:00", 600, 1, 1, 77, 78, -5, 0, 5),
    ("2023-02-10 09:00", 600, 1, 1, 77, 78, None, 0, 5),
    ("2023-02-10 09:00", 600, 1, 1, 77, 78, NAN, 0, 5),
    ("2023-02-11 10:00", 0, 1, 1, 151, 200, 5, 0, 5),
    ("2023-02-11 11:00", -3600, 1, 1, 151, 200, 5, 0, 5),
    ("2023-02-11 12:00", 600, 1, 0, 201, 0, 5, 0, 5),
    ("2023-02-11 13:00", 600, 1, NAN, 201, 0, 5, 0, 5),
    ("2023-02-11 14:00", 600, 1, 1, 265, 0, 5, 0, 0),
    (None, 0, 1, 1, 265, 0, 5, 0, 5),
    ("2023-02-11 16:00", 0, 1, 1, 265, 0, 5, 0, 5),
    ("2023-03-12 02:30", 2400, 2, 8, 201, 1, 30, 6, 40),
    ("2008-12-31 23:00", 1800, 2, 6, 151, 1, 18, 0, 18),
]


@pytest.fixture(scope="module")
def staged(spark):
    records = [trip(row[0], row[1], **dict(zip(FIELDS, row[2:]))) for row in RECORDS]
    records[14][DROPOFF], records[15][DROPOFF] = at("2023-02-11 15:10"), None
    return conform(create_df(spark, records).filter(has_non_negative_fare()))


@pytest.fixture(scope="module")
def built(spark, staged):
    database = Database.scratch(spark)
    ingest.stage(database, staged)
    build.build_models(database)
    return database


def test_fact_rows(staged):
    fact = fact_rows(staged).collect()
    assert [row.trip_duration_minutes for row in fact] == [0, 15, 10, 20, 5, 20, 40, 30]
    assert fact[0].trip_id == "20230101000050_-979260110655383700"
    assert fact[2].trip_id == fact[3].trip_id == "20230102080000_7969608530275208812"
    assert fact[4].trip_id is None and fact[5].trip_id is None
    assert (fact[5].pickup_datetime_id, fact[5].dropoff_datetime_id) == (
        "2023013123",
        "2023020100",
    )
    assert fact[6].pickup_datetime_id == "2023031202"
    assert dict(fact_rows(staged).dtypes) == FACT_TRIPS.columns


def test_dimensions_cover_rejected_trips_and_nulls(staged):
    zones = {row.location_id for row in dimensions.zones(staged).collect()}
    assert zones == {None, 0, 1, 3, 12, 23, 50, 51, 100, 101, 150, 151, 200, 201, 265}
    calendar_df = dimensions.build_calendar(staged)
    assert calendar_df.count() == 9 * 24
    assert rows(calendar_df.filter("datetime_id = '2023031202'")) == [
        ("2023031202", 2, 12, 3, 2023, 1, True, at("2023-03-12 02:00"))
    ]
    null_key_df = calendar_df.filter("datetime_id IS NULL").drop("hour").distinct()
    assert rows(null_key_df) == [(None, None, None, None, None, False, None)]


def test_daily_mart_sorted_by_date(built):
    assert dashboard.sort_by_date(built.read(MART_DAILY)).collect() == [
        (day("2008-12-31"), 1, 6, 18, 0, 18, 18),
        (day("2023-01-01"), 2, 2, 15, 2, 16, 32),
        (day("2023-01-02"), 2, 3, 8, 2, 12, 24),
        (day("2023-01-07"), 1, 1, 5, 0, 6, 6),
        (day("2023-01-31"), 1, 5, 25, 5, 30, 30),
        (day("2023-03-12"), 1, 8, 30, 6, 40, 40),
    ]


def test_hourly_mart_sorted_by_hour(built):
    hours = dashboard.sort_by_hour(built.read(MART_HOURLY)).collect()
    assert [(row.day, row.hour_of_day, row.is_weekend) for row in hours] == [
        (31, 23, False),
        (1, 0, True),
        (2, 8, False),
        (7, 12, True),
        (31, 23, False),
        (12, 2, True),
    ]


def test_location_mart_sorted_by_trip_count_descending(built):
    zones = dashboard.sort_by_trip_count(built.read(MART_LOCATION)).collect()
    assert [(row.zone, row.trip_count) for row in zones] == [
        ("Zone 1", 3),
        ("Zone 12", 1),
        ("Zone 100", 1),
        ("Zone 151", 1),
        ("Zone 201", 1),
    ]


def test_dashboard(built):
    daily_df = built.read(MART_DAILY)
    assert dashboard.summary_kpis(daily_df).collect() == [(8, 150, 3.75, 15.5, 18.75)]
    assert dashboard.summary_kpis(daily_df.limit(0)).collect() == [
        (0, None, None, None, None)
    ]
    borough_counts = dict(
        dashboard.trips_per_borough(built.read(MART_LOCATION)).collect()
    )
    assert borough_counts == {
        "Manhattan": 4,
        "Brooklyn": 1,
        "Bronx": 1,
        "Staten Island": 1,
    }


def test_table_totals(built):
    assert rows(build.compute_table_totals(built)) == [
        ("dim_datetime", 216, None, None),
        ("dim_zones", 15, None, None),
        ("fact_trips", 8, 8, 150),
        ("mart_daily_trips", 6, 8, 150),
        ("mart_hourly_trips", 6, 8, 150),
        ("mart_location_trips", 5, 7, 120),
    ]


def test_key_checks_report_every_failure(built):
    assert rows(
        keys.check_keys(built), "table_name", "check_name", "failures", "passed"
    ) == [
        ("dim_datetime", "not_null", 24, False),
        ("dim_datetime", "unique", 0, True),
        ("dim_zones", "not_null", 1, False),
        ("dim_zones", "unique", 0, True),
        ("fact_trips", "not_null", 2, False),
        ("fact_trips", "unique", 1, False),
    ]


def test_distinguishes_key_collisions_from_duplicate_rows(staged):
    duplicated_df = staged.union(staged.filter("dolocationid = 50"))
    assert rows(keys.find_duplicate_trip_ids(fact_rows(duplicated_df))) == [
        ("20230101000050_-979260110655383700", 2, 1),
        ("20230102080000_7969608530275208812", 2, 2),
    ]


def test_foreign_key_checks_report_orphaned_keys(staged):
    parent_tables = {
        "dim_datetime": dimensions.build_calendar(staged).filter("month = 1")
    }
    assert rows(keys.check_foreign_keys(fact_rows(staged), parent_tables)) == [
        ("dropoff_datetime_id", "dim_datetime", 0, 3, 3),
        ("pickup_datetime_id", "dim_datetime", 0, 2, 2),
    ]


def test_drilldown_prunes_date_partitions(built):
    week = Period(day("2023-01-02"), day("2023-01-02") + dt.timedelta(6))
    result_df = dashboard.drilldown(built.read(FACT_TRIPS), week, 1, 12)
    assert rows(result_df, "pickup_location_id", "trip_count") == [(1, 1), (12, 1)]
    assert "InMemoryFileIndex [" in get_physical_plan(
        result_df
    ) and "... 1 entries]" in get_physical_plan(result_df)
    assert "LessThanOrEqual(pickup_location_id,12)" in get_physical_plan(result_df)


def test_fact_plan_has_no_shuffle_and_mart_plan_has_no_python_udfs(
    spark, staged, data_root
):
    assert "Exchange" not in get_physical_plan(fact_rows(staged))
    assert "Python" not in get_physical_plan(
        marts.hourly(fact_rows(staged), dimensions.build_calendar(staged))
    )
    query_plan = get_physical_plan(
        queries.daily_trip_counts(spark, str(data_root / "sf0.001"))
    )
    assert (
        "GreaterThanOrEqual(fare_amount,0.0)" in query_plan
        and "tip_amount" not in query_plan
    )
