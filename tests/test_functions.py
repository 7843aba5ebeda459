"""Tests for wall-clock arithmetic, fingerprint hashing and validation rules."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.support import NAN, at, create_df, rows, trip, create_df_from_tuples
from tripmart.functions import rules, wallclock
from tripmart.functions.fingerprint import fingerprint
from tripmart.functions.keys import trip_id_text
from tripmart.functions.numbers import div, floor_div
from tripmart.functions.zones import placeholder_borough, zone_label
from tripmart.schema import DROPOFF

TIMES = [
    at("2023-03-12 02:30:00"),
    at("2023-11-05 01:30:00.5"),
    at("2024-02-29 23:59:59.999999"),
    at("2011-12-30 12:00:00"),
    at("1969-12-31 23:59:59.25"),
    at("0987-06-05 04:03:02"),
]


@pytest.fixture(params=["UTC", "America/New_York", "Pacific/Apia", "Asia/Kathmandu"])
def any_zone(request, spark):
    original_timezone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield
    spark.conf.set("spark.sql.session.timeZone", original_timezone)


def test_wall_clock_values_are_independent_of_session_timezone(spark, any_zone):
    input_df = create_df_from_tuples(
        spark, [(str(time),) for time in TIMES], text="string"
    )
    result_df = input_df.select(F.col("text").cast("timestamp_ntz").alias("t")).select(
        wallclock.second_key("t"),
        wallclock.hour_key("t"),
        wallclock.month_key("t"),
        wallclock.weekday("t"),
        wallclock.is_weekend("t"),
        wallclock.micros("t"),
        wallclock.from_micros(wallclock.micros("t")) == F.col("t"),
        wallclock.hour_floor("t").cast("string"),
        wallclock.hour_start(wallclock.hour_number("t")) == wallclock.hour_floor("t"),
    )
    expected = [
        (
            f"{t.year:04}{t:%m%d%H%M%S}",
            f"{t.year:04}{t:%m%d%H}",
            f"{t.year:04}-{t:%m}",
            t.isoweekday() % 7 + 1,
            t.isoweekday() > 5,
            (t - at("1970-01-01")) // dt.timedelta(microseconds=1),
            True,
            str(t.replace(minute=0, second=0, microsecond=0)),
            True,
        )
        for t in TIMES
    ]
    assert [tuple(row) for row in result_df.collect()] == expected


def test_period_has_24_hours_on_dst_transition_date():
    hours = wallclock.Period(dt.date(2023, 3, 12), dt.date(2023, 3, 12)).hours
    assert len(hours) == 24
    assert {wallclock.hour_number_to_date(hour) for hour in hours} == {
        dt.date(2023, 3, 12)
    }


def test_integer_division_is_exact(spark):
    numbers = [-7, -6, 0, 7, 2**62 + 1]
    numbers_df = create_df_from_tuples(spark, [(n,) for n in numbers], n="bigint")
    quotients = numbers_df.select(
        div(F.col("n"), 3), floor_div(F.col("n"), 3)
    ).collect()
    assert quotients == [(abs(n) // 3 * (1 if n > 0 else -1), n // 3) for n in numbers]


def test_fingerprint_matches_known_values(spark):
    expected = {
        "": -7286425919675154353,
        "12023-01-01 00:00:50+00150": -979260110655383700,
        "12023-01-02 08:00:00+00123": 7969608530275208812,
        "22023-01-01 00:00:50.123456+00161141": -3495654612737836169,
        None: None,
    }
    texts_df = create_df_from_tuples(
        spark, [(text,) for text in expected], text="string"
    )
    assert dict(texts_df.select("text", fingerprint("text")).collect()) == expected


def test_fingerprint_matches_guava_across_input_lengths(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab09 \0", k=size)) for size in range(260)]
    texts += [
        "".join(rng.choices("aéＮ🚕", k=size)) for size in (1, 2, 5, 17, 64, 40_000)
    ]
    rng.shuffle(texts)
    guava = spark._jvm.com.google.common.hash.Hashing.farmHashFingerprint64()
    expected = {text: guava.hashBytes(text.encode()).asLong() for text in texts}
    texts_df = create_df_from_tuples(
        spark, [(text,) for text in texts], text="string"
    ).coalesce(1)
    assert dict(texts_df.select("text", fingerprint("text")).collect()) == expected


def test_trip_id_text_drops_trailing_zeros_and_propagates_nulls(spark):
    trips = [
        trip("2023-01-01 00:00:50", pulocationid=1, dolocationid=50),
        trip("2023-03-12 02:00:50.120", pulocationid=-1, dolocationid=0),
        trip(vendorid=None),
        trip(dolocationid=None),
    ]
    texts = [row[0] for row in create_df(spark, trips).select(trip_id_text()).collect()]
    assert texts == [
        "12023-01-01 00:00:50+00150",
        "12023-03-12 02:00:50.12+00-10",
        None,
        None,
    ]


def test_rejection_reason_is_first_failed_rule(spark):
    cases = [
        (trip(fare_amount=0.0), None),
        (trip(fare_amount=-0.0, seconds=1e-6), None),
        (trip(fare_amount=NAN, total_amount=None), "bad_fare"),
        (trip(fare_amount=None), "bad_fare"),
        (trip(fare_amount=-0.01), "bad_fare"),
        (trip(None, trip_distance=0.0), "missing_time"),
        (trip(**{DROPOFF: None}), "missing_time"),
        (trip(seconds=0), "time_order"),
        (trip(trip_distance=NAN), "bad_distance"),
        (trip(trip_distance=0.0, total_amount=0.0), "bad_distance"),
        (trip(total_amount=NAN), "bad_total"),
    ]
    trips_df = create_df(spark, [record for record, _ in cases])
    actual = trips_df.select(rules.rejection_reason(), rules.is_valid()).collect()
    assert actual == [(reason, reason is None) for _, reason in cases]


def test_maps_zones_to_boroughs_by_inclusive_ranges(spark):
    zones_df = create_df_from_tuples(
        spark, [(z,) for z in (None, -1, 0, 1, 50, 51, 200, 201)], zone="bigint"
    )
    labels = zones_df.select(placeholder_borough("zone"), zone_label("zone")).collect()
    assert labels == [
        ("Staten Island", None),
        ("Staten Island", "Zone -1"),
        ("Staten Island", "Zone 0"),
        ("Manhattan", "Zone 1"),
        ("Manhattan", "Zone 50"),
        ("Brooklyn", "Zone 51"),
        ("Bronx", "Zone 200"),
        ("Staten Island", "Zone 201"),
    ]
    custom_df = zones_df.select(
        placeholder_borough("zone", {"Centre": (0, 1)})
    ).distinct()
    assert rows(custom_df) == [("Centre",), ("Staten Island",)]
