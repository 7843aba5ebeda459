"""Tests for reports on small synthetic datasets with hand-calculated expected results."""

from pyspark.sql import functions as F

from tests.support import at, day, create_df, get_physical_plan, rows, trip
from tripmart.analytics import fleet
from tripmart.functions.wallclock import Period
from tripmart.models import provisional
from tripmart.plans import corrections
from tripmart.quality import queries, reconciliation, vendors
from tripmart.schema import TRIP_COLUMNS

PARSED_MESSAGE_COLUMNS = {
    "message_id": "bigint",
    "published_at": "timestamp_ntz",
    "sender_id": "bigint",
    **TRIP_COLUMNS,
}


def make_parsed_message(message_id, published_at, record, sender=1):
    return record | {
        "message_id": message_id,
        "published_at": at(published_at),
        "sender_id": sender,
    }


def test_provisional_mart_adds_latest_version_of_each_feed_only_trip(spark):
    file_trips = [trip("2023-01-05 08:00"), trip("2023-01-05 09:00", fare_amount=-1.0)]
    messages = [
        make_parsed_message(
            1, "2023-01-05 08:11", trip("2023-01-05 08:00", total_amount=99.0)
        ),
        make_parsed_message(2, "2023-01-05 09:11", trip("2023-01-05 09:00")),
        make_parsed_message(
            4, "2023-01-05 10:11", trip("2023-01-05 10:00", total_amount=20.0)
        ),
        make_parsed_message(
            3, "2023-01-05 10:12", trip("2023-01-05 10:00", total_amount=30.0)
        ),
        make_parsed_message(
            5, "2023-01-05 10:13", trip("2023-01-05 10:00", total_amount=0.0)
        ),
        make_parsed_message(
            6, "2023-01-05 11:11", trip("2023-01-05 11:00", vendorid=None)
        ),
        *[make_parsed_message(7, "2023-01-06 08:11", trip("2023-01-06 08:00"))] * 2,
    ]
    mart = provisional.daily(
        create_df(spark, messages, PARSED_MESSAGE_COLUMNS), create_df(spark, file_trips)
    )
    assert rows(
        mart, "pickup_date", "trip_count", "unfiled_count", "total_revenue"
    ) == [
        (day("2023-01-05"), 2, 1, 42),
        (day("2023-01-06"), 1, 1, 12),
    ]


def test_feed_completeness_latency_thresholds_are_inclusive(spark):
    times = ("08:09", "08:11", "08:11:00.000001", "09:10:01")
    messages = [
        make_parsed_message(message_id, f"2023-01-05 {time}", trip())
        for message_id, time in enumerate(times)
    ]
    messages += [messages[0], make_parsed_message(8, "2023-01-05 08:11", trip(None))]
    messages += [make_parsed_message(9, "2023-01-05 09:10", trip(), sender=None)]
    completeness = vendors.compute_feed_completeness(
        create_df(spark, messages, PARSED_MESSAGE_COLUMNS), marks=(1, 60)
    )
    assert rows(completeness) == [
        (None, 1, 1, 0, 0),
        (None, 60, 1, 1, 1),
        (1, 1, 4, 2, 0.5),
        (1, 60, 4, 3, 0.75),
    ]


def test_correction_impact(spark):
    records = [trip("2023-01-05 08:00")] * 2 + [
        trip("2023-01-05 09:00"),
        trip("2023-01-06"),
    ]
    records += [trip("2023-01-05 10:00", trip_distance=0.0), trip("2023-01-07")]
    changes = [
        trip("2023-01-05 08:00", change_type="upsert", total_amount=15.0),
        trip("2023-01-05 09:00", change_type="delete"),
        trip("2023-01-05 10:00", change_type="upsert", total_amount=7.0),
        trip("2023-01-06", change_type="upsert", fare_amount=-1.0),
    ]
    valid_corrections = corrections.get_valid_corrections(
        create_df(spark, changes, corrections.CORRECTION_COLUMNS)
    )
    assert rows(
        reconciliation.compute_correction_impact(
            create_df(spark, records), valid_corrections
        )
    ) == [
        (day("2023-01-05"), 3, 1, 3, 2, 15 + 7 - 3 * 12),
        (day("2023-01-06"), 1, 0, 1, 0, -12),
    ]


def test_trips_exactly_five_minutes_apart_can_be_pooled(spark):
    pickups = ("08:55", "09:00", "09:05:00.000001")
    poolable = fleet.count_poolable_trips(
        create_df(spark, [trip(f"2023-01-05 {pickup}") for pickup in pickups])
    )
    assert rows(poolable) == [(10, 3, 2, 1)]


def test_wait_times_include_pickup_exactly_one_hour_after_dropoff(spark):
    pickups = {1: "09:10", 2: "09:10:00.000001", 3: "08:10"}
    records = [trip(dolocationid=zone) for zone in pickups]
    records += [
        trip(f"2023-01-05 {time}", pulocationid=zone) for zone, time in pickups.items()
    ]
    wait_times = fleet.compute_wait_times(create_df(spark, records)).filter(
        F.col("location_id") != 20
    )
    assert rows(wait_times) == [(1, 1, 1, 3600), (2, 1, 0, None), (3, 1, 0, None)]


def test_trip_ending_on_hour_boundary_is_excluded_from_next_hour(spark):
    trips = create_df(
        spark, [trip("2023-01-05 08:30", 1800), trip("2023-01-05 09:00", 3600)]
    )
    occupancy = fleet.compute_occupied_time(
        trips, Period(day("2023-01-05"), day("2023-01-05"))
    )
    assert rows(occupancy) == [
        (at("2023-01-05 08:00"), 1, 1800),
        (at("2023-01-05 09:00"), 1, 3600),
    ]
    assert rows(fleet.compute_daily_peak_concurrency(trips)) == [
        (day("2023-01-05"), 1, at("2023-01-05 08:30"))
    ]


def test_duplicate_trip_ids_evaluates_hash_udf_once(spark, odd_folder):
    assert (
        get_physical_plan(queries.duplicate_trip_ids(spark, odd_folder)).count(
            ") ArrowEvalPython"
        )
        == 1
    )
