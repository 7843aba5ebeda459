"""Tests for nulls, ties and boundary values in reports, with hand-calculated expected results.

By default, a synthetic trip goes from zone 10 to zone 20 on Thursday, 5 January 2023 at 08:00,
covers two miles in ten minutes, and has a fare of 10 plus a tip of 2.
"""

import json
import math

import pytest

from tests.odd_data import LOOKUP_COLUMNS
from tests.support import (
    NAN,
    RAW_COLUMNS,
    assert_same_rows,
    at,
    day,
    rows,
    trip,
    write_file,
)
from tripmart.cli import get_named_queries
from tripmart.sources.feed import MESSAGE_COLUMNS

THURSDAY = day("2023-01-05")
INVALID_TRIP = trip(trip_distance=0.0)


@pytest.fixture
def check(spark, tmp_path):
    """Run a report on the given trips and extra tables, and check its optionally filtered rows."""

    def assert_report_rows(query_name, trips, expected, where="true", **tables):
        schemas = {"zone_lookup": LOOKUP_COLUMNS, "trip_feed": MESSAGE_COLUMNS}
        for table, records in {"raw_trips": trips, **tables}.items():
            write_file(
                tmp_path / f"{table}.parquet", records, schemas.get(table, RAW_COLUMNS)
            )
        assert_same_rows(
            rows(get_named_queries()[query_name](spark, str(tmp_path)).filter(where)),
            expected,
        )

    return assert_report_rows


def make_trips_from_zones(*zones, pickup="2023-01-05 08:00"):
    return [trip(pickup, pulocationid=zone) for zone in zones]


def test_flow_matrix_groups_missing_boroughs_as_unknown_and_is_case_sensitive(check):
    boroughs = {10: "East", 11: "EAST", 12: None, 13: "Unknown", 20: "West"}
    check(
        "borough_flow_matrix",
        [
            *make_trips_from_zones(10, 11, 12, 13, 14, None),
            trip(dolocationid=10),
            INVALID_TRIP,
        ],
        [("East", "West", 1, 12.0, 0.5), ("East", "East", 1, 12.0, 0.5)]
        + [("EAST", "West", 1, 12.0, 1.0), ("Unknown", "West", 4, 48.0, 1.0)],
        zone_lookup=[
            {"locationid": zone, "borough": name} for zone, name in boroughs.items()
        ],
    )


def test_revenue_cube_counts_distinct_routes_per_subtotal(check):
    check(
        "revenue_cube",
        [
            *make_trips_from_zones(50, 51, None),
            trip("2023-02-04", pulocationid=50, fare_amount=20.0),
        ],
        [
            ("ALL", "Manhattan", "ALL", 2, 24.0, 15.0, 1),
            ("ALL", "Brooklyn", "ALL", 1, 12.0, 10.0, 1),
            ("ALL", "Staten Island", "ALL", 1, 12.0, 10.0, 0),
            ("ALL", "ALL", "ALL", 4, 48.0, 12.5, 2),
            ("ALL", "Manhattan", "weekend", 1, 12.0, 20.0, 1),
            ("ALL", "ALL", "weekend", 1, 12.0, 20.0, 1),
        ],
        where="pickup_month = 'ALL' AND day_type != 'weekday'",
    )


def test_revenue_trend_uses_calendar_days_and_resets_running_total_monthly(check):
    totals = {"2023-01-25": 7.0, "2023-01-31": 14.0, "2023-02-01": 28.0}
    check(
        "daily_revenue_trend",
        [trip(date, total_amount=total) for date, total in totals.items()],
        [
            (day("2023-01-25"), 7.0, 1.0, None, 7.0),
            (day("2023-01-31"), 14.0, 3.0, None, 21.0),
            (day("2023-02-01"), 28.0, 6.0, 7.0, 28.0),
        ],
    )


def test_revenue_components_sum_negative_amounts_but_count_only_positive(check):
    check(
        "revenue_components",
        [trip(vendorid=None, extra=extra) for extra in (5.0, -2.0, 0.0, NAN)],
        [
            ("2023-01", None, "extra", 3.0, 1, 3 / 48),
            ("2023-01", None, "mta_tax", 0.0, 0, 0.0),
        ],
        where="component IN ('extra', 'mta_tax')",
    )


def test_tip_rates_exclude_zero_fares_and_missing_tips(check):
    amounts = ((10.0, 1.0), (30.0, 9.0), (0.0, 5.0), (10.0, None))
    check(
        "tip_rates_by_payment",
        [trip(fare_amount=fare, tip_amount=tip) for fare, tip in amounts]
        + [trip(payment_type=None, tip_amount=NAN)],
        [(1, 8, 4, 3, 0.25, 0.2), (None, 8, 1, 0, None, None)],
    )


def test_zone_ranking_breaks_trip_count_ties_by_id(check):
    check(
        "zone_revenue_concentration",
        [
            *make_trips_from_zones(9, 9, 5, None),
            trip(pulocationid=3, total_amount=60.0),
        ],
        [
            (9, 1, 2, 24.0, 0.5, 0.25),
            (3, 2, 1, 60.0, 0.75, 0.875),
            (5, 3, 1, 12.0, 1.0, 1.0),
        ],
    )


def test_busy_streak_spans_midnight_but_stops_at_gap_or_period_end(check):
    consecutive = ["2023-01-05 23:59", "2023-01-06 00:00", "2023-01-06 00:30"]
    isolated = ["2023-01-06 02:00", "2023-03-31 23:00", "2023-04-01 00:00"]
    check(
        "zone_busy_spells",
        map(trip, consecutive + isolated),
        [(10, at("2023-01-05 23:00"), 2, 3, 2)],
    )


def test_weekday_hour_profile_counts_twelve_saturdays_and_dst_gap_hour(check):
    pickups = ["2023-01-07 08:00"] * 2 + [
        "2023-01-14 08:59",
        "2023-04-01 08:00",
        "2023-03-12 02:30",
    ]
    check(
        "weekday_hour_profile",
        map(trip, pickups),
        [(7, 8, 3, 3 / 12, 2), (1, 2, 1, 1 / 13, 1), (7, 9, 0, 0.0, 0)],
        where="trip_count > 0 OR (weekday = 7 AND hour_of_day = 9)",
    )


def test_top_zones_break_ties_by_id_and_compute_share_over_all_zones(check):
    check(
        "top_zones_by_hour",
        make_trips_from_zones(9, 9, 9, 5, 4, 3, 2, 1, None),
        [
            (False, 8, 1, 9, 3, 3 / 8),
            *((False, 8, 1 + n, n, 1, 1 / 8) for n in (1, 2, 3, 4)),
        ],
    )


def test_growth_uses_previous_calendar_month_and_ties_share_a_rank(check):
    check(
        "zone_monthly_growth",
        [
            *make_trips_from_zones(1, pickup="2022-12-31"),
            *make_trips_from_zones(1, 1, 2, 2, 3),
        ]
        + make_trips_from_zones(1, pickup="2023-03-01"),
        [
            (1, "2022-12", 1, 0, None, 1),
            (1, "2023-01", 2, 1, 2.0, 1),
            (1, "2023-03", 1, 0, None, 1),
        ]
        + [(2, "2023-01", 2, 0, None, 1), (3, "2023-01", 1, 0, None, 3)],
    )


def test_net_flow_counts_pickups_and_dropoffs_in_their_respective_hours(check):
    check(
        "zone_net_flow",
        [
            trip("2023-01-05 23:50", dolocationid=10),
            trip(pulocationid=None, dolocationid=10),
        ],
        [(10, 0, 0, 1, 1, 1), (10, 8, 0, 1, 1, 2), (10, 23, 1, 0, -1, 1)],
    )


def test_speed_uses_wall_clock_duration_and_interpolated_median(check):
    check(
        "zone_speed_by_hour",
        [
            trip(),
            trip(seconds=300),
            trip("2023-03-12 01:30", seconds=7200),
            *make_trips_from_zones(None),
        ],
        [(10, 8, 2, 18.0, 1.5), (10, 1, 1, 1.0, 1 / 12)],
    )


def test_column_profile_distinguishes_null_from_nan_and_normalizes_signed_zero(check):
    check(
        "column_profile",
        [trip(extra=extra) for extra in (0.0, -0.0, NAN, None, -1.5, -1.5)],
        [("2023-01", "extra", 6, 1, 1, 2, -1.5, 0.0)]
        + [("2023-01", "mta_tax", 6, 6, 0, 0, None, None)],
        where="column_name IN ('extra', 'mta_tax')",
    )


def test_distribution_drift_assigns_boundary_values_to_upper_bin(check):
    expected_psi = {
        "fare": 2 * (0.3 - 0.1) * math.log(0.3 / 0.1),
        "distance": 0.0,
        "minutes": 0.0,
    }
    check(
        "monthly_distribution_drift",
        [
            trip(fare_amount=15.99),
            trip("2023-03-01", fare_amount=16.0, trip_distance=3.99),
        ],
        [(measure, "2023-03", "2023-01", psi) for measure, psi in expected_psi.items()],
    )


def test_exactly_half_or_double_baseline_volume_is_not_anomalous(check):
    cases = {1: (1, "low"), 2: (2, "normal"), 3: (8, "normal"), 4: (9, "high")}
    baseline = [
        trip(f"2023-01-{n:02}", vendorid=vendor)
        for n in range(1, 15)
        for vendor in cases
    ] * 4
    latest = [
        trip("2023-01-15", vendorid=v) for v, (n, _) in cases.items() for _ in range(n)
    ]
    check(
        "vendor_volume_anomalies",
        [*baseline, *latest, trip("2023-01-15", vendorid=None), trip(None)],
        [
            (vendor, day("2023-01-15"), n, 4.0, status)
            for vendor, (n, status) in cases.items()
        ],
        where="pickup_date = '2023-01-15'",
    )


def test_fare_outliers_use_three_iqr_fences_and_require_twenty_trips(check):
    fares = [3.99, 4.0, *[10.0] * 8, *[12.0] * 8, 18.0, 18.01]
    check(
        "fare_outliers",
        [trip(fare_amount=fare, ratecodeid=None) for fare in fares]
        + [trip(fare_amount=fare) for fare in fares[1:]],
        [
            (1, at("2023-01-05 08:00"), 10, 20, None, 2.0, f, 10.0, 12.0)
            for f in (3.99, 18.01)
        ],
    )


def test_reversals_match_charges_one_to_one(check):
    def make_transactions(vendor, charge_count, reversal_count):
        reversal = trip(vendorid=vendor, fare_amount=-10.0, total_amount=-12.0)
        return [trip(vendorid=vendor)] * charge_count + [reversal] * reversal_count

    trips = (
        make_transactions(1, 3, 2)
        + make_transactions(2, 1, 2)
        + make_transactions(None, 1, 1)
    )
    check("reversed_trips_revenue", trips, [(THURSDAY, 5, 60.0, 3, 36.0)])


def test_reissued_month_diff_compares_row_multisets_on_declared_columns(check):
    check(
        "reissued_month_diff",
        [trip(extra=NAN)] * 3 + [trip(store_and_fwd_flag="N"), trip("2023-02-01")],
        [("2023-01", THURSDAY, 2, 2, 1), ("2023-01", None, 0, 0, 1)],
        reissued_trips=[trip(airport_fee=1.0)] * 2
        + [trip(store_and_fwd_flag="n"), trip(None)],
    )


def test_amount_mismatches_ignore_differences_under_half_a_cent(check):
    check(
        "amount_mismatches",
        [
            trip(total_amount=12.004),
            trip(total_amount=12.5, extra=NAN),
            trip(airport_fee=1.25),
        ]
        + [trip(vendorid=None)],
        [("2023-01", 1, 3, 1, 1, 0.5, 1.25), ("2023-01", None, 1, 0, 0, 0.0, 0.0)],
    )


def test_rule_failures_are_counted_independently_and_limits_are_inclusive(check):
    invalid_trips = [
        trip(None, fare_amount=NAN, total_amount=0.0),
        trip(seconds=0),
        INVALID_TRIP,
    ]
    long_trips = [trip(seconds=seconds) for seconds in (21_600, 21_600.5)]
    fast_trips = [trip(seconds=seconds) for seconds in (72, 71.5)]
    expected = [("2023-01", 1, 7, 1, 1, 1, 1, 1, 4, 1, 1)]
    check("rule_failures_by_vendor", invalid_trips + long_trips + fast_trips, expected)


def test_out_of_month_trips_include_null_pickups(check):
    pickups = ("2023-01-31 23:59:59", "2023-01-02", "2023-02-01", None)
    check(
        "out_of_month_trips",
        [trip(pickup, source_month="2023-02") for pickup in pickups]
        + [trip(source_month="2023-02", fare_amount=-1.0)],
        [("2023-02", "2023-01", 2, at("2023-01-02"), at(pickups[0]), 0.5)]
        + [("2023-02", None, 1, None, None, 0.25)],
    )


def test_feed_file_reconciliation_compares_distinct_trip_keys(check):
    payloads = [
        json.dumps(record, default=str)
        for record in make_trips_from_zones(1, 1, 2, None)
    ]
    check(
        "feed_file_reconciliation",
        [*make_trips_from_zones(1, 3, 3, 4, None), trip("2023-01-06")],
        [(THURSDAY, 1, 1, 2)],
        trip_feed=[
            {
                "message_id": message_id,
                "published_at": at("2023-01-05 09:00"),
                "payload": payload,
            }
            for message_id, payload in enumerate([*payloads, "[]"])
        ],
    )
