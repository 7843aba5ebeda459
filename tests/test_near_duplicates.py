"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import datetime as dt
import random
from itertools import combinations

import pytest

from tests import brute_force
from tests.support import at, create_df, rows, trip
from tripmart.quality.near_duplicates import find_near_duplicate_groups
from tripmart.schema import DROPOFF, PICKUP

START = at("2023-01-31 23:59:00")
FIVE_SECONDS = dt.timedelta(seconds=5)


def record(pickup_offset: float, dropoff_offset: float, **values):
    return trip(
        START + dt.timedelta(seconds=pickup_offset),
        600 + dropoff_offset - pickup_offset,
        **values
    )


def reference_duplicate_groups(records):
    timestamps = [(r[PICKUP], r[DROPOFF]) for r in records]
    edges = [
        (a, b)
        for a, b in combinations(range(len(records)), 2)
        if records[a]["vendorid"] == records[b]["vendorid"]
        and all(
            abs(x - y) <= FIVE_SECONDS for x, y in zip(timestamps[a], timestamps[b])
        )
    ]
    return sorted(
        (
            records[min(group)]["vendorid"],
            *min(timestamps[member] for member in group),
            max(timestamps[member][0] for member in group),
            len(group),
        )
        for group in brute_force.components(edges)
    )


def collect_duplicate_groups(spark, records):
    return rows(
        find_near_duplicate_groups(create_df(spark, records)).drop(
            "pulocationid", "dolocationid"
        )
    )


@pytest.mark.parametrize("step", [1, 0.25])
def test_groups_match_reference_for_random_trips_around_midnight(spark, step):
    rng = random.Random(step)
    records = [
        record(
            *(rng.randrange(int(120 / step)) * step for _ in range(2)), vendorid=vendor
        )
        for vendor in range(1, 5)
        for _ in range(70 * vendor)
    ]
    assert collect_duplicate_groups(spark, records) == reference_duplicate_groups(
        records
    )


def test_tolerance_boundary_is_exact_and_grouping_is_transitive(spark):
    records = [record(5 * i, -5 * (i % 2)) for i in range(800)]
    records += [
        record(0, 100),
        record(5.000001, 100),
        record(0, 105.000001),
        record(9, 9),
    ]
    records += [record(0, 200)] * 3 + [record(0, 200, vendorid=None)] * 2
    assert [group[-1] for group in collect_duplicate_groups(spark, records)] == [800, 3]
