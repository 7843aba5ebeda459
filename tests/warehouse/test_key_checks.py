"""Tests for incremental key checks, which scan only changed date partitions."""

import pytest

from tests.support import (
    SimulatedJobFailure,
    day,
    create_df,
    rows,
    inject_failure,
    trip,
)
from tests.warehouse.support import FEBRUARY, JANUARY, corrupt_partitions
from tripmart.models.tables import FACT_TRIPS
from tripmart.quality.keys import check_keys
from tripmart.sources.snapshots import Draft
from tripmart.warehouse import key_checks, upkeep
from tripmart.warehouse.key_checks import TRIP_ID_CHECKS
from tripmart.warehouse.models import Scope


def test_results_are_stored_per_date_and_totals_match_full_check(
    spark, warehouse, monkeypatch
):
    def load(delivery_id, **files):
        source_dfs = {
            name: create_df(spark, records) for name, records in files.items()
        }
        return upkeep.load_files(warehouse, delivery_id, source_dfs)

    colliding_id_trips = [
        trip(pulocationid=1, dolocationid=23),
        trip(pulocationid=12, dolocationid=3),
    ]
    january_trips = [
        *colliding_id_trips,
        trip(vendorid=None),
        trip(vendorid=None),
        trip("2023-01-31"),
    ]
    upkeep.keep(warehouse, Scope.FACT)
    load("load", **{JANUARY: january_trips, FEBRUARY: [trip("2023-02-02")] * 3})
    first = key_checks.check_changed_dates(warehouse, 1)
    full_check = dict(
        rows(
            check_keys(first).filter("column_name = 'trip_id'"),
            "check_name",
            "failures",
        )
    )
    assert (
        rows(key_checks.summarize_results(first))
        == [(8, full_check["not_null"], full_check["unique"])]
        == [(8, 2, 2)]
    )

    # The reissued file's only 5 January trip is invalid, so that fact partition is unaffected.
    corrupt_partitions(first, FACT_TRIPS, day("2023-01-05"))
    load("reissue", **{FEBRUARY: [trip("2023-01-31"), trip(trip_distance=0.0)]})
    inject_failure(monkeypatch, Draft, "commit")
    with pytest.raises(SimulatedJobFailure):
        key_checks.check_changed_dates(warehouse, 2)
    after_load = load("march", march=[trip("2023-03-01")])
    third = key_checks.check_changed_dates(warehouse, 3)

    assert rows(third.read(TRIP_ID_CHECKS)) == [
        (day("2023-01-05"), 4, 2, 1, 1),
        (day("2023-01-31"), 2, 0, 1, 3),
        (day("2023-03-01"), 1, 0, 0, 3),
    ]
    assert not third.changed_dates(FACT_TRIPS, since=after_load)
    assert key_checks.check_changed_dates(warehouse, 4).version == third.version
