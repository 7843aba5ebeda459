"""Tests for SCD Type 2 validity intervals when corrections arrive out of order."""

import datetime as dt
import random

from tests import odd_data
from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    day,
    create_df,
    rows,
    trip,
)
from tests.warehouse.support import (
    make_correction,
    create_corrections_df,
    reference_merge,
    corrupt_partitions,
)
from tripmart.plans.corrections import REJECTED_CORRECTIONS
from tripmart.schema import TRIP_COLUMNS, declared
from tripmart.sources.database import Database
from tripmart.sources.snapshots import Warehouse
from tripmart.warehouse import history
from tripmart.warehouse.history import EFFECTIVE_CORRECTIONS, TRIP_VERSIONS

VALIDITY_COLUMNS = ("correction_id", "valid_from", "valid_to")


def test_late_corrections_are_inserted_between_existing_versions(spark, warehouse):
    pickup, other_pickup = "2023-01-05", "2023-01-09"
    history.record_trips(
        warehouse, create_df(spark, [trip(pickup), trip(pickup), trip(other_pickup)])
    )
    initial_corrections_df = create_corrections_df(
        spark,
        make_correction(1, pickup, "2023-02-01 10:00"),
        make_correction(2, pickup, "2023-02-09"),
        make_correction(3, other_pickup, "2023-02-09"),
    )
    before = history.record_corrections(warehouse, initial_corrections_df)
    for table in (TRIP_VERSIONS, EFFECTIVE_CORRECTIONS):
        corrupt_partitions(before, table, day(other_pickup))

    late_corrections_df = create_corrections_df(
        spark,
        make_correction(4, pickup, "2023-01-20", fare_amount=-1.0),
        make_correction(5, pickup, "2023-02-01 10:30"),
        make_correction(6, pickup, "2023-02-03", kind="delete"),
        make_correction(7, pickup, "2023-02-09"),
        make_correction(8, pickup, "2023-01-06", kind=None),
    )
    after = history.record_corrections(warehouse, late_corrections_df)
    assert rows(after.read(TRIP_VERSIONS, [day(pickup)]), *VALIDITY_COLUMNS) == [
        (None, None, at("2023-01-20")),
        (None, None, at("2023-01-20")),
        (1, at("2023-02-01 10:00"), at("2023-02-01 10:30")),
        (5, at("2023-02-01 10:30"), at("2023-02-03")),
        (7, at("2023-02-09"), None),
    ]
    assert rows(after.read(REJECTED_CORRECTIONS), "correction_id") == [(8,)]

    files_before = list_data_files(warehouse.location)
    assert (
        history.record_corrections(warehouse, late_corrections_df).version
        == after.version
    )
    assert list_data_files(warehouse.location) == files_before


def test_history_is_order_independent_and_as_of_matches_reference_merge(
    spark, warehouse
):
    records = odd_data.generate_records(120, seed=5)
    rng = random.Random(0)
    changes = [
        change
        | {
            "issued_at": change["issued_at"]
            + dt.timedelta(minutes=20 * rng.randrange(5))
        }
        for change in odd_data.corrections(records[:25], seed=6)
    ]
    history.record_trips(warehouse, create_df(spark, records))
    single_batch_snapshot = history.record_corrections(
        warehouse, create_corrections_df(spark, *changes)
    )

    other_warehouse = Warehouse(Database.scratch(spark))
    shuffled = rng.sample(changes, len(changes))
    history.record_corrections(
        other_warehouse, create_corrections_df(spark, *shuffled[:60])
    )
    history.record_trips(other_warehouse, create_df(spark, records))
    for batch in (shuffled[100:], shuffled[40:110]):
        history.record_corrections(
            other_warehouse, create_corrections_df(spark, *batch)
        )
    assert rows(other_warehouse.current().read(TRIP_VERSIONS)) == rows(
        single_batch_snapshot.read(TRIP_VERSIONS)
    )

    boundaries = ("2023-04-01", "2023-04-02 00:39:59.999999", "2023-04-02 00:40")
    for timestamp in map(at, ("2023-03-31", *boundaries, "2024-01-01")):
        expected = reference_merge(
            records, (change for change in changes if change["issued_at"] <= timestamp)
        )
        actual = rows(history.as_of(single_batch_snapshot, timestamp), *TRIP_COLUMNS)
        assert_same_rows(actual, rows(declared(create_df(spark, expected))))
