"""Helpers for building synthetic deliveries and verifying the resulting warehouse state."""

from __future__ import annotations

from collections.abc import Iterable

from tests.support import assert_same_rows, at, list_data_files, create_df, rows, trip
from tripmart.models import dimensions, marts, tables
from tripmart.models.fact import fact_rows
from tripmart.operators.frames import run_concurrently
from tripmart.plans.corrections import CORRECTION_COLUMNS
from tripmart.schema import TRIP_COLUMNS, TRIP_KEY, declared
from tripmart.sources.snapshots import Snapshot

JANUARY, FEBRUARY = "2023-01", "2023-02"


def make_correction(
    correction_id: int,
    pickup: str,
    issued_at: str,
    kind: str | None = "upsert",
    **values,
):
    return trip(
        pickup,
        correction_id=correction_id,
        issued_at=at(issued_at),
        change_type=kind,
        **values,
    )


def create_corrections_df(spark, *changes: dict):
    return create_df(spark, changes, CORRECTION_COLUMNS)


def reference_merge(records: Iterable[dict], changes: Iterable[dict]) -> list[dict]:
    """Return the expected staged records after applying corrections sequentially in issue order."""

    def get_trip_key(record: dict) -> tuple:
        return tuple(record[column] for column in TRIP_KEY)

    records = list(records)
    for change in sorted(
        changes, key=lambda row: (row["issued_at"], row["correction_id"])
    ):
        if None not in get_trip_key(change) and change["change_type"] in (
            "upsert",
            "delete",
        ):
            records = [
                record
                for record in records
                if get_trip_key(record) != get_trip_key(change)
            ]
            records += [change] * (change["change_type"] == "upsert")
    return [
        record
        for record in records
        if (fare := record["fare_amount"]) is not None and fare >= 0
    ]


def assert_matches_full_rebuild(snapshot: Snapshot, records: list[dict]) -> None:
    """Assert that the staged table and all six models match a full rebuild from these records."""
    staged = declared(create_df(snapshot.spark, records))
    fact = fact_rows(staged)
    zones = dimensions.zones(staged)
    calendar = dimensions.build_calendar(staged)
    expected = (
        (tables.DIM_ZONES, zones),
        (tables.DIM_DATETIME, calendar),
        (tables.FACT_TRIPS, fact),
        (tables.MART_DAILY, marts.daily(fact)),
        (tables.MART_HOURLY, marts.hourly(fact, calendar)),
        (tables.MART_LOCATION, marts.by_location(fact, zones)),
    )
    assert_same_rows(
        rows(snapshot.read(tables.STAGED_TRIPS), *TRIP_COLUMNS), rows(staged)
    )
    comparisons = (
        lambda table=table, model=model: assert_same_rows(
            rows(snapshot.read(table)), rows(model)
        )
        for table, model in expected
    )
    run_concurrently(snapshot.spark, comparisons)


def corrupt_partitions(snapshot: Snapshot, table, *dates) -> None:
    """Corrupt the data files in the given date partitions so that any job reading them fails."""
    files = [
        file
        for partition_dir in snapshot.folders(table, dates)
        for file in list_data_files(partition_dir)
    ]
    assert files
    for file in files:
        file.write_bytes(b"spoiled for this test")
