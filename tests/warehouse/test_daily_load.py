"""Tests for change detection in the daily load and for backfilling new columns."""

import shutil

import pytest

from tests.support import (
    RAW_COLUMNS,
    SimulatedJobFailure,
    list_data_files,
    day,
    create_df,
    rows,
    inject_failure,
    trip,
    write_month,
)
from tests.warehouse.support import (
    FEBRUARY,
    JANUARY,
    assert_matches_full_rebuild,
    make_correction,
    create_corrections_df,
)
from tripmart.models.tables import EXTERNAL_TRIPS, FACT_TRIPS
from tripmart.schema import TRIP_COLUMNS
from tripmart.sources.database import Database
from tripmart.sources.lake import Lake
from tripmart.sources.snapshots import Warehouse
from tripmart.warehouse import backfill, daily_load, models, staging, upkeep
from tripmart.warehouse.models import Scope
from tripmart.warehouse.staging import SOURCED_TRIPS

FIRST_BATCH = [
    trip("2023-01-05"),
    trip("2023-01-31"),
    trip("2023-01-06", fare_amount=-1.0),
]
SECOND_BATCH = [trip("2023-01-31 09:00"), trip("2023-02-02")]
AIRPORT_FEE_COLUMN = {"airport_fee": "double"}


@pytest.fixture
def lake(tmp_path):
    return tmp_path / "lake"


@pytest.fixture
def load(database, tmp_path, lake):
    write_month(tmp_path, JANUARY, FIRST_BATCH)
    write_month(tmp_path, FEBRUARY, SECOND_BATCH)

    def run_load(months=(JANUARY, FEBRUARY), target_db=database):
        results = daily_load.load_months(str(tmp_path), months, str(lake), target_db)
        return [result.status for result in results.values()]

    return run_load


def test_load_reads_and_writes_only_changed_data(
    warehouse, load, lake, tmp_path, monkeypatch
):
    assert load() == ["new", "new"]
    first = warehouse.current()
    files_before = list_data_files(tmp_path)
    write_month(
        tmp_path, JANUARY, FIRST_BATCH[::-1], dict(reversed(TRIP_COLUMNS.items()))
    )
    assert load() == ["unchanged", "unchanged"]
    assert list_data_files(tmp_path) == files_before

    with monkeypatch.context() as digest_patch:
        inject_failure(digest_patch, daily_load, "content_digest")
        assert load() == ["unchanged", "unchanged"]
    assert warehouse.current().version == first.version + 1

    write_month(tmp_path, FEBRUARY, [trip("2023-02-03")])
    shutil.rmtree(lake / f"source_month={JANUARY}")
    assert load() == ["restored", "changed"]
    affected_dates = set(map(day, ("2023-01-31", "2023-02-02", "2023-02-03")))
    assert (
        warehouse.current().changed_dates(SOURCED_TRIPS, since=first) == affected_dates
    )
    assert_matches_full_rebuild(
        warehouse.current(), [*FIRST_BATCH[:2], trip("2023-02-03")]
    )


def test_rerun_recovers_from_failed_load(
    database, warehouse, load, tmp_path, monkeypatch
):
    upkeep.keep(warehouse, Scope.STAGED)
    load()
    first = warehouse.current()
    write_month(tmp_path, FEBRUARY, SECOND_BATCH * 2)
    inject_failure(monkeypatch, Lake, "write_months", after=True)
    with pytest.raises(SimulatedJobFailure):
        load()
    # The source file is reverted upstream, but the failed run already wrote it to the lake.
    write_month(tmp_path, FEBRUARY, SECOND_BATCH)
    assert load() == ["unchanged", "restored"]
    assert database.read(EXTERNAL_TRIPS).count() == 4

    write_month(tmp_path, FEBRUARY, [])
    inject_failure(monkeypatch, staging, "restage", after=True)
    with pytest.raises(SimulatedJobFailure):
        load()
    assert rows(warehouse.current().read(SOURCED_TRIPS)) == rows(
        first.read(SOURCED_TRIPS)
    )
    assert load() == ["unchanged", "changed"]
    assert warehouse.current().read(SOURCED_TRIPS).count() == 2
    assert load([FEBRUARY]) == ["unchanged"]
    assert (
        not warehouse.current().dates(SOURCED_TRIPS)
        and database.read(EXTERNAL_TRIPS).isEmpty()
    )


def test_digest_detects_duplicates_moved_values_and_undeclared_columns(spark):
    base_trip = trip(extra=1.0)
    other_trip = trip(vendorid=2)
    datasets = (
        [base_trip, base_trip, other_trip],
        [base_trip, other_trip, other_trip],
        [base_trip, trip(mta_tax=1.0), other_trip],
        [base_trip, trip(extra=1.0, airport_fee=0.0), other_trip],
    )
    assert (
        len(
            {
                daily_load.content_digest(create_df(spark, records))
                for records in datasets
            }
        )
        == 4
    )


def test_backfill_resumes_after_failure_and_matches_fresh_load(
    spark, database, warehouse, load, lake, tmp_path, monkeypatch
):
    same_key_trips = [
        trip("2023-01-31", airport_fee=fee) for fee in (1.25, 0.0, float("nan"))
    ]
    later_trips = [trip(f"2023-02-0{n}", airport_fee=float(n)) for n in (1, 2, 3)]
    write_month(
        tmp_path,
        FEBRUARY,
        [*same_key_trips, *later_trips, trip(None, airport_fee=9.0)],
        RAW_COLUMNS,
    )
    march_trips = [trip("2023-02-03 09:00", Airport_Fee=2)]
    write_month(tmp_path, "2023-03", march_trips, TRIP_COLUMNS | {"Airport_Fee": "int"})
    months = (JANUARY, FEBRUARY, "2023-03")
    corrections_df = create_corrections_df(
        spark, make_correction(1, "2023-02-02", "2023-04-01", total_amount=50.0)
    )

    upkeep.keep(warehouse, Scope.FACT)
    load()
    upkeep.merge_corrections(warehouse, "corrections", corrections_df)
    files_before = list_data_files(tmp_path)
    backfill.declare_column(database, "airport_fee", "DOUBLE")
    assert list_data_files(tmp_path) == files_before
    assert (
        database.read(EXTERNAL_TRIPS.with_columns(**AIRPORT_FEE_COLUMN))
        .dropna(subset=[*AIRPORT_FEE_COLUMN])
        .count()
        == 6
    )
    load(months)
    before = warehouse.current()
    assert rows(
        before.read(before.declared(FACT_TRIPS)).dropna(subset=[*AIRPORT_FEE_COLUMN]),
        *AIRPORT_FEE_COLUMN,
    ) == [(2.0,)]

    def run_backfill():
        return backfill.backfill(
            str(lake), database, "airport_fee", "double", dates_per_commit=2
        )

    inject_failure(monkeypatch, models, "refresh_fact", call=2)
    with pytest.raises(SimulatedJobFailure):
        run_backfill()
    assert rows(warehouse.current().read(FACT_TRIPS)) == rows(before.read(FACT_TRIPS))
    assert run_backfill() == [day("2023-02-02"), day("2023-02-03"), None]
    after = warehouse.current()
    assert run_backfill() == [] and warehouse.current().version == after.version
    assert day("2023-01-05") not in after.changed_dates(SOURCED_TRIPS, since=before)

    reference_db = Database.scratch(spark)
    upkeep.keep(Warehouse(reference_db), Scope.FACT)
    backfill.declare_column(reference_db, "airport_fee", "double")
    load(months, target_db=reference_db)
    expected = upkeep.merge_corrections(
        Warehouse(reference_db), "corrections", corrections_df
    )
    for table in map(expected.declared, (SOURCED_TRIPS, FACT_TRIPS)):
        assert rows(after.read(table)) == rows(expected.read(table))
    fees = rows(
        after.read(after.declared(FACT_TRIPS), [day("2023-01-31")]), *AIRPORT_FEE_COLUMN
    )
    assert fees == [(None,), (None,), (0.0,), (1.25,)]


def test_backfill_rejects_expired_month_and_conflicting_or_invalid_column(
    database, warehouse, load, lake
):
    upkeep.keep(warehouse, Scope.STAGED)
    load()
    shutil.rmtree(lake / f"source_month={JANUARY}")
    with pytest.raises(RuntimeError, match="run the daily load"):
        backfill.backfill(str(lake), database, "airport_fee", "double")
    load()
    assert backfill.backfill(str(lake), database, "airport_fee", "double") == []
    for column_name in ("airport_fee", "trip_id", "a b"):
        with pytest.raises(ValueError):
            backfill.declare_column(database, column_name, "string")
