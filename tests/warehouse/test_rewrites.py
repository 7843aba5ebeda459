"""Tests for how much existing trip data an incremental update shuffles, rewrites and recomputes."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    create_df,
    get_physical_plan,
    rows,
    trip,
)
from tests.warehouse.support import (
    JANUARY,
    assert_matches_full_rebuild,
    make_correction,
    create_corrections_df,
    reference_merge,
)
from tripmart.models.fact import fact_rows
from tripmart.models.tables import FACT_TRIPS
from tripmart.schema import TRIP_COLUMNS, declared
from tripmart.sources import snapshots
from tripmart.sources.table import Table
from tripmart.warehouse import history, matching, models, serving, upkeep
from tripmart.warehouse.history import TRIP_VERSIONS
from tripmart.warehouse.models import Scope
from tripmart.warehouse.staging import SOURCED_TRIPS

# Ten trips on each of four dates, and one with a null pickup date.
PICKUPS = [
    f"2023-01-0{date} 08:0{minute}" for date in range(1, 5) for minute in range(10)
]
RECORDS = [*map(trip, PICKUPS), trip(None)]

# One upsert for each date, and a delete for the first date.
CHANGES = [
    *(
        make_correction(n, PICKUPS[10 * n], "2023-02-01", total_amount=50.0)
        for n in range(4)
    ),
    make_correction(4, PICKUPS[1], "2023-02-01", kind="delete"),
]


@pytest.fixture
def writes(monkeypatch):
    """Capture (table name, df, is_grouped) for each write and cap broadcasts at two corrections."""
    captured_writes = []
    original_laid_out = Table.laid_out

    def spy_laid_out(table, df, is_grouped=False):
        captured_writes.append((table.name, df, is_grouped))
        return original_laid_out(table, df, is_grouped)

    monkeypatch.setattr(Table, "laid_out", spy_laid_out)
    monkeypatch.setattr(matching, "BROADCAST_ROW_LIMIT", 2)
    return captured_writes


def count_shuffled_rows(writes, table):
    return sum(
        df.count()
        for name, df, is_grouped in writes
        if name == table.name
        and (not is_grouped or "SortMergeJoin" in get_physical_plan(df))
    )


def load(warehouse, name=JANUARY, records=RECORDS):
    return upkeep.load_files(
        warehouse, name, {name: create_df(warehouse.spark, records)}
    )


def assert_staged(snapshot, records, changes):
    expected_df = declared(create_df(snapshot.spark, reference_merge(records, changes)))
    assert_same_rows(
        rows(snapshot.read(SOURCED_TRIPS), *TRIP_COLUMNS), rows(expected_df)
    )


def assert_history(snapshot, changes):
    assert snapshot.read(TRIP_VERSIONS).count() == len(RECORDS) + sum(
        change["change_type"] == "upsert" for change in changes
    )
    for timestamp in map(at, ("2023-01-10", "2023-01-31", "2023-03-01")):
        expected = reference_merge(
            RECORDS, (change for change in changes if change["issued_at"] <= timestamp)
        )
        actual = rows(history.as_of(snapshot, timestamp), *TRIP_COLUMNS)
        assert_same_rows(actual, rows(declared(create_df(snapshot.spark, expected))))


def test_existing_trips_are_shuffled_only_for_dates_over_broadcast_limit(
    spark, warehouse, writes
):
    upkeep.keep(warehouse, Scope.STAGED)
    load(warehouse)
    writes.clear()
    first = upkeep.merge_corrections(
        warehouse, "first", create_corrections_df(spark, *CHANGES)
    )
    assert count_shuffled_rows(writes, SOURCED_TRIPS) == 0
    assert_staged(first, RECORDS, CHANGES)

    third_correction = make_correction(5, PICKUPS[2], "2023-02-02")
    second = upkeep.merge_corrections(
        warehouse, "second", create_corrections_df(spark, third_correction)
    )
    assert count_shuffled_rows(writes, SOURCED_TRIPS) == 7
    assert (
        sum(len(list_data_files(folder)) for folder in second.folders(SOURCED_TRIPS))
        == 9
    )

    writes.clear()
    late_trips = [
        trip(PICKUPS[10]),
        trip(PICKUPS[11]),
        trip(PICKUPS[21]),
        trip(PICKUPS[30]),
    ]
    assert_staged(
        load(warehouse, "strays", late_trips),
        RECORDS + late_trips,
        [*CHANGES, third_correction],
    )
    assert count_shuffled_rows(writes, SOURCED_TRIPS) == 2


def test_history_tracking_writes_only_corrected_trips(spark, database, warehouse):
    upkeep.keep(warehouse, Scope.STAGED)
    upkeep.enable_history(warehouse)
    load(warehouse)
    latest = upkeep.merge_corrections(
        warehouse, "first", create_corrections_df(spark, *CHANGES)
    )
    history_files = list_data_files(warehouse.folder(TRIP_VERSIONS))
    assert sum(pq.read_metadata(file).num_rows for file in history_files) == 5 + 4
    assert_history(latest, CHANGES)

    serving.serve(latest, database)
    view_df = spark.table(database.full_name(TRIP_VERSIONS))
    assert rows(view_df, *TRIP_VERSIONS.columns) == rows(latest.read(TRIP_VERSIONS))

    draft = warehouse.draft()
    draft.replace(SOURCED_TRIPS, draft.read(SOURCED_TRIPS))
    compacted = draft.commit("filed and corrected trips in the same files")
    unused_folders = tuple(warehouse.unused_folders([]))
    assert unused_folders and not any(
        folder.startswith(unused_folders) for folder in compacted.folders(TRIP_VERSIONS)
    )
    superseded = make_correction(5, PICKUPS[0], "2023-01-20", total_amount=30.0)
    latest = upkeep.merge_corrections(
        warehouse, "second", create_corrections_df(spark, superseded)
    )
    assert_history(latest, [*CHANGES, superseded])


def test_fact_build_task_size_does_not_grow_with_table_size(
    warehouse, writes, monkeypatch
):
    monkeypatch.setattr(snapshots, "TASK_BYTES", 1)
    upkeep.keep(warehouse, Scope.FACT)
    dates = [at("2023-01-01") + dt.timedelta(days) for days in range(40)]
    load(warehouse, records=map(trip, dates))
    (fact_df,) = (df for name, df, _ in writes if name == FACT_TRIPS.name)
    assert rows(fact_df.groupBy(F.spark_partition_id()).count(), "count") == [
        (1,)
    ] * len(dates)


def test_corrections_recompute_only_affected_fact_rows(
    spark, warehouse, writes, monkeypatch
):
    pickup = "2023-01-09 10:00"
    route = {"pulocationid": 1, "dolocationid": 23}
    near_duplicates = [
        *[trip(pickup, **route)] * 2,
        trip(pickup, pulocationid=12, dolocationid=3),
        trip(pickup, vendorid=2, **route),
        trip(pickup, vendorid=None, **route),
        trip(f"{pickup}:00.5", **route),
    ]
    load(warehouse, records=RECORDS + near_duplicates)
    input_row_counts = []

    def spy_fact_rows(staged_df, *args):
        input_row_counts.append(staged_df.count())
        return fact_rows(staged_df, *args)

    monkeypatch.setattr(models, "fact_rows", spy_fact_rows)
    first_batch = [*CHANGES, make_correction(5, pickup, "2023-02-01", **route)]
    second_batch = [make_correction(6, PICKUPS[10], "2023-02-02", trip_distance=0.0)]
    upkeep.merge_corrections(
        warehouse, "first", create_corrections_df(spark, *first_batch)
    )
    latest = upkeep.merge_corrections(
        warehouse, "second", create_corrections_df(spark, *second_batch)
    )
    assert input_row_counts == [5, 1]
    assert_matches_full_rebuild(
        latest, reference_merge(RECORDS + near_duplicates, first_batch + second_batch)
    )


def test_recording_history_shuffles_only_corrections(spark, warehouse, writes):
    history.record_trips(warehouse, create_df(spark, RECORDS))
    writes.clear()
    history.record_corrections(warehouse, create_corrections_df(spark, *CHANGES))
    assert count_shuffled_rows(writes, TRIP_VERSIONS) == 4
    superseded = make_correction(5, PICKUPS[0], "2023-01-20", total_amount=30.0)
    latest = history.record_corrections(
        warehouse, create_corrections_df(spark, superseded)
    )
    assert_history(latest, [*CHANGES, superseded])
