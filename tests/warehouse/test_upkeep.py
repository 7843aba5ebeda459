"""Tests that incremental updates match a full rebuild despite reordering, retries and failures."""

import pytest

from tests import odd_data
from tests.support import (
    SimulatedJobFailure,
    list_data_files,
    day,
    create_df,
    rows,
    inject_failure,
    trip,
)
from tests.warehouse.support import (
    FEBRUARY,
    JANUARY,
    assert_matches_full_rebuild,
    make_correction,
    create_corrections_df,
    reference_merge,
    corrupt_partitions,
)
from tripmart.models.tables import (
    DIM_DATETIME,
    DIM_ZONES,
    FACT_TRIPS,
    MART_DAILY,
    MART_HOURLY,
)
from tripmart.plans.corrections import REJECTED_CORRECTIONS
from tripmart.sources.snapshots import Draft
from tripmart.warehouse import models, staging, upkeep
from tripmart.warehouse.models import Scope
from tripmart.warehouse.staging import SOURCED_TRIPS, WINNING_CORRECTIONS

SOURCE_RECORDS = {
    JANUARY: odd_data.generate_records(60, seed=1),
    FEBRUARY: odd_data.generate_records(60, seed=2),
}
REISSUED = SOURCE_RECORDS[FEBRUARY][20:] + odd_data.generate_records(15, seed=3)
CHANGES = odd_data.corrections(SOURCE_RECORDS[JANUARY][:20] + REISSUED, seed=4)


def load(warehouse, delivery_id, name, records):
    return upkeep.load_files(
        warehouse, delivery_id, {name: create_df(warehouse.spark, records)}
    )


@pytest.mark.parametrize(
    "order",
    [
        ("january", "early", "february", "reissue", "late"),
        ("late", "february", "early", "reissue"),
    ],
)
def test_every_snapshot_matches_full_rebuild_in_any_delivery_order(
    spark, warehouse, order
):
    files = {
        "january": (JANUARY, SOURCE_RECORDS[JANUARY]),
        "february": (FEBRUARY, SOURCE_RECORDS[FEBRUARY]),
    }
    files["reissue"] = FEBRUARY, REISSUED
    loaded_files, merged_changes = {}, []
    for delivery_id in order:
        if delivery_id in files:
            snapshot = load(warehouse, delivery_id, *files[delivery_id])
            loaded_files.update([files[delivery_id]])
        else:
            changes = CHANGES[:70] if delivery_id == "early" else CHANGES[70:]
            snapshot = upkeep.merge_corrections(
                warehouse, delivery_id, create_corrections_df(spark, *changes)
            )
            merged_changes += changes
        assert_matches_full_rebuild(
            snapshot, reference_merge(sum(loaded_files.values(), []), merged_changes)
        )


def test_update_reads_only_affected_partitions_and_removes_stale_dimension_rows(
    spark, warehouse
):
    unaffected_date = day("2023-01-05")
    shared_date = day("2023-01-31")
    removed_date = day("2023-02-02")
    source_dfs = {
        JANUARY: create_df(spark, [trip("2023-01-05"), trip("2023-01-31")]),
        FEBRUARY: create_df(
            spark, [trip("2023-01-31 09:00"), trip("2023-02-02", pulocationid=7)]
        ),
    }
    upkeep.load_files(warehouse, "load", source_dfs)
    upsert = make_correction(1, "2023-01-05", "2023-03-01")
    before = upkeep.merge_corrections(
        warehouse, "first", create_corrections_df(spark, upsert)
    )
    partitioned_tables = (SOURCED_TRIPS, FACT_TRIPS, MART_DAILY, MART_HOURLY)
    for table in (*partitioned_tables, WINNING_CORRECTIONS):
        corrupt_partitions(before, table, unaffected_date)

    load(warehouse, "reissue", FEBRUARY, [])
    upsert = make_correction(2, "2023-01-31", "2023-03-01", total_amount=50.0)
    after = upkeep.merge_corrections(
        warehouse, "second", create_corrections_df(spark, upsert)
    )
    assert all(
        after.changed_dates(table, since=before) == {shared_date, removed_date}
        for table in partitioned_tables
    )
    assert rows(
        after.read(MART_DAILY, [shared_date, removed_date]),
        "trip_count",
        "total_revenue",
    ) == [(1, 50)]
    assert rows(after.read(DIM_ZONES), "location_id") == [(10,), (20,)]
    assert after.read(DIM_DATETIME).count() == 2 * 24


def test_load_is_atomic_and_retry_is_idempotent(warehouse, monkeypatch):
    january_trips = [trip("2023-01-31")]
    february_trips = [trip("2023-01-31"), trip("2023-02-01")]
    before = load(warehouse, "first", JANUARY, january_trips)
    for target, func_name in (
        (staging, "restage"),
        (models, "refresh_fact"),
        (models, "refresh"),
    ):
        inject_failure(monkeypatch, target, func_name, after=True)
        with pytest.raises(SimulatedJobFailure):
            load(warehouse, "second", FEBRUARY, february_trips)
        assert warehouse.current().content == before.content
    assert_matches_full_rebuild(warehouse.current(), january_trips)

    inject_failure(monkeypatch, Draft, "commit", after=True)
    with pytest.raises(SimulatedJobFailure):
        load(warehouse, "second", FEBRUARY, february_trips)
    assert_matches_full_rebuild(
        load(warehouse, "second", FEBRUARY, february_trips),
        january_trips + february_trips,
    )


def test_stale_retry_preserves_reissue_and_duplicate_corrections_write_no_data(
    spark, warehouse
):
    upkeep.keep(warehouse, Scope.STAGED)
    corrections_df = create_corrections_df(
        spark,
        make_correction(1, "2023-02-03", "2023-03-01", fare_amount=30.0),
        make_correction(2, "2023-02-02", "2023-03-01", kind="hold"),
    )
    load(warehouse, "load", FEBRUARY, [trip("2023-02-01")])
    upkeep.merge_corrections(warehouse, "corrections", corrections_df)
    load(warehouse, "reissue", FEBRUARY, [trip("2023-02-02"), trip("2023-02-03")])
    files_before = list_data_files(warehouse.location)

    load(warehouse, "load", FEBRUARY, [trip("2023-02-01")])
    latest = upkeep.merge_corrections(warehouse, "sent again", corrections_df)
    assert list_data_files(warehouse.location) == files_before
    assert rows(
        latest.read(SOURCED_TRIPS), "pickup_date", "source_file", "correction_id"
    ) == [
        (day("2023-02-02"), FEBRUARY, None),
        (day("2023-02-03"), None, 1),
    ]
    assert rows(latest.read(REJECTED_CORRECTIONS), "correction_id") == [(2,)]
    assert upkeep.get_delivery_versions(latest) == {
        "load": 2,
        "corrections": 3,
        "reissue": 4,
        "sent again": 5,
    }


def test_handles_legacy_schema_withdrawn_file_and_models_enabled_later(
    spark, warehouse
):
    upkeep.keep(warehouse, Scope.STAGED)
    legacy_df = create_df(spark, [trip("2022-12-01")]).drop(
        "congestion_surcharge", "passenger_count"
    )
    legacy_df = legacy_df.selectExpr(
        "*", "1.5D AS Passenger_Count", "'note' AS source_file"
    )
    upkeep.load_files(
        warehouse, "load", {"old": legacy_df, "wrong": create_df(spark, [trip(None)])}
    )
    upkeep.load_files(warehouse, "withdrawal", {}, withdrawn=["wrong"])
    snapshot = upkeep.keep(warehouse, Scope.MARTS)
    assert_matches_full_rebuild(snapshot, [trip("2022-12-01", passenger_count=None)])
