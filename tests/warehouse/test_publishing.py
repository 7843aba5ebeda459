"""Tests for atomic write-audit-publish and rollback."""

import pytest

from tests.support import (
    RAW_COLUMNS,
    SimulatedJobFailure,
    list_data_files,
    rows,
    inject_failure,
    trip,
    write_file,
)
from tests.warehouse.support import (
    assert_matches_full_rebuild,
    make_correction,
    create_corrections_df,
)
from tripmart.models.tables import FACT_TRIPS, MART_DAILY
from tripmart.sources.snapshots import Draft
from tripmart.warehouse import models, publishing, upkeep
from tripmart.warehouse.publishing import PUBLICATION_CHECKS, Decision

FIRST_BATCH = [trip("2023-01-05"), trip("2023-01-06")]
SECOND_BATCH = [
    trip("2023-01-06", pulocationid=7),
    trip("2023-01-07"),
    trip("2023-01-08"),
]


@pytest.fixture
def offer(database, tmp_path):
    def publish(run_id, *files, allowed_share=0.0):
        paths = [
            tmp_path / run_id / str(index) / "trips.parquet"
            for index in range(len(files))
        ]
        for path, records in zip(paths, files):
            write_file(path, records, RAW_COLUMNS)
        return publishing.publish(
            list(map(str, paths)), database, allowed_share, run_id
        )

    return publish


def published_folders(snapshot):
    return [snapshot.folders(table) for table in models.Scope.MARTS.value]


def test_rejected_or_failed_publish_leaves_published_data_unchanged(
    warehouse, offer, monkeypatch
):
    offer("first", FIRST_BATCH)
    published = warehouse.current()
    assert offer("double", SECOND_BATCH, SECOND_BATCH) == Decision(
        "double", "refused", 6, 3, 0.0
    )
    for target, func_name in ((models, "refresh_fact"), (Draft, "append")):
        inject_failure(monkeypatch, target, func_name, after=True)
        with pytest.raises(SimulatedJobFailure):
            offer("second", SECOND_BATCH)

    latest = warehouse.current()
    assert published_folders(latest) == published_folders(published)
    assert publishing.get_published_run(latest) == "first"
    assert_matches_full_rebuild(latest, FIRST_BATCH)
    checks_df = latest.read(PUBLICATION_CHECKS)
    assert rows(checks_df.groupBy("run_id", "outcome").count()) == [
        ("double", "refused", 6),
        ("first", "published", 6),
    ]
    failed_checks = rows(
        checks_df.filter("NOT passed"), "run_id", "table_name", "check_name", "failures"
    )
    assert failed_checks == [("double", "fact_trips", "unique", 3)]


def test_rollback_is_metadata_only_and_idempotent(spark, database, warehouse, offer):
    offer("first", FIRST_BATCH)
    delete = make_correction(1, "2023-01-08", "2023-02-01", kind="delete")
    first = upkeep.merge_corrections(
        warehouse, "corrections", create_corrections_df(spark, delete)
    )
    offer("second", SECOND_BATCH)
    second = warehouse.current()
    offer("third", FIRST_BATCH + SECOND_BATCH)
    assert_matches_full_rebuild(second, SECOND_BATCH[:2])
    files_before = list_data_files(warehouse.location)

    for run_id, outcome, expected in (
        ("back", "rolled back", second),
        ("back", "rolled back", second),
        ("further back", "rolled back", first),
        ("too far", "nothing earlier", first),
    ):
        assert publishing.roll_back(database, run_id).outcome == outcome
        assert published_folders(warehouse.current()) == published_folders(expected)
    assert offer("third", FIRST_BATCH + SECOND_BATCH).outcome == "published"

    latest = warehouse.current()
    assert publishing.get_published_run(latest) == "first"
    assert list_data_files(warehouse.location) == files_before
    assert len(publishing.get_decisions(latest)) == 6
    assert latest.read(PUBLICATION_CHECKS).count() == 18


def test_duplicate_threshold_is_inclusive_and_counts_id_collisions(warehouse, offer):
    colliding_id_trips = [
        trip(pulocationid=1, dolocationid=23),
        trip(pulocationid=12, dolocationid=3),
    ]
    records = [
        *colliding_id_trips,
        *[trip(vendorid=None)] * 28,
        *(trip(vendorid=n) for n in range(70)),
    ]
    assert offer("strict", records, allowed_share=0.289).outcome == "refused"
    assert not warehouse.current().is_stored(FACT_TRIPS)
    decision = offer("exact", records, allowed_share=0.29)
    assert decision == Decision("exact", "published", 100, 29, 0.29)
    assert rows(warehouse.current().read(MART_DAILY), "trip_count") == [(100,)]
