"""Tests that streamed corrections apply exactly once alongside loads, publishes and rollbacks."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    list_data_files,
    day,
    create_df,
    rows,
    inject_failure,
    trip,
    write_file,
    write_month,
)
from tests.warehouse.support import (
    JANUARY,
    assert_matches_full_rebuild,
    make_correction,
    create_corrections_df,
    reference_merge,
)
from tripmart.plans.corrections import CORRECTION_COLUMNS, REJECTED_CORRECTIONS
from tripmart.sources.snapshots import ConflictError, Draft
from tripmart.streaming import inputs
from tripmart.warehouse import models, publishing, upkeep
from tripmart.warehouse.models import Scope
from tripmart.warehouse.staging import SOURCED_TRIPS

SOURCE_RECORDS = [trip("2023-01-05"), trip("2023-01-06"), trip("2023-01-07")]
UPSERT = make_correction(1, "2023-01-05", "2023-03-02", total_amount=50.0)
INVALID_CORRECTION = make_correction(2, "2023-01-07", "2023-03-01", kind="hold")


def test_batch_replay_is_idempotent_and_stale_correction_is_ignored(
    spark, database, warehouse, tmp_path, monkeypatch
):
    def run_stream():
        stream_df = inputs.correction_files(spark, str(tmp_path / "landing"))
        upkeep.start_corrections_stream(stream_df, database).awaitTermination()

    upkeep.load_files(warehouse, "load", {JANUARY: create_df(spark, SOURCE_RECORDS)})
    write_file(
        tmp_path / "landing" / "first.parquet",
        [UPSERT, INVALID_CORRECTION],
        CORRECTION_COLUMNS,
    )
    inject_failure(monkeypatch, Draft, "commit", after=True)
    with pytest.raises(StreamingQueryException):
        run_stream()
    files_before = list_data_files(warehouse.location)
    run_stream()
    assert (warehouse.current().version, list_data_files(warehouse.location)) == (
        2,
        files_before,
    )

    late_deletes = [
        make_correction(n, f"2023-01-0{n}", "2023-03-01", kind="delete") for n in (5, 6)
    ]
    write_file(
        tmp_path / "landing" / "second.parquet", late_deletes, CORRECTION_COLUMNS
    )
    run_stream()
    assert_matches_full_rebuild(
        warehouse.current(), reference_merge(SOURCE_RECORDS, [UPSERT, *late_deletes])
    )
    assert rows(warehouse.current().read(REJECTED_CORRECTIONS), "correction_id") == [
        (2,)
    ]


def test_load_retries_on_commit_conflict_and_preserves_both_writes(
    spark, warehouse, monkeypatch
):
    upkeep.keep(warehouse, Scope.STAGED)
    upkeep.load_files(
        warehouse, "mistake", {"wrong": create_df(spark, [trip("2023-01-09")])}
    )

    def simulate_concurrent_commit(*_):
        monkeypatch.undo()
        upkeep.merge_corrections(
            warehouse, "meanwhile", create_corrections_df(spark, UPSERT)
        )

    monkeypatch.setattr(models, "refresh", simulate_concurrent_commit)
    latest = upkeep.load_files(
        warehouse, "load", {JANUARY: create_df(spark, SOURCE_RECORDS)}, iter(["wrong"])
    )
    assert rows(latest.read(SOURCED_TRIPS), "total_amount") == [(12,), (12,), (50,)]
    assert upkeep.get_delivery_versions(latest) == {
        "mistake": 2,
        "meanwhile": 3,
        "load": 4,
    }


def test_load_raises_conflict_error_after_max_attempts(warehouse, monkeypatch):
    def simulate_concurrent_commit(*_):
        concurrent_draft = warehouse.draft()
        concurrent_draft.notes["turn"] = concurrent_draft.version
        concurrent_draft.commit("other job")

    upkeep.keep(warehouse, Scope.STAGED)
    monkeypatch.setattr(models, "refresh", simulate_concurrent_commit)
    with pytest.raises(ConflictError):
        upkeep.load_files(warehouse, "load", {})
    assert warehouse.current().version == 1 + upkeep.MAX_ATTEMPTS


def test_rollback_can_preserve_later_corrections(spark, database, warehouse, tmp_path):
    initial = upkeep.load_files(
        warehouse, "load", {JANUARY: create_df(spark, SOURCE_RECORDS)}
    )
    write_month(tmp_path, JANUARY, SOURCE_RECORDS[:1])
    publishing.publish(
        [str(tmp_path / f"yellow_tripdata_{JANUARY}.parquet")], database, 0, "bad"
    )
    upkeep.merge_corrections(
        warehouse, "since", create_corrections_df(spark, UPSERT, INVALID_CORRECTION)
    )

    publishing.roll_back(database, "back", keep_corrections=True)
    latest = warehouse.current()
    assert_matches_full_rebuild(latest, reference_merge(SOURCE_RECORDS, [UPSERT]))
    assert latest.changed_dates(SOURCED_TRIPS, since=initial) == {day("2023-01-05")}
    assert rows(latest.read(REJECTED_CORRECTIONS), "correction_id") == [(2,)]
