"""Tests for warehouse snapshots: read isolation, atomic commits and the files they write."""

import pytest

from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    list_data_files,
    get_physical_plan,
    rows,
    inject_failure,
)
from tests.test_database import COUNTS, MONDAY, INITIAL_ROWS, TUESDAY, add_one, counts
from tripmart.sources import filesystem
from tripmart.sources.snapshots import ConflictError


@pytest.fixture
def first(spark, warehouse):
    draft = warehouse.draft()
    draft.replace(COUNTS, counts(spark, INITIAL_ROWS))
    return draft.commit("start")


def create_draft_with_increment(snapshot, *dates):
    draft = snapshot.draft()
    draft.replace_dates(COUNTS, dates, add_one(draft.read(COUNTS, dates)))
    return draft


def test_partition_self_overwrite_writes_once_and_is_visible_only_after_commit(
    warehouse, first
):
    files_before = list_data_files(warehouse.location)
    draft = create_draft_with_increment(first, MONDAY, None)
    assert_same_rows(rows(warehouse.current().read(COUNTS)), INITIAL_ROWS)
    second = draft.commit("add one")

    assert len(list_data_files(warehouse.location) - files_before) == 2
    assert rows(warehouse.current().read(COUNTS)) == [
        (None, 3, 2),
        (MONDAY, 1, 2),
        INITIAL_ROWS[1],
    ]
    assert_same_rows(rows(first.read(COUNTS)), INITIAL_ROWS)
    assert second.changed_dates(COUNTS, since=first) == {MONDAY, None}
    assert [warehouse.at(version).reason for version in warehouse.versions()] == [
        "start",
        "add one",
    ]
    assert "PartitionFilters: [isnotnull(date" in get_physical_plan(
        second.read(COUNTS).filter("date > '2023'")
    )


def test_overwrite_drops_empty_partitions_and_rejects_rows_for_other_dates(
    spark, first
):
    draft = first.draft()
    with pytest.raises(ValueError, match="other dates"):
        draft.replace_dates(COUNTS, [MONDAY], counts(spark, INITIAL_ROWS))
    draft.replace_dates(COUNTS, [MONDAY, None], counts(spark, []))
    assert draft.dates(COUNTS) == {TUESDAY}
    assert rows(draft.read(COUNTS, [MONDAY])) == []


def test_failure_during_metadata_write_aborts_commit(warehouse, first, monkeypatch):
    draft = create_draft_with_increment(first, MONDAY)
    inject_failure(monkeypatch, filesystem, "write_note", after=True)
    with pytest.raises(SimulatedJobFailure):
        draft.commit("stopped")
    assert warehouse.current().content == first.content
    assert draft.commit("again").version == 2


def test_second_commit_from_same_base_version_raises_conflict(warehouse, first):
    assert first.draft().commit("nothing").version == first.version
    draft = create_draft_with_increment(first, MONDAY)
    conflicting_draft = create_draft_with_increment(first, TUESDAY)
    draft.commit("early")
    with pytest.raises(ConflictError):
        conflicting_draft.commit("late")
    assert warehouse.current().changed_dates(COUNTS, since=first) == {MONDAY}


def test_unused_folders_lists_overwritten_partitions_and_uncommitted_writes(
    warehouse, first
):
    (orphan_folder,) = create_draft_with_increment(first, TUESDAY).folders(
        COUNTS, [TUESDAY]
    )
    orphan_folder = orphan_folder.rpartition("/")[0]
    create_draft_with_increment(first, MONDAY).commit("add one")
    assert warehouse.unused_folders([first.version]) == [orphan_folder]
    assert set(warehouse.unused_folders([])) == {
        orphan_folder,
        *first.folders(COUNTS, [MONDAY]),
    }
