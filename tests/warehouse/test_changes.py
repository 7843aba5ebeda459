"""Tests for computing row-level changes between snapshots and applying them to a replica."""

from collections import Counter

import pytest

from tests.support import NAN, day, rows, create_df_from_tuples
from tests.warehouse.support import corrupt_partitions
from tripmart.sources import snapshots
from tripmart.sources.table import Table
from tripmart.warehouse import changes

FARES = Table(
    "fares",
    "",
    {"fare": "double", "pickup_date": "date"},
    partition_by=("pickup_date",),
)
LOG = Table("log", "", {"entry": "bigint"})
MONDAY = day("2023-01-02")
TUESDAY = day("2023-01-03")
FRIDAY = day("2023-01-06")


def overwrite_partitions(warehouse, dates, records):
    draft = warehouse.draft()
    draft.replace_dates(
        FARES, dates, create_df_from_tuples(warehouse.spark, records, **FARES.columns)
    )
    return draft.commit("fares")


def append(warehouse, table, *row):
    draft = warehouse.draft()
    draft.append(table, create_df_from_tuples(warehouse.spark, [row], **table.columns))
    return draft.commit("entry")


def test_diff_returns_row_count_deltas_between_any_two_versions(warehouse):
    initial_rows = [(1.0, MONDAY)] * 3 + [(2.0, TUESDAY), (None, None)]
    overwrite_partitions(warehouse, [MONDAY, TUESDAY, None], initial_rows)
    overwrite_partitions(
        warehouse, [MONDAY, FRIDAY], [(1.0, MONDAY), (None, MONDAY), (5.0, FRIDAY)]
    )
    overwrite_partitions(
        warehouse, [TUESDAY, FRIDAY, None], [(2.0, TUESDAY), (None, None), (None, None)]
    )
    row_counts = [
        Counter(rows(warehouse.at(version).read(FARES))) for version in range(4)
    ]
    for start_version, end_version in ((0, 1), (1, 2), (1, 3), (3, 2), (2, 2)):
        deltas = row_counts[end_version].copy()
        deltas.subtract(row_counts[start_version])
        actual = changes.between(
            FARES, warehouse.at(start_version), warehouse.at(end_version)
        ).collect()
        assert {row[:-1]: row.copies for row in actual} == {
            r: n for r, n in deltas.items() if n
        }


def test_apply_changes_updates_replica_and_rejects_version_mismatch(warehouse):
    first = overwrite_partitions(warehouse, [MONDAY], [(1.0, MONDAY), (2.0, MONDAY)])
    second = overwrite_partitions(
        warehouse, [MONDAY], [(2.0, MONDAY), (2.0, MONDAY), (None, MONDAY)]
    )
    changes_df = changes.between(FARES, first, second)
    replica_df = changes.apply_changes(first.read(FARES), changes_df)
    assert rows(replica_df, "fare", "copies") == [(None, 1), (2.0, 2)]
    with pytest.raises(Exception, match="the copy does not hold"):
        changes.apply_changes(replica_df, changes_df).collect()


def test_diff_skips_shared_directories_and_omits_unchanged_rows(warehouse):
    first = overwrite_partitions(
        warehouse, [MONDAY, TUESDAY], [(1.0, MONDAY), (NAN, TUESDAY)]
    )
    corrupt_partitions(first, FARES, MONDAY)
    overwrite_partitions(warehouse, [TUESDAY], [(NAN, TUESDAY)])
    latest = append(warehouse, FARES, 3.0, MONDAY)
    assert rows(changes.between(FARES, first, latest)) == [(3.0, MONDAY, 1)]


def test_compaction_of_appends_does_not_appear_in_diff(warehouse, monkeypatch):
    monkeypatch.setattr(snapshots, "MOST_APPENDS", 2)
    evolved_table = LOG.with_columns(remark="string")
    versions = [append(warehouse, evolved_table, 0, "kept")]
    versions += [append(warehouse, LOG, entry) for entry in (1, 2, 3)]
    assert [len(version.folders(LOG)) for version in versions] == [1, 2, 1, 2]
    assert rows(versions[-1].read(evolved_table)) == [
        (0, "kept"),
        (1, None),
        (2, None),
        (3, None),
    ]
    assert rows(changes.between(LOG, versions[1], versions[3])) == [(2, 1), (3, 1)]
