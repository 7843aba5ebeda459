"""Tests that catalog views expose exactly one snapshot of each table."""

import pytest

from tests.support import (
    SimulatedJobFailure,
    list_data_files,
    day,
    rows,
    inject_failure,
    create_df_from_tuples,
)
from tests.warehouse.support import corrupt_partitions
from tripmart.sources.table import Table
from tripmart.warehouse import serving

FARES = Table(
    "fares",
    "",
    {"pickup_date": "date", "fare": "double"},
    partition_by=("pickup_date",),
)
ZONES = Table("zones", "", {"location_id": "bigint"})
MONDAY = day("2023-01-02")
TUESDAY = day("2023-01-03")


@pytest.fixture
def first(spark, warehouse):
    draft = warehouse.draft()
    draft.replace(
        FARES,
        create_df_from_tuples(
            spark, [(MONDAY, 1), (TUESDAY, 2), (None, 3)], **FARES.columns
        ),
    )
    draft.replace(ZONES, create_df_from_tuples(spark, [(7,)], **ZONES.columns))
    return draft.commit("first")


def read_catalog_table(database, table):
    return database.spark.table(database.full_name(table))


def test_views_roll_forward_and_back_without_rewriting_files(
    spark, database, warehouse, first
):
    assert serving.serve(first, database) == ["fares", "zones"]
    evolved_table = FARES.with_columns(tip="double")
    empty_table = Table("empty", "", ZONES.columns)
    draft = first.draft()
    draft.replace_dates(
        evolved_table,
        [MONDAY, None],
        create_df_from_tuples(spark, [(MONDAY, 5, 1)], **evolved_table.columns),
    )
    draft.create(empty_table)
    second = draft.commit("second")
    files_before = list_data_files(warehouse.location)
    assert rows(read_catalog_table(database, FARES)) == [
        (None, 3),
        (MONDAY, 1),
        (TUESDAY, 2),
    ]

    assert serving.serve(second, database) == ["empty", "fares"]
    assert rows(read_catalog_table(database, FARES)) == [
        (MONDAY, 5, 1),
        (TUESDAY, 2, None),
    ]
    assert read_catalog_table(database, empty_table).isEmpty() and rows(
        read_catalog_table(database, ZONES)
    ) == [(7,)]
    assert serving.serve(second, database) == []

    assert serving.serve(first, database) == ["fares"]
    assert rows(read_catalog_table(database, FARES)) == rows(first.read(FARES))
    assert (
        spark.sql(f"SHOW TABLES IN {database.name}").filter("NOT isTemporary").count()
        == 4
    )
    assert list_data_files(warehouse.location) == files_before


def test_date_filter_prunes_partitions(database, first):
    serving.serve(first, database)
    corrupt_partitions(first, FARES, MONDAY)
    assert rows(
        read_catalog_table(database, FARES).filter("pickup_date > DATE '2023-01-02'")
    ) == [(TUESDAY, 2)]
    assert rows(read_catalog_table(database, FARES).filter("pickup_date IS NULL")) == [
        (None, 3)
    ]


def test_truncated_table_does_not_expose_stale_files(spark, database, first):
    draft = first.draft()
    draft.replace(FARES, create_df_from_tuples(spark, [], **FARES.columns))
    serving.serve(draft.commit("emptied"), database)
    assert read_catalog_table(database, FARES).isEmpty()


def test_registration_failure_leaves_all_views_unchanged(
    spark, database, first, monkeypatch
):
    serving.serve(first, database)
    draft = first.draft()
    draft.append(FARES, create_df_from_tuples(spark, [(MONDAY, 4)], **FARES.columns))
    draft.append(ZONES, create_df_from_tuples(spark, [(8,)], **ZONES.columns))
    second = draft.commit("second")
    inject_failure(monkeypatch, serving, "_register", call=2)
    with pytest.raises(SimulatedJobFailure):
        serving.serve(second, database)
    assert all(
        rows(read_catalog_table(database, table)) == rows(first.read(table))
        for table in (FARES, ZONES)
    )
    serving.serve(second, database)
    assert all(
        rows(read_catalog_table(database, table)) == rows(second.read(table))
        for table in (FARES, ZONES)
    )
