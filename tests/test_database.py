"""Tests for table storage layout and failure recovery."""

import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    list_data_files,
    day,
    rows,
    inject_failure,
    create_df_from_tuples,
)
from tripmart.sources import filesystem
from tripmart.sources.database import Database
from tripmart.sources.journal import Journal
from tripmart.sources.table import Table

COUNTS = Table(
    "counts",
    "It's a table for tests",
    {"date": "date", "zone": "bigint", "trips": "bigint"},
    partition_by=("date",),
    cluster_by=("zone",),
    notes={"zone": "Where"},
)
MONDAY = day("2023-01-02")
TUESDAY = day("2023-01-03")
INITIAL_ROWS = [(MONDAY, 1, 1), (TUESDAY, 2, 1), (None, 3, 1)]


def counts(spark, data):
    return create_df_from_tuples(spark, data, **COUNTS.columns)


def add_one(df):
    return df.withColumn("trips", F.col("trips") + 1)


def reset_catalog(database):
    """Reopen the database location with an empty catalog, as a new application would."""
    return Database(database.spark, f"{database.name}_later", database.location)


@pytest.fixture
def filled(spark, database):
    database.replace(COUNTS, counts(spark, INITIAL_ROWS))
    return database


@pytest.mark.parametrize("is_grouped", [False, True])
def test_partitions_by_date_and_sorts_files_by_cluster_key(spark, database, is_grouped):
    data = [
        (date, zone * 37 % 101, 1) for zone in range(101) for date in (MONDAY, TUESDAY)
    ]
    database.replace(COUNTS, counts(spark, data).coalesce(1), is_grouped)
    files = list_data_files(database.folder(COUNTS))
    assert sorted(file.parent.name for file in files) == [
        "date=2023-01-02",
        "date=2023-01-03",
    ]
    assert all(
        pq.read_table(file)["zone"].to_pylist() == list(range(101)) for file in files
    )


def test_splits_oversized_partition_across_tasks(spark, database):
    skewed_df = spark.range(200_000, numPartitions=8).selectExpr(
        "DATE '2023-01-02' AS date", "id % 9 AS zone", "xxhash64(id) AS trips"
    )
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "300k")
    try:
        database.replace(COUNTS, skewed_df)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(list_data_files(database.folder(COUNTS))) >= 4
    assert database.read(COUNTS).count() == 200_000


@pytest.mark.parametrize("write", [Database.replace, Database.append])
@pytest.mark.parametrize("busy_date", ["DATE '2023-01-02'", "null"])
def test_distributes_duplicate_rows_across_write_tasks(
    spark, database, write, busy_date
):
    table = replace(COUNTS, keeps_repeats=True)
    date_expr = f"if(id % 1000 = 0, DATE '{TUESDAY}', {busy_date}) AS date"
    duplicates_df = spark.range(2_400_000, numPartitions=1).selectExpr(
        date_expr, "1 AS zone", "1 AS trips"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write(database, table, duplicates_df)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    row_counts = {
        file: pq.read_metadata(file).num_rows
        for file in list_data_files(database.folder(table))
    }
    assert sum(row_counts.values()) == 2_400_000
    assert max(row_counts.values()) <= 1_500_000
    assert [
        count for file, count in row_counts.items() if str(TUESDAY) in file.parent.name
    ] == [2400]


def test_catalog_stores_table_and_column_descriptions(spark, filled):
    name = filled.full_name(COUNTS)
    assert spark.catalog.getTable(name).description == COUNTS.description
    descriptions = {
        column.name: column.description for column in spark.catalog.listColumns(name)
    }
    assert descriptions["zone"] == "Where"
    assert filled.read(COUNTS).columns == list(COUNTS.columns)


def test_replace_overwrites_all_partitions_regardless_of_overwrite_mode(spark, filled):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        filled.replace(COUNTS, counts(spark, INITIAL_ROWS[:1]))
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert rows(filled.read(COUNTS)) == INITIAL_ROWS[:1]
    filled.replace(COUNTS, counts(spark, []))
    assert rows(reset_catalog(filled).read(COUNTS)) == []


def test_failed_replace_preserves_existing_table(spark, filled):
    failing_df = (
        counts(spark, INITIAL_ROWS)
        .repartition(1)
        .withColumn("trips", F.expr("trips div 0"))
    )
    for data in (INITIAL_ROWS, INITIAL_ROWS[:1], INITIAL_ROWS[1:]):
        filled.replace(COUNTS, counts(spark, data))
        with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
            filled.replace(COUNTS, failing_df, is_grouped=True)
        assert_same_rows(rows(filled.read(COUNTS)), data)
        assert_same_rows(rows(reset_catalog(filled).read(COUNTS)), data)


def test_incomplete_initial_write_blocks_read_and_append(spark, database):
    failing_df = (
        counts(spark, INITIAL_ROWS)
        .repartition(1)
        .withColumn("trips", F.expr("trips div 0"))
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        database.replace(COUNTS, failing_df, is_grouped=True)
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        database.read(COUNTS)
    with pytest.raises(RuntimeError, match="incomplete"):
        database.append(COUNTS, counts(spark, INITIAL_ROWS))
    database.replace(COUNTS, counts(spark, INITIAL_ROWS))
    assert database.read(COUNTS).count() == 3


def test_replace_dates_permanently_drops_empty_partitions(spark, filled):
    untouched_files = {
        file for file in list_data_files(filled.folder(COUNTS)) if "01-03" in str(file)
    }
    filled.replace_dates(COUNTS, {MONDAY, None, day("2023-01-09")}, counts(spark, []))
    assert list_data_files(filled.folder(COUNTS)) == untouched_files
    assert (
        rows(filled.read(COUNTS))
        == rows(reset_catalog(filled).read(COUNTS))
        == [INITIAL_ROWS[1]]
    )


def test_insert_missing_matches_null_keys(spark, filled):
    filled.insert_missing(
        COUNTS, counts(spark, [(None, 3, 9), (None, 4, 9)]), ["date", "zone"]
    )
    assert rows(filled.read(COUNTS).filter("date IS NULL")) == [
        (None, 3, 1),
        (None, 4, 9),
    ]


def test_added_column_is_null_in_older_rows(spark, filled):
    evolved_table = COUNTS.with_columns(note="string")
    filled.rewrite_dates(
        evolved_table, {MONDAY}, lambda df: df.withColumn("note", F.lit("new"))
    )
    filled.append(COUNTS, counts(spark, [(MONDAY, 4, 1)]))
    notes = dict(
        reset_catalog(filled).read(evolved_table).select("zone", "note").collect()
    )
    assert notes == {1: "new", 2: None, 3: None, 4: None}


@pytest.mark.parametrize(
    ("owner", "step", "after"),
    [
        (Journal, "record", False),
        (Journal, "record", True),
        (Database, "overwrite_partitions", True),
        (Journal, "settle", True),
    ],
)
def test_retried_rewrite_is_applied_exactly_once(
    filled, monkeypatch, owner, step, after
):
    inject_failure(monkeypatch, owner, step, after)
    with pytest.raises(SimulatedJobFailure):
        filled.rewrite_dates(COUNTS, {MONDAY, None}, add_one, "first")
    reopened_db = reset_catalog(filled)
    reopened_db.rewrite_dates(COUNTS, {MONDAY, None}, add_one, "first")
    assert dict(reopened_db.read(COUNTS).select("zone", "trips").collect()) == {
        1: 2,
        2: 1,
        3: 2,
    }


def test_recover_restores_partition_lost_during_commit(filled, monkeypatch):
    inject_failure(monkeypatch, Database, "overwrite_partitions")
    with pytest.raises(SimulatedJobFailure):
        filled.rewrite_dates(COUNTS, {MONDAY}, add_one)
    shutil.rmtree(Path(filled.folder(COUNTS).removeprefix("file:")) / "date=2023-01-02")
    reopened_db = reset_catalog(filled)
    reopened_db.recover(COUNTS)
    assert dict(reopened_db.read(COUNTS).select("zone", "trips").collect()) == {
        1: 2,
        2: 1,
        3: 1,
    }


def test_interrupted_rewrite_does_not_overwrite_later_rebuild(
    spark, filled, monkeypatch
):
    inject_failure(monkeypatch, Database, "overwrite_partitions")
    with pytest.raises(SimulatedJobFailure):
        filled.rewrite_dates(COUNTS, {MONDAY}, add_one)
    filled.replace(COUNTS, counts(spark, [(MONDAY, 7, 7)]))
    filled.recover(COUNTS)
    assert rows(filled.read(COUNTS)) == [(MONDAY, 7, 7)]


def test_completed_rewrite_cleans_up_journal_data(filled):
    filled.rewrite_dates(COUNTS, {MONDAY}, add_one)
    assert list_data_files(f"{filled.location}/_journal") == set()


def test_scratch_database_uses_session_shared_directory(spark):
    shared_dir = filesystem.qualify_path(spark, filesystem.get_shared_folder(spark))
    assert Database.scratch(spark).location.startswith(shared_dir)
    assert spark.conf.get("spark.checkpoint.dir", None) in (
        None,
        filesystem.get_shared_folder(spark),
    )
