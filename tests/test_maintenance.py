"""Tests for partial table updates: partition isolation and idempotent retries after failures."""

import pyarrow.parquet as pq
import pytest

from tests import odd_data
from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    at,
    list_data_files,
    day,
    create_df,
    rows,
    inject_failure,
    trip,
    write_month,
)
from tripmart.functions.rules import is_valid
from tripmart.models import dimensions, marts
from tripmart.models.fact import fact_rows
from tripmart.models.tables import (
    DIM_DATETIME,
    DIM_ZONES,
    FACT_TRIPS,
    MART_DAILY,
    MART_LOCATION,
    STAGED_TRIPS,
)
from tripmart.plans import (
    build,
    cleansing,
    compaction,
    corrections,
    incremental,
    ingest,
    reissue,
)
from tripmart.quality import reconciliation
from tripmart.schema import conform
from tripmart.sources.database import Database
from tripmart.sources.datasets import split_by_month
from tripmart.sources.lake import Lake


@pytest.fixture(scope="module")
def records(spark):
    return create_df(spark, odd_data.generate_records(300, seed=7))


def list_partition_files(database, table, date):
    return {
        file
        for file in list_data_files(database.folder(table))
        if date in file.parent.name
    }


def create_corrections_df(spark, *changes):
    """Build corrections from (pickup, change_type, issued_at, values) tuples, with IDs from 0."""
    records = [
        trip(
            pickup,
            correction_id=i,
            change_type=change_type,
            issued_at=at(issued_at),
            **values,
        )
        for i, (pickup, change_type, issued_at, values) in enumerate(changes)
    ]
    return create_df(spark, records, corrections.CORRECTION_COLUMNS)


def test_incremental_merge_matches_rebuild_after_failure_and_reruns(
    database, records, monkeypatch
):
    staged_df = ingest.clean_trips(records)
    months = list(split_by_month(staged_df).items())
    inject_failure(monkeypatch, Database, "overwrite_partitions", after=True, call=3)
    incremental.merge_into_daily_mart(database, *months[0])
    with pytest.raises(SimulatedJobFailure):
        incremental.merge_into_daily_mart(database, *months[1])
    for month in (months[1], months[2], months[0]):
        incremental.merge_into_daily_mart(database, *month)
    assert_same_rows(
        rows(database.read(MART_DAILY)), rows(marts.daily(fact_rows(staged_df)))
    )


def test_incremental_merge_rewrites_only_affected_partitions(spark, database):
    january_df = create_df(
        spark, [trip("2023-01-05"), trip("2023-01-31", tip_amount=None)]
    )
    incremental.merge_into_daily_mart(database, "2023-01", january_df)
    unaffected_files = list_partition_files(database, MART_DAILY, "2023-01-05")
    late_df = create_df(spark, [trip("2023-01-31", tip_amount=4.0)])
    assert incremental.merge_into_daily_mart(database, "2023-02", late_df) == {
        day("2023-01-31")
    }
    assert list_partition_files(database, MART_DAILY, "2023-01-05") == unaffected_files
    assert rows(database.read(MART_DAILY), "trip_count", "avg_tip") == [
        (1, 2.0),
        (2, 4.0),
    ]


def test_merging_late_trips_into_existing_mart_matches_rebuild(
    spark, database, tmp_path
):
    january = [
        trip("2023-01-05"),
        trip("2023-01-31", tip_amount=None),
        trip("2023-01-31"),
    ]
    february = [trip("2023-01-31", tip_amount=7.0), trip("2023-02-01")]
    write_month(tmp_path, "2023-01", january)
    build.load_and_build(str(tmp_path), ["2023-01"], str(tmp_path / "lake"), database)
    incremental.merge_into_daily_mart(database, "2023-02", create_df(spark, february))
    expected = rows(marts.daily(fact_rows(create_df(spark, january + february))))
    assert_same_rows(rows(database.read(MART_DAILY)), expected)

    corrections.merge_and_refresh(
        database,
        create_corrections_df(spark, ("2023-01-31 23:00", "delete", "2023-03-01", {})),
    )
    assert_same_rows(rows(database.read(MART_DAILY)), expected)
    incremental.merge_into_daily_mart(database, "2023-01", create_df(spark, january))
    assert_same_rows(rows(database.read(MART_DAILY)), expected)


@pytest.mark.parametrize("order", ["fold reissue correct", "correct reissue fold"])
def test_merged_month_is_counted_once_and_accepts_corrections(
    spark, database, tmp_path, order
):
    write_month(tmp_path, "2023-01", [trip("2023-01-31")])
    lake = Lake(spark, str(tmp_path / "lake"))
    build.load_and_build(str(tmp_path), ["2023-01"], lake.root, database)
    february_df = create_df(
        spark, [trip("2023-01-31 09:00"), trip("2023-02-01"), trip("2023-02-02")]
    )
    delete_df = create_corrections_df(spark, ("2023-02-01", "delete", "2023-03-01", {}))
    steps = {
        "fold": lambda: incremental.merge_into_daily_mart(
            database, "2023-02", february_df
        ),
        "reissue": lambda: reissue.replace_months(
            database, lake, {"2023-02": february_df}
        ),
        "correct": lambda: corrections.merge_and_refresh(database, delete_df),
    }
    for step in order.split():
        steps[step]()
    expected = [(day("2023-01-31"), 2), (day("2023-02-02"), 1)]
    assert rows(database.read(MART_DAILY), "pickup_date", "trip_count") == expected
    assert (
        rows(reconciliation.reconcile_marts_with_fact(database).filter("NOT agrees"))
        == []
    )


def test_incremental_only_mart_requires_merge_for_republished_month(
    spark, database, tmp_path, monkeypatch
):
    incremental.merge_into_daily_mart(
        database, "2023-02", create_df(spark, [trip("2023-02-01")])
    )
    republished_df = create_df(spark, [trip("2023-02-02")])
    with pytest.raises(ValueError, match="Folds keep"):
        reissue.replace_months(
            database, Lake(spark, str(tmp_path)), {"2023-02": republished_df}
        )
    inject_failure(monkeypatch, Database, "replace_dates")
    with pytest.raises(SimulatedJobFailure):
        incremental.merge_into_daily_mart(database, "2023-02", republished_df)
    incremental.merge_into_daily_mart(database, "2023-02", republished_df)
    assert rows(database.read(MART_DAILY), "pickup_date") == [(day("2023-02-02"),)]


def test_corrections_persist_after_stale_correction_reissue_and_reload(
    spark, database, tmp_path
):
    write_month(tmp_path, "2023-01", [trip("2023-01-31"), trip("2023-01-31 09:00")])
    february = [trip("2023-01-31 10:00"), trip("2023-02-02")]
    write_month(tmp_path, "2023-02", february)
    lake = Lake(spark, str(tmp_path / "lake"))
    months = ["2023-01", "2023-02"]
    build.load_and_build(str(tmp_path), months, lake.root, database)
    corrections_df = create_corrections_df(
        spark,
        ("2023-01-31", "upsert", "2023-03-02", {"total_amount": 50.0}),
        ("2023-01-31 09:00", "delete", "2023-03-02", {}),
        ("2023-02-02", "upsert", "2023-03-02", {"total_amount": 70.0}),
    )
    steps = (
        lambda: corrections.merge_and_refresh(database, corrections_df),
        lambda: corrections.merge_and_refresh(
            database,
            create_corrections_df(spark, ("2023-01-31", "delete", "2023-03-01", {})),
        ),
        lambda: reissue.replace_months(
            database, lake, {"2023-02": create_df(spark, february).drop("source_month")}
        ),
        lambda: build.load_and_build(str(tmp_path), months, lake.root, database),
    )
    for step in steps:
        step()
        assert rows(database.read(MART_DAILY), "trip_count", "total_revenue") == [
            (1, 70),
            (2, 62),
        ]
        assert rows(
            database.read(corrections.CORRECTED_TRIPS).dropna(subset="correction_id"),
            "correction_id",
        ) == [(0,), (2,)]


def test_correction_reads_only_affected_fact_partitions(spark, database):
    ingest.stage(database, create_df(spark, [trip("2023-01-05"), trip("2023-01-06")]))
    build.build_models(database)
    for file in list_partition_files(database, FACT_TRIPS, "2023-01-05"):
        file.write_bytes(b"spoiled for this test")
    corrections.merge_and_refresh(
        database,
        create_corrections_df(
            spark, ("2023-01-06", "upsert", "2023-03-01", {"total_amount": 20.0})
        ),
    )
    assert rows(database.read(MART_LOCATION), "trip_count", "total_revenue") == [
        (2, 32)
    ]


def test_incremental_dimensions_match_rebuild(database, records):
    staged_df = ingest.clean_trips(records)
    months = list(split_by_month(staged_df).items())
    for month in months:
        incremental.insert_new_dimension_members(database, *month)
    history = rows(incremental.get_member_history(database))
    incremental.insert_new_dimension_members(database, *months[1])
    assert rows(incremental.get_member_history(database)) == history
    assert rows(database.read(DIM_ZONES)) == rows(dimensions.zones(staged_df))
    assert rows(database.read(DIM_DATETIME)) == rows(
        dimensions.build_calendar(staged_df)
    )


@pytest.mark.parametrize(
    ("owner", "step"), [(Lake, "write_months"), (Database, "replace_dates")]
)
def test_reissue_removes_stale_partitions_on_retry_after_failure(
    spark, database, tmp_path, monkeypatch, owner, step
):
    write_month(tmp_path, "2023-01", [trip("2023-01-05"), trip("2023-01-31")])
    write_month(
        tmp_path, "2023-02", [trip("2023-01-31"), trip("2023-02-02"), trip(None)]
    )
    lake = Lake(spark, str(tmp_path / "lake"))
    build.load_and_build(str(tmp_path), ["2023-01", "2023-02"], lake.root, database)
    unaffected_fact_files = list_partition_files(database, FACT_TRIPS, "2023-01-05")
    unaffected_lake_files = list_data_files(lake.folder("2023-01"))

    reissued_months = {
        "2023-02": create_df(spark, [trip("2023-02-03")] * 2).drop("source_month")
    }
    inject_failure(monkeypatch, owner, step, after=True)
    with pytest.raises(SimulatedJobFailure):
        reissue.replace_months(database, lake, reissued_months)
    retry_db = Database(spark, f"{database.name}_later", database.location)
    reissue.replace_months(retry_db, lake, reissued_months)

    expected = [(day("2023-01-05"), 1), (day("2023-01-31"), 1), (day("2023-02-03"), 2)]
    assert rows(retry_db.read(MART_DAILY), "pickup_date", "trip_count") == expected
    for table in (STAGED_TRIPS, FACT_TRIPS):
        assert rows(retry_db.read(table).groupBy("pickup_date").count()) == expected
    assert (
        rows(reconciliation.reconcile_marts_with_fact(retry_db).filter("NOT agrees"))
        == []
    )
    assert (
        list_partition_files(retry_db, FACT_TRIPS, "2023-01-05")
        == unaffected_fact_files
    )
    assert list_data_files(lake.folder("2023-01")) == unaffected_lake_files


def test_corrections_merge_is_idempotent_and_quarantines_invalid_rows(
    spark, database, monkeypatch
):
    staged = (
        [trip("2023-01-05")] * 2
        + [trip("2023-01-06")] * 2
        + [trip("2023-01-07"), trip(None)]
    )
    ingest.stage(database, create_df(spark, staged))
    unaffected_files = list_partition_files(database, STAGED_TRIPS, "2023-01-06")
    changes = [
        ("2023-01-05", "upsert", "2023-02-02", {"fare_amount": 20.0}),
        ("2023-01-05", "upsert", "2023-02-02", {"fare_amount": 30.0}),
        ("2023-01-05", "delete", "2023-02-01", {}),
        ("2023-01-07", "upsert", "2023-02-01", {"fare_amount": -1.0}),
        ("2023-01-08", "upsert", "2023-02-01", {}),
        ("2023-01-06", "UPSERT", "2023-02-01", {}),
        ("2023-01-06", "delete", "2023-02-01", {"vendorid": None}),
    ]
    changes = create_corrections_df(spark, *changes)

    inject_failure(monkeypatch, Database, "overwrite_partitions", after=True)
    with pytest.raises(SimulatedJobFailure):
        corrections.merge_corrections(database, changes)
    for _ in range(2):
        corrections.merge_corrections(database, changes)
        merged_df = database.read(corrections.CORRECTED_TRIPS)
        assert_same_rows(
            rows(merged_df, "pickup_date", "fare_amount", "correction_id"),
            [
                (day("2023-01-05"), 30.0, 1),
                (day("2023-01-08"), 10.0, 4),
                (None, 10.0, None),
            ]
            + [(day("2023-01-06"), 10.0, None)] * 2,
        )
    assert (
        list_partition_files(database, STAGED_TRIPS, "2023-01-06") == unaffected_files
    )
    quarantined = rows(
        database.read(corrections.REJECTED_CORRECTIONS), "correction_id", "problem"
    )
    assert quarantined == [(5, "unknown_change"), (6, "incomplete_name")]


def test_reconciliation_reports_stale_mart_groups(spark, database):
    ingest.stage(
        database,
        create_df(spark, [trip("2023-01-05"), trip("2023-01-06", pulocationid=7)]),
    )
    build.build_models(database)
    updated_df = create_df(
        spark, [trip("2023-01-06", pulocationid=7, total_amount=12.01)]
    )
    database.overwrite_partitions(FACT_TRIPS, fact_rows(updated_df))
    mismatches_df = reconciliation.reconcile_marts_with_fact(database).filter(
        "NOT agrees"
    )
    assert rows(mismatches_df, "mart", "group_key") == [
        ("mart_daily_trips", "2023-01-06"),
        ("mart_hourly_trips", "2023-01-06"),
        ("mart_location_trips", "7"),
    ]


def test_compaction_preserves_rows_and_sorts_within_files(spark, database, monkeypatch):
    for zones in ((9, 2), (5, None), (5, 1)):
        batch_df = create_df(
            spark, [trip("2023-01-05", pulocationid=zone) for zone in zones]
        )
        database.append(FACT_TRIPS, fact_rows(batch_df))
    database.append(FACT_TRIPS, fact_rows(create_df(spark, [trip("2023-01-06")])))
    rows_before = rows(database.read(FACT_TRIPS))
    unaffected_files = list_partition_files(database, FACT_TRIPS, "01-06")

    inject_failure(monkeypatch, Database, "overwrite_partitions")
    with pytest.raises(SimulatedJobFailure):
        compaction.compact(database, FACT_TRIPS)
    assert rows(database.read(FACT_TRIPS)) == rows_before
    compaction.compact(database, FACT_TRIPS)

    assert rows(database.read(FACT_TRIPS)) == rows_before
    (compacted_file,) = list_partition_files(database, FACT_TRIPS, "2023-01-05")
    assert pq.read_table(compacted_file)["pickup_location_id"].to_pylist() == [
        None,
        1,
        2,
        5,
        5,
        9,
    ]
    assert list_partition_files(database, FACT_TRIPS, "01-06") == unaffected_files
    assert compaction.compact(database, FACT_TRIPS) == set()


def test_compaction_of_mid_sized_files_is_idempotent(spark, database):
    for zone in range(6):
        database.append(
            FACT_TRIPS,
            fact_rows(create_df(spark, [trip("2023-01-05", pulocationid=zone)])),
        )
    file_size = max(
        file.stat().st_size
        for file in list_partition_files(database, FACT_TRIPS, "2023-01-05")
    )
    assert (
        compaction.compact(database, FACT_TRIPS, target_file_bytes=file_size) == set()
    )
    assert compaction.compact(
        database, FACT_TRIPS, target_file_bytes=3 * file_size
    ) == {day("2023-01-05")}
    assert (
        compaction.compact(database, FACT_TRIPS, target_file_bytes=3 * file_size)
        == set()
    )


def test_compaction_skips_empty_table(database):
    database.create(FACT_TRIPS)
    assert compaction.compact(database, FACT_TRIPS) == set()


def test_union_of_accepted_and_rejected_records_matches_source(
    spark, database, records
):
    cleansing.quarantine(database, records.union(records))
    cleansing.quarantine(database, records)
    accepted_df, rejected_df = (
        spark.table(database.full_name(table)).select(records.columns)
        for table in (cleansing.ACCEPTED_TRIPS, cleansing.REJECTED_TRIPS)
    )
    assert rows(accepted_df.union(rejected_df)) == rows(conform(records))


def test_deduplication_accounts_for_every_valid_record(database, records):
    valid_df = records.filter(is_valid())
    cleansing.deduplicate(database, valid_df)
    unique_df = database.read(cleansing.UNIQUE_TRIPS)
    keyed_count = sum(count for (count,) in rows(unique_df, "record_count"))
    assert (
        keyed_count + database.read(cleansing.UNKEYED_TRIPS).count() == valid_df.count()
    )

    first_run_rows = rows(unique_df.drop("record_count"))
    cleansing.deduplicate(database, valid_df.union(valid_df).repartition(5))
    assert (
        rows(database.read(cleansing.UNIQUE_TRIPS).drop("record_count"))
        == first_run_rows
    )
