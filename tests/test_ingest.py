"""Tests for monthly file ingestion: schema drift, missing and empty months, reruns and failures."""

import pyarrow.parquet as pq
import pytest

from tests.support import (
    NAN,
    SimulatedJobFailure,
    list_data_files,
    rows,
    inject_failure,
    trip,
    write_file,
    write_month,
)
from tripmart.models.tables import EXTERNAL_TRIPS, MART_DAILY, STAGED_TRIPS
from tripmart.plans import build, ingest
from tripmart.schema import TRIP_COLUMNS
from tripmart.sources import monthly_files
from tripmart.sources.lake import Lake

JANUARY, FEBRUARY, MARCH = MONTHS = ("2023-01", "2023-02", "2023-03")

LEGACY_SCHEMA = {
    "VendorID": "int",
    **TRIP_COLUMNS,
    "passenger_count": "double",
    "note": "string",
}
del LEGACY_SCHEMA["vendorid"], LEGACY_SCHEMA["congestion_surcharge"]


@pytest.fixture
def source(tmp_path):
    """Write three monthly files. Fares 1 to 5 identify the rows that pass filtering."""
    source_dir = tmp_path / "source files"
    january_trips = [
        trip(fare_amount=1.0, VendorID=2, passenger_count=3.0, note="kept"),
        trip(None, fare_amount=2.0, passenger_count=1.5, tip_amount=NAN),
        trip(fare_amount=NAN),
    ]
    write_month(source_dir, JANUARY, january_trips, LEGACY_SCHEMA)
    write_month(
        source_dir,
        FEBRUARY,
        [trip("2023-02-01", fare_amount=f) for f in (3.0, 3.0, -3.0)],
    )
    write_month(
        source_dir, MARCH, [trip("2023-01-05", fare_amount=f) for f in (4.0, 5.0, None)]
    )
    return source_dir


@pytest.fixture
def load(source, tmp_path, database):
    return lambda *months: ingest.ingest(
        str(source), months, str(tmp_path / "lake"), database
    )


def read_fares(database, table=STAGED_TRIPS):
    return [fare for (fare,) in rows(database.read(table), "fare_amount")]


def test_loads_months_with_schema_drift_into_one_table(load, database, tmp_path):
    assert rows(load(*MONTHS)) == [(month, 3, 2) for month in MONTHS]
    assert (
        read_fares(database)
        == read_fares(database, EXTERNAL_TRIPS)
        == [1, 2, 3, 3, 4, 5]
    )
    staged_df = database.read(STAGED_TRIPS)
    assert dict(staged_df.drop("pickup_date").dtypes) == TRIP_COLUMNS
    january_df = staged_df.filter("fare_amount < 3").orderBy("fare_amount")
    actual_df = january_df.select(
        "vendorid", "passenger_count", "tip_amount", "congestion_surcharge"
    )
    assert actual_df.collect() == [(2, 3, 2.0, None), (None, None, None, None)]

    (lake_file,) = list_data_files(tmp_path / "lake" / f"source_month={JANUARY}")
    assert pq.read_table(lake_file)["note"].to_pylist() == ["kept", None]


def test_tables_contain_only_requested_months(load, database, source):
    load(JANUARY, FEBRUARY)
    assert read_fares(database) == [1, 2, 3, 3]
    load(*MONTHS)
    assert read_fares(database) == [1, 2, 3, 3, 4, 5]

    # Corrupt January's file to verify that unrequested months are not read.
    (source / f"yellow_tripdata_{JANUARY}.parquet").write_text("not Parquet")
    load(MARCH, FEBRUARY, MARCH)
    assert read_fares(database) == read_fares(database, EXTERNAL_TRIPS) == [3, 3, 4, 5]
    assert ingest.get_registered_months(database) == [FEBRUARY, MARCH]


def test_reloading_empty_month_removes_existing_rows(load, database, source):
    load(JANUARY, FEBRUARY)
    write_month(source, FEBRUARY, [])
    assert rows(load(JANUARY, FEBRUARY)) == [(JANUARY, 3, 2), (FEBRUARY, 0, 0)]
    assert read_fares(database) == [1, 2]


def test_invalid_month_lists_fail_before_writing(load, tmp_path):
    with pytest.raises(FileNotFoundError, match="2023-04.*2023-05"):
        load(JANUARY, "2023-04", "2023-05")
    with pytest.raises(ValueError, match="2023-13"):
        load("2023-13")
    with pytest.raises(ValueError, match="No months"):
        load()
    assert not (tmp_path / "lake").exists()


def test_rejects_path_traversal_in_month_value(spark, tmp_path):
    write_month(tmp_path / "other", "2023-01", [trip()])
    lake = Lake(spark, str(tmp_path / "lake"))
    with pytest.raises(ValueError, match="yyyy-MM"):
        lake.write_months({"2023-01/../../other": spark.range(1)})
    assert (tmp_path / "other" / "yellow_tripdata_2023-01.parquet").exists()


@pytest.mark.parametrize(("owner", "step"), [(Lake, "_write"), (ingest, "stage")])
def test_retry_ignores_orphan_files(load, database, tmp_path, monkeypatch, owner, step):
    inject_failure(monkeypatch, owner, step)
    with pytest.raises(SimulatedJobFailure):
        load(*MONTHS)
    partition_dir = tmp_path / "lake" / f"source_month={FEBRUARY}"
    for orphan_file in ("part-9.parquet", "_temporary/0/task_1/part-8.parquet"):
        write_file(partition_dir / orphan_file, [trip(fare_amount=99.0)], TRIP_COLUMNS)
    load(*MONTHS)
    assert read_fares(database) == [1, 2, 3, 3, 4, 5]


def test_external_table_uses_new_lake_location(load, database, source, tmp_path):
    load(FEBRUARY)
    write_month(source, FEBRUARY, [trip(fare_amount=7.0)])
    ingest.ingest(str(source), [FEBRUARY], str(tmp_path / "other lake"), database)
    assert read_fares(database) == [7]


def test_full_run_overwrites_interrupted_run(source, tmp_path, database, monkeypatch):
    inject_failure(monkeypatch, build, "build_marts")
    with pytest.raises(SimulatedJobFailure):
        build.load_and_build(str(source), MONTHS, str(tmp_path / "lake"), database)
    build.load_and_build(str(source), MONTHS[1:], str(tmp_path / "lake"), database)
    assert rows(database.read(MART_DAILY), "trip_count", "avg_fare") == [
        (2, 3.0),
        (2, 4.5),
    ]


def test_reads_mixed_schemas_and_derives_month_from_file_name(spark, source):
    write_file(source / "readme.parquet", [trip()], TRIP_COLUMNS)
    conformed_df = monthly_files.read_conformed(spark, str(source))
    assert dict(conformed_df.dtypes) == {"source_month": "string", **TRIP_COLUMNS}
    assert rows(conformed_df.groupBy("source_month").count()) == [
        (month, 3) for month in MONTHS
    ]


def test_only_processed_files_are_published(spark, source, tmp_path):
    processed_path = source / f"processed_yellow_tripdata_{FEBRUARY}.parquet"
    write_file(processed_path, [trip(note="extra")], LEGACY_SCHEMA)
    source_snapshot = {path: path.read_bytes() for path in source.iterdir()}
    lake = Lake(spark, str(tmp_path / "lake"))
    assert lake.publish(str(source)) == lake.publish(str(source)) == [FEBRUARY]
    assert rows(lake.read_all(), "source_month", "note") == [(FEBRUARY, "extra")]
    assert {path: path.read_bytes() for path in source.iterdir()} == source_snapshot
