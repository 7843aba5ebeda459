"""End-to-end CLI tests, from file ingestion to database maintenance."""

import uuid

import pytest

from tests.support import RAW_COLUMNS, at, rows, trip, write_file, write_month
from tripmart import cli
from tripmart.plans.corrections import CORRECTION_COLUMNS


@pytest.fixture
def tripmart(spark, tmp_path):
    """Return a CLI runner that simulates a new application per call: same location, empty catalog."""

    def run(*args):
        database_args = [
            "--database",
            f"cli_{uuid.uuid4().hex}",
            "--location",
            tmp_path / "database",
        ]
        return cli.main([str(arg) for arg in (*database_args, *args)])

    return run


def test_batch_workflow_end_to_end(spark, tripmart, tmp_path, capsys):
    write_month(tmp_path, "2023-01", [trip("2023-01-05")])
    write_month(tmp_path, "2023-02", [trip("2023-01-05")])
    ingest_args = ("--source", tmp_path, "--lake", tmp_path / "lake", "--months")
    assert tripmart("run", *ingest_args, "2023-01", "2023-02") == 0
    assert tripmart("check") == 1
    assert "fact_trips.trip_id unique: 1 failures" in capsys.readouterr().out

    write_month(tmp_path, "2023-02", [trip("2023-02-05")])
    assert tripmart("reissue", *ingest_args, "2023-02") == tripmart("check") == 0

    change = trip(
        "2023-01-05", correction_id=1, change_type="upsert", issued_at=at("2023-03-01")
    )
    change["total_amount"] = 30.5
    write_file(tmp_path / "corrections.parquet", [change], CORRECTION_COLUMNS)
    assert tripmart("correct", tmp_path / "corrections.parquet") == 0
    assert tripmart("compact") == tripmart("repair") == tripmart("check") == 0
    capsys.readouterr()
    tripmart("dashboard")
    assert "|2         |42.5 " in capsys.readouterr().out
    assert tripmart("build") == 0
    assert "|2        |2         |42.5 " in capsys.readouterr().out


def test_versioned_warehouse_workflow_end_to_end(tripmart, tmp_path, capsys):
    def run_warehouse(*args, status=0):
        assert tripmart("warehouse", *args) == status
        return capsys.readouterr().out

    write_month(
        tmp_path, "2023-01", [trip("2023-01-05", airport_fee=1.25)], RAW_COLUMNS
    )
    january_path = tmp_path / "yellow_tripdata_2023-01.parquet"
    lake_args = ("--lake", tmp_path / "lake")
    sync_args = ("sync", "--source", tmp_path, *lake_args, "--months", "2023-01")
    assert [run_warehouse(*sync_args), run_warehouse(*sync_args)] == [
        "2023-01: new\n",
        "2023-01: unchanged\n",
    ]
    assert (
        run_warehouse("add-column", "airport_fee", "double", *lake_args)
        == "Rewrote 1 dates\n"
    )
    assert "|1.25" in run_warehouse("sql", "SELECT airport_fee FROM fact_trips")

    publish_args = (
        "publish",
        january_path,
        january_path,
        "--allow",
        "0.5",
        "--id",
        "monday",
    )
    assert run_warehouse(*publish_args) == "published: 1 key failures, 2 trips\n"
    assert (
        run_warehouse("check", status=1) == "2 trips, 0 without an id, 1 ids repeated\n"
    )
    assert run_warehouse("roll-back", "--id", "tuesday") == "rolled back\n"
    assert run_warehouse("check") == "1 trips, 0 without an id, 0 ids repeated\n"
    assert "run tuesday: rolled back" in run_warehouse("log")
    assert "fact_trips" in run_warehouse("unused", "--keep", 1)

    change = trip(
        "2023-01-05", correction_id=1, change_type="upsert", issued_at=at("2023-03-01")
    )
    corrections_path = tmp_path / "corrections.parquet"
    write_file(corrections_path, [change | {"total_amount": 30.5}], CORRECTION_COLUMNS)
    run_warehouse("record", "--trips", january_path, "--corrections", corrections_path)
    assert "|12.0 " in run_warehouse(
        "as-of", "2023-02-28"
    ) and "|30.5 " in run_warehouse("as-of", "2023-03-01")
    run_warehouse("deliver", "--id", "wednesday", "--withdraw", january_path.name)
    run_warehouse("correct", corrections_path, "--id", "thursday")
    assert "|30.5" in run_warehouse(
        "sql", "SELECT sum(total_revenue) FROM mart_daily_trips"
    )


def test_audits_deliveries_and_queries_history_by_version(tripmart, tmp_path, capsys):
    def deliver(delivery_id, records):
        write_file(tmp_path / "january.parquet", records, RAW_COLUMNS)
        args = (
            "deliver",
            tmp_path / "january.parquet",
            "--allow-lost",
            0,
            "--id",
            delivery_id,
        )
        return tripmart("warehouse", *args)

    assert tripmart("warehouse", "keep-history") == deliver("first", [trip()]) == 0
    assert deliver("second", []) == 1
    assert "too many lost trips" in capsys.readouterr().out
    assert deliver("second", [trip(total_amount=30.5)]) == 0
    for version, revenue in ((2, "|12.0 "), (4, "|30.5 ")):
        tripmart("warehouse", "as-of", "2023-02-01", "--version", version)
        assert revenue in capsys.readouterr().out


def test_streamed_corrections_propagate_to_catalog_and_change_feed(
    spark, tripmart, tmp_path
):
    change = trip(
        "2023-01-05", correction_id=1, change_type="upsert", issued_at=at("2023-03-01")
    )
    write_file(tmp_path / "landing" / "first.parquet", [change], CORRECTION_COLUMNS)
    views_db = f"views_{uuid.uuid4().hex}"
    feed_dir = tmp_path / "feed"
    assert tripmart("warehouse", "follow", "--landing", tmp_path / "landing") == 0
    assert tripmart("warehouse", "serve", "--into", views_db) == 0
    assert rows(spark.table(f"{views_db}.mart_daily_trips"), "total_revenue") == [(12,)]
    assert (
        tripmart(
            "warehouse", "changes", "fact_trips", "--since", 0, "--output", feed_dir
        )
        == 0
    )
    assert rows(spark.read.parquet(str(feed_dir)), "total_amount", "copies") == [
        (12, 1)
    ]


@pytest.mark.parametrize("first", [0, 1])
def test_daily_mart_stream_and_fold_are_mutually_exclusive(
    spark, tripmart, tmp_path, first
):
    write_month(tmp_path / "landing", "2023-01", [trip("2023-01-05")])
    write_month(tmp_path, "2023-02", [trip("2023-01-05")] * 2)
    commands = [
        ("stream", "daily-mart", "--landing", tmp_path / "landing"),
        ("fold", "--source", tmp_path, "--months", "2023-02"),
    ]
    assert tripmart(*commands[first]) == 0
    with pytest.raises(ValueError, match="this daily mart"):
        tripmart(*commands[1 - first])
    mart_df = spark.read.parquet(str(tmp_path / "database" / "mart_daily_trips"))
    assert rows(mart_df, "trip_count") == [(first + 1,)]


def test_lists_named_query_and_writes_its_output(
    spark, tripmart, odd_folder, tmp_path, capsys
):
    tripmart("queries")
    assert "kpi_cards" in capsys.readouterr().out
    assert (
        tripmart(
            "query", "kpi_cards", "--data", odd_folder, "--output", tmp_path / "out"
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1
