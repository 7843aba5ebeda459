"""Warehouse jobs. Each reads from a data directory and runs in a scratch database."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from contextlib import suppress
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.models.tables import STAGED_TRIPS
from tripmart.operators.frames import union_all
from tripmart.plans.build import read_marts
from tripmart.plans.corrections import CORRECTED_TRIPS
from tripmart.sources.database import Database
from tripmart.sources.datasets import split_by_month, raw_trips, read_table
from tripmart.sources.snapshots import Snapshot, Warehouse
from tripmart.warehouse import audits, changes, history, upkeep
from tripmart.warehouse.models import Scope

# The first of the months that arrive after the corrections.
_LATE_MONTH = "2023-03"

_HISTORY_DELIVERIES = 3

# As-of timestamp of the original report for the months before _LATE_MONTH.
_CLOSING = dt.datetime(2023, 3, 1)

_AUDIT_LIMITS = audits.Limits(failure_share=0.15, lost_share=0.1)


def warehouse_upkeep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the marts after each run: initial load, corrections, new months, reissue, backfill."""
    warehouse = Warehouse(Database.scratch(spark))
    months, reissued, archived = (
        split_by_month(read_table(spark, data_dir, name))
        for name in ("raw_trips", "reissued_trips", "archive_trips")
    )

    def load(delivery_id: str, files: Mapping[str, DataFrame]) -> Snapshot:
        return upkeep.load_files(warehouse, delivery_id, files)

    snapshots = (
        load(
            "first months",
            {month: months[month] for month in months if month < _LATE_MONTH},
        ),
        upkeep.merge_corrections(
            warehouse, "corrections", _read_corrections(spark, data_dir)
        ),
        load(
            "new months",
            {month: months[month] for month in months if month >= _LATE_MONTH},
        ),
        load("reissue", reissued),
        load("backfill", {f"archive/{month}": df for month, df in archived.items()}),
    )
    return union_all(
        read_marts(snapshot).selectExpr(
            f"{run_number}L AS run_number",
            "mart",
            "group_key",
            "trip_count",
            "total_revenue",
        )
        for run_number, snapshot in enumerate(snapshots, start=1)
    )


def merge_trip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the trips, merge vendor corrections into them, and return the merged table."""
    return (
        _build_corrected_snapshot(spark, data_dir, Scope.STAGED)
        .read(CORRECTED_TRIPS)
        .drop("pickup_date")
    )


def refresh_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models, merge corrections, refresh affected dates, and return the three marts."""
    return read_marts(_build_corrected_snapshot(spark, data_dir, Scope.MARTS))


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the trips, then their corrections in arrival order, and return every trip version."""
    warehouse = Warehouse(Database.scratch(spark))
    history.record_trips(warehouse, raw_trips(spark, data_dir))
    for delivery in _split_by_arrival(
        _read_corrections(spark, data_dir), _HISTORY_DELIVERIES
    ):
        history.record_corrections(warehouse, delivery)
    return warehouse.current().read(history.TRIP_VERSIONS).drop("pickup_date")


def revenue_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trip counts and revenue after 1, 7, 30 and 90 days of corrections."""
    warehouse = Warehouse(Database.scratch(spark))
    history.record_corrections(warehouse, _read_corrections(spark, data_dir))
    return history.compute_settlement(
        history.record_trips(warehouse, raw_trips(spark, data_dir))
    )


def trip_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged trips inserted and deleted by the corrections, and then by a reissue."""
    warehouse = Warehouse(Database.scratch(spark))
    upkeep.keep(warehouse, Scope.STAGED)
    reissued_files = split_by_month(read_table(spark, data_dir, "reissued_trips"))
    loaded = upkeep.load_files(
        warehouse, "months", split_by_month(raw_trips(spark, data_dir))
    )
    corrected = upkeep.merge_corrections(
        warehouse, "corrections", _read_corrections(spark, data_dir)
    )
    reissued = upkeep.load_files(warehouse, "reissue", reissued_files)
    snapshot_pairs = {
        "corrections": (loaded, corrected),
        "reissue": (corrected, reissued),
    }
    return union_all(
        changes.between(STAGED_TRIPS, *snapshots).select(
            F.lit(delivery_id).alias("delivery"), "*"
        )
        for delivery_id, snapshots in snapshot_pairs.items()
    )


def audited_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audit results for reissued files loaded first as duplicates, then as replacements."""
    warehouse = Warehouse(Database.scratch(spark))
    upkeep.keep(warehouse, Scope.FACT)
    upkeep.load_files(warehouse, "months", split_by_month(raw_trips(spark, data_dir)))
    reissued_files = split_by_month(read_table(spark, data_dir, "reissued_trips"))
    misnamed_files = {f"reissued/{month}": df for month, df in reissued_files.items()}
    for delivery_id, files in (
        ("double load", misnamed_files),
        ("reissue", reissued_files),
    ):
        with suppress(audits.RefusedError):
            upkeep.load_files(warehouse, delivery_id, files, limits=_AUDIT_LIMITS)
    return warehouse.current().read(audits.DELIVERY_AUDITS).drop("version")


def history_upkeep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full trip version history after new months, corrections and a reissue."""
    _, latest_snapshot = _build_history_snapshots(spark, data_dir)
    return latest_snapshot.read(history.SOURCED_VERSIONS).drop("pickup_date")


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date's originally reported (at February close), restated and current figures."""
    return history.compute_restatement(
        *_build_history_snapshots(spark, data_dir), _CLOSING
    )


def _build_history_snapshots(
    spark: SparkSession, data_dir: str
) -> tuple[Snapshot, Snapshot]:
    """Build a warehouse with history and return snapshots after the early and late deliveries."""
    warehouse = Warehouse(Database.scratch(spark))
    upkeep.keep(warehouse, Scope.STAGED)
    upkeep.enable_history(warehouse)
    months = split_by_month(raw_trips(spark, data_dir))
    corrections = _read_corrections(spark, data_dir)
    early_months = {month: df for month, df in months.items() if month < _LATE_MONTH}
    late_months = {month: df for month, df in months.items() if month >= _LATE_MONTH}
    reissued_files = split_by_month(read_table(spark, data_dir, "reissued_trips"))
    *early_batches, late_batch = _split_by_arrival(corrections, 2) or [corrections]

    early_snapshot = upkeep.load_files(warehouse, "first months", early_months)
    if early_batches:
        early_snapshot = upkeep.merge_corrections(
            warehouse, "early corrections", *early_batches
        )
    upkeep.load_files(
        warehouse, "late months and reissue", late_months | reissued_files
    )
    return early_snapshot, upkeep.merge_corrections(
        warehouse, "late corrections", late_batch
    )


def _read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_corrections")


def _build_corrected_snapshot(
    spark: SparkSession, data_dir: str, scope: Scope
) -> Snapshot:
    warehouse = Warehouse(Database.scratch(spark))
    upkeep.keep(warehouse, scope)
    upkeep.load_files(warehouse, "trips", {"raw_trips": raw_trips(spark, data_dir)})
    return upkeep.merge_corrections(
        warehouse, "corrections", _read_corrections(spark, data_dir)
    )


def _split_by_arrival(corrections: DataFrame, count: int) -> list[DataFrame]:
    """Split corrections into batches by ID range. IDs follow arrival order, not issue time."""
    correction_id = F.col("correction_id")
    min_id, max_id = corrections.select(
        F.min(correction_id), F.max(correction_id)
    ).first()
    if min_id is None:
        return []
    bounds = sorted(
        {min_id + (max_id + 1 - min_id) * i // count for i in range(count + 1)}
    )
    return [
        corrections.filter(correction_id.between(start, end - 1))
        for start, end in pairwise(bounds)
    ]
