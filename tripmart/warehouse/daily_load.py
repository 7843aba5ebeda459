"""Incremental daily load with change detection for monthly source files.

A file whose size and modification time match the ledger is not opened. A redelivered file is read
once to compute an order-independent digest of its rows. Only new or changed months are cleaned into
the lake and staged. A month whose lake output is missing is cleaned again but not restaged.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterable
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.models.tables import EXTERNAL_TRIPS
from tripmart.operators.frames import run_concurrently
from tripmart.plans import ingest
from tripmart.schema import TRIP_COLUMNS, quoted
from tripmart.sources import filesystem, monthly_files
from tripmart.sources.database import Database
from tripmart.sources.lake import Lake
from tripmart.sources.snapshots import Draft, Warehouse
from tripmart.warehouse import ledger, staging, upkeep
from tripmart.warehouse.ledger import LoadedFile, SourceFileInfo

log = logging.getLogger(__name__)

NEW = "new"
CHANGED = "changed"
RESTORED = "restored"
UNCHANGED = "unchanged"


class MonthStatus(NamedTuple):
    """The change detection result for one month."""

    status: str
    origin: SourceFileInfo


def load_months(
    source_folder: str, months: Iterable[str], lake_folder: str, database: Database
) -> dict[str, MonthStatus]:
    """Sync the lake, the external table and the warehouse with the listed months' source files.

    Previously loaded months that are no longer listed are removed. Only dates affected by new,
    changed or removed files are written, once each and in a single commit. The ledger is unchanged
    until that commit, so a retry after an interrupted run detects the same work and completes it.
    """
    spark = database.spark
    lake = Lake(database.spark, lake_folder)
    paths = monthly_files.resolve_month_paths(spark, source_folder, months)
    draft = upkeep.begin_draft(Warehouse(database))
    loaded_files = ledger.read(draft)
    inspection_tasks = (
        partial(_inspect_month, month, path, lake, loaded_files.get(file_name(month)))
        for month, path in paths.items()
    )
    statuses = dict(zip(paths, run_concurrently(spark, inspection_tasks)))
    for month, (status, source_info) in statuses.items():
        log.info("%s: %s, %d rows", month, status, source_info.rows)

    months_to_write = [month for month in paths if statuses[month].status != UNCHANGED]
    lake.write_months(
        {month: _read_cleaned_trips(draft, paths[month]) for month in months_to_write}
    )
    files_to_stage = {
        file_name(month): spark.read.parquet(lake.folder(month))
        for month in months_to_write
        if statuses[month].status != RESTORED
    }
    unlisted = [
        name
        for name, file in loaded_files.items()
        if file.origin and file.origin.month not in paths
    ]
    upkeep.take_files(draft, files_to_stage, withdrawn=unlisted)

    loaded_files = ledger.read(draft)
    for month, (_, source_info) in statuses.items():
        if month in months_to_write:
            source_info = replace(
                source_info,
                lake_stamp=filesystem.fingerprint_path(spark, lake.folder(month)),
            )
        loaded_files[file_name(month)].origin = source_info
    ledger.write(draft, loaded_files)
    draft.commit("daily load")
    ingest.register_months(database, lake, paths)
    database.add_columns(
        EXTERNAL_TRIPS.with_columns(**staging.get_extra_columns(draft))
    )
    return statuses


def file_name(month: str) -> str:
    """Return the file name used for a month in the ledger and the `source_file` column."""
    return monthly_files.FILE_NAME.format(month=month)


def content_digest(df: DataFrame) -> tuple[int, str]:
    """Return the row count and a digest that is independent of row and column order.

    Row hashes are summed, so duplicates affect the digest and only one sum per task is shuffled.
    """
    column_names = sorted(df.columns, key=str.lower)
    columns = [F.col(quoted(name)) for name in column_names]
    # xxhash64 skips nulls. The null flags detect a value moving to an adjacent null column.
    row_hash = F.xxhash64(*columns, *(column.isNull() for column in columns))
    row_count, hash_sum = df.select(
        F.count("*"), F.sum(row_hash.cast("decimal(20, 0)"))
    ).first()
    summary = ([name.lower() for name in column_names], row_count, int(hash_sum or 0))
    return row_count, hashlib.sha256(repr(summary).encode()).hexdigest()


def _inspect_month(
    month: str, path: str, lake: Lake, entry: LoadedFile | None
) -> MonthStatus:
    previous = entry and entry.origin
    current = _describe_source_file(lake.spark, month, path, previous)
    if entry is None:
        return MonthStatus(NEW, current)
    if previous is None or current.digest != previous.digest:
        return MonthStatus(CHANGED, current)
    # The fingerprint also detects output that partly expired or that an interrupted run overwrote.
    is_intact = (
        filesystem.fingerprint_path(lake.spark, lake.folder(month))
        == previous.lake_stamp
    )
    return MonthStatus(UNCHANGED if is_intact else RESTORED, current)


def _describe_source_file(
    spark: SparkSession, month: str, path: str, previous: SourceFileInfo | None
) -> SourceFileInfo:
    fingerprint = filesystem.fingerprint_path(spark, path)
    if previous and previous.source_stamp == fingerprint:
        return previous
    row_count, digest = content_digest(spark.read.parquet(path))
    return SourceFileInfo(
        month, row_count, digest, fingerprint, previous and previous.lake_stamp
    )


def _read_cleaned_trips(draft: Draft, path: str) -> DataFrame:
    columns = TRIP_COLUMNS | staging.get_extra_columns(draft)
    return ingest.clean_trips(draft.spark.read.parquet(path), columns)
