"""Schema evolution: add a trip column to a loaded warehouse and backfill it from the lake.

The lake retains every source column. Trips have no unique key for joining values to stored rows,
so each file's trips are restaged from the lake instead, in batches of dates. Each batch is one
commit: readers always see every trip exactly once, and an interrupted backfill resumes after its
last committed batch. Dimensions and marts do not depend on the column and are not rebuilt.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

from tripmart.functions import trip
from tripmart.models.tables import EXTERNAL_TRIPS, FACT_TRIPS
from tripmart.sources import filesystem
from tripmart.sources.database import Database
from tripmart.sources.lake import Lake
from tripmart.sources.snapshots import Draft, Snapshot, Warehouse
from tripmart.sources.table import Dates
from tripmart.warehouse import ledger, models, staging, upkeep
from tripmart.warehouse.staging import SOURCED_TRIPS, AffectedDates

log = logging.getLogger(__name__)

DATES_PER_COMMIT = 31


def declare_column(database: Database, column: str, data_type: str) -> Snapshot:
    """Add a column to the external, staging and fact tables without rewriting any data.

    Subsequent loads populate the column; existing trips read as null until `backfill` runs.
    Redeclaring it with the same type is a no-op.
    """
    draft, data_type = (
        upkeep.begin_draft(Warehouse(database)),
        DataType.fromDDL(data_type).simpleString(),
    )
    reserved_names = {
        *SOURCED_TRIPS.columns,
        *FACT_TRIPS.columns,
        *EXTERNAL_TRIPS.columns,
    }
    if column in reserved_names or not re.fullmatch("[a-z][a-z0-9_]*", column):
        raise ValueError(f"{column!r} is taken, or is not a plain name in lower case")
    extra_columns = staging.get_extra_columns(draft)
    if extra_columns.get(column, data_type) != data_type:
        raise ValueError(f"{column} is declared as {extra_columns[column]} already")
    if column not in extra_columns:
        tables = filter(draft.is_stored, (SOURCED_TRIPS, FACT_TRIPS))
        draft.create(*(table.with_columns(**{column: data_type}) for table in tables))
        loaded_files = ledger.read(draft)
        for file in loaded_files.values():
            file.unfilled[column] = file.dates
        ledger.write(draft, loaded_files)
    snapshot = draft.commit(f"declare {column}")
    if database.spark.catalog.tableExists(database.full_name(EXTERNAL_TRIPS)):
        database.add_columns(EXTERNAL_TRIPS.with_columns(**{column: data_type}))
    return snapshot


def backfill(
    lake_path: str,
    database: Database,
    column: str,
    data_type: str,
    dates_per_commit: int = DATES_PER_COMMIT,
) -> Dates:
    """Declare a column if needed, backfill it for existing trips, and return the rewritten dates.

    Skips dates whose files all lack the column, and files that were not loaded through the lake.
    Fails before rewriting anything if a month in the lake has changed since it was loaded; the
    daily load restores that month.
    """
    snapshot = declare_column(database, column, data_type)
    sources = _read_backfill_sources(snapshot, Lake(database.spark, lake_path), column)
    loaded_files = ledger.read(snapshot)
    pending_dates = sorted(
        set().union(*(loaded_files[file].unfilled[column] for file in sources)), key=str
    )
    latest = snapshot
    for start in range(0, len(pending_dates), dates_per_commit):
        draft = latest.draft()
        _backfill_dates(
            draft, column, set(pending_dates[start : start + dates_per_commit]), sources
        )
        latest = draft.commit(f"backfill {column}")
        log.info(
            "%s: %d dates to go",
            column,
            max(len(pending_dates) - start - dates_per_commit, 0),
        )

    # Any lake files still pending lack the column, so mark them done to avoid rechecking them.
    draft, loaded_files = latest.draft(), ledger.read(latest)
    for file in loaded_files.values():
        if file.origin:
            file.unfilled.pop(column, None)
    ledger.write(draft, loaded_files)
    draft.commit(f"backfill {column}")
    return pending_dates


def _read_backfill_sources(
    snapshot: Snapshot, lake: Lake, column: str
) -> dict[str, DataFrame]:
    """Read the lake data for each file that contains the column and is not fully backfilled."""
    sources = {}
    for name, file in ledger.read(snapshot).items():
        if file.origin and column in file.unfilled:
            path = lake.folder(file.origin.month)
            if filesystem.fingerprint_path(lake.spark, path) != file.origin.lake_stamp:
                raise RuntimeError(
                    f"{path} is not as it was loaded; run the daily load first"
                )
            df = lake.spark.read.parquet(path)
            if column in map(str.lower, df.columns):
                sources[name] = df
    return sources


def _backfill_dates(
    draft: Draft,
    column: str,
    dates: set[dt.date | None],
    sources: Mapping[str, DataFrame],
) -> None:
    loaded_files = ledger.read(draft)
    file_names = [
        name
        for name in sources
        if dates & loaded_files[name].unfilled.get(column, set())
    ]
    staging.restage(
        draft,
        dates,
        {name: _filter_by_dates(sources[name], dates) for name in file_names},
    )
    if draft.is_stored(FACT_TRIPS):
        models.refresh_fact(
            draft,
            dates
            & AffectedDates.by(loaded_files[name] for name in file_names).fact_dates,
        )
    for name in file_names:
        loaded_files[name].unfilled[column] -= dates
    ledger.write(draft, loaded_files)


def _filter_by_dates(df: DataFrame, dates: Dates) -> DataFrame:
    """Filter rows by pickup date. Unlike the date list, the range is pushed down to Parquet."""
    trips = df.withColumn("pickup_date", trip.pickup_date())
    if None not in dates:
        trips = trips.filter(
            f"pickup_date BETWEEN DATE '{min(dates)}' AND DATE '{max(dates)}'"
        )
    return trips.filter(SOURCED_TRIPS.on_dates(dates))
