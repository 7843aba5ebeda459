"""Apply file loads and corrections to a draft's staged trips.

The staged table always contains the trips from the files in the ledger, minus those matched by a
correction, plus the rows inserted by corrections. Each row records its source file or correction,
so either can be replaced without rereading other sources, and load order does not matter.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import trip
from tripmart.functions.rules import has_non_negative_fare, is_valid
from tripmart.operators.frames import cut_lineage, run_concurrently, union_all
from tripmart.plans import corrections
from tripmart.schema import TRIP_COLUMNS, TRIP_KEY, declared
from tripmart.sources.snapshots import Draft, WriteBatch, Snapshot
from tripmart.sources.table import Dates, Table
from tripmart.warehouse import ledger
from tripmart.warehouse.ledger import LoadedFile
from tripmart.warehouse.matching import CorrectionJoin

# Each staged row has either a source file name or the ID of the correction that inserted it.
SOURCED_TRIPS = corrections.CORRECTED_TRIPS.with_columns(source_file="string")

WINNING_CORRECTIONS = Table(
    "winning_corrections",
    "The latest correction of each trip name, deletes included",
    corrections.CHANGE_COLUMNS,
    partition_by=("pickup_date",),
    cluster_by=TRIP_KEY,
)

# Source file rows and correction rows are written separately so history can share the former.
FILED, _CORRECTED = "filed", "corrected"

_EXCLUDE_CORRECTED_TRIPS = CorrectionJoin(
    WINNING_CORRECTIONS, lambda df: df.select(*TRIP_KEY), "left_anti"
)


class AffectedDates(NamedTuple):
    """The staged date partitions a change rewrote, and the subset where it affected valid trips.

    If `is_correction` is true, only trips matched by a winning correction have changed.
    """

    dates: set[dt.date | None]
    fact_dates: set[dt.date | None]
    is_correction: bool = False

    @classmethod
    def by(cls, files: Iterable[LoadedFile]) -> AffectedDates:
        affected = cls(set(), set())
        for file in files:
            affected.dates.update(file.dates)
            affected.fact_dates.update(file.fact_dates)
        return affected


def get_extra_columns(snapshot: Snapshot) -> dict[str, str]:
    """Return the trip columns this warehouse declares beyond the standard 18."""
    columns = snapshot.declared(SOURCED_TRIPS).columns
    return {
        name: dtype
        for name, dtype in columns.items()
        if name not in SOURCED_TRIPS.columns
    }


def stage_files(
    draft: Draft, files: Mapping[str, DataFrame], withdrawn: Iterable[str] = ()
) -> AffectedDates:
    """Conform and stage `files`, replacing any with the same name, and remove `withdrawn` files.

    Only the date partitions covered by the new or previous versions of these files are rewritten.
    """
    entries = ledger.read(draft)
    removed_entries = [
        entries.pop(name) for name in {*files, *withdrawn} if name in entries
    ]
    new_entries = _build_ledger_entries(draft, files)
    affected = AffectedDates.by([*removed_entries, *new_entries.values()])
    ledger.write(draft, entries | new_entries)
    restage(draft, affected.dates, files)
    return affected


def stage_corrections(draft: Draft, delivered: DataFrame) -> AffectedDates:
    """Merge valid corrections into the staged trips and quarantine invalid ones.

    Only date partitions where a trip key's latest correction changes are rewritten. Stored
    corrections are read only for the dates in the delivery.
    """
    merge = partial(stage_changes, draft, corrections.get_valid_corrections(delivered))
    affected, _ = run_concurrently(
        draft.spark, (merge, partial(quarantine, draft, delivered))
    )
    return affected


def stage_changes(draft: Draft, changes: DataFrame) -> AffectedDates:
    """Merge already validated corrections that follow the `CHANGE_COLUMNS` schema."""
    latest_df = cut_lineage(corrections.latest_per_trip(changes))
    dates = upsert_best_corrections(
        draft, WINNING_CORRECTIONS, latest_df, corrections.latest_per_trip
    )
    restage(draft, dates, {})
    return AffectedDates(dates, dates, is_correction=True)


def restage(draft: Draft, dates: Dates, files: Mapping[str, DataFrame]) -> None:
    """Rewrite the given date partitions from `files` and the stored rows of all other sources.

    All rows in `files` must fall on these dates. Partitions that no other file covers are not
    read, and the stored trips are not shuffled.
    """
    if not dates:
        return
    table = draft.declared(SOURCED_TRIPS)
    file_batches = filed_pieces(draft, table, dates, files, _EXCLUDE_CORRECTED_TRIPS)
    batches = [batch._replace(label=FILED) for batch in file_batches]
    if draft.folders(WINNING_CORRECTIONS, dates):
        batches.append(
            WriteBatch(
                get_corrected_rows(draft, dates), is_grouped=True, label=_CORRECTED
            )
        )
    draft.replace_pieces(table, dates, batches)


def get_corrected_rows(snapshot: Snapshot, dates: Dates) -> DataFrame:
    """Return the staged rows inserted by the winning corrections on the given dates."""
    latest_df = snapshot.read(WINNING_CORRECTIONS, dates)
    return corrections.CORRECTED_TRIPS.typed(
        latest_df.filter(corrections.inserts_row())
    )


def filed_pieces(
    draft: Draft,
    table: Table,
    dates: Dates,
    files: Mapping[str, DataFrame],
    match: CorrectionJoin,
) -> list[WriteBatch]:
    """Build write batches from `files` and other ledger files' stored trips, joined via `match`."""
    other_files = {
        name: file
        for name, file in ledger.read(draft).items()
        if name not in files and not file.dates.isdisjoint(dates)
    }

    def read_retained_trips(batch_dates: Dates) -> DataFrame:
        return draft.read(table, batch_dates).filter(
            F.col("source_file").isin(list(other_files))
        )

    batches = match.stored(
        draft,
        AffectedDates.by(other_files.values()).dates.intersection(dates),
        read_retained_trips,
    )
    if not files:
        return batches
    incoming_df = union_all(
        table.typed(_build_staged_rows(draft, *item)) for item in files.items()
    )
    return [match.arrived(draft, dates, incoming_df), *batches]


def upsert_best_corrections(
    draft: Draft,
    table: Table,
    changes: DataFrame,
    deduplicate: Callable[[DataFrame], DataFrame],
) -> set[dt.date | None]:
    """Upsert corrections, deduplicating against stored rows, and return the dates that changed."""
    row_counts = dict(changes.groupBy("pickup_date").count().collect())
    if draft.folders(table, row_counts):
        stored_df = draft.read(table, row_counts)
        changes = cut_lineage(deduplicate(stored_df.unionByName(changes)))
        dates = table.dates_in(
            changes.join(stored_df, list(corrections.CORRECTION_KEY), "left_anti")
        )
        changes = changes.filter(table.on_dates(dates))
        row_counts = dict(changes.groupBy("pickup_date").count().collect())
    draft.replace_dates(
        table,
        row_counts,
        table.in_ranges(changes, row_counts.values()),
        is_grouped=True,
    )
    return set(row_counts)


def quarantine(draft: Draft, delivered: DataFrame) -> None:
    """Quarantine a delivery's invalid corrections, storing each only once even if redelivered."""
    rejected_df = corrections.get_rejected_corrections(delivered)
    draft.insert_missing(
        corrections.REJECTED_CORRECTIONS, rejected_df, ["correction_id"]
    )


def _build_staged_rows(draft: Draft, name: str, df: DataFrame) -> DataFrame:
    staged_df = declared(df, columns=TRIP_COLUMNS | get_extra_columns(draft)).filter(
        has_non_negative_fare()
    )
    lineage_columns = F.lit(name).alias("source_file"), F.lit(None).alias(
        "correction_id"
    )
    return staged_df.select("*", trip.pickup_date(), *lineage_columns)


def _build_ledger_entries(
    draft: Draft, files: Mapping[str, DataFrame]
) -> dict[str, LoadedFile]:
    """Build ledger entries for `files`, collecting one row per file and date to the driver."""
    entries = {name: LoadedFile() for name in files}
    if files:
        staged_df = union_all(
            _build_staged_rows(draft, *item) for item in files.items()
        )
        file_dates_df = staged_df.groupBy("source_file", "pickup_date").agg(
            F.bool_or(is_valid())
        )
        for name, date, has_valid_trips in file_dates_df.collect():
            entries[name].dates.add(date)
            if has_valid_trips:
                entries[name].fact_dates.add(date)
    return entries
