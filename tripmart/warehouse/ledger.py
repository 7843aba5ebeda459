"""Metadata for each source file loaded into the warehouse.

The ledger is committed with every snapshot, so it is always consistent with the tables. It records
which dates each file covers, so they can be looked up without scanning trip data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from tripmart.sources.snapshots import Draft, Snapshot
from tripmart.sources.table import Dates

_FILES_METADATA_KEY = "files"


@dataclass(frozen=True)
class SourceFileInfo:
    """Monthly file metadata from the daily load. Stamps are fingerprints that change on rewrite."""

    month: str
    rows: int
    digest: str
    source_stamp: str
    lake_stamp: str | None


@dataclass
class LoadedFile:
    """A ledger entry with the pickup dates of a file's staged trips and of its valid trips.

    `unfilled` maps each column added after the file was loaded to the dates that still need a
    backfill. `origin` is None for files that were not loaded through the lake.
    """

    dates: set[dt.date | None] = field(default_factory=set)
    fact_dates: set[dt.date | None] = field(default_factory=set)
    unfilled: dict[str, set[dt.date | None]] = field(default_factory=dict)
    origin: SourceFileInfo | None = None


def read(snapshot: Snapshot) -> dict[str, LoadedFile]:
    """Return a snapshot's ledger entries, keyed by the `source_file` value of their staged rows."""
    return {
        name: LoadedFile(
            _parse_dates(entry["dates"]),
            _parse_dates(entry["fact_dates"]),
            {
                column: _parse_dates(dates)
                for column, dates in entry["unfilled"].items()
            },
            entry["origin"] and SourceFileInfo(**entry["origin"]),
        )
        for name, entry in snapshot.notes.get(_FILES_METADATA_KEY, {}).items()
    }


def write(draft: Draft, files: Mapping[str, LoadedFile]) -> None:
    """Replace the draft's ledger entries with `files`."""
    draft.notes[_FILES_METADATA_KEY] = {
        name: {
            "dates": _serialize_dates(file.dates),
            "fact_dates": _serialize_dates(file.fact_dates),
            "unfilled": {
                column: _serialize_dates(dates)
                for column, dates in file.unfilled.items()
                if dates
            },
            "origin": file.origin and asdict(file.origin),
        }
        for name, file in files.items()
    }


def _serialize_dates(dates: Dates) -> list[str | None]:
    return sorted((date and date.isoformat() for date in dates), key=str)


def _parse_dates(iso_dates: list[str | None]) -> set[dt.date | None]:
    return {iso_date and dt.date.fromisoformat(iso_date) for iso_date in iso_dates}
