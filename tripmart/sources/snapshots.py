"""Versioned tables with snapshot isolation and atomic multi-table commits.

Every write goes to a new, immutable Parquet folder. A version is a small manifest that lists each
table's folders by date partition. A job writes each affected partition once, invisibly to readers,
then publishes all of its changes atomically by adding a manifest. An interrupted job has no visible
effect, and older versions remain readable. Tables that contain the same rows can reference the same
folders.
"""

from __future__ import annotations

import copy
import datetime as dt
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.frames import (
    empty_frame,
    batch_by_size,
    join_null_safe,
    run_concurrently,
    union_all,
)
from tripmart.schema import to_ddl, quoted
from tripmart.sources import filesystem
from tripmart.sources.database import Database
from tripmart.sources.table import MAX_RECORDS_PER_FILE, Dates, Table

# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Placeholder partition name for unpartitioned tables.
_UNPARTITIONED = ""

# Write folders use partition-style names, so one scan can read partitions from multiple writes.
WRITE_COLUMN = "write_id"

# Compact a table after this many appends, since each adds folders that every reader must list.
MOST_APPENDS = 32

# Target Parquet bytes per scan task. Sorting or counting the rows takes ten times as much memory.
TASK_BYTES = 32 << 20

# Spark's default `spark.sql.files.openCostInBytes`, used when assigning files to tasks.
_FILE_OPEN_COST_BYTES = 4 << 20

# More scans would slow planning. Beyond this, tasks grow up to `spark.sql.files.maxPartitionBytes`.
_MAX_SCANS = 64

# Enough to keep the cores busy while one write finishes. Each write may hold its own broadcast.
_MAX_CONCURRENT_WRITES = 3


class WriteBatch(NamedTuple):
    """Rows for a single write; see `Table.laid_out`. Missing columns are filled with nulls.

    `label` tags the write so that other tables can reference it through `Draft.share`.
    """

    rows: DataFrame
    is_grouped: bool = False
    label: str = ""


class ConflictError(RuntimeError):
    """Raised when another job has committed since the draft's base version."""


class Warehouse:
    """Versioned tables under a database location, either date-partitioned or unpartitioned."""

    def __init__(self, database: Database):
        self.spark = database.spark
        self.location = f"{database.location}/versioned"
        self._sizes: dict[str, tuple[int, int]] = {}

    def versions(self) -> range:
        """Return all committed version numbers, starting at 1."""
        manifests = filesystem.list_names(
            self.spark, f"{self.location}/_versions", "*.json"
        )
        return range(
            1, int(manifests[-1].removesuffix(".json")) + 1 if manifests else 1
        )

    def at(self, version: int) -> Snapshot:
        """Return the snapshot as of `version`. Version 0 has no tables."""
        if version == 0:
            return Snapshot(
                self, {"version": 0, "reason": "", "tables": {}, "notes": {}}
            )
        if (
            content := filesystem.read_metadata(self.spark, self.note_path(version))
        ) is None:
            raise LookupError(f"The warehouse has no version {version}")
        return Snapshot(self, content)

    def current(self) -> Snapshot:
        """Return the latest snapshot. Use a single snapshot per report for consistent reads."""
        return self.at(len(self.versions()))

    def draft(self) -> Draft:
        """Start a draft of the next version from the latest snapshot."""
        return self.current().draft()

    def unused_folders(self, retained_versions: Iterable[int]) -> list[str]:
        """List the folders not referenced by the latest version or any retained version.

        These are overwritten partitions and output from interrupted or rejected jobs. They are not
        deleted here; the storage owner can remove them while no job is writing.
        """
        snapshots = [self.current(), *map(self.at, retained_versions)]
        referenced = {
            folder for snapshot in snapshots for folder in snapshot.all_folders()
        }
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        candidates = []
        for table_folder in self._inside(self.location, "[!_]*"):
            for write in self._inside(table_folder, f"{WRITE_COLUMN}=*"):
                candidates += (
                    self._inside(write, "*=*")
                    if write in referenced_parents
                    else [write]
                )
        return [folder for folder in candidates if folder not in referenced]

    def folder(self, table: Table) -> str:
        """Return the table's root folder, which holds its writes across all versions."""
        return f"{self.location}/{table.name}"

    def note_path(self, version: int) -> str:
        return f"{self.location}/_versions/{version:010d}.json"

    def in_scans(self, folders: Sequence[str]) -> list[Sequence[str]]:
        """Group folders into scans so that each task reads at most about `TASK_BYTES`.

        Spark splits a single scan across the cores, so task size and memory use would otherwise
        grow with the table. Folders are immutable, so their sizes are cached.
        """
        if len(folders) == 1:
            return [folders]
        uncached = [folder for folder in folders if folder not in self._sizes]
        self._sizes.update(filesystem.sizes(self.spark, uncached))
        sizes = {folder: self._sizes[folder] for folder in folders}
        if sum(size for size, _ in sizes.values()) <= TASK_BYTES:
            return [folders]
        costs = {
            folder: size + num_files * _FILE_OPEN_COST_BYTES
            for folder, (size, num_files) in sizes.items()
        }
        target_scan_bytes = TASK_BYTES * self.spark.sparkContext.defaultParallelism
        return batch_by_size(
            costs, max(target_scan_bytes, sum(costs.values()) / _MAX_SCANS)
        )

    def _inside(self, folder: str, pattern: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in filesystem.list_names(self.spark, folder, pattern)
        ]


class Snapshot:
    """A view of all tables at one version, unaffected by later commits.

    `notes` holds job metadata stored alongside the tables, such as the files loaded so far.
    """

    def __init__(self, warehouse: Warehouse, content: dict[str, Any]):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.content = content
        self.version: int = content["version"]
        self.reason: str = content["reason"]
        self.notes: dict[str, Any] = content["notes"]
        self._tables: dict[str, dict] = content["tables"]

    def draft(self) -> Draft:
        """Start a draft that can be committed only while this snapshot is the latest version."""
        return Draft(self.warehouse, copy.deepcopy(self.content))

    def is_stored(self, table: Table) -> bool:
        return table.name in self._tables

    def declared(self, table: Table) -> Table:
        """Return the table definition merged with the schema stored in this version."""
        return table.with_columns(**self._tables.get(table.name, {}).get("columns", {}))

    def dates(self, table: Table) -> set[dt.date | None]:
        """Return the dates of all non-empty partitions, using only the manifest."""
        return set(map(_parse_partition_date, self._writes(table)))

    def changed_dates(self, table: Table, since: Snapshot) -> set[dt.date | None]:
        """Return the dates added, overwritten or removed after `since`, using only manifests."""
        new = self._writes(table)
        old = since._writes(table)
        return {
            _parse_partition_date(part)
            for part in new | old
            if new.get(part) != old.get(part)
        }

    def read(self, table: Table, dates: Dates | None = None) -> DataFrame:
        """Read the given date partitions (default: all). Pruned partitions are never listed.

        A missing table reads as empty, and columns missing from a file read as null.
        """
        return self._scan(table, self.folders(table, dates))

    def read_unshared(self, table: Table, other: Snapshot) -> DataFrame:
        """Read only the table's folders that the `other` snapshot does not reference."""
        shared = set(other.folders(table))
        return self._scan(
            table, [folder for folder in self.folders(table) if folder not in shared]
        )

    def create_views(self) -> None:
        """Register each table in this version as a temporary SQL view with the same name."""
        for table in self.tables():
            self.read(table).createOrReplaceTempView(table.name)

    def folders(self, table: Table, dates: Dates | None = None) -> list[str]:
        """Return the table's data folders for the given date partitions (default: all)."""
        selected = (
            None if dates is None else {_partition_name(table, date) for date in dates}
        )
        return [
            f"{self._write_folder(table, write)}/{part}".rstrip("/")
            for part, writes in sorted(self._writes(table).items())
            if selected is None or part in selected
            for write in writes
        ]

    def all_folders(self) -> list[str]:
        return [folder for table in self.tables() for folder in self.folders(table)]

    def tables(self) -> list[Table]:
        """Return this version's table definitions, inferring partitioning from folder names."""
        tables = []
        for name, entry in self._tables.items():
            part_cols = {
                part.partition("=")[0]
                for part in entry["writes"]
                if part != _UNPARTITIONED
            }
            tables.append(
                Table(name, "", entry["columns"], partition_by=tuple(part_cols))
            )
        return tables

    def writes_by_date(self, table: Table) -> list[tuple[str, dt.date | None]]:
        """Return (write ID, date) for each data folder. Dates are None for unpartitioned tables."""
        return [
            (write, None if part == _UNPARTITIONED else _parse_partition_date(part))
            for part, writes in sorted(self._writes(table).items())
            for write in writes
        ]

    def labelled_dates(self, table: Table) -> set[dt.date | None]:
        """Return the dates of the partitions in which every write has a label."""
        return {
            _parse_partition_date(part)
            for part, writes in self._writes(table).items()
            if all(map(_parse_write_label, writes))
        }

    def _scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_frame(self.spark, table.columns)
        folders_by_base_path = defaultdict(list)
        for folder in folders:
            folders_by_base_path[folder.rpartition(f"/{WRITE_COLUMN}=")[0]].append(
                folder
            )
        schema = to_ddl({**table.columns, WRITE_COLUMN: "string"})
        scans = (
            self.spark.read.schema(schema).option("basePath", base_path).parquet(*batch)
            for base_path, data_folders in folders_by_base_path.items()
            for batch in self.warehouse.in_scans(data_folders)
        )
        return union_all(scans).selectExpr(*map(quoted, table.columns))

    def _writes(self, table: Table) -> dict[str, list[str]]:
        """Map each partition's folder name to the IDs of the writes that hold its rows."""
        return self._tables.get(table.name, {}).get("writes", {})

    def _write_folder(self, table: Table, write: str) -> str:
        """Resolve a write ID to its folder. Shared writes have IDs of the form `table/write`."""
        owner, _, write_id = write.rpartition("/")
        return (
            f"{self.warehouse.location}/{owner or table.name}/{WRITE_COLUMN}={write_id}"
        )


class Draft(Snapshot):
    """An uncommitted version. It reads its own writes, which are invisible to other readers.

    Different tables may be written concurrently.
    """

    def create(self, *tables: Table) -> None:
        """Create each table if it does not exist, and add missing columns to existing tables."""
        for table in tables:
            self._point(table, self._writes(table))

    def replace(self, table: Table, df: DataFrame, is_grouped: bool = False) -> None:
        """Overwrite the whole table with `df`. See `Table.laid_out` for `is_grouped`."""
        self._point(table, self._write(table, df, is_grouped))

    def replace_dates(
        self, table: Table, dates: Dates, df: DataFrame, is_grouped: bool = False
    ) -> None:
        """Overwrite the given date partitions with `df`, dropping those with no new rows.

        `df` may be derived from the table itself. Other partitions are left untouched.
        """
        if dates:
            self._point_dates(table, dates, [self._write(table, df, is_grouped)])

    def replace_pieces(
        self, table: Table, dates: Dates, batches: Iterable[WriteBatch]
    ) -> None:
        """Overwrite the given date partitions with the combined rows of all batches.

        Each batch is written separately, so those already grouped by date can skip the shuffle.
        """

        def write_batch(batch: WriteBatch) -> dict[str, list[str]]:
            nulls = {
                name: F.lit(None) for name in table.columns.keys() - batch.rows.columns
            }
            return self._write(
                table, batch.rows.withColumns(nulls), batch.is_grouped, batch.label
            )

        if dates:
            tasks = (partial(write_batch, batch) for batch in batches)
            self._point_dates(
                table,
                dates,
                run_concurrently(self.spark, tasks, _MAX_CONCURRENT_WRITES),
            )

    def share(
        self, table: Table, dates: Dates, source_table: Table, label: str
    ) -> None:
        """Add the source table's writes with `label` to these partitions, without copying data.

        Later changes to the source table do not affect the shared rows.
        """
        target_writes = dict(self._writes(table))
        source_writes = self._writes(source_table)
        for part in (_partition_name(table, date) for date in dates):
            if ids := [
                write
                for write in source_writes.get(part, [])
                if _parse_write_label(write) == label
            ]:
                target_writes[part] = target_writes.get(part, []) + [
                    f"{source_table.name}/{write}" for write in ids
                ]
        self._point(table, target_writes)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append `df`, compacting the table if any partition has reached `MOST_APPENDS` writes."""
        if any(len(writes) >= MOST_APPENDS for writes in self._writes(table).values()):
            full_table = self.declared(table)
            merged_df = self.read(full_table).unionByName(
                table.typed(df), allowMissingColumns=True
            )
            return self.replace(full_table, merged_df)
        existing = self._writes(table)
        new_writes = self._write(table, df, is_grouped=False)
        updated = {
            part: existing.get(part, []) + writes for part, writes in new_writes.items()
        }
        self._point(table, existing | updated)

    def insert_missing(self, table: Table, df: DataFrame, key: Sequence[str]) -> None:
        """Insert rows whose key is not in the table. Idempotent: a rerun adds no rows or files."""
        self.create(table)
        missing_df = join_null_safe(df, self.read(table).select(*key), key, "left_anti")
        if not missing_df.isEmpty():
            self.append(table, missing_df)

    def revert(self, to: Snapshot, keep: Iterable[Table] = ()) -> None:
        """Restore a snapshot's metadata and tables, except those in `keep`. No data is copied."""
        retained = {
            table.name: self._tables[table.name]
            for table in keep
            if self.is_stored(table)
        }
        for current, restored in (
            (self._tables, to._tables | retained),
            (self.notes, to.notes),
        ):
            current.clear()
            current.update(copy.deepcopy(restored))

    def commit(self, reason: str) -> Snapshot:
        """Atomically commit the draft as the latest version. A no-op if nothing has changed."""
        base = self.warehouse.at(self.version)
        if self.content == base.content:
            return base
        version = self.version + 1
        content = self.content | {"version": version, "reason": reason}
        if not filesystem.create_metadata(
            self.spark, self.warehouse.note_path(version), content
        ):
            raise ConflictError(f"Version {version} exists already; run the job again")
        return self.warehouse.at(version)

    def _write(
        self, table: Table, df: DataFrame, is_grouped: bool, label: str = ""
    ) -> dict[str, list[str]]:
        write_id = f"{label}-{uuid.uuid4().hex}" if label else uuid.uuid4().hex
        folder = self._write_folder(table, write_id)
        writer = table.laid_out(df, is_grouped).write.option(
            "maxRecordsPerFile", MAX_RECORDS_PER_FILE
        )
        writer.parquet(folder, partitionBy=list(table.partition_by))
        if not table.partition_by:
            return {_UNPARTITIONED: [write_id]}
        return {
            part: [write_id]
            for part in filesystem.list_names(self.spark, folder, "*=*")
        }

    def _point_dates(
        self, table: Table, dates: Dates, new_writes: Iterable[dict[str, list[str]]]
    ) -> None:
        replaced = {_partition_name(table, date) for date in dates}
        updated = {
            part: ids
            for part, ids in self._writes(table).items()
            if part not in replaced
        }
        for writes in new_writes:
            if unexpected := writes.keys() - replaced:
                raise ValueError(
                    f"{table.name} was given rows of other dates: {sorted(unexpected)}"
                )
            updated |= {
                part: updated.get(part, []) + ids for part, ids in writes.items()
            }
        self._point(table, updated)

    def _point(self, table: Table, writes: dict[str, list[str]]) -> None:
        self._tables[table.name] = {
            "columns": dict(self.declared(table).columns),
            "writes": writes,
        }


def _partition_name(table: Table, date: dt.date | None) -> str:
    (column,) = table.partition_by
    return f"{column}={date or _NULL_PARTITION}"


def _parse_write_label(write: str) -> str:
    return write.rpartition("-")[0]


def _parse_partition_date(partition: str) -> dt.date | None:
    value = partition.partition("=")[2]
    return None if value == _NULL_PARTITION else dt.date.fromisoformat(value)
