"""Table storage: Parquet directories with a declared layout, registered in a catalog database."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.frames import join_null_safe
from tripmart.schema import to_ddl, quoted
from tripmart.sources import filesystem
from tripmart.sources.journal import Journal
from tripmart.sources.table import MAX_RECORDS_PER_FILE, Dates, Table

# A full replace must clear every partition; an insert overwrites only the partitions it writes.
_REPLACE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "maxRecordsPerFile": MAX_RECORDS_PER_FILE,
}
_INSERT_OPTIONS = {
    "partitionOverwriteMode": "dynamic",
    "maxRecordsPerFile": MAX_RECORDS_PER_FILE,
}

# Marker file containing the table version, written last to commit a table directory.
_COMPLETION_MARKER = "_COMPLETE"
_ALTERNATE_SUFFIX = ".alternate"


class Database:
    """A catalog database that stores each table in a directory of the same name.

    Full replacements alternate between that directory and a sibling. The committed directory
    with the higher version is the active one, so an interrupted job leaves the table intact.

    The filesystem is the source of truth: a table written by another application is registered
    on first use, so jobs behave the same with a metastore and with Spark's in-memory catalog.
    Each table must have only one writer at a time.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        location_clause = (
            f"LOCATION {_sql_string_literal(filesystem.qualify_path(spark, location))}"
            if location
            else ""
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name)} {location_clause}")
        self.spark = spark
        self.name = name
        self.location = spark.catalog.getDatabase(quoted(name)).locationUri.rstrip("/")
        self._attached: dict[str, str] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Database:
        """Create an empty database for a one-off run in the cluster's shared directory."""
        return cls(
            spark,
            f"tripmart_{uuid.uuid4().hex}",
            filesystem.create_scratch_folder(spark),
        )

    def full_name(self, table: Table) -> str:
        return f"{quoted(self.name)}.{quoted(table.name)}"

    def folder(self, table: Table) -> str:
        """Return the path of the table's active directory."""
        return max(self._versions(table), default=(0, self._folders(table)[0]))[1]

    def is_stored(self, table: Table) -> bool:
        """Return whether the table exists. An interrupted initial write does not count."""
        return bool(self._versions(table))

    def read(self, table: Table) -> DataFrame:
        """Read the table's current data through the catalog, with columns in declared order."""
        if self.is_stored(table):
            self._attach(table)
        self.spark.catalog.refreshTable(self.full_name(table))
        return self.spark.table(self.full_name(table)).selectExpr(
            *map(quoted, table.columns)
        )

    def create(self, *tables: Table) -> None:
        """Create each table as an empty table if it does not exist."""
        for table in tables:
            if self.is_stored(table):
                continue
            if filesystem.exists(self.spark, self.folder(table)):
                raise RuntimeError(
                    f"{table.name} is incomplete: rerun the job that replaces it"
                )
            filesystem.write_note(
                self.spark, f"{self.folder(table)}/{_COMPLETION_MARKER}", 0
            )
            self.register(table, self.folder(table))
            self._attached[table.name] = self.folder(table)

    def replace(self, table: Table, df: DataFrame, is_grouped: bool = False) -> None:
        """Overwrite the entire table with `df`; see `Table.laid_out`."""
        self.recover(table)
        version, active_path = max(self._versions(table), default=(0, None))
        target_path = next(path for path in self._folders(table) if path != active_path)
        writer = table.laid_out(df, is_grouped).write.options(**_REPLACE_OPTIONS)
        writer.parquet(target_path, "overwrite", list(table.partition_by))
        self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name(table)}")
        filesystem.write_note(
            self.spark, f"{target_path}/{_COMPLETION_MARKER}", version + 1
        )
        self._attach(table)

    def append(self, table: Table, df: DataFrame, is_grouped: bool = False) -> None:
        """Append `df` to the table as new files; see `Table.laid_out`."""
        self._insert(table, df, overwrite=False, is_grouped=is_grouped)

    def insert_missing(self, table: Table, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert only the rows whose key is not already in the table, so reruns are idempotent."""
        self.create(table)
        self.append(
            table, join_null_safe(df, self.read(table).select(*keys), keys, "left_anti")
        )

    def overwrite_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, leaving all others unchanged."""
        self._insert(table, df, overwrite=True)

    def replace_dates(self, table: Table, dates: Dates, df: DataFrame) -> None:
        """Overwrite the given date partitions with `df`, dropping those it has no rows for.

        `df` must be derived from other tables. Use `rewrite_dates` if it reads from this one.
        """
        empty_dates = set(dates) - table.dates_in(df)
        self.overwrite_partitions(table, df)
        for date in empty_dates:
            self._remove_date(table, date)

    def rewrite_dates(
        self,
        table: Table,
        dates: Dates,
        transform: Callable[[DataFrame], DataFrame],
        change_id: str | None = None,
    ) -> None:
        """Rewrite the given date partitions by applying `transform`, with crash recovery.

        Overwriting a partition with rows derived from it could lose data if the job fails
        mid-write. The new rows are therefore staged in a write-ahead journal that `recover` can
        replay. The rewrite is skipped if `change_id` matches the last applied change.
        """
        self.recover(table)
        journal = self._journal(table)
        change_id = change_id or uuid.uuid4().hex
        if not dates or change_id == journal.last_applied():
            return
        updated_df = table.typed(
            transform(self.read(table).filter(table.on_dates(dates)))
        )
        with filesystem.working_folder(self.spark, journal.folder) as staging_path:
            updated_df.write.parquet(staging_path, "append")
            journal.record(change_id, dates, staging_path)
            self.recover(table)

    def recover(self, table: Table) -> None:
        """Replay a journaled `rewrite_dates` change that may not have been fully applied."""
        journal = self._journal(table)
        if pending := journal.pending():
            self.replace_dates(*pending)
            journal.settle()

    def register(self, table: Table, path: str) -> None:
        """Register `path` as an external table unless already registered. No files are copied."""
        columns_ddl = ", ".join(
            f"{quoted(name)} {dtype}"
            + (
                f" COMMENT {_sql_string_literal(table.notes[name])}"
                if name in table.notes
                else ""
            )
            for name, dtype in table.columns.items()
        )
        partition_columns = ", ".join(map(quoted, table.partition_by))
        options = ", ".join(
            f"{name} '{value}'" for name, value in _INSERT_OPTIONS.items()
        )
        location = filesystem.qualify_path(self.spark, path)
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.full_name(table)} ({columns_ddl})
            USING parquet OPTIONS ({options})
            {f"PARTITIONED BY ({partition_columns})" if partition_columns else ""}
            LOCATION {_sql_string_literal(location)} COMMENT {_sql_string_literal(table.description)}
        """)

    def add_columns(self, table: Table) -> None:
        """Add newly declared columns to the table's catalog schema. Data files are not modified."""
        name = self.full_name(table)
        existing_columns = self.spark.table(name).columns
        if new_columns := {
            column: dtype
            for column, dtype in table.columns.items()
            if column not in existing_columns
        }:
            self.spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({to_ddl(new_columns)})")

    def _attach(self, table: Table) -> None:
        name = self.full_name(table)
        path = self.folder(table)
        is_registered = self.spark.catalog.tableExists(name)
        is_path_verified = self._attached.get(table.name) == path
        if is_registered and not is_path_verified and self._is_outdated(name, path):
            self.spark.sql(f"DROP TABLE {name}")
            is_registered = False
        self._attached[table.name] = path
        if not is_registered:
            self.register(table, path)
            if table.partition_by:
                self.spark.catalog.recoverPartitions(name)
        else:
            self.add_columns(table)

    def _is_outdated(self, name: str, path: str) -> bool:
        """Check for a stale catalog location, left when another application replaces the table."""
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
        location = next(
            row.data_type for row in reversed(details) if row.col_name == "Location"
        )
        return location.endswith(_ALTERNATE_SUFFIX) != path.endswith(_ALTERNATE_SUFFIX)

    def _insert(
        self, table: Table, df: DataFrame, overwrite: bool, is_grouped: bool = False
    ) -> None:
        self.create(table)
        self._attach(table)
        name = self.full_name(table)
        # insertInto matches columns by position, and the catalog lists partition columns last.
        catalog_table = replace(table, columns=dict(self.spark.table(name).dtypes))
        null_columns = {
            column: F.lit(None)
            for column in catalog_table.columns
            if column not in table.columns
        }
        catalog_table.laid_out(
            df.withColumns(null_columns), is_grouped
        ).write.insertInto(name, overwrite)

    def _remove_date(self, table: Table, date: dt.date | None) -> None:
        name = self.full_name(table)
        date_column = table.partition_by[0]
        partition_spec = f"PARTITION ({date_column} = {'null' if date is None else _sql_string_literal(str(date))})"
        nulls = ", ".join(
            "null" for column in self.spark.table(name).columns if column != date_column
        )
        # Empty the partition first: dropping it alone would leave its files to be rediscovered.
        self.spark.sql(
            f"INSERT OVERWRITE {name} {partition_spec} SELECT {nulls} WHERE false"
        )
        self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {partition_spec}")

    def _folders(self, table: Table) -> tuple[str, str]:
        return (
            f"{self.location}/{table.name}",
            f"{self.location}/{table.name}{_ALTERNATE_SUFFIX}",
        )

    def _versions(self, table: Table) -> list[tuple[int, str]]:
        """Return (version, path) for each committed directory. A non-integer marker is version 0."""
        versions = []
        for path in self._folders(table):
            if (
                marker := filesystem.read_metadata(
                    self.spark, f"{path}/{_COMPLETION_MARKER}"
                )
            ) is not None:
                versions.append((marker if isinstance(marker, int) else 0, path))
        return versions

    def _journal(self, table: Table) -> Journal:
        return Journal(self.spark, table, f"{self.location}/_journal/{table.name}")


def _sql_string_literal(value: str) -> str:
    """Escape and quote `value` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
