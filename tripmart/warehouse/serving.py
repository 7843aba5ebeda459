"""Publish a snapshot to the catalog so dashboards and other SQL clients can query tables by name.

No data is copied. Each table's directories are registered as partitions of an immutable external
backing table, named after their digest. A view with the original table name is then repointed to
it, so each table switches atomically for readers and date filters still prune partitions.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import replace

from tripmart.schema import quoted
from tripmart.sources import filesystem
from tripmart.sources.database import Database
from tripmart.sources.snapshots import WRITE_COLUMN, Snapshot
from tripmart.sources.table import Table

_DIGEST_DIGITS = 16
_BACKING_TABLE_PATTERN = re.compile(rf"(?P<table>.+)__[0-9a-f]{{{_DIGEST_DIGITS}}}")


def serve(snapshot: Snapshot, target: Database) -> list[str]:
    """Point the target database's views at a snapshot and return the names of those that changed.

    The target must not contain tables with the same names as the views. Views are updated one at a
    time, after all backing tables are registered; reports that need cross-table consistency should
    read a snapshot instead. Serving an older snapshot rolls back to it and drops the views of
    tables it does not contain. If interrupted, every view still exposes a complete table, and
    rerunning finishes the update.
    """
    table_pairs = [
        (table, _backing_table(snapshot, table)) for table in snapshot.tables()
    ]
    stale = [
        (table, backing)
        for table, backing in table_pairs
        if not _view_references(target, table, backing)
    ]
    for table, backing in stale:
        _register(snapshot, table, backing, target)
    for table, backing in stale:
        target.spark.sql(f"""
            {"ALTER" if _table_exists(target, table) else "CREATE"} VIEW {target.full_name(table)}
            AS SELECT {", ".join(map(quoted, table.columns))} FROM {target.full_name(backing)}
        """)
    _drop_stale_backing_tables(
        target, {table.name: backing.name for table, backing in table_pairs}
    )
    return sorted(table.name for table, _ in stale)


def _backing_table(snapshot: Snapshot, table: Table) -> Table:
    hash_input = repr((sorted(table.columns.items()), snapshot.folders(table)))
    name = f"{table.name}__{hashlib.sha256(hash_input.encode()).hexdigest()[:_DIGEST_DIGITS]}"
    return replace(
        table.with_columns(**{WRITE_COLUMN: "string"}),
        name=name,
        description=f"The files behind the view {table.name}. Never write to it",
        partition_by=(WRITE_COLUMN, *table.partition_by),
    )


def _register(
    snapshot: Snapshot, table: Table, backing: Table, target: Database
) -> None:
    target.register(backing, snapshot.warehouse.folder(table))
    clauses = []
    for (write_id, date), folder in zip(
        snapshot.writes_by_date(table), snapshot.folders(table)
    ):
        values = zip(
            backing.partition_by, (f"'{write_id}'", f"'{date}'" if date else "null")
        )
        partition_spec = ", ".join(
            f"{quoted(column)} = {value}" for column, value in values
        )
        clauses.append(f"PARTITION ({partition_spec})")
        if not folder.startswith(f"{snapshot.warehouse.folder(table)}/"):
            location = re.sub(
                r"['\\]", r"\\\g<0>", filesystem.qualify_path(target.spark, folder)
            )
            clauses.append(f"LOCATION '{location}'")
    if clauses:
        partitions_sql = " ".join(clauses)
        target.spark.sql(
            f"ALTER TABLE {target.full_name(backing)} ADD IF NOT EXISTS {partitions_sql}"
        )


def _table_exists(target: Database, table: Table) -> bool:
    return target.spark.catalog.tableExists(target.full_name(table))


def _view_references(target: Database, table: Table, backing: Table) -> bool:
    if not _table_exists(target, table):
        return False
    return (
        backing.name
        in target.spark.sql(f"SHOW CREATE TABLE {target.full_name(table)}").first()[0]
    )


def _drop_stale_backing_tables(
    target: Database, backing_by_view: dict[str, str]
) -> None:
    """Drop stale backing tables and obsolete views. The tables are external, so files remain."""
    database = quoted(target.name)
    for row in target.spark.sql(f"SHOW TABLES IN {database}").collect():
        match = _BACKING_TABLE_PATTERN.fullmatch(row.tableName)
        if (
            match
            and not row.isTemporary
            and row.tableName not in backing_by_view.values()
        ):
            if match["table"] not in backing_by_view:
                target.spark.sql(
                    f"DROP VIEW IF EXISTS {database}.{quoted(match['table'])}"
                )
            target.spark.sql(f"DROP TABLE {database}.{quoted(row.tableName)}")
