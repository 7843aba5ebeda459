"""Write-ahead log of a table's latest rewrite, used to recover if it is interrupted."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tripmart.schema import to_ddl
from tripmart.sources import filesystem
from tripmart.sources.table import Dates, Table


class Journal:
    """Tracks a change with two marker files: `recorded` once staged, `applied` once written."""

    def __init__(self, spark: SparkSession, table: Table, folder: str):
        self._spark = spark
        self._table = table
        self.folder = folder

    def record(self, change_id: str, dates: Dates, staging_path: str) -> None:
        """Record that `staging_path` holds the full replacement data for these date partitions."""
        entry = {
            "id": change_id,
            "dates": [date and date.isoformat() for date in dates],
            "columns": dict(self._table.columns),
            "copy": staging_path,
        }
        filesystem.write_note(self._spark, f"{self.folder}/recorded", entry)

    def pending(self) -> tuple[Table, Dates, DataFrame] | None:
        """Return the recorded table definition, dates and staged rows of any unapplied change."""
        entry = self._recorded()
        if entry is None or entry["id"] == self.last_applied():
            return None
        table = replace(self._table, columns=entry["columns"])
        dates = [day and dt.date.fromisoformat(day) for day in entry["dates"]]
        return (
            table,
            dates,
            self._spark.read.schema(to_ddl(table.columns)).parquet(entry["copy"]),
        )

    def settle(self) -> None:
        """Mark the recorded change as applied."""
        if entry := self._recorded():
            filesystem.write_note(self._spark, f"{self.folder}/applied", entry["id"])

    def last_applied(self) -> str | None:
        """Return the ID of the last applied change."""
        return filesystem.read_metadata(self._spark, f"{self.folder}/applied")

    def _recorded(self) -> dict | None:
        return filesystem.read_metadata(self._spark, f"{self.folder}/recorded")
