"""Ingest monthly source files into the lake, an external table and the staged table."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from tripmart.functions import trip
from tripmart.functions.rules import has_non_negative_fare
from tripmart.models.tables import EXTERNAL_TRIPS, STAGED_TRIPS
from tripmart.plans import corrections
from tripmart.schema import TRIP_COLUMNS, conform
from tripmart.sources import filesystem, monthly_files
from tripmart.sources.database import Database
from tripmart.sources.lake import Lake

log = logging.getLogger(__name__)

_MONTH_MANIFEST = "_listed_months"


def ingest(
    source_folder: str, months: Iterable[str], lake_folder: str, database: Database
) -> DataFrame:
    """Load `months` so that the external and staged tables contain exactly those months.

    Every step overwrites its output, so the job is idempotent and safe to rerun after an
    interruption. Logs and returns the row count report from `preprocess`.
    """
    lake = Lake(database.spark, lake_folder)
    files = monthly_files.read_months(database.spark, source_folder, months)
    report_df = preprocess(files, lake)
    for row in sorted(report_df.collect()):
        log.info("%s: %d rows read, %d kept", *row)
    register_months(database, lake, files)
    stage(database, database.read(EXTERNAL_TRIPS))
    return report_df


def preprocess(files: Mapping[str, DataFrame], lake: Lake) -> DataFrame:
    """Write each month's cleaned rows to the lake, and report `rows_read` and `rows_kept`."""
    lake.write_months({month: clean_trips(df) for month, df in files.items()})
    source_counts_df = monthly_files.count_rows_by_month(files, "rows_read")
    lake_counts_df = monthly_files.count_rows_by_month(
        {month: lake.read_month(month) for month in files}, "rows_kept"
    )
    return source_counts_df.join(lake_counts_df, "source_month")


def clean_trips(df: DataFrame, columns: Mapping[str, str] = TRIP_COLUMNS) -> DataFrame:
    """Conform trips to the schema and filter to non-negative fares, keeping all source columns."""
    return conform(df, columns).filter(has_non_negative_fare())


def register_months(database: Database, lake: Lake, months: Iterable[str]) -> None:
    """Sync the external table's partitions to exactly `months` without touching any data files.

    The table is created if it does not exist. The months are also saved to a manifest in the
    database folder, because an in-memory catalog is lost when the application exits.
    """
    spark = database.spark
    table_name = database.full_name(EXTERNAL_TRIPS)
    months = monthly_files.validate_months(months)
    manifest = {"lake": filesystem.qualify_path(spark, lake.root), "months": months}
    if (old_manifest := _read_manifest(database)) and old_manifest["lake"] != manifest[
        "lake"
    ]:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
    filesystem.write_note(spark, f"{database.location}/{_MONTH_MANIFEST}", manifest)

    database.register(EXTERNAL_TRIPS, lake.root)
    registered = {
        row[0].split("=")[1]
        for row in spark.sql(f"SHOW PARTITIONS {table_name}").collect()
    }
    if missing := set(months) - registered:
        spark.sql(
            f"ALTER TABLE {table_name} ADD {_format_partition_specs(missing, ' ')}"
        )
    if stale := registered - set(months):
        spark.sql(
            f"ALTER TABLE {table_name} DROP {_format_partition_specs(stale, ', ')}"
        )


def get_registered_months(database: Database) -> list[str]:
    """Return the months last set by `register_months`, or an empty list before the first load."""
    return _read_manifest(database).get("months", [])


def get_registered_lake(database: Database) -> Lake | None:
    """Return the lake last set by `register_months`, or None before the first load."""
    manifest = _read_manifest(database)
    return Lake(database.spark, manifest["lake"]) if manifest else None


def stage(database: Database, df: DataFrame) -> None:
    """Overwrite the staged table with cleaned rows, reapplying any accepted corrections.

    This is the only step of ingestion that shuffles trip data.
    """
    df = df.select("*", trip.pickup_date())
    if database.is_stored(corrections.ACCEPTED_CORRECTIONS):
        database.replace(
            corrections.CORRECTED_TRIPS, corrections.corrected(database, df)
        )
    else:
        database.replace(STAGED_TRIPS, df)


def _read_manifest(database: Database) -> dict:
    return (
        filesystem.read_metadata(
            database.spark, f"{database.location}/{_MONTH_MANIFEST}"
        )
        or {}
    )


def _format_partition_specs(months: Iterable[str], separator: str) -> str:
    return separator.join(
        f"PARTITION (source_month = '{month}')" for month in sorted(months)
    )
