"""Replace reissued months and backfill the affected dates in the stored tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import trip
from tripmart.models.tables import DAILY_SUMS, EXTERNAL_TRIPS, STAGED_TRIPS
from tripmart.operators.frames import union_all
from tripmart.plans import corrections, ingest
from tripmart.plans.refresh import refresh_models
from tripmart.sources.database import Database
from tripmart.sources.datasets import get_source_months
from tripmart.sources.lake import Lake
from tripmart.sources.table import Dates, Table

REISSUED_DATES = Table(
    "reissued_dates",
    "The pickup dates that any version of a republished month has touched",
    {"source_month": "string", "pickup_date": "date"},
)


def replace_months(
    database: Database, lake: Lake, files: Mapping[str, DataFrame]
) -> Dates:
    """Overwrite whole months with their reissued files and return the refreshed dates.

    Only these months change in the lake. Stored tables are refreshed for every date in the old
    or new file, using all registered months that contain those dates, since late-arriving trips
    can spread a date across months. Previously merged corrections are preserved. The operation
    is idempotent, even after an interrupted run. Raises ValueError if the daily mart is built
    from incremental aggregates, because the trips for its other months are not stored.
    """
    if not files:
        return set()
    if database.is_stored(DAILY_SUMS) and not database.read(DAILY_SUMS).isEmpty():
        raise ValueError(
            "Folds keep this daily mart; fold the republished file, or rebuild first"
        )
    trips_by_month = {month: ingest.clean_trips(df) for month, df in files.items()}
    dates = _record_affected_dates(database, lake, trips_by_month)
    lake.write_months(trips_by_month)
    ingest.register_months(
        database, lake, [*ingest.get_registered_months(database), *trips_by_month]
    )

    target_table = STAGED_TRIPS
    staged_df = _read_trips_for_dates(database, dates)
    if database.is_stored(corrections.ACCEPTED_CORRECTIONS):
        target_table = corrections.CORRECTED_TRIPS
        staged_df = corrections.corrected(database, staged_df, dates)
    if database.is_stored(STAGED_TRIPS):
        database.recover(target_table)
        database.replace_dates(target_table, dates, staged_df)
        staged_df = database.read(STAGED_TRIPS).filter(STAGED_TRIPS.on_dates(dates))
    refresh_models(database, dates, staged_df)
    return dates


def _read_trips_for_dates(database: Database, dates: Dates) -> DataFrame:
    """Read the trips for the given pickup dates from the registered months.

    The lake is partitioned by source month, not by date. One scan of the pickup column finds the
    matching partitions, and only those are read in full.
    """
    trips_df = database.read(EXTERNAL_TRIPS).select("*", trip.pickup_date())
    filtered_df = trips_df.filter(STAGED_TRIPS.on_dates(dates))
    return filtered_df.filter(
        F.col("source_month").isin(get_source_months(filtered_df))
    )


def _record_affected_dates(
    database: Database, lake: Lake, trips_by_month: Mapping[str, DataFrame]
) -> Dates:
    """Store and return the dates to refresh.

    Overwriting the lake loses any dates that appear only in the old file, so they are stored
    first to let a retry recover them after an interrupted run.
    """
    existing_months = [
        (month, lake.read_month(month))
        for month in trips_by_month
        if lake.has_month(month)
    ]
    affected_dates_df = union_all(
        df.select(F.lit(month).alias("source_month"), trip.pickup_date())
        for month, df in [*existing_months, *trips_by_month.items()]
    )
    database.insert_missing(
        REISSUED_DATES, affected_dates_df.distinct(), list(REISSUED_DATES.columns)
    )
    recorded_dates_df = database.read(REISSUED_DATES).filter(
        F.col("source_month").isin(*trips_by_month)
    )
    return STAGED_TRIPS.dates_in(recorded_dates_df)
