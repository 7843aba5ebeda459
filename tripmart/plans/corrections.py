"""Apply vendor upserts and deletes to the staged table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions import trip
from tripmart.functions.rules import all_not_null, has_non_negative_fare
from tripmart.models.tables import FACT_TRIPS, STAGED_TRIPS
from tripmart.operators.frames import broadcast_if_small, cut_lineage, run_concurrently
from tripmart.plans.refresh import refresh_models
from tripmart.schema import TRIP_COLUMNS, TRIP_KEY, declared
from tripmart.sources.database import Database
from tripmart.sources.table import Dates, Table

UPSERT, DELETE = "upsert", "delete"

_HEADER_COLUMNS = {
    "correction_id": "bigint",
    "issued_at": "timestamp_ntz",
    "change_type": "string",
}
CHANGE_COLUMNS = {**_HEADER_COLUMNS, **TRIP_COLUMNS, "pickup_date": "date"}
CORRECTION_COLUMNS = {**_HEADER_COLUMNS, **TRIP_COLUMNS, "reason_text": "string"}

# Deduplication key that identifies a redelivered correction.
CORRECTION_KEY = (*_HEADER_COLUMNS, *TRIP_KEY)

# The staged table plus the ID of the correction that wrote each row (null if uncorrected).
CORRECTED_TRIPS = STAGED_TRIPS.with_columns(correction_id="bigint")

ACCEPTED_CORRECTIONS = Table(
    "accepted_corrections",
    "Every usable correction so far, to be applied again whenever its trip is loaded anew",
    CHANGE_COLUMNS,
    cluster_by=("pickup_date",),
)

REJECTED_CORRECTIONS = Table(
    "rejected_corrections",
    "Corrections that name no trip or no known kind of change",
    {**CORRECTION_COLUMNS, "problem": "string"},
)


def get_rejected_corrections(corrections_df: DataFrame) -> DataFrame:
    """Return invalid corrections as received, with the rejection reason in `problem`."""
    return corrections_df.withColumn("problem", _rejection_reason()).dropna(
        subset="problem"
    )


def get_valid_corrections(corrections_df: DataFrame) -> DataFrame:
    """Return valid corrections conformed to the `CHANGE_COLUMNS` schema."""
    changes_df = declared(
        corrections_df.filter(_rejection_reason().isNull()), *_HEADER_COLUMNS
    )
    return changes_df.select("*", trip.pickup_date())


def latest_per_trip(changes: DataFrame) -> DataFrame:
    """Return the latest change per trip key by `issued_at`, then by highest `correction_id`.

    Unlike a window, an aggregate reduces heavily corrected trips map-side, before the shuffle.
    """
    latest = F.max_by(F.struct(*CHANGE_COLUMNS), F.struct("issued_at", "correction_id"))
    return changes.groupBy(*TRIP_KEY).agg(latest.alias("latest")).select("latest.*")


def merge_corrections(database: Database, corrections_df: DataFrame) -> Dates:
    """Merge valid corrections into the staged table and quarantine invalid ones.

    A trip's latest correction deletes all staged rows with its key. An upsert then inserts its
    row if it passes the fare filter. Only the affected pickup dates are rewritten, and those
    dates are returned. The merge is idempotent. Corrections are persisted, so one that arrives
    out of order cannot override a newer one.
    """
    changes_df = cut_lineage(get_valid_corrections(corrections_df))
    dates = CORRECTED_TRIPS.dates_in(changes_df)
    rejected_df = get_rejected_corrections(corrections_df)

    def merge() -> None:
        database.create(ACCEPTED_CORRECTIONS)
        existing_df = database.read(ACCEPTED_CORRECTIONS).filter(
            STAGED_TRIPS.on_dates(dates)
        )
        database.append(
            ACCEPTED_CORRECTIONS,
            changes_df.join(existing_df, list(CORRECTION_KEY), "left_anti"),
        )
        database.rewrite_dates(
            CORRECTED_TRIPS, dates, partial(corrected, database, dates=dates)
        )

    quarantine = partial(
        database.insert_missing, REJECTED_CORRECTIONS, rejected_df, ["correction_id"]
    )
    run_concurrently(database.spark, (merge, quarantine))
    return dates


def corrected(
    database: Database, staged_df: DataFrame, dates: Dates | None = None
) -> DataFrame:
    """Apply stored corrections to the full set of staged rows for `dates` (default: all dates)."""
    accepted_df = database.read(ACCEPTED_CORRECTIONS)
    latest_df = cut_lineage(
        latest_per_trip(
            accepted_df
            if dates is None
            else accepted_df.filter(STAGED_TRIPS.on_dates(dates))
        )
    )
    return apply_latest_corrections(staged_df, latest_df)


def apply_latest_corrections(staged_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Drop the staged rows that match a correction's trip key, then add the upserted rows."""
    unchanged_df = staged_df.join(
        broadcast_if_small(latest_df.select(*TRIP_KEY)), list(TRIP_KEY), "left_anti"
    )
    upserts_df = CORRECTED_TRIPS.typed(latest_df.filter(inserts_row()))
    return upserts_df.unionByName(unchanged_df, allowMissingColumns=True)


def inserts_row() -> Column:
    """Return a predicate for corrections that insert a row: upserts that pass the fare filter."""
    return (F.col("change_type") == UPSERT) & has_non_negative_fare()


def merge_and_refresh(database: Database, corrections_df: DataFrame) -> Dates:
    """Merge corrections and refresh the stored models for the affected dates."""
    dates = merge_corrections(database, corrections_df)
    if database.is_stored(FACT_TRIPS):
        affected_df = database.read(STAGED_TRIPS).filter(STAGED_TRIPS.on_dates(dates))
        refresh_models(database, dates, affected_df)
    return dates


def _rejection_reason() -> Column:
    is_known_type = F.coalesce(F.col("change_type").isin(UPSERT, DELETE), F.lit(False))
    return F.when(~all_not_null(*TRIP_KEY), "incomplete_name").when(
        ~is_known_type, "unknown_change"
    )
