"""SCD Type 2 trip history: every version with its validity interval, for reproducing past reports.

An original trip is valid until the first correction for its trip key. An upsert with a fare is
valid from its issue time until the next correction. Deletes and upserts without a fare add no row
but still close the previous version, so all effective corrections are stored alongside the history.
Intervals in affected date partitions are recomputed from them, so arrival order does not matter.

The history is either *tracked*, and updated file by file in the same commit as the other warehouse
tables, or *manually recorded* in separate commits from a trips table and corrections.
A tracked history shares the staging table's files of uncorrected trips and writes only the rest.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import trip, wallclock
from tripmart.functions.numbers import sum_if
from tripmart.functions.rules import has_non_negative_fare, is_valid
from tripmart.operators.frames import broadcast_if_small, cut_lineage, run_concurrently
from tripmart.plans import corrections
from tripmart.schema import PICKUP_ZONE, TRIP_COLUMNS, TRIP_KEY, declared
from tripmart.sources.snapshots import Draft, WriteBatch, Snapshot, Warehouse
from tripmart.sources.table import Dates, Table
from tripmart.warehouse import staging
from tripmart.warehouse.matching import CorrectionJoin

TRIP_VERSIONS = Table(
    "trip_versions",
    "Every version of every staged trip",
    {
        **TRIP_COLUMNS,
        "correction_id": "bigint",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "pickup_date": "date",
    },
    partition_by=("pickup_date",),
    cluster_by=(PICKUP_ZONE,),
    keeps_repeats=True,
    notes={
        "valid_from": "Inclusive; null for a trip as it was filed",
        "valid_to": "Exclusive; null for a version that still holds",
    },
)

# In a tracked history, each initial version records its source file.
SOURCED_VERSIONS = TRIP_VERSIONS.with_columns(source_file="string")

_INITIAL_VERSIONS = replace(
    TRIP_VERSIONS,
    columns={**TRIP_COLUMNS, "pickup_date": "date", "source_file": "string"},
)

EFFECTIVE_CORRECTIONS = Table(
    "counting_corrections",
    "For each trip name and time of issue, the correction with the highest id",
    corrections.CHANGE_COLUMNS,
    partition_by=("pickup_date",),
    cluster_by=(*TRIP_KEY, "issued_at"),
)

# Sets `valid_to` on initial versions to the issue time of their earliest correction.
_VALID_TO_JOIN = CorrectionJoin(
    EFFECTIVE_CORRECTIONS,
    lambda df: df.groupBy(*TRIP_KEY).agg(F.min("issued_at").alias("valid_to")),
    "left",
)

_TRACKING_METADATA_KEY = "history_follows"


def is_tracking_enabled(snapshot: Snapshot) -> bool:
    return _TRACKING_METADATA_KEY in snapshot.notes


def is_manually_recorded(snapshot: Snapshot) -> bool:
    return snapshot.is_stored(TRIP_VERSIONS) and not is_tracking_enabled(snapshot)


def enable_tracking(draft: Draft) -> None:
    """Enable history tracking for future deliveries and backfill from the staged trips.

    Must be called before any corrections are merged, because the rows they overwrite are lost.
    """
    if is_tracking_enabled(draft):
        return
    if draft.dates(staging.WINNING_CORRECTIONS) or is_manually_recorded(draft):
        raise ValueError(
            "A history must follow before anything is corrected or recorded"
        )
    draft.notes[_TRACKING_METADATA_KEY] = True
    draft.create(SOURCED_VERSIONS)

    def read_staged(dates: Dates) -> DataFrame:
        return _INITIAL_VERSIONS.typed(draft.read(staging.SOURCED_TRIPS, dates))

    _rewrite_dates(
        draft,
        draft.dates(staging.SOURCED_TRIPS),
        partial(_VALID_TO_JOIN.stored, draft, read=read_staged),
    )


def place_files(draft: Draft, dates: Dates, files: Mapping[str, DataFrame]) -> None:
    """Rebuild the initial versions for `dates` from the ledger's files; `files` are the new ones."""
    build_initial = partial(
        staging.filed_pieces,
        draft,
        _INITIAL_VERSIONS,
        files=files,
        match=_VALID_TO_JOIN,
    )
    _rewrite_dates(draft, dates, build_initial)


def place_changes(draft: Draft, changes: DataFrame) -> None:
    """Merge valid corrections into the history, rewriting dates with a newly effective one."""

    def read_initial(dates: Dates) -> DataFrame:
        history_df = draft.read(draft.declared(TRIP_VERSIONS), dates)
        return history_df.filter(F.isnull("valid_from")).drop("valid_to")

    effective_df = cut_lineage(_get_effective_corrections(changes))
    dates = staging.upsert_best_corrections(
        draft, EFFECTIVE_CORRECTIONS, effective_df, _get_effective_corrections
    )
    _rewrite_dates(
        draft, dates, partial(_VALID_TO_JOIN.stored, draft, read=read_initial)
    )


def record_trips(warehouse: Warehouse, trips_df: DataFrame) -> Snapshot:
    """Overwrite the initial versions with the given trips that have a non-negative fare.

    Previously recorded corrections are applied to them.
    """
    draft = _begin_recording(warehouse)
    initial_df = (
        declared(trips_df)
        .filter(has_non_negative_fare())
        .select("*", trip.pickup_date())
    )
    draft.replace(
        TRIP_VERSIONS, versions(initial_df, draft.read(EFFECTIVE_CORRECTIONS))
    )
    return draft.commit("history of trips")


def record_corrections(warehouse: Warehouse, delivered: DataFrame) -> Snapshot:
    """Merge a batch of corrections into the stored history and quarantine invalid ones.

    Only dates with a newly effective correction are rewritten, so replaying a batch writes nothing.
    """
    draft = _begin_recording(warehouse)
    merge_changes = partial(
        place_changes, draft, corrections.get_valid_corrections(delivered)
    )
    run_concurrently(
        draft.spark, (merge_changes, partial(staging.quarantine, draft, delivered))
    )
    return draft.commit("history of corrections")


def as_of(
    snapshot: Snapshot, timestamp: dt.datetime, dates: Dates | None = None
) -> DataFrame:
    """Return the staged trips as of a wall-clock timestamp, optionally filtered by pickup date.

    Equivalent to merging the original trips with the corrections issued at or before `timestamp`.
    """
    is_active = _is_valid_at(_timestamp_literal(timestamp))
    return corrections.CORRECTED_TRIPS.typed(
        snapshot.read(TRIP_VERSIONS, dates).filter(is_active)
    )


def compute_settlement(
    snapshot: Snapshot,
    days_after: Sequence[int] = (1, 7, 30, 90),
    dates: Dates | None = None,
) -> DataFrame:
    """Return each pickup date's valid trip count and revenue, both current and at each day offset.

    This shows how long to wait before closing an accounting period. Offsets are measured from
    midnight at the start of the pickup date. All offsets share a single scan and aggregation.
    """

    def build_report(days: int) -> Column:
        is_active = _is_valid_at(
            f"CAST(date_add(pickup_date, {days:d}) AS timestamp_ntz)"
        )
        return F.struct(
            F.lit(days).cast("long").alias("days_after"), *_trip_metrics(is_active)
        )

    by_date = (
        snapshot.read(TRIP_VERSIONS, dates).filter(is_valid()).groupBy("pickup_date")
    )
    reports = F.array(*map(build_report, days_after)).alias("reports")
    return by_date.agg(reports, *_trip_metrics(_is_latest(), "latest_")).select(
        "pickup_date", F.inline("reports"), "latest_trip_count", "latest_total_revenue"
    )


def compute_restatement(
    old_snapshot: Snapshot, new_snapshot: Snapshot, timestamp: dt.datetime
) -> DataFrame:
    """Compare a point-in-time report from one snapshot with its restatement in a later snapshot.

    Returns valid trip count and revenue per pickup date: as originally `reported`; as `restated`
    for the same timestamp, including late-arriving files and corrections; and the `latest`, which
    also includes corrections issued after it. Partitions shared by both snapshots are read once.
    """
    changed_dates = new_snapshot.changed_dates(TRIP_VERSIONS, since=old_snapshot)
    is_active = _is_valid_at(_timestamp_literal(timestamp))
    always_false = F.lit(False)
    views = ("reported", "restated", "latest")
    old_flags = (is_active, always_false, always_false)
    new_flags = (
        is_active & ~TRIP_VERSIONS.on_dates(changed_dates).eqNullSafe(True),
        is_active,
        _is_latest(),
    )
    old_df = old_snapshot.read(TRIP_VERSIONS, changed_dates).withColumns(
        dict(zip(views, old_flags))
    )
    new_df = new_snapshot.read(TRIP_VERSIONS).withColumns(dict(zip(views, new_flags)))
    by_date = old_df.unionByName(new_df).filter(is_valid()).groupBy("pickup_date")
    metrics_df = by_date.agg(
        *(metric for view in views for metric in _trip_metrics(F.col(view), f"{view}_"))
    )
    return metrics_df.filter(F.greatest(*(f"{view}_trip_count" for view in views)) > 0)


def versions(trips_df: DataFrame, effective_df: DataFrame) -> DataFrame:
    """Build the `TRIP_VERSIONS` rows from original trips and their effective corrections."""
    valid_to_df = broadcast_if_small(cut_lineage(_VALID_TO_JOIN.keys(effective_df)))
    unversioned_df = trips_df.drop("correction_id", "valid_from", "valid_to")
    initial_df = unversioned_df.join(valid_to_df, list(TRIP_KEY), "left")
    return _build_corrected_versions(effective_df).unionByName(
        initial_df, allowMissingColumns=True
    )


def _build_corrected_versions(effective_df: DataFrame) -> DataFrame:
    """Build the trip versions created by corrections.

    To handle skew, each trip key's corrections are sorted within hourly buckets of issue time, and
    the buckets are ordered separately. No single task has to sort all corrections for a hot key.
    """
    bucketed_df = effective_df.withColumn("hour", wallclock.hour_number("issued_at"))
    hours_df = bucketed_df.groupBy(*TRIP_KEY, "hour").agg(
        F.min("issued_at").alias("first_issue")
    )
    next_issue = F.lead("first_issue").over(
        Window.partitionBy(*TRIP_KEY).orderBy("hour")
    )
    hours_df = broadcast_if_small(
        cut_lineage(hours_df.withColumn("next_issue", next_issue))
    )

    hour_window = Window.partitionBy(*TRIP_KEY, "hour").orderBy("issued_at")
    ordered_df = bucketed_df.withColumn(
        "valid_to", F.lead("issued_at").over(hour_window)
    )
    upserts_df = ordered_df.filter(corrections.inserts_row()).join(
        hours_df, [*TRIP_KEY, "hour"]
    )
    validity_cols = {
        "valid_from": F.col("issued_at"),
        "valid_to": F.coalesce("valid_to", "next_issue"),
    }
    return TRIP_VERSIONS.typed(upserts_df.withColumns(validity_cols))


def _begin_recording(warehouse: Warehouse) -> Draft:
    draft = warehouse.draft()
    if is_tracking_enabled(draft):
        raise ValueError(
            "This history follows the warehouse; deliver trips and corrections to it"
        )
    return draft


def _rewrite_dates(
    draft: Draft, dates: Dates, build_initial: Callable[[Dates], list[WriteBatch]]
) -> None:
    """Rebuild date partitions. `build_initial` returns their initial versions with `valid_to` set.

    A staging partition whose files mix original and corrected trips cannot be shared.
    """
    if not dates:
        return
    history_table = draft.declared(TRIP_VERSIONS)
    staging_table = staging.SOURCED_TRIPS
    mixed_dates = draft.dates(staging_table) - draft.labelled_dates(staging_table)
    shared_dates = set(dates) - mixed_dates if is_tracking_enabled(draft) else set()
    corrected_dates = draft.dates(EFFECTIVE_CORRECTIONS).intersection(dates)
    copied_dates = set(dates) - shared_dates

    batches = (
        build_initial(corrected_dates | copied_dates)
        if corrected_dates or copied_dates
        else []
    )
    if shared_dates:
        # Compact the few remaining rows; otherwise each delivery would add a file to the partition.
        is_unshared = F.col("valid_to").isNotNull() | history_table.on_dates(
            copied_dates
        )
        batches = [WriteBatch(batch.rows.filter(is_unshared)) for batch in batches]
    if corrected_dates:
        batches.append(
            WriteBatch(
                _build_corrected_versions(
                    draft.read(EFFECTIVE_CORRECTIONS, corrected_dates)
                )
            )
        )
    draft.replace_pieces(history_table, dates, batches)
    draft.share(history_table, shared_dates, staging_table, staging.FILED)


def _trip_metrics(condition: Column, prefix: str = "") -> tuple[Column, Column]:
    trip_count = F.count_if(condition)
    revenue = sum_if(condition, "total_amount")
    return trip_count.alias(f"{prefix}trip_count"), revenue.alias(
        f"{prefix}total_revenue"
    )


def _timestamp_literal(timestamp: dt.datetime) -> str:
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'"


def _is_latest() -> Column:
    return F.isnull("valid_to")


def _is_valid_at(timestamp_sql: str) -> Column:
    has_started = F.expr(f"valid_from IS NULL OR valid_from <= {timestamp_sql}")
    return has_started & F.expr(f"valid_to IS NULL OR valid_to > {timestamp_sql}")


def _get_effective_corrections(changes: DataFrame) -> DataFrame:
    max_id_row = F.max_by(F.struct(*corrections.CHANGE_COLUMNS), "correction_id").alias(
        "highest"
    )
    return changes.groupBy(*TRIP_KEY, "issued_at").agg(max_id_row).select("highest.*")
