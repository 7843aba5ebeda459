"""Incrementally refresh a draft's fact table, dimensions and marts from its staged trips.

The result always matches a full rebuild, but only trips on affected dates are read. The dimensions
and the location mart span all dates, so they are rebuilt from small per-date summary tables.
This also removes dimension members that no longer have any trips.
"""

from __future__ import annotations

from enum import Enum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import trip, wallclock
from tripmart.functions.keys import trip_id
from tripmart.models import dimensions, marts
from tripmart.models.fact import fact_rows
from tripmart.models.tables import (
    DIM_DATETIME,
    DIM_ZONES,
    FACT_TRIPS,
    MART_DAILY,
    MART_HOURLY,
    MART_LOCATION,
    ZONE_DAY_SUMS,
)
from tripmart.operators.frames import run_concurrently
from tripmart.plans.build import DIMENSIONS, MARTS
from tripmart.sources.snapshots import Draft, WriteBatch
from tripmart.sources.table import Dates, Table
from tripmart.warehouse.matching import CorrectionJoin
from tripmart.warehouse.staging import (
    SOURCED_TRIPS,
    WINNING_CORRECTIONS,
    AffectedDates,
    get_extra_columns,
    get_corrected_rows,
)

TRIP_ENDS = Table(
    "trip_ends_by_date",
    "The zones and dates at either end of each pickup date's staged trips",
    {"pickup_date": "date", "location_id": "bigint", "date": "date"},
)

# The trip id encodes vendor and pickup time. Ids can collide across routes, so join on zones too.
_UNCORRECTED_JOIN = CorrectionJoin(
    WINNING_CORRECTIONS,
    lambda corrections_df: corrections_df.select(
        trip_id().alias("trip_id"), *trip.route()
    ),
    "left_anti",
    on=("trip_id", *trip.ROUTE),
)


class Scope(Enum):
    """The tables that a warehouse maintains in addition to its staged trips."""

    STAGED = ()
    FACT = (FACT_TRIPS,)
    MARTS = (FACT_TRIPS, *DIMENSIONS, *MARTS)


def expand_scope(draft: Draft, scope: Scope) -> None:
    """Start maintaining the tables in `scope`, building from staged trips if any are missing."""
    draft.create(SOURCED_TRIPS)
    if not all(map(draft.is_stored, scope.value)):
        draft.create(FACT_TRIPS.with_columns(**get_extra_columns(draft)), *scope.value)
        refresh(
            draft, AffectedDates(draft.dates(SOURCED_TRIPS), draft.dates(SOURCED_TRIPS))
        )


def refresh(draft: Draft, affected: AffectedDates) -> None:
    """Refresh the models that the warehouse maintains after its staged trips change."""
    if not affected.dates or not draft.is_stored(FACT_TRIPS):
        return
    fact_step = partial(
        refresh_fact, draft, affected.fact_dates, affected.is_correction
    )
    if not draft.is_stored(MART_DAILY):
        return fact_step()
    run_concurrently(
        draft.spark, (fact_step, partial(_refresh_dimensions, draft, affected.dates))
    )
    steps = (_refresh_hourly_mart, _refresh_summed_marts)
    run_concurrently(
        draft.spark, (partial(step, draft, affected.fact_dates) for step in steps)
    )


def refresh_fact(draft: Draft, dates: Dates, is_correction: bool = False) -> None:
    """Rebuild fact partitions. Staging is also partitioned by date, so no shuffle is needed.

    For corrections, only the corrected rows are recomputed. Other rows keep their ids and keys.
    """
    extra_columns = get_extra_columns(draft)
    table = FACT_TRIPS.with_columns(**extra_columns)
    if is_correction:
        uncorrected_batches = _UNCORRECTED_JOIN.stored(
            draft, dates, partial(draft.read, table)
        )
        corrected_batch = WriteBatch(
            fact_rows(get_corrected_rows(draft, dates)), is_grouped=True
        )
        return draft.replace_pieces(
            table, dates, [*uncorrected_batches, corrected_batch]
        )
    fact_df = fact_rows(
        draft.read(draft.declared(SOURCED_TRIPS), dates), *extra_columns
    )
    draft.replace_dates(table, dates, fact_df, is_grouped=True)


def update_summary(
    draft: Draft, table: Table, dates: Dates, updates_df: DataFrame
) -> DataFrame:
    """Replace the given pickup dates in a small unpartitioned table and return the full table."""
    is_affected = F.coalesce(FACT_TRIPS.on_dates(dates), F.lit(False))
    draft.replace(table, draft.read(table).filter(~is_affected).unionByName(updates_df))
    return draft.read(table)


def _refresh_dimensions(draft: Draft, dates: Dates) -> None:
    events_df = draft.read(SOURCED_TRIPS, dates).select(
        "pickup_date", trip.explode_trip_events()
    )
    members_df = events_df.select(
        "pickup_date", "location_id", wallclock.date_of("time").alias("date")
    )
    members_df = update_summary(draft, TRIP_ENDS, dates, members_df.distinct())
    updates = (
        (
            DIM_ZONES,
            dimensions.build_zone_rows(members_df.select("location_id").distinct()),
        ),
        (
            DIM_DATETIME,
            dimensions.expand_to_hours(members_df.select("date").distinct()),
        ),
    )
    run_concurrently(
        draft.spark, (partial(draft.replace, *update) for update in updates)
    )


def _refresh_hourly_mart(draft: Draft, dates: Dates) -> None:
    hourly_df = marts.hourly(draft.read(FACT_TRIPS, dates), draft.read(DIM_DATETIME))
    draft.replace_dates(MART_HOURLY, dates, hourly_df)


def _refresh_summed_marts(draft: Draft, dates: Dates) -> None:
    updates_df = marts.zone_day_sums(draft.read(FACT_TRIPS, dates))
    sums_df = update_summary(draft, ZONE_DAY_SUMS, dates, updates_df)
    daily_df = marts.daily_from_sums(sums_df.filter(FACT_TRIPS.on_dates(dates)))
    location_df = marts.by_location_from_sums(sums_df, draft.read(DIM_ZONES))
    steps = (
        partial(draft.replace_dates, MART_DAILY, dates, daily_df),
        partial(draft.replace, MART_LOCATION, location_df),
    )
    run_concurrently(draft.spark, steps)
