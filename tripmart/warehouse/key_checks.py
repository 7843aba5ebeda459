"""Incremental uniqueness and not-null checks on the trip id, stored per pickup date.

An id starts with its pickup time, so it never spans dates and the per-date results sum to the
results for the whole table. Each check therefore reads only the partitions that have changed since
the last checked version, regardless of which job changed them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.numbers import sum_if, sum_or_zero
from tripmart.models.tables import FACT_TRIPS
from tripmart.sources.snapshots import Snapshot, Warehouse
from tripmart.sources.table import Dates, Table
from tripmart.warehouse.models import update_summary

TRIP_ID_CHECKS = Table(
    "trip_id_checks",
    "The failures of the fact table's two key checks on each pickup date that has trips",
    {
        "pickup_date": "date",
        "trip_count": "bigint",
        "null_ids": "bigint",
        "duplicate_ids": "bigint",
        "checked_in_run": "bigint",
    },
)

_CHECKED_VERSION_KEY = "checked_version"


def check_changed_dates(
    warehouse: Warehouse, run_number: int | None = None
) -> Snapshot:
    """Update `TRIP_ID_CHECKS` and return the resulting snapshot.

    Checked dates are tagged with `run_number`, which defaults to the version being checked. Results
    for dates without trips are dropped. If no date has changed, no data is read or written.
    """
    draft = warehouse.draft()
    update(draft, draft.version, run_number)
    return draft.commit("key checks")


def update(draft: Draft, version: int, run_number: int | None = None) -> None:
    """Check a draft's changed dates. `version` is the one that has or will have its fact table."""
    if dates := _get_unchecked_dates(draft):
        run_col = F.lit(version if run_number is None else run_number)
        results_df = count_failures_by_date(draft.read(FACT_TRIPS, dates)).withColumn(
            "checked_in_run", run_col
        )
        update_summary(draft, TRIP_ID_CHECKS, dates, results_df)
        draft.notes[_CHECKED_VERSION_KEY] = version


def get_results(snapshot: Snapshot, dates: Dates) -> DataFrame:
    """Return failure counts for `dates`, recomputing only missing or stale results."""
    unchecked_dates = _get_unchecked_dates(snapshot).intersection(dates)
    recomputed_df = count_failures_by_date(snapshot.read(FACT_TRIPS, unchecked_dates))
    return recomputed_df.unionByName(
        read_stored_results(snapshot, set(dates) - unchecked_dates)
    )


def read_stored_results(snapshot: Snapshot, dates: Dates) -> DataFrame:
    """Read the `count_failures_by_date` results stored by the last check of each date."""
    return (
        snapshot.read(TRIP_ID_CHECKS)
        .filter(FACT_TRIPS.on_dates(dates))
        .drop("checked_in_run")
    )


def count_failures_by_date(fact_df: DataFrame) -> DataFrame:
    """Count trips, trips with a null id, and distinct duplicated ids for each pickup date."""
    id_counts_df = fact_df.groupBy("pickup_date", "trip_id").count()
    is_null = F.col("trip_id").isNull()
    return id_counts_df.groupBy("pickup_date").agg(
        F.sum("count").alias("trip_count"),
        sum_if(is_null, "count").alias("null_ids"),
        F.count_if(~is_null & (F.col("count") > 1)).alias("duplicate_ids"),
    )


def summarize_results(snapshot: Snapshot) -> DataFrame:
    """Sum the stored per-date results into one row of totals for the whole table."""
    metrics = ("trip_count", "null_ids", "duplicate_ids")
    return snapshot.read(TRIP_ID_CHECKS).select(
        *(sum_or_zero(name).alias(name) for name in metrics)
    )


def _get_unchecked_dates(snapshot: Snapshot) -> set[dt.date | None]:
    last_checked = snapshot.warehouse.at(snapshot.notes.get(_CHECKED_VERSION_KEY, 0))
    return snapshot.changed_dates(FACT_TRIPS, since=last_checked)
