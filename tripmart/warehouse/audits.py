"""Write-audit-publish checks for a single delivery, scanning only the affected dates.

A delivery is audited on what it changes, so pre-existing failures do not count against it. A file
loaded twice shows up as new key failures, and a truncated file as lost trips.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.numbers import sum_or_zero
from tripmart.models.tables import FACT_TRIPS
from tripmart.operators.frames import cut_lineage
from tripmart.sources.snapshots import Draft
from tripmart.sources.table import Table
from tripmart.warehouse import key_checks

ACCEPTED = "accepted"
KEY_FAILURES = "too many key failures"
LOST_TRIPS = "too many lost trips"

_METRIC_COLUMNS = ("trips_before", "failures_before", "trips_after", "failures_after")

DELIVERY_AUDITS = Table(
    "delivery_audits",
    "What each audited delivery did, or would have done, to the pickup dates that it touched",
    {
        "version": "bigint",
        "delivery_id": "string",
        "outcome": "string",
        "pickup_date": "date",
        **dict.fromkeys(_METRIC_COLUMNS, "bigint"),
    },
    notes={
        "failures_after": "Valid trips without an id, plus the ids that several trips share"
    },
)


class RefusedError(RuntimeError):
    """Raised when a delivery fails its audit. Only the audit results are committed."""


@dataclass(frozen=True)
class Limits:
    """Inclusive audit thresholds, applied to a delivery's totals across all affected dates.

    `failure_share` limits new key failures as a fraction of the valid trips after the delivery.
    `lost_share` limits the drop in valid trips as a fraction of those before it.
    """

    failure_share: float = 1.0
    lost_share: float = 1.0

    def __post_init__(self) -> None:
        if not (0 <= self.failure_share <= 1 and 0 <= self.lost_share <= 1):
            raise ValueError("A share must be from 0 to 1")

    def outcome(
        self,
        trips_before: int,
        failures_before: int,
        trips_after: int,
        failures_after: int,
    ) -> str:
        if not is_within_share(
            failures_after - failures_before, self.failure_share, trips_after
        ):
            return KEY_FAILURES
        if not is_within_share(
            trips_before - trips_after, self.lost_share, trips_before
        ):
            return LOST_TRIPS
        return ACCEPTED


def is_within_share(count: int, share: float, total: int) -> bool:
    """Check `count <= share * total` exactly, since 0.29 * 100 < 29 in floating point."""
    return count <= Fraction(str(share)) * total


def enforce(draft: Draft, delivery_id: str, limits: Limits) -> None:
    """Audit a delivery and append the results to its draft.

    On failure, commit only the audit results and raise `RefusedError`.

    An accepted draft also has up-to-date `key_checks`, so the next audit need not scan the data it
    replaces. Dates changed by unaudited jobs are checked once, at the same time. A delivery that
    changes no valid trips is not audited.
    """
    if not draft.is_stored(FACT_TRIPS):
        raise ValueError(
            "Only a warehouse that keeps the fact table can audit a delivery"
        )
    base = draft.warehouse.at(draft.version)
    version = draft.version + 1
    if not (dates := draft.changed_dates(FACT_TRIPS, since=base)):
        return
    key_checks.update(draft, version)
    before = _select_audit_metrics(key_checks.get_results(base, dates), "before")
    after = _select_audit_metrics(key_checks.read_stored_results(draft, dates), "after")
    daily_metrics = cut_lineage(before.join(after, "pickup_date", "full").fillna(0))
    outcome = limits.outcome(
        *daily_metrics.select(*map(sum_or_zero, _METRIC_COLUMNS)).first()
    )

    if outcome != ACCEPTED:
        draft.revert(to=base)
    metadata = {"version": version, "delivery_id": delivery_id, "outcome": outcome}
    audit_rows = daily_metrics.withColumns(
        {name: F.lit(value) for name, value in metadata.items()}
    )
    draft.append(DELIVERY_AUDITS, audit_rows)
    if outcome != ACCEPTED:
        draft.commit(f"delivery {delivery_id} refused: {outcome}")
        raise RefusedError(f"Delivery {delivery_id} is refused: {outcome}")


def _select_audit_metrics(results: DataFrame, suffix: str) -> DataFrame:
    return results.selectExpr(
        "pickup_date",
        f"trip_count AS trips_{suffix}",
        f"null_ids + duplicate_ids AS failures_{suffix}",
    )
