"""Incrementally load new months, reissued months, backfills and corrections into a warehouse.

After each delivery, all tables match a full rebuild from the current files and all corrections,
regardless of arrival order. A run reads only its delivery and the affected date partitions.

Each delivery has a caller-supplied ID, such as the scheduler's run ID, that acts as an idempotency
key. The ID is committed with the tables, and deliveries with a known ID are skipped, so a late
retry of an old load cannot overwrite a file that has since been reissued. If another job commits
first, the run retries from that job's version.

When `limits` is provided, the delivery is audited before commit; see `audits`. A rejected
delivery's ID is not marked as processed, so the same run can be retried with a fixed file.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripmart.operators.frames import run_concurrently
from tripmart.plans.corrections import get_valid_corrections
from tripmart.sources.database import Database
from tripmart.sources.snapshots import ConflictError, Draft, Snapshot, Warehouse
from tripmart.streaming import sinks
from tripmart.warehouse import audits, history, models, staging
from tripmart.warehouse.audits import Limits
from tripmart.warehouse.models import Scope

log = logging.getLogger(__name__)

_DELIVERIES_METADATA_KEY = "deliveries"

# A run fails after this many commit conflicts with concurrent jobs.
MAX_ATTEMPTS = 5


def load_files(
    warehouse: Warehouse,
    delivery_id: str,
    files: Mapping[str, DataFrame],
    withdrawn: Iterable[str] = (),
    limits: Limits | None = None,
) -> Snapshot:
    """Load files keyed by name and return the resulting snapshot.

    Each file fully replaces any previously loaded file with the same name; `withdrawn` lists files
    to remove. Older schemas are conformed. Previously merged corrections also apply to these trips.
    """
    change = partial(take_files, files=files, withdrawn=tuple(withdrawn))
    return _run_with_retries(
        partial(_commit_delivery, warehouse, delivery_id, change, limits)
    )


def merge_corrections(
    warehouse: Warehouse,
    delivery_id: str,
    corrections: DataFrame,
    limits: Limits | None = None,
) -> Snapshot:
    """Merge vendor corrections, quarantine invalid ones, and return the resulting snapshot.

    The most recently issued correction for a trip key removes all source file rows with that key,
    including rows loaded later. If it is an upsert with a fare, its row replaces them.
    """
    change = partial(take_corrections, delivered=corrections)
    return _run_with_retries(
        partial(_commit_delivery, warehouse, delivery_id, change, limits)
    )


def start_corrections_stream(
    stream: DataFrame, database: Database, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start merging a stream of corrections. Each micro-batch updates all tables in one commit.

    Delivery IDs are not recorded because they would accumulate and the merge is already
    idempotent: a replayed batch writes no files and creates no new version.
    """
    warehouse = Warehouse(database)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> Snapshot:
        draft = begin_draft(warehouse)
        take_corrections(draft, batch_df)
        return draft.commit(f"streamed corrections {batch_id}")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _run_with_retries(partial(merge_batch, batch_df, batch_id))

    return sinks.for_each_batch(
        stream, database, "follow_corrections", trigger_interval, process_batch
    )


def keep(warehouse: Warehouse, scope: Scope) -> Snapshot:
    """Set which models a new warehouse maintains (all by default), or expand an existing scope."""
    draft = warehouse.draft()
    models.expand_scope(draft, scope)
    return draft.commit(f"keep {scope.name.lower()}")


def enable_history(warehouse: Warehouse) -> Snapshot:
    """Track every trip version from now on, in sync with all other tables."""
    draft = begin_draft(warehouse)
    history.enable_tracking(draft)
    return draft.commit("keep history")


def take_files(
    draft: Draft, files: Mapping[str, DataFrame], withdrawn: Iterable[str] = ()
) -> staging.AffectedDates:
    """Apply new, replaced and withdrawn files to every table the draft maintains."""
    affected = staging.stage_files(draft, files, withdrawn)
    _refresh_downstream_tables(
        draft, affected, partial(history.place_files, draft, affected.dates, files)
    )
    return affected


def take_corrections(draft: Draft, delivered: DataFrame) -> staging.AffectedDates:
    """Apply a delivery of corrections to every table the draft maintains."""
    affected = staging.stage_corrections(draft, delivered)
    _refresh_downstream_tables(
        draft,
        affected,
        partial(history.place_changes, draft, get_valid_corrections(delivered)),
    )
    return affected


def apply_changes(draft: Draft, changes: DataFrame) -> None:
    """Apply validated corrections in the `CHANGE_COLUMNS` schema to every maintained table."""
    affected = staging.stage_changes(draft, changes)
    _refresh_downstream_tables(
        draft, affected, partial(history.place_changes, draft, changes)
    )


def get_delivery_versions(snapshot: Snapshot) -> dict[str, int]:
    """Map each delivery ID in the snapshot to the version that committed it."""
    return snapshot.notes.get(_DELIVERIES_METADATA_KEY, {})


def begin_draft(warehouse: Warehouse) -> Draft:
    """Start a draft of the next version, defaulting to all models if no scope is set."""
    draft = warehouse.draft()
    if not draft.is_stored(staging.SOURCED_TRIPS):
        models.expand_scope(draft, Scope.MARTS)
    return draft


def _refresh_downstream_tables(
    draft: Draft, affected: staging.AffectedDates, update_history: Callable[[], None]
) -> None:
    tasks = [partial(models.refresh, draft, affected)]
    if history.is_tracking_enabled(draft):
        tasks.append(update_history)
    run_concurrently(draft.spark, tasks)


def _run_with_retries(transaction: Callable[[], Snapshot]) -> Snapshot:
    for _ in range(MAX_ATTEMPTS - 1):
        try:
            return transaction()
        except ConflictError:
            log.info("Another job has committed first; starting again from its version")
    return transaction()


def _commit_delivery(
    warehouse: Warehouse,
    delivery_id: str,
    change: Callable[[Draft], staging.AffectedDates],
    limits: Limits | None,
) -> Snapshot:
    draft = begin_draft(warehouse)
    if delivery_id in get_delivery_versions(draft):
        log.info("Delivery %s is in the warehouse already", delivery_id)
    else:
        affected = change(draft)
        if limits:
            audits.enforce(draft, delivery_id, limits)
        draft.notes[_DELIVERIES_METADATA_KEY] = get_delivery_versions(draft) | {
            delivery_id: draft.version + 1
        }
        log.info("Delivery %s rewrites %d dates", delivery_id, len(affected.dates))
    return draft.commit(f"delivery {delivery_id}")
