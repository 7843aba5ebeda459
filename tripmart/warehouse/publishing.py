"""Write-audit-publish: rebuild the warehouse and publish it only if its key checks pass.

The candidate is built in a draft, so it is audited exactly as readers would see it and published in
a single commit. Check results are stored with the decision, whether it is published or rejected.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.numbers import sum_if, sum_or_zero
from tripmart.models.tables import FACT_TRIPS, MART_DAILY
from tripmart.operators.frames import cut_lineage
from tripmart.plans.corrections import REJECTED_CORRECTIONS
from tripmart.quality.keys import check_keys
from tripmart.sources import monthly_files
from tripmart.sources.database import Database
from tripmart.sources.snapshots import Draft, Snapshot, Warehouse
from tripmart.sources.table import Table
from tripmart.warehouse import audits, changes, history, ledger, models, staging, upkeep

log = logging.getLogger(__name__)

PUBLISHED, REFUSED = "published", "refused"
ROLLED_BACK = "rolled back"
NOTHING_EARLIER = "nothing earlier"

PUBLICATION_CHECKS = Table(
    "publication_checks",
    "The six key checks of every candidate, with what was decided about it",
    {
        "run_id": "string",
        "outcome": "string",
        "valid_trips": "bigint",
        "key_failures": "bigint",
        "allowed_share": "double",
        "table_name": "string",
        "column_name": "string",
        "check_name": "string",
        "failures": "bigint",
        "passed": "boolean",
    },
)

_DECISIONS = "decisions"
_PUBLICATION = "publication"


@dataclass(frozen=True)
class Decision:
    """The outcome of a publish or rollback. Rollbacks run no checks, so their metrics are None."""

    run_id: str
    outcome: str
    valid_trips: int | None = None
    key_failures: int | None = None
    allowed_share: float | None = None


def publish(
    paths: Sequence[str], database: Database, allowed_share: float, run_id: str
) -> Decision:
    """Rebuild all tables from exactly these source files and publish them if the audit passes.

    Key failures are valid trips with a null id plus distinct duplicated ids. They must not exceed
    `allowed_share` of the valid trips. Dimension checks are stored but non-blocking, since a single
    record without a zone or timestamp fails them. Previously merged corrections still apply.

    A rejected or interrupted run leaves the published tables unchanged. Retrying a `run_id` that
    already has a decision is a no-op and returns that decision.
    """
    warehouse = Warehouse(database)
    draft = warehouse.draft()
    if run_id in get_decisions(draft):
        return get_decisions(draft)[run_id]
    files = monthly_files.read_files(database.spark, paths)
    upkeep.take_files(draft, files, withdrawn=ledger.read(draft))
    models.expand_scope(draft, models.Scope.MARTS)

    checks_df = cut_lineage(check_keys(draft))
    failure_count = checks_df.select(
        sum_if(F.col("table_name") == FACT_TRIPS.name, "failures")
    ).first()[0]
    trip_count = draft.read(MART_DAILY).select(sum_or_zero("trip_count")).first()[0]
    passed = audits.is_within_share(failure_count, allowed_share, trip_count)
    decision = Decision(
        run_id,
        PUBLISHED if passed else REFUSED,
        trip_count,
        failure_count,
        allowed_share,
    )
    if passed:
        draft.notes[_PUBLICATION] = {"run_id": run_id, "replaces": draft.version}
    else:
        draft.revert(to=warehouse.at(draft.version))
    decision_columns = {name: F.lit(value) for name, value in asdict(decision).items()}
    draft.append(PUBLICATION_CHECKS, checks_df.withColumns(decision_columns))
    return _commit(draft, get_decisions(draft), decision)


def roll_back(
    database: Database, run_id: str, keep_corrections: bool = False
) -> Decision:
    """Restore the tables that the current publication replaced, without rewriting data.

    Deliveries loaded since that publication are also reverted and can be reloaded. If there is no
    earlier version to restore, the publication stays. Each new rollback goes back one more
    publication, but retrying the same `run_id` is a no-op.

    A stream does not redeliver corrections. With `keep_corrections`, those merged since are
    reapplied to the restored tables in the same commit, rewriting only the affected dates.

    Tracked history is rolled back with the warehouse, and tracking stays enabled. Manually recorded
    history is not part of a publication, so it is preserved, as are all audit results.
    """
    warehouse = Warehouse(database)
    draft = warehouse.draft()
    decisions = get_decisions(draft)
    if run_id in decisions:
        return decisions[run_id]
    target = warehouse.at(get_rollback_version(draft))
    if not target.is_stored(MART_DAILY):
        return _commit(draft, decisions, Decision(run_id, NOTHING_EARLIER))
    latest = warehouse.at(draft.version)
    draft.revert(to=target, keep=_get_preserved_tables(latest, keep_corrections))
    if history.is_tracking_enabled(latest):
        history.enable_tracking(draft)
    if keep_corrections:
        upkeep.apply_changes(draft, _corrections_between(target, latest))
    return _commit(draft, decisions, Decision(run_id, ROLLED_BACK))


def get_published_run(snapshot: Snapshot) -> str | None:
    """Return the id of the run that published the snapshot's tables, or None if never published."""
    return snapshot.notes.get(_PUBLICATION, {}).get("run_id")


def get_rollback_version(snapshot: Snapshot) -> int:
    """Return the version that a rollback would restore, or 0 if there is none."""
    return snapshot.notes.get(_PUBLICATION, {}).get("replaces", 0)


def get_decisions(snapshot: Snapshot) -> dict[str, Decision]:
    """Return all decisions keyed by run id, oldest first. Rollbacks preserve this log."""
    return {
        entry["run_id"]: Decision(**entry)
        for entry in snapshot.notes.get(_DECISIONS, [])
    }


def _get_preserved_tables(latest: Snapshot, keep_corrections: bool) -> list[Table]:
    """Return the tables that are excluded from a rollback."""
    tables = [PUBLICATION_CHECKS, audits.DELIVERY_AUDITS]
    if history.is_manually_recorded(latest):
        tables += [history.TRIP_VERSIONS, history.EFFECTIVE_CORRECTIONS]
    if keep_corrections or history.is_manually_recorded(latest):
        tables.append(REJECTED_CORRECTIONS)
    return tables


def _corrections_between(previous: Snapshot, latest: Snapshot) -> DataFrame:
    """Return corrections added since `previous`, including superseded ones if history is tracked."""
    is_tracked = history.is_tracking_enabled(latest)
    table = history.EFFECTIVE_CORRECTIONS if is_tracked else staging.WINNING_CORRECTIONS
    return changes.between(table, previous, latest).filter(F.col(changes.COPIES) > 0)


def _commit(
    draft: Draft, previous_decisions: dict[str, Decision], decision: Decision
) -> Decision:
    draft.notes[_DECISIONS] = list(
        map(asdict, [*previous_decisions.values(), decision])
    )
    draft.commit(f"run {decision.run_id}: {decision.outcome}")
    log.info("%s", decision)
    return decision
