"""Tests for auditing deliveries before they are published (write-audit-publish)."""

import pytest

from tests.support import day, create_df, rows, trip
from tests.warehouse.support import (
    FEBRUARY,
    JANUARY,
    make_correction,
    create_corrections_df,
    corrupt_partitions,
)
from tripmart.models.tables import FACT_TRIPS
from tripmart.warehouse import audits, key_checks, upkeep
from tripmart.warehouse.audits import DELIVERY_AUDITS, Limits, RefusedError
from tripmart.warehouse.models import Scope

STRICT_LIMITS = Limits(failure_share=0, lost_share=0)


def load(warehouse, delivery_id, name, records, limits=None):
    files = {name: create_df(warehouse.spark, records)}
    return upkeep.load_files(warehouse, delivery_id, files, limits=limits)


def test_rejected_delivery_commits_only_its_audit_and_allows_id_reuse(spark, warehouse):
    upkeep.keep(warehouse, Scope.FACT)
    january_trips = [trip("2023-01-05"), trip("2023-01-06")]
    before = load(warehouse, "first", JANUARY, january_trips)
    with pytest.raises(RefusedError, match=audits.KEY_FAILURES):
        load(warehouse, "second", FEBRUARY, january_trips[:1], STRICT_LIMITS)
    deletes_df = create_corrections_df(
        spark, make_correction(1, "2023-01-06", "2023-02-01", kind="delete")
    )
    with pytest.raises(RefusedError, match=audits.LOST_TRIPS):
        upkeep.merge_corrections(warehouse, "deletes", deletes_df, STRICT_LIMITS)

    after_rejection = warehouse.current()
    assert after_rejection.notes == before.notes
    assert (
        after_rejection.all_folders()
        == before.all_folders() + after_rejection.folders(DELIVERY_AUDITS)
    )

    after_retry = load(
        warehouse, "second", FEBRUARY, [trip("2023-02-01")], STRICT_LIMITS
    )
    assert (
        load(warehouse, "second", FEBRUARY, [], STRICT_LIMITS).version
        == after_retry.version
    )
    assert rows(after_retry.read(DELIVERY_AUDITS)) == [
        (3, "second", audits.KEY_FAILURES, day("2023-01-05"), 1, 0, 2, 1),
        (4, "deletes", audits.LOST_TRIPS, day("2023-01-06"), 1, 0, 0, 0),
        (5, "second", audits.ACCEPTED, day("2023-02-01"), 0, 0, 1, 0),
    ]


def test_audit_excludes_existing_failures_using_stored_check_results(warehouse):
    upkeep.keep(warehouse, Scope.FACT)
    january_trips = [trip("2023-01-05"), *[trip("2023-01-31", vendorid=None)] * 2]
    before = load(warehouse, "first", JANUARY, january_trips, Limits())
    corrupt_partitions(before, FACT_TRIPS, day("2023-01-05"), day("2023-01-31"))

    after = load(warehouse, "second", FEBRUARY, [trip("2023-01-31")], STRICT_LIMITS)
    assert rows(key_checks.summarize_results(after)) == [(4, 2, 0)]
    assert key_checks.check_changed_dates(warehouse).version == after.version


def test_audit_requires_fact_table(warehouse):
    upkeep.keep(warehouse, Scope.STAGED)
    with pytest.raises(ValueError, match="keeps the fact table"):
        upkeep.load_files(warehouse, "first", {}, limits=STRICT_LIMITS)


@pytest.mark.parametrize(
    ("figures", "outcome"),
    [
        ((0, 0, 0, 0), audits.ACCEPTED),
        ((50, 10, 100, 39), audits.ACCEPTED),
        ((50, 10, 100, 40), audits.KEY_FAILURES),
        ((100, 0, 71, 0), audits.ACCEPTED),
        ((100, 0, 70, 0), audits.LOST_TRIPS),
    ],
)
def test_limits_are_inclusive(figures, outcome):
    assert Limits(failure_share=0.29, lost_share=0.29).outcome(*figures) == outcome


def test_limits_must_be_fractions_not_percentages():
    with pytest.raises(ValueError, match="from 0 to 1"):
        Limits(failure_share=15)
