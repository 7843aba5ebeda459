"""Entry points that run each data quality check and audit against a data directory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.fingerprint import fingerprint
from tripmart.functions.keys import trip_id_text
from tripmart.functions.wallclock import Period
from tripmart.models import dimensions
from tripmart.models.fact import fact_rows
from tripmart.operators.frames import cut_lineage, union_all
from tripmart.plans import corrections
from tripmart.plans.build import build_marts, build_star
from tripmart.quality import (
    keys,
    near_duplicates,
    outliers,
    profiles,
    reconciliation,
    vendors,
)
from tripmart.schema import DROPOFF, TRIP_KEY
from tripmart.sources.database import Database
from tripmart.sources.datasets import (
    raw_trips,
    read_table,
    read_staged_trips,
    valid_trips,
    zone_lookup,
)
from tripmart.sources.feed import parse_messages

# Q1 2023, excluding the first two weeks, which serve as the initial baseline window.
MONITORING_PERIOD = Period(dt.date(2023, 1, 15), dt.date(2023, 3, 31))


def key_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dimension and fact tables, then run the six key checks on them."""
    database = Database.scratch(spark)
    build_star(database, read_staged_trips(spark, data_dir))
    return keys.check_keys(database)


def duplicate_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-unique trip IDs, distinguishing duplicates from ID collisions between routes."""
    return keys.find_duplicate_trip_ids(fact_rows(read_staged_trips(spark, data_dir)))


def null_key_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows that fail the not-null check on the trip ID."""
    staged_df = read_staged_trips(spark, data_dir).withColumn("id_text", trip_id_text())
    return fact_rows(keys.null_keys(staged_df, "id_text")).drop("trip_id")


def foreign_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check fact rows for null and orphaned foreign keys to both dimensions and the zone lookup."""
    staged_df = read_staged_trips(spark, data_dir)
    parent_tables = {
        "dim_datetime": cut_lineage(dimensions.build_calendar(staged_df)),
        "dim_zones": cut_lineage(dimensions.zones(staged_df)),
        "zone_lookup": zone_lookup(spark, data_dir),
    }
    return keys.check_foreign_keys(fact_rows(staged_df), parent_tables)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, NaNs, distinct values and min/max of each numeric column per monthly file."""
    return profiles.profile_numeric_columns(raw_trips(spark, data_dir))


def schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check archived and current files against the declared schema and count lost values."""
    source_dfs = (
        read_table(spark, data_dir, name) for name in ("archive_trips", "raw_trips")
    )
    return union_all(profiles.check_schema_conformance(df) for df in source_dfs)


def out_of_month_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving and misdated trips that fall outside their source file's month."""
    return profiles.profile_out_of_month_trips(read_staged_trips(spark, data_dir))


def monthly_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in fare, distance and duration between consecutive monthly files."""
    return profiles.compute_distribution_drift(valid_trips(spark, data_dir))


def rule_failures_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation rule failures and implausible trips per vendor and month."""
    return vendors.count_rule_failures(raw_trips(spark, data_dir))


def amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each vendor's billed total differs from the sum of its charges."""
    return vendors.amount_mismatches(valid_trips(spark, data_dir))


def vendor_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages and spikes in each vendor's daily volume against its previous two weeks."""
    return vendors.detect_volume_anomalies(
        read_staged_trips(spark, data_dir), MONITORING_PERIOD
    )


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fare outliers among trips with the same rate code and similar distance."""
    return outliers.fare_outliers(valid_trips(spark, data_dir))


def near_duplicate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of records that a meter resent with timestamps shifted by up to five seconds."""
    return near_duplicates.find_near_duplicate_groups(valid_trips(spark, data_dir))


def reversed_trips_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each day's revenue was later reversed."""
    return reconciliation.compute_reversed_revenue(raw_trips(spark, data_dir))


def reissued_month_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unchanged, removed and added rows in each reissued monthly file, by pickup date."""
    reissued_df = read_table(spark, data_dir, "reissued_trips")
    return reconciliation.diff_reissued_months(raw_trips(spark, data_dir), reissued_df)


def feed_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the trips from the live feed with those in the monthly files."""
    feed_df = parse_messages(read_table(spark, data_dir, "trip_feed"), TRIP_KEY)
    return reconciliation.reconcile_feed_with_files(feed_df, raw_trips(spark, data_dir))


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each sender's messages that arrive within a given time of dropoff."""
    feed_df = read_table(spark, data_dir, "trip_feed")
    return vendors.compute_feed_completeness(parse_messages(feed_df, [DROPOFF]))


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how merging vendor corrections would change trip counts and revenue, by date."""
    corrections_df = corrections.get_valid_corrections(
        read_table(spark, data_dir, "trip_corrections")
    )
    latest_df = corrections.latest_per_trip(corrections_df)
    return reconciliation.compute_correction_impact(
        raw_trips(spark, data_dir), latest_df
    )


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema and marts, then reconcile each mart's totals with the fact table."""
    database = Database.scratch(spark)
    build_star(database, read_staged_trips(spark, data_dir))
    build_marts(database)
    return reconciliation.reconcile_marts_with_fact(database)


def payload_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each message's full payload so that duplicate content can be detected.

    Payloads are hashed before redeliveries are deduplicated, to avoid shuffling them.
    """
    feed_df = read_table(spark, data_dir, "trip_feed")
    return feed_df.select(
        "message_id", fingerprint("payload").alias("fingerprint")
    ).distinct()
