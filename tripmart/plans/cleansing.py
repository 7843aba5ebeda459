"""Quarantine and deduplication jobs. Each writes two tables so no record is silently dropped."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import trip
from tripmart.functions.rules import all_not_null, is_valid, rejection_reason
from tripmart.operators.frames import run_concurrently
from tripmart.schema import (
    DROPOFF,
    PICKUP_ZONE,
    TRIP_COLUMNS,
    TRIP_KEY,
    conform,
    declared,
)
from tripmart.sources.database import Database
from tripmart.sources.table import Table

_RECORD_COLUMNS = {"source_month": "string", **TRIP_COLUMNS}

# Deduplication keeps the record that sorts highest on these columns for each trip.
DEDUP_ORDER = ("source_month", DROPOFF, "total_amount", "fare_amount", "trip_distance")

UNIQUE_TRIPS = Table(
    "unique_trips",
    "One surviving record per trip name, and how many records had that name",
    {**_RECORD_COLUMNS, "record_count": "bigint", "pickup_date": "date"},
    partition_by=("pickup_date",),
    cluster_by=(PICKUP_ZONE,),
)

UNKEYED_TRIPS = Table(
    "unnamed_trips", "Valid records without a vendor or a zone", _RECORD_COLUMNS
)

ACCEPTED_TRIPS = Table(
    "accepted_trips",
    "Source records that pass every validity rule",
    _RECORD_COLUMNS,
    partition_by=("source_month",),
)

REJECTED_TRIPS = Table(
    "rejected_trips",
    "Source records with the first validity rule that they fail",
    {**_RECORD_COLUMNS, "reason": "string"},
    partition_by=("source_month",),
)


def quarantine(database: Database, records_df: DataFrame) -> None:
    """Overwrite the accepted and rejected trip tables. Both keep all source columns.

    Records are already grouped by source file, so month partitions are written without a shuffle.
    """
    records_df = conform(records_df)
    rejected_df = records_df.filter(~is_valid()).withColumn(
        "reason", rejection_reason()
    )
    outputs = (
        (ACCEPTED_TRIPS, records_df.filter(is_valid())),
        (REJECTED_TRIPS, rejected_df),
    )
    steps = (
        partial(
            database.replace, table.with_columns(**dict(df.dtypes)), df, is_grouped=True
        )
        for table, df in outputs
    )
    run_concurrently(database.spark, steps)


def select_survivors(records_df: DataFrame) -> DataFrame:
    """Return one full record per trip key, with the number of records that shared the key.

    Grouping on the key columns keeps routes with colliding trip IDs separate. The remaining
    columns break ties in `DEDUP_ORDER`, so the result does not depend on row order.
    """
    tiebreak_cols = [
        name for name in records_df.columns if name not in TRIP_KEY + DEDUP_ORDER
    ]
    best_record = F.max(F.struct(*DEDUP_ORDER, *tiebreak_cols)).alias("best")
    deduped_df = records_df.groupBy(*TRIP_KEY).agg(
        best_record, F.count("*").alias("record_count")
    )
    return deduped_df.select(*TRIP_KEY, "best.*", "record_count")


def deduplicate(database: Database, valid_df: DataFrame) -> None:
    """Overwrite the tables of deduplicated trips and of records with an incomplete trip key."""
    records_df = declared(valid_df, "source_month")
    has_key = all_not_null(*TRIP_KEY)
    unique_df = select_survivors(records_df.filter(has_key)).select(
        "*", trip.pickup_date()
    )
    steps = (
        partial(database.replace, UNIQUE_TRIPS, unique_df),
        partial(database.replace, UNKEYED_TRIPS, records_df.filter(~has_key)),
    )
    run_concurrently(database.spark, steps)
