"""Checks for the primary and foreign keys that the star schema declares but does not enforce."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.numbers import sum_if
from tripmart.functions.trip import ROUTE
from tripmart.models.tables import DIM_DATETIME, DIM_ZONES, FACT_TRIPS
from tripmart.operators.frames import cut_lineage, union_all
from tripmart.sources.database import Database
from tripmart.sources.snapshots import Snapshot

# Primary key of each star schema table, expected to be unique and non-null.
PRIMARY_KEYS = (
    (DIM_ZONES, "location_id"),
    (DIM_DATETIME, "datetime_id"),
    (FACT_TRIPS, "trip_id"),
)

_HOUR_KEYS = ("pickup_datetime_id", "dropoff_datetime_id")

# Maps each parent table to its key and the fact columns that reference it.
FOREIGN_KEYS = {
    "dim_datetime": ("datetime_id", _HOUR_KEYS),
    "dim_zones": ("location_id", ROUTE),
    "zone_lookup": ("locationid", ROUTE),
}


def repeated_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the duplicate non-null values of `key` with their `record_count`."""
    counts_df = (
        rows.dropna(subset=key).groupBy(key).agg(F.count("*").alias("record_count"))
    )
    return counts_df.filter(F.col("record_count") > 1)


def null_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the rows where `key` is null."""
    return rows.filter(F.col(key).isNull())


def check_keys(database: Database | Snapshot) -> DataFrame:
    """Run unique and not-null checks on each primary key and return the failure counts.

    Failures are reported as rows rather than raised, so one failure never hides another.
    """
    reports = []
    for table, key in PRIMARY_KEYS:
        table_df = database.read(table)
        for check_name, find_failures in (
            ("unique", repeated_keys),
            ("not_null", null_keys),
        ):
            labels = (F.lit(name) for name in (table.name, key, check_name))
            reports.append(find_failures(table_df, key).select(*labels, F.count("*")))
    report_df = union_all(
        report_df.toDF("table_name", "column_name", "check_name", "failures")
        for report_df in reports
    )
    return report_df.withColumn("passed", F.col("failures") == 0)


def find_duplicate_trip_ids(fact_df: DataFrame) -> DataFrame:
    """Return duplicate trip ids in the fact table. A `route_count` above 1 marks a collision."""
    # count() skips null ids. An explicit filter would be pushed down and recompute each trip's hash.
    counts_df = (
        fact_df.select("trip_id", *ROUTE)
        .groupBy("trip_id")
        .agg(
            F.count("trip_id").alias("record_count"),
            F.count_distinct(*ROUTE).alias("route_count"),
        )
    )
    return counts_df.filter(F.col("record_count") > 1)


def check_foreign_keys(
    fact_df: DataFrame, parent_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count null and orphaned foreign keys for each fact column and parent in `FOREIGN_KEYS`.

    One scan counts the fact rows per key value, so only distinct values are joined to the parents.
    """
    fk_columns = (*_HOUR_KEYS, *ROUTE)
    string_keys_df = fact_df.select(
        *(F.col(name).cast("string").alias(name) for name in fk_columns)
    )
    key_counts_df = string_keys_df.unpivot([], fk_columns, "column_name", "value")
    key_counts_df = cut_lineage(key_counts_df.groupBy("column_name", "value").count())

    is_orphan = F.col("value").isNotNull() & F.col("known").isNull()
    reports = []
    for name, parent_df in parent_tables.items():
        parent_key, referencing_columns = FOREIGN_KEYS[name]
        parent_keys_df = parent_df.select(
            F.col(parent_key).cast("string").alias("known")
        ).distinct()
        for column in referencing_columns:
            values_df = key_counts_df.filter(F.col("column_name") == column)
            report_df = values_df.join(
                parent_keys_df, F.col("value") == F.col("known"), "left"
            ).select(
                F.lit(column).alias("column_name"),
                F.lit(name).alias("parent_table"),
                sum_if(F.col("value").isNull(), "count").alias("null_rows"),
                sum_if(is_orphan, "count").alias("orphan_rows"),
                F.count_if(is_orphan).alias("orphan_values"),
            )
            reports.append(report_df)
    return union_all(reports)
