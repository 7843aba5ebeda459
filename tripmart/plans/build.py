"""Rebuild the star schema and its marts, or run the full pipeline from source files to marts."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.measures import MEASURE_COLUMNS
from tripmart.functions.numbers import sum_or_zero
from tripmart.functions.trip import ZONE
from tripmart.models import dimensions, marts
from tripmart.models.fact import fact_rows
from tripmart.models.tables import (
    DAILY_SUMS,
    DIM_DATETIME,
    DIM_ZONES,
    FACT_TRIPS,
    MART_DAILY,
    MART_HOURLY,
    MART_LOCATION,
    STAGED_TRIPS,
    ZONE_DAY_SUMS,
)
from tripmart.operators.frames import (
    cut_lineage,
    empty_frame,
    run_concurrently,
    union_all,
)
from tripmart.plans.ingest import ingest
from tripmart.sources.database import Database
from tripmart.sources.snapshots import Snapshot
from tripmart.sources.table import Table

DIMENSIONS = (DIM_ZONES, DIM_DATETIME)
MARTS = (MART_DAILY, MART_HOURLY, MART_LOCATION)


def load_and_build(
    source_folder: str, months: Iterable[str], lake_folder: str, database: Database
) -> DataFrame:
    """Ingest the given months, rebuild the models, and return the row counts per source file."""
    report_df = ingest(source_folder, months, lake_folder, database)
    build_models(database)
    return report_df


def build_models(database: Database) -> None:
    """Rebuild all six model tables from the staged table: first the star schema, then its marts."""
    build_star(database, database.read(STAGED_TRIPS), is_grouped=True)
    build_marts(database)


def build_star(
    database: Database, staged_df: DataFrame, is_grouped: bool = False
) -> None:
    """Overwrite the fact table and both dimensions.

    Set `is_grouped` to skip the shuffle if trips are grouped by pickup date, as in the staged table.
    """
    steps = (
        partial(database.replace, FACT_TRIPS, fact_rows(staged_df), is_grouped),
        partial(database.replace, DIM_ZONES, dimensions.zones(staged_df)),
        partial(database.replace, DIM_DATETIME, dimensions.build_calendar(staged_df)),
    )
    run_concurrently(database.spark, steps)


def build_marts(database: Database) -> None:
    """Rebuild the three marts from the stored fact table and dimensions.

    The marts then match the fact table exactly, so earlier incremental merges are discarded.
    """
    fact_df, zones_df, calendar_df = (
        database.read(table) for table in (FACT_TRIPS, *DIMENSIONS)
    )
    if database.is_stored(DAILY_SUMS):
        database.replace(DAILY_SUMS, empty_frame(database.spark, DAILY_SUMS.columns))

    def build_from_sums() -> None:
        sums_df = cut_lineage(marts.zone_day_sums(fact_df))
        outputs = (
            (MART_DAILY, marts.daily_from_sums(sums_df)),
            (MART_LOCATION, marts.by_location_from_sums(sums_df, zones_df)),
            (ZONE_DAY_SUMS, sums_df),
        )
        run_concurrently(
            database.spark, (partial(database.replace, *output) for output in outputs)
        )

    build_hourly = partial(
        database.replace, MART_HOURLY, marts.hourly(fact_df, calendar_df)
    )
    run_concurrently(database.spark, (build_from_sums, build_hourly))


def read_marts(database: Database | Snapshot) -> DataFrame:
    """Union all three marts, keyed by `mart` and `group_key` (a date, hour or zone)."""
    mart_specs = (
        ("daily", MART_DAILY, "pickup_date"),
        (
            "hourly",
            MART_HOURLY,
            "format_string('%04d%02d%02d%02d', year, month, day, hour_of_day)",
        ),
        ("location", MART_LOCATION, ZONE),
    )
    return union_all(
        database.read(table).selectExpr(
            f"'{mart}' AS mart", f"string({key_expr}) AS group_key", *MEASURE_COLUMNS
        )
        for mart, table, key_expr in mart_specs
    )


def compute_table_totals(database: Database | Snapshot) -> DataFrame:
    """Return the row count, trip count and total revenue of each model table."""

    def compute_totals(table: Table) -> DataFrame:
        if table in DIMENSIONS:
            trip_count = F.lit(None).cast("long")
            revenue = F.lit(None).cast("double")
        elif table == FACT_TRIPS:
            trip_count = F.count("*")
            revenue = sum_or_zero("total_amount")
        else:
            trip_count = sum_or_zero("trip_count")
            revenue = sum_or_zero("total_revenue")
        return database.read(table).select(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            trip_count.alias("trip_count"),
            revenue.alias("total_revenue"),
        )

    tables = (*DIMENSIONS, FACT_TRIPS, *MARTS)
    return union_all(
        run_concurrently(
            database.spark, (partial(compute_totals, table) for table in tables)
        )
    )
