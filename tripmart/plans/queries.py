"""Entry points that run each maintenance job on a data directory using a scratch database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.models import marts
from tripmart.models.fact import fact_rows
from tripmart.models.tables import EXTERNAL_TRIPS, FACT_TRIPS, MART_DAILY
from tripmart.operators.frames import cut_lineage, empty_frame, union_all
from tripmart.plans import build, cleansing, incremental, ingest, reissue, repair
from tripmart.schema import DROPOFF, DROPOFF_ZONE, PICKUP, PICKUP_ZONE, TRIP_KEY
from tripmart.sources import filesystem
from tripmart.sources.database import Database
from tripmart.sources.datasets import (
    split_by_month,
    raw_trips,
    read_table,
    read_staged_trips,
    valid_trips,
)
from tripmart.sources.lake import Lake

_AUDIT_COLUMNS = (DROPOFF, "trip_distance", "fare_amount", "total_amount")


def build_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the trips, rebuild all six models, and return the totals for each table."""
    database = Database.scratch(spark)
    ingest.stage(database, read_staged_trips(spark, data_dir))
    build.build_models(database)
    return build.compute_table_totals(database)


def incremental_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load months incrementally and return a snapshot of the affected mart rows after each load."""
    database = Database.scratch(spark)
    history = [empty_frame(spark, {"source_month": "string", **MART_DAILY.columns})]
    for month, staged_df in split_by_month(read_staged_trips(spark, data_dir)).items():
        dates = incremental.merge_into_daily_mart(database, month, staged_df)
        affected_df = database.read(MART_DAILY).filter(MART_DAILY.on_dates(dates))
        history.append(
            cut_lineage(affected_df.withColumn("source_month", F.lit(month)))
        )
    return union_all(history)


def incremental_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load months incrementally and return the month that introduced each zone and date."""
    database = Database.scratch(spark)
    for month, staged_df in split_by_month(read_staged_trips(spark, data_dir)).items():
        incremental.insert_new_dimension_members(database, month, staged_df)
    return incremental.get_member_history(database)


def replace_reissued_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table and daily mart, replace the reissued months, and return the mart."""
    database = Database.scratch(spark)
    lake = Lake(spark, filesystem.create_scratch_folder(spark))
    raw_by_month = split_by_month(raw_trips(spark, data_dir))
    lake.write_months(
        {month: ingest.clean_trips(df) for month, df in raw_by_month.items()}
    )
    ingest.register_months(database, lake, raw_by_month)
    database.replace(FACT_TRIPS, fact_rows(database.read(EXTERNAL_TRIPS)))
    database.replace(MART_DAILY, marts.daily(database.read(FACT_TRIPS)))
    reissue.replace_months(
        database, lake, split_by_month(read_table(spark, data_dir, "reissued_trips"))
    )
    return database.read(MART_DAILY)


def rejected_trips_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the source records and return the quarantined ones with their rejection reasons."""
    database = Database.scratch(spark)
    cleansing.quarantine(database, raw_trips(spark, data_dir))
    rejected_df = database.read(cleansing.REJECTED_TRIPS)
    return rejected_df.select("source_month", "reason", *TRIP_KEY, *_AUDIT_COLUMNS)


def deduplicated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the valid trips and return each with its source record count."""
    database = Database.scratch(spark)
    cleansing.deduplicate(database, valid_trips(spark, data_dir))
    deduplicated_df = database.read(cleansing.UNIQUE_TRIPS)
    return deduplicated_df.select(
        *TRIP_KEY, "source_month", *_AUDIT_COLUMNS, "record_count"
    )


def trip_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute invalid distances and dropoff times of paid trips; return valid and repaired trips."""
    database = Database.scratch(spark)
    repair.repair_trips(database, raw_trips(spark, data_dir))
    trip_columns = ("vendorid", PICKUP, DROPOFF, PICKUP_ZONE, DROPOFF_ZONE)
    measure_columns = ("trip_distance", "fare_amount", "total_amount")
    flag_columns = ("distance_estimated", "dropoff_estimated")
    return database.read(repair.REPAIRED_TRIPS).select(
        *trip_columns, *measure_columns, *flag_columns
    )
