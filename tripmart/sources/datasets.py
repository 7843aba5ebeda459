"""Reading a data folder: one Parquet table per name, such as `raw_trips.parquet`.

`raw_trips` stacks the monthly source files, with a `source_month` column that names each row's
file. `archive_trips` and `reissued_trips` do the same for older and for republished files. The
other tables are `trip_corrections`, `trip_feed` and `zone_lookup`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.rules import has_non_negative_fare, is_valid
from tripmart.schema import conform


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory with its source schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all source records as published."""
    return read_table(spark, data_dir, "raw_trips")


def read_staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records with a non-negative fare, conformed to the declared schema."""
    return conform(raw_trips(spark, data_dir).filter(has_non_negative_fare()))


def valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records that pass all validation rules, conformed to the declared schema."""
    return conform(raw_trips(spark, data_dir).filter(is_valid()))


def zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table that maps each `locationid` to its borough, name and service zone."""
    return read_table(spark, data_dir, "zone_lookup")


def get_source_months(df: DataFrame) -> list[str]:
    """Return the distinct `source_month` values in ascending order."""
    return sorted(
        row.source_month for row in df.select("source_month").distinct().collect()
    )


def split_by_month(df: DataFrame) -> dict[str, DataFrame]:
    """Split `df` into one DataFrame per source file, keyed by month in ascending order."""
    return {
        month: df.filter(F.col("source_month") == month).drop("source_month")
        for month in get_source_months(df)
    }
