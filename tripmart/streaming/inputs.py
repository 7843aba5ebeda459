"""Streaming readers for Parquet landing directories."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tripmart.plans.corrections import CORRECTION_COLUMNS
from tripmart.schema import TRIP_COLUMNS, conform, to_ddl
from tripmart.sources.feed import MESSAGE_COLUMNS
from tripmart.sources.monthly_files import with_source_month


def trip_files(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream conformed trips, with `source_month` parsed from the end of each file name."""
    return conform(
        with_source_month(_read_file_stream(spark, path, TRIP_COLUMNS, files_per_batch))
    )


def message_files(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw, unparsed messages from the live feed."""
    return _read_file_stream(spark, path, MESSAGE_COLUMNS, files_per_batch)


def correction_files(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream vendor corrections."""
    return _read_file_stream(spark, path, CORRECTION_COLUMNS, files_per_batch)


def _read_file_stream(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    files_per_batch: int | None,
) -> DataFrame:
    # Raise maxFileAge: by default Spark skips files a week older than the newest one it has seen.
    reader = spark.readStream.schema(to_ddl(columns)).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{path}/*.parquet")
