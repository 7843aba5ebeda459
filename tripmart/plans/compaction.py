"""Compact the small files produced by frequent appends."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.sources import filesystem
from tripmart.sources.database import Database
from tripmart.sources.table import Dates, Table

TARGET_FILE_BYTES = 64 * 1024 * 1024

# A partition is compacted once its file count exceeds this multiple of its target count.
_FILE_COUNT_TOLERANCE = 1.25


def files_per_date(database: Database, table: Table) -> DataFrame:
    """Return the file count and total bytes of each date partition without opening any files."""
    date_col = table.partition_by[0]
    files_df = database.spark.read.format("binaryFile").load(database.folder(table))
    if date_col not in files_df.columns:
        files_df = files_df.withColumn(date_col, F.lit(None)).limit(0)
    return files_df.groupBy(F.col(date_col).cast("date").alias(date_col)).agg(
        F.count("*").alias("file_count"), F.sum("length").alias("byte_count")
    )


def compact(
    database: Database, table: Table, target_file_bytes: int = TARGET_FILE_BYTES
) -> Dates:
    """Compact the date partitions that have too many files for their size and return their dates.

    A large partition may be split across writers and still exceed the target file count. The
    resulting count is recorded, so the partition is skipped until appends add more files.

    No rows are added, dropped or changed. After an interruption, the next run first recovers
    any partitions that were being replaced from the journal.
    """
    if len(table.partition_by) != 1 or table.columns[table.partition_by[0]] != "date":
        raise ValueError(f"{table.name} is not partitioned by date alone")
    database.recover(table)
    metadata_path = f"{database.folder(table)}/_COMPACTED"
    previous_counts = filesystem.read_metadata(database.spark, metadata_path) or {}
    fragmented_dates = set()
    for date, file_count, byte_count in files_per_date(database, table).collect():
        target_count = max(
            math.ceil(byte_count / target_file_bytes), previous_counts.get(str(date), 1)
        )
        if file_count > _FILE_COUNT_TOLERANCE * target_count:
            fragmented_dates.add(date)
    if fragmented_dates:
        database.rewrite_dates(table, fragmented_dates, lambda df: df)
        new_counts = (
            files_per_date(database, table)
            .filter(table.on_dates(fragmented_dates))
            .collect()
        )
        filesystem.write_note(
            database.spark,
            metadata_path,
            previous_counts | {str(row[0]): row[1] for row in new_counts},
        )
    return fragmented_dates
