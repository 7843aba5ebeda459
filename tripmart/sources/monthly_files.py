"""Readers for the monthly source Parquet files, whose schema drifts over the years."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.frames import run_concurrently, union_all
from tripmart.schema import declared
from tripmart.sources import filesystem

# The publisher's file naming convention. A folder of part files with this name also works.
FILE_NAME = "yellow_tripdata_{month}.parquet"

_MONTH_PATTERN = r"\d{4}-(?:0[1-9]|1[0-2])"
_MONTH_IN_PATH_PATTERN = rf"_({_MONTH_PATTERN})\.parquet(?:/[^/]*)?$"


def checked_month(month: str) -> str:
    """Return `month` after validating it as yyyy-MM, since it is used in paths and SQL."""
    if not re.fullmatch(_MONTH_PATTERN, month):
        raise ValueError(f"{month!r} is not a month of the form yyyy-MM")
    return month


def validate_months(months: Iterable[str]) -> list[str]:
    """Validate, deduplicate and sort the given months."""
    return sorted(set(map(checked_month, months)))


def parse_month(path: str) -> str:
    """Extract the month from a file name."""
    match = re.search(_MONTH_IN_PATH_PATTERN, path)
    if not match:
        raise ValueError(f"The name of {path} does not end in _yyyy-MM.parquet")
    return match[1]


def resolve_month_paths(
    spark: SparkSession, folder: str, months: Iterable[str]
) -> dict[str, str]:
    """Return the file path for each month, or raise an error listing all missing files."""
    paths = {
        month: f"{folder}/{FILE_NAME.format(month=month)}"
        for month in validate_months(months)
    }
    if not paths:
        raise ValueError("No months are listed")
    missing = [path for path in paths.values() if not filesystem.exists(spark, path)]
    if missing:
        raise FileNotFoundError(f"Missing monthly files: {', '.join(missing)}")
    return paths


def read_months(
    spark: SparkSession, folder: str, months: Iterable[str]
) -> dict[str, DataFrame]:
    """Read each requested month with its own schema. Other files in the folder are not opened.

    If files are missing, this fails before anything is read.
    """
    paths = resolve_month_paths(spark, folder, months)
    return dict(zip(paths, _open(spark, paths.values())))


def read_files(spark: SparkSession, paths: Sequence[str]) -> dict[str, DataFrame]:
    """Read each file with its own schema, keyed by name. Duplicate names get a numeric suffix."""
    dfs_by_name, name_counts = {}, Counter()
    for path, df in zip(paths, _open(spark, paths)):
        name = path.rstrip("/").rpartition("/")[2]
        name_counts[name] += 1
        dfs_by_name[
            name if name_counts[name] == 1 else f"{name} ({name_counts[name]})"
        ] = df
    return dfs_by_name


def read_conformed(spark: SparkSession, folder: str) -> DataFrame:
    """Read all monthly files into one DataFrame with `source_month` and the declared columns.

    Spark cannot read a column as an integer from one file and as a double from the next, so the
    files are grouped by schema: one scan per distinct schema, regardless of the number of months.
    """
    paths = filesystem.glob_paths(
        spark, f"{folder}/*_[0-9][0-9][0-9][0-9]-[0-9][0-9].parquet"
    )
    if not paths:
        raise FileNotFoundError(f"No monthly files in {folder}")
    paths_by_schema = defaultdict(list)
    for path, df in zip(paths, _open(spark, paths)):
        paths_by_schema[df.schema.toDDL()].append(path)
    scans = (
        spark.read.schema(schema).parquet(*files)
        for schema, files in paths_by_schema.items()
    )
    return union_all(
        declared(with_source_month(scan), "source_month") for scan in scans
    )


def with_source_month(df: DataFrame) -> DataFrame:
    """Add `source_month` to a batch or streaming file scan, parsed from each row's file path."""
    month = F.regexp_extract("_metadata.file_path", _MONTH_IN_PATH_PATTERN, 1)
    return df.withColumn("source_month", F.nullif(month, F.lit("")))


def count_rows_by_month(
    files: Mapping[str, DataFrame], count_col: str = "row_count"
) -> DataFrame:
    """Return the row count of each month, including empty months. No column data is read."""
    return union_all(
        df.select(F.lit(month).alias("source_month"), F.count("*").alias(count_col))
        for month, df in files.items()
    )


def _open(spark: SparkSession, paths: Iterable[str]) -> list[DataFrame]:
    return run_concurrently(
        spark, (partial(spark.read.parquet, path) for path in paths)
    )
