"""Data lake of cleaned Parquet files, partitioned by source month."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.frames import run_concurrently
from tripmart.schema import TRIP_COLUMNS, to_ddl
from tripmart.sources import filesystem
from tripmart.sources.monthly_files import checked_month, parse_month

# Glob for the files in a working folder that are ready to publish.
PROCESSED_FILES = "processed_*.parquet"


@dataclass(frozen=True)
class Lake:
    """Months under `root`, as `source_month=yyyy-MM` folders that a table can partition by."""

    spark: SparkSession
    root: str

    def folder(self, month: str) -> str:
        return f"{self.root}/source_month={checked_month(month)}"

    def has_month(self, month: str) -> bool:
        return filesystem.exists(self.spark, self.folder(month))

    def read_month(self, month: str) -> DataFrame:
        """Read one month using the declared trip schema."""
        return self.spark.read.schema(to_ddl(TRIP_COLUMNS)).parquet(self.folder(month))

    def read_all(self) -> DataFrame:
        """Read all months with a merged schema, including the `source_month` partition column."""
        return self.spark.read.option("mergeSchema", "true").parquet(self.root)

    def write_months(self, month_dfs: Mapping[str, DataFrame]) -> None:
        """Overwrite only the given month partitions, each with its own schema.

        The whole partition folder is replaced, which clears stale rows from a month that is now
        empty as well as partial output from an interrupted write. No shuffle is required.
        """
        run_concurrently(
            self.spark, (partial(self._write, *item) for item in month_dfs.items())
        )

    def publish(self, working_folder: str) -> list[str]:
        """Copy a working folder's processed files into the lake, and return their months."""
        paths = {}
        for path in filesystem.glob_paths(
            self.spark, f"{working_folder}/{PROCESSED_FILES}"
        ):
            month = parse_month(path)
            if month in paths:
                raise ValueError(f"{paths[month]} and {path} both claim to be {month}")
            paths[month] = path
        self.write_months(
            {month: self.spark.read.parquet(path) for month, path in paths.items()}
        )
        return sorted(paths)

    def _write(self, month: str, df: DataFrame) -> None:
        df.drop("source_month").write.mode("overwrite").parquet(self.folder(month))
