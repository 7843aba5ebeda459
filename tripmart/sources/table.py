"""Table schema and layout definitions, with helpers to repartition and sort data for writing."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.schema import quoted

Dates = Collection[dt.date | None]

# A date with more than this fraction of the rows is skewed and is split across write tasks.
SKEW_SHARE_THRESHOLD = 1 / 16

# Lower bound on the target rows per split, to avoid small files.
LEAST_SLICE_ROWS = 500_000

# Cap the rows per file, since scans are split by bytes and duplicates compress to almost nothing.
MAX_RECORDS_PER_FILE = 2_000_000


@dataclass(frozen=True)
class Table:
    """A table's schema and physical layout.

    `partition_by` creates one folder per value for partition pruning. `cluster_by` sorts the rows
    within each file, enabling data skipping through Parquet statistics. The description and the
    column `notes` appear as comments in the catalog.

    `is_summary` marks aggregate tables whose partition size is bounded by zones and hours,
    regardless of trip volume. `keeps_repeats` marks tables that can hold any number of duplicates.
    """

    name: str
    description: str
    columns: Mapping[str, str]
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    is_summary: bool = False
    keeps_repeats: bool = False
    notes: Mapping[str, str] = field(default_factory=dict)

    def with_columns(self, **columns: str) -> Table:
        """Return a copy with additional columns, which read as null from older files."""
        return replace(self, columns={**self.columns, **columns})

    def on_dates(self, dates: Dates) -> Column:
        """Build a partition filter for the given dates. None matches the null partition."""
        date_col = quoted(self.partition_by[0])
        literals = (
            ", ".join(f"DATE '{date}'" for date in sorted(filter(None, dates)))
            or "null"
        )
        return F.expr(
            f"{date_col} IN ({literals})"
            + (f" OR {date_col} IS NULL" if None in dates else "")
        )

    def dates_in(self, df: DataFrame) -> set[dt.date | None]:
        """Return the distinct partition dates in `df`. Low cardinality makes the collect safe."""
        return {row[0] for row in df.select(self.partition_by[0]).distinct().collect()}

    def typed(self, df: DataFrame) -> DataFrame:
        """Select the table's columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({quoted(c)} AS {dtype}) AS {quoted(c)}"
                for c, dtype in self.columns.items()
            )
        )

    def laid_out(self, df: DataFrame, is_grouped: bool = False) -> DataFrame:
        """Cast, repartition and sort `df` so that it writes as few files in clustering order.

        Set `is_grouped` to skip the shuffle when each partition's rows are already co-located,
        for example when they were read from a table with the same partitioning.
        """
        df = self.typed(df)
        if not is_grouped:
            df = self._grouped(df)
        sort_cols = [*self.partition_by, *self.cluster_by]
        return df.sortWithinPartitions(*sort_cols) if sort_cols else df

    def in_ranges(self, df: DataFrame, sizes: Collection[int]) -> DataFrame:
        """Range-partition `df` in clustering order, given per-partition row counts in `sizes`.

        Many small partitions are spread across the cores, since file open cost dominates. A large
        partition is split across tasks, and a single small partition stays a single file.
        """
        num_tasks = max(
            min(len(sizes), _cores(df)), math.ceil(sum(sizes) / LEAST_SLICE_ROWS), 1
        )
        return df.repartitionByRange(num_tasks, *self.partition_by, *self.cluster_by)

    def _grouped(self, df: DataFrame) -> DataFrame:
        """Co-locate each partition's rows, splitting large partitions across tasks.

        The rebalance hint splits oversized partitions by bytes. Summary tables avoid it because it
        would coalesce all their partitions into one task, where the file open cost adds up.
        """
        if self.is_summary:
            return df.repartition(_cores(df), *self.partition_by)
        if self.cluster_by and not self.partition_by:
            return df.repartitionByRange(*self.cluster_by)
        if self.keeps_repeats and (salt_buckets := self._busy_dates(df)):
            return self._in_slices(df, salt_buckets)
        return df.hint("rebalance", *self.partition_by)

    def _busy_dates(self, df: DataFrame) -> dict[dt.date | None, int]:
        """Detect skewed dates by row count and return the number of salt buckets for each."""
        sizes = dict(df.groupBy(self.partition_by[0]).count().collect())
        total_rows = sum(sizes.values())
        bucket_rows = max(total_rows / (2 * _cores(df)), LEAST_SLICE_ROWS)
        threshold = max(SKEW_SHARE_THRESHOLD * total_rows, bucket_rows)
        return {
            date: math.ceil(n / bucket_rows)
            for date, n in sizes.items()
            if n > threshold
        }

    def _in_slices(
        self, df: DataFrame, salt_buckets: Mapping[dt.date | None, int]
    ) -> DataFrame:
        """Salt each skewed date's rows round-robin, regardless of the input partitioning.

        Rebalancing alone uses compressed size, so it treats millions of duplicates as a small
        partition. Duplicates differ only by position, so the salt is positional. Sorting first
        keeps the salt assignment deterministic across task retries.
        """
        bucket_counts = (
            F.when(self.on_dates([date]), n) for date, n in salt_buckets.items()
        )
        salt = F.monotonically_increasing_id() % F.coalesce(*bucket_counts, F.lit(1))
        sorted_df = df.sortWithinPartitions(F.xxhash64(*map(quoted, self.columns)))
        salted_df = sorted_df.withColumn("slice", salt)
        return salted_df.hint("rebalance", self.partition_by[0], "slice").drop("slice")


def _cores(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism
