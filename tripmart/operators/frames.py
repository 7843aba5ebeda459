"""Helpers for combining and materializing DataFrames and running Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.sources.filesystem import create_scratch_folder, get_shared_folder

Key = TypeVar("Key")
Result = TypeVar("Result")

# A million rows with a few numeric columns take tens of megabytes on each executor.
BROADCAST_ROW_LIMIT = 1_000_000

_CONCURRENT_JOBS = 8

_MAX_ESTIMATE_DIGITS = 200


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared folder so that it survives executor loss.

    A checkpoint inherits Spark's size estimate, which every join multiplies. In a loop, it can grow
    until planning takes hours, so an oversized estimate is reset by a round trip through Parquet.
    """
    spark = rows.sparkSession
    size_estimate = str(
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    if len(size_estimate) > _MAX_ESTIMATE_DIGITS:
        folder = create_scratch_folder(spark)
        rows.write.parquet(folder, "append")
        return spark.read.schema(rows.schema).parquet(folder)
    get_shared_folder(spark)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle if the row count is within `BROADCAST_ROW_LIMIT`.

    Intended for narrow, already materialized DataFrames with fixed-width columns.
    """
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROW_LIMIT else rows


def empty_frame(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Return an empty DataFrame with the given column names and types."""
    return spark.range(0).selectExpr(
        *(f"CAST(null AS {dtype}) AS {name}" for name, dtype in columns.items())
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: Column | None = None,
) -> DataFrame:
    """Join on `keys` with null-safe equality, so null keys match as they do in `groupBy`.

    The result keeps the left side's keys. `also` is an extra join condition on non-key columns.
    """
    right_keys = {key: f"right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    if also is not None:
        conditions.append(also)
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def batch_by_size(sizes: Mapping[Key, int], max_size: float) -> list[list[Key]]:
    """Batch keys in order, up to `max_size` per batch. An oversized key gets its own batch."""
    batches, batch_size = [], 0
    for key, size in sizes.items():
        if not batches or batch_size + size > max_size:
            batches.append([])
            batch_size = 0
        batches[-1].append(key)
        batch_size += size
    return batches


def run_concurrently(
    spark: SparkSession,
    steps: Iterable[Callable[[], Result]],
    max_workers: int = _CONCURRENT_JOBS,
) -> list[Result]:
    """Run independent steps concurrently so that small jobs do not leave the cluster idle.

    Returns their results in order. If a step fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
