"""Exact per-group quantiles that avoid collecting a whole group into one task.

Spark's exact `percentile` holds a whole group in memory. This module uses counts instead: a
histogram locates the bin containing each target rank, oversized bins are split and recounted,
and only the few values in the final bins are sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.numbers import div
from tripmart.operators.frames import broadcast_if_small, cut_lineage, join_null_safe

# Maps a group's size to a 1-based position in its sorted values.
Rank = Callable[[Column], Column]

# Bins per power of two in each pass. At the finest resolution, a bin holds few distinct doubles.
_RESOLUTIONS = (2**4, 2**14, 2**24, 2**34, 2**44)

SORT_LIMIT = 1_000_000


def percentile_rank(percent: int) -> Rank:
    """Return a function that maps a group's size to its nearest-rank percentile position."""
    return lambda size: div(size * percent + 99, 100)


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    ranks: Mapping[str, Rank],
    sort_limit: int = SORT_LIMIT,
) -> DataFrame:
    """Return one row per group with its keys, `value_count`, and the value at each of `ranks`.

    Null keys form groups; null and NaN values are ignored. No task sorts more than about
    `sort_limit` distinct values of a group. The input is scanned twice, plus once for each
    factor of about 1,000 by which a target bin exceeds that limit.
    """
    candidates_df = (
        df.select(*keys, value).dropna(subset=value).withColumn("before", F.lit(0))
    )
    values_df = candidates_df.drop("before")
    in_bin = F.col(value).between(F.col("low"), F.col("high"))
    for resolution in _RESOLUTIONS:
        bins_df = cut_lineage(
            _find_target_bins(candidates_df, keys, value, ranks, resolution)
        )
        bounds_df = broadcast_if_small(bins_df.drop("size"))
        candidates_df = join_null_safe(values_df, bounds_df, keys, also=in_bin)
        if bins_df.filter(
            (F.col("size") > sort_limit) & (F.col("low") < F.col("high"))
        ).isEmpty():
            break

    counts_df = candidates_df.groupBy(*keys, "value_count", "before", value).count()
    bin_window = Window.partitionBy(*keys, "before").orderBy(value)
    cumulative_df = counts_df.withColumn(
        "reached", F.col("before") + F.sum("count").over(bin_window)
    )
    return cumulative_df.groupBy(*keys, "value_count").agg(
        *(
            F.min(
                F.when(F.col("reached") >= rank(F.col("value_count")), F.col(value))
            ).alias(name)
            for name, rank in ranks.items()
        )
    )


def medians(
    df: DataFrame, keys: Sequence[str], value: str, output_col: str
) -> DataFrame:
    """Return each group's `value_count` and median, averaging the middle two for even counts."""
    middle_ranks = {
        "lower": percentile_rank(50),
        "upper": lambda size: div(size, 2) + 1,
    }
    median = F.col("lower") / 2 + F.col("upper") / 2
    return values_at_ranks(df, keys, value, middle_ranks).select(
        *keys, "value_count", median.alias(output_col)
    )


def _find_target_bins(
    candidates_df: DataFrame,
    keys: Sequence[str],
    value: str,
    ranks: Mapping[str, Rank],
    resolution: int,
) -> DataFrame:
    """Return the bins containing a target rank, with the count of smaller values in `before`."""
    is_first_pass = "value_count" not in candidates_df.columns
    parent_keys = (
        [*keys, "before"] if is_first_pass else [*keys, "before", "value_count"]
    )
    bin_index = F.floor(F.log2(F.abs(F.col(value).cast("double"))) * resolution)
    bins_df = candidates_df.groupBy(*parent_keys, F.signum(value), bin_index).agg(
        F.count("*").alias("size"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )
    parent_window = Window.partitionBy(*parent_keys)
    cumulative_count = F.col("before") + F.sum("size").over(
        parent_window.orderBy("low")
    )
    ranked_bins_df = bins_df.select(
        *keys,
        (
            F.sum("size").over(parent_window) if is_first_pass else F.col("value_count")
        ).alias("value_count"),
        (cumulative_count - F.col("size")).alias("before"),
        "size",
        "low",
        "high",
    )
    offsets = (rank(F.col("value_count")) - F.col("before") for rank in ranks.values())
    return ranked_bins_df.filter(
        reduce(or_, (offset.between(1, F.col("size")) for offset in offsets))
    )
