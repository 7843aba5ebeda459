"""Fare outlier detection using the interquartile range (IQR) of comparable trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.frames import broadcast_if_small, cut_lineage, join_null_safe
from tripmart.operators.quantiles import percentile_rank, values_at_ranks
from tripmart.quality.vendors import AMOUNT_TOLERANCE
from tripmart.schema import TRIP_KEY

MIN_PEERS = 20
IQR_MULTIPLIER = 3


def fare_outliers(valid_df: DataFrame) -> DataFrame:
    """Return trips whose fare is more than three IQRs below Q1 or above Q3 of their peer group.

    Peer groups are defined by rate code and distance truncated to whole miles. Quartiles are
    exact. Groups with fewer than `MIN_PEERS` trips are skipped, as their quartiles are unreliable.
    """
    group_keys = ["ratecodeid", "whole_miles"]
    distance = F.col("trip_distance")
    trips_df = valid_df.withColumn("whole_miles", distance - distance % 1)
    quartiles = {"q1_fare": percentile_rank(25), "q3_fare": percentile_rank(75)}
    stats_df = values_at_ranks(trips_df, group_keys, "fare_amount", quartiles)
    stats_df = cut_lineage(stats_df.filter(F.col("value_count") >= MIN_PEERS))

    fare = F.col("fare_amount")
    q1 = F.col("q1_fare")
    q3 = F.col("q3_fare")
    margin = IQR_MULTIPLIER * (q3 - q1) + AMOUNT_TOLERANCE
    is_outlier = (fare < q1 - margin) | (fare > q3 + margin)
    outliers_df = join_null_safe(
        trips_df, broadcast_if_small(stats_df), group_keys, also=is_outlier
    )
    return outliers_df.select(
        *TRIP_KEY, "ratecodeid", "trip_distance", "fare_amount", *quartiles
    )
