"""Reconciliation of two datasets that cover the same trips.

Instead of joining the two sides, each comparison unions them and counts per key in a single
aggregation. Partial aggregation then reduces a record with millions of duplicates to one row
per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import trip
from tripmart.functions.measures import sum_columns, total_revenue, trip_count
from tripmart.functions.numbers import sum_if
from tripmart.functions.rules import all_not_null, is_reversal, is_valid
from tripmart.functions.trip import ZONE
from tripmart.models.tables import FACT_TRIPS, MART_DAILY, MART_HOURLY, MART_LOCATION
from tripmart.operators.frames import cut_lineage, union_all
from tripmart.plans.corrections import UPSERT
from tripmart.schema import DROPOFF, TRIP_COLUMNS, TRIP_KEY, declared
from tripmart.sources.database import Database
from tripmart.sources.datasets import get_source_months
from tripmart.sources.snapshots import Snapshot

# Each mart and the grouping key used to reconcile its totals with the fact table.
_MART_KEYS = (
    (MART_DAILY, "pickup_date"),
    (MART_HOURLY, "pickup_date"),
    (MART_LOCATION, ZONE),
)


def diff_reissued_months(original_df: DataFrame, reissued_df: DataFrame) -> DataFrame:
    """Count unchanged, removed and added rows per reissued month and pickup date.

    Rows are compared on all declared columns, and duplicates are counted individually. A
    modified row therefore counts as one removal and one addition.
    """
    original_df = original_df.filter(
        F.col("source_month").isin(get_source_months(reissued_df))
    )
    versions = (declared(df, "source_month") for df in (original_df, reissued_df))
    counts_df = _compare_key_counts(*versions, ["source_month", *TRIP_COLUMNS])
    unchanged_count = F.least("left", "right")
    return counts_df.groupBy("source_month", trip.pickup_date()).agg(
        F.sum(unchanged_count).alias("kept_rows"),
        F.sum(F.col("left") - unchanged_count).alias("removed_rows"),
        F.sum(F.col("right") - unchanged_count).alias("added_rows"),
    )


def reconcile_feed_with_files(feed_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Count the trip keys found in both sources or only one, for each pickup date in the feed."""
    feed_keys_df = cut_lineage(feed_df.select(*TRIP_KEY).dropna())
    dates = [
        row.pickup_date
        for row in feed_keys_df.select(trip.pickup_date()).distinct().collect()
    ]
    file_trips_df = raw_df.filter(
        all_not_null(*TRIP_KEY) & trip.pickup_date().isin(dates)
    )
    in_feed = F.col("left") > 0
    in_files = F.col("right") > 0
    return (
        _compare_key_counts(feed_keys_df, file_trips_df, TRIP_KEY)
        .groupBy(trip.pickup_date())
        .agg(
            F.count_if(in_feed & in_files).alias("in_both"),
            F.count_if(~in_files).alias("feed_only"),
            F.count_if(~in_feed).alias("file_only"),
        )
    )


def compute_reversed_revenue(raw_df: DataFrame) -> DataFrame:
    """Compute gross and reversed counts and revenue of valid trips per pickup date.

    The fare filter drops reversals but keeps the original charges, so the marts overstate
    revenue by the reversed amount. A reversal cancels at most one trip with the same trip key
    and dropoff time and the opposite total.
    """
    match_keys = [*TRIP_KEY, DROPOFF]
    is_matchable_reversal = is_reversal() & all_not_null(*match_keys)
    counts_df = (
        raw_df.filter(is_valid() | is_matchable_reversal)
        .select(
            *match_keys,
            F.abs("total_amount").alias("amount"),
            is_matchable_reversal.alias("is_reversal"),
        )
        .groupBy(*match_keys, "amount")
        .agg(
            F.count_if(~F.col("is_reversal")).alias("charges"),
            F.count_if("is_reversal").alias("reversals"),
        )
    )
    reversed_count = F.least("charges", "reversals")
    return (
        counts_df.filter(F.col("charges") > 0)
        .groupBy(trip.pickup_date())
        .agg(
            F.sum("charges").alias("trip_count"),
            F.sum(F.col("charges") * F.col("amount")).alias("gross_revenue"),
            F.sum(reversed_count).alias("reversed_count"),
            F.sum(reversed_count * F.col("amount")).alias("reversed_revenue"),
        )
    )


def compute_correction_impact(
    raw_df: DataFrame, corrections_df: DataFrame
) -> DataFrame:
    """Compute how merging corrections would change valid trips and revenue per affected date.

    `corrections_df` holds the latest correction for each trip. A correction removes all valid
    records with its trip key, and an upsert also inserts its own record if that is valid.
    `unmatched_count` is the number of corrections that match no valid record.
    """
    corrections_df = cut_lineage(corrections_df)
    dates = FACT_TRIPS.dates_in(corrections_df)
    existing_df = raw_df.filter(is_valid() & trip.pickup_date().isin(*dates))
    is_valid_upsert = (F.col("change_type") == UPSERT) & is_valid()
    combined_df = corrections_df.select(
        *TRIP_KEY, F.lit(True), F.when(is_valid_upsert, F.col("total_amount"))
    )
    combined_df = combined_df.union(
        existing_df.select(*TRIP_KEY, F.lit(False), "total_amount")
    )
    is_new = F.col("is_new")
    per_key_df = (
        combined_df.toDF(*TRIP_KEY, "is_new", "amount")
        .groupBy(*TRIP_KEY)
        .agg(
            F.bool_or(is_new).alias("is_corrected"),
            F.count_if(~is_new).alias("removed_trips"),
            F.count_if(is_new & F.col("amount").isNotNull()).alias("added_trips"),
            (sum_if(is_new, "amount") - sum_if(~is_new, "amount")).alias(
                "revenue_change"
            ),
        )
    )
    return (
        per_key_df.filter("is_corrected")
        .groupBy(trip.pickup_date())
        .agg(
            F.count("*").alias("correction_count"),
            F.count_if(F.col("removed_trips") == 0).alias("unmatched_count"),
            *sum_columns("removed_trips", "added_trips", "revenue_change"),
        )
    )


def reconcile_marts_with_fact(database: Database | Snapshot) -> DataFrame:
    """Compare each mart's trip counts and revenue with the fact table, per date or zone.

    Incremental jobs rewrite parts of each table at different times. A row where `agrees` is
    false indicates a missed update.
    """
    fact_df = (
        database.read(FACT_TRIPS)
        .groupBy("pickup_date", ZONE)
        .agg(trip_count(), total_revenue())
    )
    fact_df = cut_lineage(fact_df)
    combined_df = union_all(
        df.dropna(subset=key).selectExpr(
            f"'{mart.name}' AS mart",
            f"string({key}) AS group_key",
            f"{df is fact_df} AS is_fact",
            "trip_count",
            "total_revenue",
        )
        for mart, key in _MART_KEYS
        for df in (fact_df, database.read(mart))
    )
    source_filters = {"fact": F.col("is_fact"), "mart": ~F.col("is_fact")}
    totals_df = combined_df.groupBy("mart", "group_key").agg(
        *(
            sum_if(cond, "trip_count").alias(f"{name}_trips")
            for name, cond in source_filters.items()
        ),
        *(
            sum_if(cond, "total_revenue").alias(f"{name}_revenue")
            for name, cond in source_filters.items()
        ),
    )
    # Use a relative tolerance because floating-point sums depend on summation order.
    revenue_matches = F.expr("abs(fact_revenue - mart_revenue) <= 1e-9 * fact_revenue")
    return totals_df.withColumn(
        "agrees", (F.col("fact_trips") == F.col("mart_trips")) & revenue_matches
    )


def _compare_key_counts(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each distinct key with its row count on each side, as `left` and `right`."""
    combined_df = left_df.selectExpr(*keys, "true AS is_left").union(
        right_df.selectExpr(*keys, "false")
    )
    return combined_df.groupBy(*keys).agg(
        F.count_if("is_left").alias("left"),
        F.count_if(~F.col("is_left")).alias("right"),
    )
