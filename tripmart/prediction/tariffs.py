"""Estimate meter tariffs from observed fares and detect tariff change points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import trip, wallclock
from tripmart.functions.measures import trip_count
from tripmart.operators.frames import cut_lineage, join_null_safe

METERED_RATE_CODE = 1

# Exclude trips above the distance or duration limit, and groups with fewer than MIN_TRIPS trips.
MAX_MILES = 100
MAX_MINUTES = 180
MIN_TRIPS = 30

# Distance and duration are treated as collinear below this fraction of unexplained variance.
_COLLINEARITY_TOLERANCE = 1e-12

# Minimum trips for a half-mile by two-minute bucket to form its own peer group.
# Trips in sparser buckets are pooled by approximate distance, regardless of duration.
_MIN_PEERS = 10

# Histogram bins per unit of log fare, giving a bin width of 0.001.
_FARE_STEPS = 1000

# Variance floor, so a few outliers among near-identical fares do not cause a false positive.
_MIN_VARIANCE = 0.01

# With no real change, the maximum z-score over thousands of dates should stay below this value.
SIGNIFICANT_Z = 5


def fit_tariffs(valid_df: DataFrame) -> DataFrame:
    """Fit each vendor's monthly base fare, price per mile and price per minute by least squares.

    One scan computes each group's means and covariances. The normal equations are solved as column
    expressions, which scales to any number of groups. Groups with no unique solution get nulls.
    """
    trips_df = _filter_metered_trips(valid_df).select(
        trip.month_start(),
        "vendorid",
        F.col("trip_distance").alias("d"),
        trip.duration(wallclock.MINUTE).alias("t"),
        F.col("fare_amount").alias("f"),
    )
    covariance_pairs = ("dd", "dt", "tt", "df", "tf", "ff")
    moments_df = trips_df.groupBy("month_start", "vendorid").agg(
        trip_count(),
        *(F.avg(name).alias(name) for name in "dtf"),
        *(F.covar_pop(*pair).alias(pair) for pair in covariance_pairs),
    )

    var_d, cov_dt, var_t, cov_df, cov_tf, var_f = map(F.col, covariance_pairs)
    determinant = var_d * var_t - cov_dt * cov_dt
    determinant = F.when(
        determinant > _COLLINEARITY_TOLERANCE * var_d * var_t, determinant
    )
    per_mile = (cov_df * var_t - cov_tf * cov_dt) / determinant
    per_minute = (cov_tf * var_d - cov_df * cov_dt) / determinant
    residual_variance = var_f - per_mile * cov_df - per_minute * cov_tf
    return moments_df.filter(F.col("trip_count") >= MIN_TRIPS).select(
        trip.pickup_month(),
        "vendorid",
        "trip_count",
        (F.col("f") - per_mile * F.col("d") - per_minute * F.col("t")).alias(
            "base_fare"
        ),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
        F.sqrt(F.when(residual_variance < 0, 0.0).otherwise(residual_variance)).alias(
            "rmse"
        ),
    )


def detect_fare_changes(valid_df: DataFrame) -> DataFrame:
    """Find the most significant change point in each vendor's metered fares.

    Each date is tested as the start of a new tariff, using cumulative counts of fares above and
    below their peer group's median. `fare_ratio` compares median fares within peer groups after and
    before that date. Both are robust to outlier fares and to shifts in trip distance or duration.
    The ratio is null if no peer group has trips in both periods.
    """
    histogram_df = _build_peer_fare_histogram(valid_df)
    residual_sign = F.signum(
        F.col("fare_step")
        - _median_fare().over(Window.partitionBy("vendorid", "peers"))
    )
    daily_df = (
        histogram_df.withColumn("side", residual_sign)
        .groupBy("vendorid", F.col("pickup_date").alias("change_date"))
        .agg(
            F.sum("trip_count").alias("trip_count"),
            F.expr("sum(trip_count * side) AS total"),
            F.expr("sum(trip_count * side * side) AS square"),
        )
    )
    vendor_window = Window.partitionBy("vendorid")
    preceding_window = vendor_window.orderBy("change_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    num_trips, sign_sum, sum_squares = (
        F.sum(name).over(vendor_window) for name in ("trip_count", "total", "square")
    )
    trips_before, sign_sum_before = (
        F.sum(name).over(preceding_window) for name in ("trip_count", "total")
    )
    trips_after = num_trips - trips_before
    sign_sum_after = sign_sum - sign_sum_before
    variance = F.greatest(
        sum_squares / num_trips - (sign_sum / num_trips) ** 2, F.lit(_MIN_VARIANCE)
    )
    splits_df = daily_df.select(
        "vendorid",
        "change_date",
        trips_before.alias("trips_before"),
        trips_after.alias("trips_after"),
        (sign_sum_after / trips_after - sign_sum_before / trips_before).alias("step"),
        variance.alias("variance"),
    ).filter(f"trips_before >= {MIN_TRIPS} AND trips_after >= {MIN_TRIPS}")

    z_score = F.expr("step / sqrt(variance / trips_before + variance / trips_after)")
    rank_window = vendor_window.orderBy(F.abs(z_score).desc(), "change_date")
    changes_df = splits_df.withColumn("place", F.row_number().over(rank_window)).filter(
        "place = 1"
    )
    changes_df = cut_lineage(changes_df)
    return join_null_safe(
        changes_df, _compute_fare_ratios(histogram_df, changes_df), ["vendorid"]
    ).select(
        "vendorid",
        "change_date",
        "trips_before",
        "trips_after",
        "fare_ratio",
        z_score.alias("z_score"),
        (F.abs(z_score) >= SIGNIFICANT_Z).alias("is_significant"),
    )


def _filter_metered_trips(valid_df: DataFrame) -> DataFrame:
    within_max_distance = F.col("trip_distance") <= MAX_MILES
    within_max_duration = trip.duration(wallclock.MINUTE) <= MAX_MINUTES
    return valid_df.filter(
        (F.col("ratecodeid") == METERED_RATE_CODE)
        & within_max_distance
        & within_max_duration
    )


def _build_peer_fare_histogram(valid_df: DataFrame) -> DataFrame:
    """Count metered trips by vendor, date, peer group (`peers`) and fare bin (`fare_step`).

    Downstream steps use only this histogram, whose size is bounded regardless of trip volume.
    """
    bucketed_trips = _filter_metered_trips(
        valid_df.filter(F.col("fare_amount") > 0)
    ).groupBy(
        "vendorid",
        trip.pickup_date(),
        F.floor(F.col("trip_distance") * 2).alias("distance_step"),
        trip.whole_duration(2 * wallclock.MINUTE).alias("time_step"),
        F.round(F.log("fare_amount") * _FARE_STEPS).alias("fare_step"),
    )
    peer_count = F.sum("trip_count").over(
        Window.partitionBy("vendorid", "distance_step", "time_step")
    )
    fallback_key = F.array(F.floor(4 * F.log2(F.col("distance_step") + 1)))
    peer_key = F.when(
        peer_count >= _MIN_PEERS, F.array("distance_step", "time_step")
    ).otherwise(fallback_key)
    return cut_lineage(bucketed_trips.agg(trip_count()).withColumn("peers", peer_key))


def _median_fare(condition: Column | None = None) -> Column:
    fare_bin = (
        F.col("fare_step")
        if condition is None
        else F.when(condition, F.col("fare_step"))
    )
    return F.percentile(fare_bin, 0.5, F.col("trip_count"))


def _compute_fare_ratios(histogram_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Compute the median fare ratio over peer groups, weighted by min(trips before, after)."""
    joined_df = join_null_safe(
        histogram_df, changes_df.select("vendorid", "change_date"), ["vendorid"]
    )
    is_after = F.col("pickup_date") >= F.col("change_date")
    period_counts = (
        F.sum(F.when(in_period, F.col("trip_count")).otherwise(0))
        for in_period in (is_after, ~is_after)
    )
    peer_groups_df = joined_df.groupBy("vendorid", "peers").agg(
        (_median_fare(is_after) - _median_fare(~is_after)).alias("rise"),
        F.least(*period_counts).alias("weight"),
    )
    median_shift = F.percentile("rise", 0.5, F.col("weight"))
    return peer_groups_df.groupBy("vendorid").agg(
        F.exp(median_shift / _FARE_STEPS).alias("fare_ratio")
    )
