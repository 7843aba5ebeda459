"""Compact summaries of the trip history: sketches, frequent routes and a weighted sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import trip, wallclock
from tripmart.functions.measures import sum_columns, trip_count
from tripmart.functions.numbers import div
from tripmart.functions.trip import ROUTE, ZONE
from tripmart.operators.frames import broadcast_if_small, cut_lineage
from tripmart.schema import DROPOFF, PICKUP_ZONE, TRIP_KEY
from tripmart.sources.table import Table

FARE_QUANTILES = {"p50_fare": 0.5, "p90_fare": 0.9, "p99_fare": 0.99}

# The rank error is at most 1 / _QUANTILE_ACCURACY of the zone's trip count.
_QUANTILE_ACCURACY = 1000

# 2**14 registers take 8 KB at most and give a standard error of 0.8%.
_SKETCH_BITS = 14

ROUTE_SKETCHES = Table(
    "daily_route_sketches",
    "Each pickup date's trips, and a HyperLogLog sketch of its routes",
    {"pickup_date": "date", "trip_count": "bigint", "routes": "binary"},
    cluster_by=("pickup_date",),
)

SAMPLED_COLUMNS = (*TRIP_KEY, DROPOFF, "trip_distance", "fare_amount", "total_amount")

_BUCKETS_PER_HOUR = 64
_COPIES_PER_TASK = 100_000


def estimate_fare_quantiles(valid_df: DataFrame) -> DataFrame:
    """Compute each pickup zone's trip count and approximate fare quantiles in a single scan."""
    quantiles = F.percentile_approx(
        "fare_amount", list(FARE_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    by_zone = valid_df.dropna(subset=PICKUP_ZONE).groupBy(trip.pickup_zone())
    return by_zone.agg(trip_count(), quantiles.alias("fares")).select(
        ZONE,
        "trip_count",
        *(F.col("fares")[i].alias(name) for i, name in enumerate(FARE_QUANTILES)),
    )


def daily_route_sketches(valid_df: DataFrame) -> DataFrame:
    """Build the rows of `ROUTE_SKETCHES` from trips with non-null pickup and dropoff zones."""
    routes_df = valid_df.select(trip.pickup_date(), *trip.route()).dropna()
    sketch = F.hll_sketch_agg(F.xxhash64(*ROUTE), _SKETCH_BITS)
    return routes_df.groupBy("pickup_date").agg(trip_count(), sketch.alias("routes"))


def estimate_distinct_routes(sketches_df: DataFrame) -> DataFrame:
    """Roll up daily sketches to trips and estimated distinct routes per day, month and overall."""
    period_keys = {
        "day": F.col("pickup_date").cast("string"),
        "month": wallclock.month_key("pickup_date"),
        "all": F.lit("ALL"),
    }
    periods_df = sketches_df.withColumns(period_keys).unpivot(
        ["trip_count", "routes"], list(period_keys), "grain", "period_key"
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("route_estimate")
    return periods_df.groupBy("grain", "period_key").agg(
        *sum_columns("trip_count"), estimate
    )


def find_frequent_routes(
    valid_df: DataFrame, share_denominator: int = 1000
) -> DataFrame:
    """Find routes that account for at least 1 / `share_denominator` of trips with both zones.

    The counts are exact: route cardinality is low enough that each task's partial aggregate is
    already as small as a frequency sketch would be, and faster to compute.
    """
    routes_df = valid_df.groupBy(*trip.route()).agg(F.count("*").alias("trip_estimate"))
    routes_df = cut_lineage(routes_df.dropna())
    total_trips = routes_df.select(F.sum("trip_estimate")).scalar()
    with_total_df = routes_df.withColumn("total_trips", total_trips)
    return with_total_df.filter(
        F.col("trip_estimate") * share_denominator >= F.col("total_trips")
    )


def sample_daily_trips(
    valid_df: DataFrame, sampling_interval: int = 100, seed: int = 0
) -> DataFrame:
    """Sample exactly 1 / `sampling_interval` of each date's trips, rounded up, with weights.

    Sampling is systematic: a date's trips are ordered by hour and selected at equal intervals from
    an offset determined by the date and seed. Each trip has the same inclusion probability, hours
    are represented proportionally, and the weights scale the sample back to the full totals. The
    result does not depend on input order or partitioning.

    To handle skew, each hour is split into buckets by record hash and each bucket is sorted
    separately. Even a timestamp shared by a third of all trips is spread across several tasks.
    """
    bucket_id = trip.pickup_hour() * _BUCKETS_PER_HOUR + F.pmod(
        F.hash(*SAMPLED_COLUMNS), _BUCKETS_PER_HOUR
    )
    day_window = Window.partitionBy("pickup_date")
    buckets_df = valid_df.groupBy(trip.pickup_date(), bucket_id.alias("pile")).count()
    buckets_df = buckets_df.select(
        "pickup_date",
        "pile",
        F.sum("count").over(day_window).alias("day_trips"),
        (F.sum("count").over(day_window.orderBy("pile")) - F.col("count")).alias(
            "earlier"
        ),
    )

    bucket_window = Window.partitionBy("pile").orderBy(*SAMPLED_COLUMNS)
    ranked_df = (
        valid_df.groupBy(*SAMPLED_COLUMNS)
        .count()
        .withColumn("pile", bucket_id)
        .withColumn("through", F.sum("count").over(bucket_window))
        .join(broadcast_if_small(cut_lineage(buckets_df)), "pile")
    )

    sample_size = div(F.col("day_trips") + sampling_interval - 1, sampling_interval)
    start_offset = F.pmod(F.xxhash64(F.lit(seed), "pickup_date"), 2**16) / 2**16
    cumulative_draws, prior_draws = (
        F.floor(
            (F.col("earlier") + position) / F.col("day_trips") * sample_size
            + start_offset
        )
        for position in (F.col("through"), F.col("through") - F.col("count"))
    )
    draws_df = ranked_df.select(
        "pickup_date",
        *SAMPLED_COLUMNS,
        (F.col("day_trips") / sample_size).alias("weight"),
        (cumulative_draws - prior_draws).alias("draws"),
    )
    return _replicate_rows(draws_df.filter(F.col("draws") > 0), "draws")


def _replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times, splitting large counts across several tasks."""
    chunk_start = F.explode(F.sequence(F.lit(1), count_col, F.lit(_COPIES_PER_TASK)))
    chunks_df = df.withColumn("first", chunk_start).repartition("pickup_date", "first")
    chunk_end = F.least(count_col, F.col("first") + _COPIES_PER_TASK - 1)
    replicated_df = chunks_df.withColumn(
        "copy", F.explode(F.sequence("first", chunk_end))
    )
    return replicated_df.drop(count_col, "first", "copy")
