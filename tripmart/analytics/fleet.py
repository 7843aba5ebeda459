"""Fleet metrics: concurrent trips, occupied time, wait times and ride pooling potential.

These metrics depend on overlapping or consecutive trips, but none uses a self-join. The sweep-line
queries pre-aggregate trips by timestamp, which collapses duplicate records, and partition them
into short time buckets, which spreads a skewed zone or route across many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import trip, wallclock
from tripmart.functions.measures import sum_columns
from tripmart.functions.numbers import div, floor_div, sum_if
from tripmart.functions.trip import ROUTE, ZONE
from tripmart.functions.wallclock import HOUR, MINUTE, SECOND, Period
from tripmart.schema import DROPOFF, PICKUP, PICKUP_ZONE

POOLING_WINDOW = 5 * MINUTE
MAX_WAIT = HOUR

_BUCKET_DURATION = 15 * MINUTE


def compute_daily_peak_concurrency(valid_df: DataFrame) -> DataFrame:
    """Compute each date's peak concurrent trips at any pickup time, and when it first occurs.

    A trip is active from pickup (inclusive) to dropoff (exclusive). The running count is
    computed within each time bucket, then offset by the net change of all earlier buckets.
    """
    event_counts_df = (
        _explode_trip_events(valid_df).groupBy("time").agg(*trip.count_trip_events())
    )
    delta = F.col("pickups") - F.col("dropoffs")
    running_df = event_counts_df.withColumn(
        "block", floor_div(F.col("time"), _BUCKET_DURATION)
    ).withColumn(
        "level", F.sum(delta).over(Window.partitionBy("block").orderBy("time"))
    )
    # Negate the time so that max() picks the highest level and breaks ties by earliest time.
    peak_candidate = F.when(
        F.col("pickups") > 0, F.struct("level", (-F.col("time")).alias("earliness"))
    )
    buckets_df = running_df.groupBy("block").agg(
        F.sum(delta).alias("net"), F.max(peak_candidate).alias("best")
    )

    # An unpartitioned window is acceptable here: there are only 96 buckets per day.
    bucket_offset = F.sum("net").over(Window.orderBy("block")) - F.col("net")
    bucket_peaks_df = buckets_df.select(
        (bucket_offset + F.col("best.level")).alias("level"), F.col("best.earliness")
    ).dropna()
    pickup_date = wallclock.date_of(wallclock.from_micros(-F.col("earliness"))).alias(
        "pickup_date"
    )
    daily_peaks_df = bucket_peaks_df.groupBy(pickup_date).agg(
        F.max(F.struct("level", "earliness")).alias("best")
    )
    return daily_peaks_df.select(
        "pickup_date",
        F.col("best.level").alias("peak_trips"),
        wallclock.from_micros(-F.col("best.earliness")).alias("peak_time"),
    )


def compute_occupied_time(valid_df: DataFrame, period: Period) -> DataFrame:
    """Compute the active trips and occupied seconds in each clock hour of the period.

    Trips are not exploded into hourly rows. Each counts in full for every hour it overlaps, minus
    the unused parts of the first and last, so a record spanning years costs no more than others.
    """
    start = F.greatest(wallclock.micros(PICKUP), F.lit(period.hours.start * HOUR))
    end = F.least(wallclock.micros(DROPOFF), F.lit(period.hours.stop * HOUR))
    clipped_df = valid_df.select(start.alias("start"), end.alias("end")).filter(
        "end > start"
    )
    start, end = F.col("start"), F.col("end")
    intervals_df = clipped_df.groupBy(
        floor_div(start, HOUR).alias("first"), floor_div(end - 1, HOUR).alias("last")
    ).agg(
        F.count("*").alias("trips"),
        F.sum(F.pmod(start, HOUR).cast("double")).alias("head"),
        F.sum(F.pmod(-end, HOUR).cast("double")).alias("tail"),
    )

    def build_event(hour: Column, delta: Column, unused_micros: Column) -> Column:
        return F.struct(
            hour.alias("hour_number"),
            delta.alias("change"),
            unused_micros.alias("unused"),
        )

    first_hour = F.col("first")
    last_hour = F.col("last")
    num_trips = F.col("trips")
    zero = F.lit(0)
    events = F.array(
        build_event(first_hour, num_trips, F.col("head")),
        build_event(last_hour, zero, F.col("tail")),
        build_event(last_hour + 1, -num_trips, zero),
    )
    zeros_df = valid_df.sparkSession.range(
        period.hours.start, period.hours.stop
    ).select("id", zero, zero)
    by_hour = (
        intervals_df.select(F.inline(events)).union(zeros_df).groupBy("hour_number")
    )
    # An unpartitioned window is acceptable here: there is only one row per hour of the period.
    active_trips = F.sum("change").over(Window.orderBy("hour_number"))
    return (
        by_hour.agg(*sum_columns("change", "unused"))
        .select(
            wallclock.hour_start("hour_number").alias("hour_start"),
            active_trips.alias("active_trips"),
            ((active_trips * float(HOUR) - F.col("unused")) / SECOND).alias(
                "occupied_seconds"
            ),
        )
        .filter(F.col("active_trips") > 0)
    )


def count_poolable_trips(
    valid_df: DataFrame, max_gap: int = POOLING_WINDOW
) -> DataFrame:
    """Count poolable trips and poolable pairs per pickup zone.

    Two trips are poolable if they share a route and start at most `max_gap` microseconds apart.
    Pairs are not materialized: a trip's earlier matches are the difference of two running counts.
    """
    time = F.col("time")
    num_trips = F.col("count")
    bucket_duration = 12 * max_gap
    pickup_counts_df = (
        valid_df.select(*trip.route(), wallclock.micros(PICKUP).alias("time"))
        .dropna()
        .groupBy(*ROUTE, "time")
        .count()
    )
    # Replicate rows near a boundary into the adjacent bucket, where they are only used as matches.
    bucket_ids = F.sequence(
        floor_div(time - max_gap, bucket_duration),
        floor_div(time + max_gap, bucket_duration),
    )
    bucket_window = Window.partitionBy(*ROUTE, "block").orderBy(time)
    earlier_count, out_of_range_count = (
        F.zeroifnull(
            F.sum(num_trips).over(
                bucket_window.rangeBetween(Window.unboundedPreceding, -offset)
            )
        )
        for offset in (1, max_gap + 1)
    )
    windowed_df = (
        pickup_counts_df.withColumn("block", F.explode(bucket_ids))
        .withColumns(
            {
                "earlier": earlier_count - out_of_range_count,
                "next": F.lead(time).over(bucket_window),
            }
        )
        .filter(F.col("block") == floor_div(time, bucket_duration))
    )
    is_poolable = (
        (num_trips > 1) | (F.col("earlier") > 0) | (F.col("next") <= time + max_gap)
    )
    return windowed_df.groupBy(ZONE).agg(
        F.sum(num_trips).alias("trip_count"),
        sum_if(is_poolable, num_trips).alias("poolable_count"),
        F.sum(num_trips * F.col("earlier") + div(num_trips * (num_trips - 1), 2)).alias(
            "pair_count"
        ),
    )


def compute_wait_times(valid_df: DataFrame, max_wait: int = MAX_WAIT) -> DataFrame:
    """Compute each zone's dropoff count and mean wait from a dropoff to the zone's next pickup.

    A dropoff is matched if a pickup occurs strictly later and within `max_wait` microseconds.
    Buckets are `max_wait` long, so that pickup is in the same bucket or is the first in the next.
    """
    time, zone_col = F.col("time"), "location_id"
    event_counts_df = (
        _explode_trip_events(valid_df)
        .dropna()
        .groupBy(zone_col, "time")
        .agg(*trip.count_trip_events())
    )
    event_counts_df = event_counts_df.withColumn("block", floor_div(time, max_wait))
    next_bucket_pickups_df = (
        valid_df.select(
            F.col(PICKUP_ZONE).alias(zone_col), wallclock.micros(PICKUP).alias("time")
        )
        .dropna()
        .groupBy(zone_col, (floor_div(time, max_wait) - 1).alias("block"))
        .agg(F.min(time).alias("time"))
        .withColumns({"pickups": F.lit(1), "dropoffs": F.lit(0)})
    )
    lookahead_window = Window.partitionBy(zone_col, "block").orderBy(time.desc())
    lookahead_window = lookahead_window.rowsBetween(Window.unboundedPreceding, -1)
    next_pickup = F.min(F.when(F.col("pickups") > 0, time)).over(lookahead_window)
    waits_df = event_counts_df.unionByName(next_bucket_pickups_df).withColumn(
        "wait", next_pickup - time
    )

    dropoffs = F.col("dropoffs")
    is_matched = F.col("wait") <= max_wait
    matched_count = sum_if(is_matched, dropoffs)
    total_wait_seconds = sum_if(is_matched, F.col("wait") / SECOND * dropoffs)
    return (
        waits_df.filter(dropoffs > 0)
        .groupBy(zone_col)
        .agg(
            F.sum(dropoffs).alias("dropoff_count"),
            matched_count.alias("matched_count"),
            F.try_divide(total_wait_seconds, matched_count).alias("avg_wait_seconds"),
        )
    )


def _explode_trip_events(valid_df: DataFrame) -> DataFrame:
    return valid_df.select(trip.explode_trip_events()).withColumn(
        "time", wallclock.micros("time")
    )
