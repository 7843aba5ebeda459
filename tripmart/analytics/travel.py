"""Trip duration and speed metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import trip, wallclock
from tripmart.functions.trip import ROUTE, ZONE
from tripmart.operators.quantiles import medians, percentile_rank, values_at_ranks
from tripmart.schema import PICKUP, PICKUP_ZONE


def get_trip_durations(valid_df: DataFrame) -> DataFrame:
    """Return the route, day type and duration in whole `seconds` of each trip with both zones."""
    seconds = trip.whole_duration(wallclock.SECOND).alias("seconds")
    return valid_df.select(*trip.route(), trip.is_weekend(), seconds).dropna(
        subset=ROUTE
    )


def compute_route_time_quantiles(valid_df: DataFrame) -> DataFrame:
    """Compute the exact p50 and p90 travel times of each route, on weekdays and weekends."""
    ranks = {"p50_seconds": percentile_rank(50), "p90_seconds": percentile_rank(90)}
    quantiles_df = values_at_ranks(
        get_trip_durations(valid_df), [*ROUTE, "is_weekend"], "seconds", ranks
    )
    return quantiles_df.withColumnRenamed("value_count", "trip_count")


def compute_zone_speeds(valid_df: DataFrame) -> DataFrame:
    """Compute each pickup zone's exact median speed by hour and its ratio to the all-day median."""
    # Emit each trip twice: once for its hour, and once with a null hour for the all-day median.
    hours = F.explode(F.array(wallclock.hour_of_day(PICKUP), F.lit(None)))
    mph = F.col("trip_distance") / trip.duration(wallclock.HOUR)
    speeds_df = (
        valid_df.dropna(subset=PICKUP_ZONE)
        .select(trip.pickup_zone(), PICKUP, mph.alias("mph"))
        .withColumn("hour_of_day", hours)
    )
    medians_df = medians(speeds_df, [ZONE, "hour_of_day"], "mph", "median_mph")
    all_day_median = F.max(F.when(F.col("hour_of_day").isNull(), F.col("median_mph")))
    relative_speed = F.try_divide(
        "median_mph", all_day_median.over(Window.partitionBy(ZONE))
    )
    return (
        medians_df.withColumn("relative_speed", relative_speed)
        .withColumnRenamed("value_count", "trip_count")
        .dropna(subset="hour_of_day")
    )
