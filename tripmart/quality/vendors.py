"""Data quality per meter vendor: rule failures, amount mismatches, volume anomalies and latency."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import trip, wallclock
from tripmart.functions.measures import trip_count
from tripmart.functions.numbers import sum_if
from tripmart.functions.rules import RULES, is_valid, passes_rules
from tripmart.functions.wallclock import Period
from tripmart.schema import CHARGE_COLUMNS, DROPOFF

# Valid trips beyond these limits are implausible, though no rule rejects them.
MAX_HOURS = 6
MAX_MPH = 100

# Monetary amounts within this tolerance are treated as equal.
AMOUNT_TOLERANCE = 0.005

BASELINE_DAYS = 14

# Delay thresholds, in minutes after dropoff, at which feed completeness is reported.
DELAY_THRESHOLDS_MINUTES = (1, 5, 15, 60, 120, 360, 1440)


def count_rule_failures(raw_df: DataFrame) -> DataFrame:
    """Count validation rule failures and valid but implausible trips per file and vendor.

    Rules are evaluated independently, so one record can count toward several.
    """
    duration_seconds = trip.duration(wallclock.SECOND)
    is_too_fast = F.col("trip_distance") * 3600 > MAX_MPH * duration_seconds
    return raw_df.groupBy("source_month", "vendorid").agg(
        F.count("*").alias("row_count"),
        *(F.count_if(~passes_rules(rule)).alias(rule) for rule in RULES),
        F.count_if(is_valid()).alias("valid_count"),
        F.count_if(is_valid() & (duration_seconds > MAX_HOURS * 3600)).alias(
            "overlong"
        ),
        F.count_if(is_valid() & is_too_fast).alias("too_fast"),
    )


def amount_mismatches(valid_df: DataFrame) -> DataFrame:
    """Summarize mismatches between the billed total and the sum of charges, per file and vendor.

    The undeclared `airport_fee` column is included as a charge when present.
    """
    charge_columns = [
        name for name in (*CHARGE_COLUMNS, "airport_fee") if name in valid_df.columns
    ]
    amount_diff = F.col("total_amount") - sum(
        F.zeroifnull(name) for name in charge_columns
    )
    is_over = F.col("gap") > AMOUNT_TOLERANCE
    is_under = F.col("gap") < -AMOUNT_TOLERANCE
    return (
        valid_df.withColumn("gap", amount_diff)
        .groupBy("source_month", "vendorid")
        .agg(
            trip_count(),
            F.count_if(is_over).alias("over_count"),
            F.count_if(is_under).alias("under_count"),
            sum_if(is_over, "gap").alias("over_amount"),
            sum_if(is_under, -F.col("gap")).alias("under_amount"),
        )
    )


def detect_volume_anomalies(staged_df: DataFrame, period: Period) -> DataFrame:
    """Compare each vendor's daily trip count with its median over the previous 14 days.

    `status` is 'low' below half the median and 'high' above twice the median. Dates without
    trips are zero-filled so that outages are detected.
    """
    counts_df = (
        staged_df.dropna(subset="vendorid")
        .groupBy("vendorid", trip.pickup_date())
        .count()
    )
    date_range = Period(period.first - dt.timedelta(BASELINE_DAYS), period.last)
    count_entry = F.when(
        date_range.holds("pickup_date"), F.struct("pickup_date", "count")
    )
    counts_by_date = F.map_from_entries(F.collect_list(count_entry))
    vendors_df = counts_df.groupBy("vendorid").agg(counts_by_date.alias("seen"))
    date_spine = F.explode(
        F.sequence(F.lit(date_range.first), F.lit(date_range.last))
    ).alias("pickup_date")
    daily_df = vendors_df.select("vendorid", "seen", date_spine).withColumn(
        "trip_count", F.zeroifnull(F.try_element_at("seen", "pickup_date"))
    )

    baseline_window = (
        Window.partitionBy("vendorid")
        .orderBy("pickup_date")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    baseline = F.col("usual_count")
    actual = F.col("trip_count")
    status = (
        F.when(actual < baseline / 2, "low")
        .when(actual > baseline * 2, "high")
        .otherwise("normal")
    )
    return (
        daily_df.drop("seen")
        .withColumn(
            "usual_count", F.percentile("trip_count", 0.5).over(baseline_window)
        )
        .filter(period.holds("pickup_date"))
        .withColumn("status", status)
    )


def compute_feed_completeness(
    messages_df: DataFrame, marks: Sequence[int] = DELAY_THRESHOLDS_MINUTES
) -> DataFrame:
    """Compute the share of each sender's parsed messages published within each delay threshold.

    `marks` lists the thresholds, in minutes after dropoff. Use the result to decide how long a
    live report should wait for late-arriving data. Messages are deduplicated, and those without
    a dropoff time are excluded.
    """
    delay = wallclock.elapsed_micros(DROPOFF, "published_at")
    delays_df = messages_df.select(
        "message_id", "sender_id", delay.alias("delay")
    ).dropna(subset="delay")
    threshold_counts = (
        F.struct(
            F.lit(threshold).cast("long").alias("within_minutes"),
            F.count("*").alias("message_count"),
            F.count_if(F.col("delay") <= threshold * wallclock.MINUTE).alias(
                "arrived_count"
            ),
        )
        for threshold in marks
    )
    senders_df = (
        delays_df.distinct()
        .groupBy("sender_id")
        .agg(F.array(*threshold_counts).alias("marks"))
    )
    share = F.col("arrived_count") / F.col("message_count")
    return senders_df.select("sender_id", F.inline("marks")).withColumn(
        "arrived_share", share
    )
