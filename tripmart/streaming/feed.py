"""Streaming jobs for the live message feed. Each job deduplicates redelivered messages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.analytics.revenue import with_borough
from tripmart.functions import trip, wallclock
from tripmart.functions.measures import sum_columns, total_revenue, trip_count
from tripmart.functions.numbers import floor_div
from tripmart.functions.rules import (
    RULE_COLUMNS,
    all_not_null,
    has_non_negative_fare,
    is_valid,
)
from tripmart.functions.trip import ZONE
from tripmart.operators.frames import run_concurrently
from tripmart.schema import DROPOFF, PICKUP, PICKUP_ZONE, TRIP_COLUMNS
from tripmart.sources.database import Database
from tripmart.sources.feed import MESSAGE_COLUMNS, parse_messages
from tripmart.sources.table import Table
from tripmart.streaming import sinks

# A message published more than this many seconds after dropoff counts as delayed.
DELAY_LIMIT_SECONDS = 3600

# An hourly window closes this long after it starts, allowing a two-hour grace period.
WINDOW_CLOSE_DELAY = 3 * wallclock.HOUR

_ENVELOPE_COLUMNS = ("message_id", "published_at", "sender_id")

FEED_TRIPS = Table(
    "feed_trips",
    "The staged trips of the live feed, one per message",
    {
        "message_id": "bigint",
        **TRIP_COLUMNS,
        "pickup_date": "date",
        "batch_id": "bigint",
    },
    partition_by=("pickup_date",),
    cluster_by=(PICKUP_ZONE,),
)

MALFORMED_MESSAGES = Table(
    "malformed_messages",
    "Messages whose payload is not one JSON object, as they came",
    {**MESSAGE_COLUMNS, "batch_id": "bigint"},
)

BOROUGH_REVENUE = Table(
    "borough_revenue_tile",
    "Valid trips and revenue of the live feed per pickup hour and listed borough",
    {
        "hour_start": "timestamp_ntz",
        "borough": "string",
        "trip_count": "bigint",
        "total_revenue": "double",
        "pickup_date": "date",
    },
    partition_by=("pickup_date",),
    cluster_by=("hour_start",),
    is_summary=True,
)

_HEALTH_COUNTS = ("delivery_count", "message_count", "malformed_count", "late_count")

FEED_HEALTH = Table(
    "feed_health",
    "Redeliveries, broken payloads and delay per hour of publication and sender",
    {
        "publish_hour": "timestamp_ntz",
        "sender_id": "bigint",
        **dict.fromkeys(_HEALTH_COUNTS, "bigint"),
        "max_delay_seconds": "bigint",
        "publish_date": "date",
    },
    partition_by=("publish_date",),
    cluster_by=("publish_hour",),
    is_summary=True,
)

ON_TIME_DEMAND = Table(
    "on_time_demand",
    "Pickups per hour and zone, published before and after the hour closed",
    {
        "hour_start": "timestamp_ntz",
        ZONE: "bigint",
        "on_time_count": "bigint",
        "late_count": "bigint",
        "pickup_date": "date",
    },
    partition_by=("pickup_date",),
    cluster_by=("hour_start", ZONE),
    is_summary=True,
)

LATE_MESSAGES = Table(
    "late_messages",
    "Messages published after their hour closed, kept for backfill",
    {
        **MESSAGE_COLUMNS,
        "hour_start": "timestamp_ntz",
        ZONE: "bigint",
        "batch_id": "bigint",
    },
)


def stage_messages(
    messages: DataFrame, database: Database, every: str | None = None
) -> StreamingQuery:
    """Append messages that pass the fare filter to `FEED_TRIPS` and quarantine malformed ones."""
    database.create(FEED_TRIPS, MALFORMED_MESSAGES)
    is_malformed = F.col("is_malformed")
    filtered_df = _prune_payloads(
        is_malformed,
        parse_messages(messages).filter(is_malformed | has_non_negative_fare()),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with sinks.deliveries(
            database, "feed_ingest", batch_df, batch_id
        ) as deliveries_df:
            new_df = deliveries_df.filter("is_new")
            outputs = (
                (
                    FEED_TRIPS,
                    new_df.filter(~is_malformed).select("*", trip.pickup_date()),
                ),
                (MALFORMED_MESSAGES, new_df.filter(is_malformed)),
            )
            tasks = (
                partial(sinks.append_batch, database, *output, batch_id)
                for output in outputs
            )
            run_concurrently(database.spark, tasks)

    return sinks.for_each_batch(
        filtered_df, database, "feed_ingest", every, process_batch
    )


def update_borough_revenue(
    messages: DataFrame, lookup: DataFrame, database: Database, every: str | None = None
) -> StreamingQuery:
    """Incrementally update `BOROUGH_REVENUE`, aggregating by zone before the lookup join."""
    database.create(BOROUGH_REVENUE)
    valid_df = parse_messages(messages, (*RULE_COLUMNS, PICKUP_ZONE)).filter(is_valid())
    trips_df = valid_df.select(*_ENVELOPE_COLUMNS, *_hour_and_zone(), "total_amount")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with sinks.deliveries(
            database, "borough_revenue", batch_df, batch_id
        ) as deliveries_df:
            by_zone = deliveries_df.filter("is_new").groupBy(
                "pickup_date", "hour_start", ZONE
            )
            totals_df = with_borough(
                by_zone.agg(trip_count(), total_revenue()), lookup, ZONE, "borough"
            )
            sum_cols = ("trip_count", "total_revenue")
            sinks.add_batch(
                database, BOROUGH_REVENUE, totals_df.drop(ZONE), batch_id, *sum_cols
            )

    return sinks.for_each_batch(
        trips_df, database, "borough_revenue", every, process_batch
    )


def monitor_health(
    messages: DataFrame, database: Database, every: str | None = None
) -> StreamingQuery:
    """Incrementally update `FEED_HEALTH`. Delay is measured from dropoff to publish time."""
    database.create(FEED_HEALTH)
    delay = floor_div(
        wallclock.elapsed_micros(DROPOFF, "published_at"), wallclock.SECOND
    )
    parsed_df = parse_messages(messages, [DROPOFF])
    events_df = parsed_df.select(
        *_ENVELOPE_COLUMNS, "is_malformed", delay.alias("delay")
    )
    group_keys = ("publish_date", "publish_hour", "sender_id")

    def merge_metrics(df: DataFrame) -> DataFrame:
        max_delay = F.max("max_delay_seconds").alias("max_delay_seconds")
        return df.groupBy(*group_keys).agg(*sum_columns(*_HEALTH_COUNTS), max_delay)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with sinks.deliveries(
            database, "feed_health", batch_df, batch_id
        ) as deliveries_df:
            is_new = F.col("is_new")
            hour = wallclock.hour_floor("published_at")
            by_hour_and_sender = deliveries_df.withColumn("publish_hour", hour).groupBy(
                *group_keys
            )
            metrics_df = by_hour_and_sender.agg(
                *sum_columns("delivery_count"),
                F.count_if(is_new).alias("message_count"),
                F.count_if(is_new & F.col("is_malformed")).alias("malformed_count"),
                F.count_if(is_new & (F.col("delay") > DELAY_LIMIT_SECONDS)).alias(
                    "late_count"
                ),
                F.max("delay").alias("max_delay_seconds"),
            )
            sinks.merge_batch(
                database, FEED_HEALTH, metrics_df, batch_id, merge_metrics
            )

    return sinks.for_each_batch(
        events_df, database, "feed_health", every, process_batch
    )


def count_on_time(
    messages: DataFrame, database: Database, every: str | None = None
) -> StreamingQuery:
    """Incrementally update `ON_TIME_DEMAND` and route late messages to `LATE_MESSAGES`.

    Lateness is based on publish time rather than a watermark, so it is deterministic on replay.
    """
    database.create(ON_TIME_DEMAND, LATE_MESSAGES)
    is_late = (
        wallclock.elapsed_micros("hour_start", "published_at") >= WINDOW_CLOSE_DELAY
    )
    parsed_df = parse_messages(messages, (PICKUP, PICKUP_ZONE, "fare_amount"))
    filtered_df = parsed_df.filter(
        has_non_negative_fare() & all_not_null(PICKUP, PICKUP_ZONE)
    )
    pickups_df = _prune_payloads(
        is_late, filtered_df.select(*MESSAGE_COLUMNS, *_hour_and_zone())
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with sinks.deliveries(
            database, "on_time_demand", batch_df, batch_id
        ) as deliveries_df:
            new_df = deliveries_df.filter("is_new")
            counts_df = new_df.groupBy("pickup_date", "hour_start", ZONE).agg(
                F.count_if(~is_late).alias("on_time_count"),
                F.count_if(is_late).alias("late_count"),
            )
            sum_cols = ("on_time_count", "late_count")
            tasks = (
                partial(
                    sinks.add_batch,
                    database,
                    ON_TIME_DEMAND,
                    counts_df,
                    batch_id,
                    *sum_cols,
                ),
                partial(
                    sinks.append_batch,
                    database,
                    LATE_MESSAGES,
                    new_df.filter(is_late),
                    batch_id,
                ),
            )
            run_concurrently(database.spark, tasks)

    return sinks.for_each_batch(
        pickups_df, database, "on_time_demand", every, process_batch
    )


def _hour_and_zone() -> list[Column]:
    hour = wallclock.hour_floor(PICKUP).alias("hour_start")
    return [trip.pickup_date(), hour, trip.pickup_zone()]


def _prune_payloads(keep_payload: Column, messages: DataFrame) -> DataFrame:
    """Null out payloads that no sink needs, to reduce shuffle size."""
    return messages.withColumn("payload", F.when(keep_payload, F.col("payload")))
