"""The provisional daily mart: trips from batch files, plus those seen only in the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import trip
from tripmart.functions.measures import measures
from tripmart.functions.rules import all_not_null, is_valid
from tripmart.models.tables import MART_DAILY
from tripmart.operators.frames import cut_lineage
from tripmart.schema import DROPOFF, TRIP_KEY, conform

_AMOUNT_COLUMNS = ("trip_distance", "fare_amount", "tip_amount", "total_amount")

# Columns that must be parsed from the feed payloads.
FEED_COLUMNS = (*TRIP_KEY, DROPOFF, *_AMOUNT_COLUMNS)


def get_feed_only_trips(
    feed_messages: DataFrame, batch_records: DataFrame
) -> DataFrame:
    """Return valid trips from parsed feed messages that have no matching batch record.

    Trips are deduplicated by key, keeping the amounts of the latest valid message. Batch records
    take precedence, even when they fail validation. Messages with a null key column are dropped,
    as they could never be matched once their batch file arrives.
    """
    latest = F.max_by(
        F.struct(*_AMOUNT_COLUMNS), F.struct("published_at", "message_id")
    ).alias("latest")
    trips = (
        feed_messages.filter(is_valid() & all_not_null(*TRIP_KEY))
        .groupBy(*TRIP_KEY)
        .agg(latest)
    )
    trips = cut_lineage(trips.select(*TRIP_KEY, "latest.*", trip.pickup_date()))
    same_date_records = batch_records.filter(
        trip.pickup_date().isin(*MART_DAILY.dates_in(trips))
    )
    return trips.join(
        same_date_records.select(*TRIP_KEY).distinct(), list(TRIP_KEY), "left_anti"
    )


def daily(feed_messages: DataFrame, batch_records: DataFrame) -> DataFrame:
    """Aggregate batch and feed-only trips by date, counting the latter in `unfiled_count`."""
    batch_trips = conform(batch_records.filter(is_valid())).select(
        trip.pickup_date(), *_AMOUNT_COLUMNS
    )
    feed_only_trips = get_feed_only_trips(feed_messages, batch_records).selectExpr(
        *batch_trips.columns, "true AS unfiled"
    )
    all_trips = batch_trips.unionByName(feed_only_trips, allowMissingColumns=True)
    return all_trips.groupBy("pickup_date").agg(
        *measures(), F.count("unfiled").alias("unfiled_count")
    )
