"""Next-hour pickup forecasts per zone, updated incrementally from the live feed.

When the feed clock advances to a new hour, the forecast for the following hour is published. It is
the weekly seasonal baseline fitted on all history, scaled by the recent city and zone demand levels
relative to that baseline. A forecast depends on exactly the messages published before its issue
time, so results are independent of batch boundaries: an out-of-order message causes the affected
forecasts to be reissued.

All but the most recent counts are read from running totals per zone and hour of week, so the cost
of a batch does not grow with the history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions import trip, wallclock
from tripmart.functions.measures import sum_columns, trip_count
from tripmart.functions.rules import RULE_COLUMNS, all_not_null, is_valid
from tripmart.functions.trip import ZONE
from tripmart.functions.wallclock import Period
from tripmart.operators.frames import cached, cut_lineage, run_concurrently, union_all
from tripmart.prediction import demand
from tripmart.schema import PICKUP, PICKUP_ZONE
from tripmart.sources import filesystem
from tripmart.sources.database import Database
from tripmart.sources.feed import parse_messages
from tripmart.sources.table import Table
from tripmart.streaming import sinks

# Trips are published after dropoff, so an hour's data is nearly complete one hour after it ends. At
# issue time, the latest such hour is three hours before the forecast hour.
_LEAD_HOURS = 3

# Lookback window for the demand level, and pseudo-counts (in trips) that shrink the level toward 1.
_LEVEL_HOURS = 12
_CITY_PRIOR = 200
_ZONE_PRIOR = 100

# The service start date is this quantile of historical pickup times. Earlier trips are still
# counted, but the empty years around an outlier date are not treated as zero demand.
_OUTLIER_SHARE = 0.01

# The feed clock advances across gaps of up to `_MAX_GAP_HOURS`. A larger jump must be supported by
# at least half of a batch's messages, and by at least `_MIN_MESSAGES`.
_MAX_GAP_HOURS = 72
_MIN_MESSAGES = 10

_TRIP_COUNT = "trip_count"
_COUNT_COLUMNS = {ZONE: "bigint", "hour_number": "bigint", _TRIP_COUNT: "bigint"}

HISTORY = Table(
    "nowcast_history",
    "Hourly pickups per zone before the feed took over",
    _COUNT_COLUMNS,
    cluster_by=("hour_number",),
)

LIVE_COUNTS = Table(
    "nowcast_live_counts",
    "Hourly pickups per zone, by the hour in which the feed published them",
    {**_COUNT_COLUMNS, "publish_hour": "bigint", "usable_date": "date"},
    partition_by=("usable_date",),
    is_summary=True,
)

WEEK_TOTALS = Table(
    "nowcast_week_totals",
    "All earlier and live pickups, each moved to the same hour of one and the same week",
    {**_COUNT_COLUMNS, "week_date": "date"},
    partition_by=("week_date",),
    is_summary=True,
)

FUTURE_MESSAGES = Table(
    "nowcast_future_messages",
    "Messages whose time of publication is missing, or lay far ahead of the feed's clock",
    {"message_id": "bigint", "published_at": "timestamp_ntz", "batch_id": "bigint"},
)

FORECASTS = Table(
    "nowcast_forecasts",
    "Each zone's pickups in an hour, as forecast at the start of the hour before",
    {
        ZONE: "bigint",
        "hour_start": "timestamp_ntz",
        "issued_at": "timestamp_ntz",
        "usual_trips": "double",
        "predicted_trips": "double",
        "forecast_date": "date",
    },
    partition_by=("forecast_date",),
    cluster_by=("hour_start", ZONE),
    is_summary=True,
)


def seed(database: Database, valid_trips: DataFrame, live_from: dt.date) -> None:
    """Seed the history with hourly pickup counts for all dates before the `live_from` cutover."""
    past_trips = valid_trips.filter(
        all_not_null(PICKUP_ZONE) & (wallclock.date_of(PICKUP) < live_from)
    )
    history = cut_lineage(
        past_trips.groupBy(trip.pickup_zone(), trip.pickup_hour()).agg(trip_count())
    )
    start_row = history.select(
        F.percentile("hour_number", _OUTLIER_SHARE, F.col("trip_count"))
    ).first()
    filesystem.write_note(
        database.spark, _progress_path(database, "service_start"), start_row[0]
    )
    database.create(LIVE_COUNTS)
    all_counts = history.unionByName(database.read(LIVE_COUNTS).select(*_COUNT_COLUMNS))
    database.replace(WEEK_TOTALS, _aggregate_by_hour_of_week(all_counts))
    database.replace(HISTORY, history)


def publish_forecasts(
    messages: DataFrame,
    database: Database,
    live_from: dt.date,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains `FORECASTS` for every hour from `live_from` to the feed clock.

    Earlier pickups come from the history written by `seed`. An outlier message dated far in the
    future would trigger years of forecasts, so it does not advance the clock and is recorded in
    `FUTURE_MESSAGES`.
    """
    database.create(HISTORY, LIVE_COUNTS, WEEK_TOTALS, FUTURE_MESSAGES, FORECASTS)
    is_live = (
        is_valid()
        & all_not_null(PICKUP_ZONE)
        & (wallclock.date_of(PICKUP) >= live_from)
    )
    live_trips = parse_messages(messages, (*RULE_COLUMNS, PICKUP_ZONE)).filter(is_live)
    pickups = live_trips.select(
        "message_id", "published_at", trip.pickup_zone(), trip.pickup_hour()
    )
    first_live_hour = Period(live_from, live_from).hours.start
    progress_path = _progress_path(database, "last_hour")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        last_forecast_hour = (
            filesystem.read_metadata(database.spark, progress_path) or first_live_hour
        )
        with sinks.deliveries(database, "nowcast", batch, batch_id) as delivered:
            new_messages = delivered.filter("is_new")
            counts = new_messages.dropna(subset="publish_hour").groupBy(
                ZONE, "hour_number", "publish_hour"
            )
            usable_date = wallclock.date_of(wallclock.hour_start(_usable_from()))
            counts = counts.agg(trip_count()).withColumn("usable_date", usable_date)
            by_hour = counts.groupBy("publish_hour")
            hourly_stats = by_hour.agg(
                F.sum("trip_count"), F.min(_usable_from())
            ).collect()
            clock = advance_feed_clock(
                last_forecast_hour - 1, {hour: count for hour, count, _ in hourly_stats}
            )
            future_messages = new_messages.filter(
                F.coalesce(F.col("publish_hour") > clock, F.lit(True))
            )
            deltas = (
                (LIVE_COUNTS, counts),
                (WEEK_TOTALS, _aggregate_by_hour_of_week(counts)),
            )
            writes = [
                partial(sinks.add_batch, database, *delta, batch_id, _TRIP_COUNT)
                for delta in deltas
            ]
            writes.append(
                partial(
                    sinks.append_batch,
                    database,
                    FUTURE_MESSAGES,
                    future_messages,
                    batch_id,
                )
            )
            run_concurrently(database.spark, writes)
        if hours := range(
            min([last_forecast_hour + 1, *(first for *_, first in hourly_stats)]),
            clock + 2,
        ):
            _publish_forecasts(database, hours, first_live_hour)
            filesystem.write_note(database.spark, progress_path, hours[-1])

    return sinks.for_each_batch(pickups, database, "nowcast", every, process_batch)


def advance_feed_clock(clock: int, counts_by_hour: Mapping[int, int]) -> int:
    """Return the feed clock hour after a batch, given its message count per publish hour."""
    remaining = sum(counts_by_hour.values())
    for hour in sorted(counts_by_hour):
        if hour > clock + _MAX_GAP_HOURS and remaining < max(
            _MIN_MESSAGES, sum(counts_by_hour.values()) / 2
        ):
            break
        clock = max(clock, hour)
        remaining = remaining - counts_by_hour[hour]
    return clock


def forecast_next_hours(
    counts: DataFrame, hours: range, service_start: int
) -> DataFrame:
    """Compute `FORECASTS` rows for a range of hours, using the counts known at each issue time.

    `counts` has a `trip_count` per zone, `hour_number` and `usable_from`, the first forecast hour
    that may use it. Cumulative sums ordered by `usable_from` give each hour a point-in-time fit.
    """
    span = range(hours.start - _LEAD_HOURS - _LEVEL_HOURS + 1, hours.stop)
    counts = counts.filter(F.col("usable_from") < span.stop)
    city_share, per_hour = _fit_city_profiles(counts, span, service_start)

    def running_sum(name: str, *keys: str) -> Column:
        return F.sum(name).over(Window.partitionBy(*keys).orderBy("at"))

    running_totals = _build_timeline(counts, span).select(
        ZONE,
        "hour_number",
        running_sum("trip_count", ZONE).alias("total"),
        running_sum("trip_count", ZONE, "slot").alias("own"),
        running_sum("recent", ZONE).alias("seen"),
    )
    baseline = demand.blend_with_city_profile(
        F.zeroifnull("total"), F.zeroifnull("own"), city_share, per_hour
    )
    level_window = Window.partitionBy(ZONE).orderBy("hour_number")
    level_window = level_window.rowsBetween(
        1 - _LEAD_HOURS - _LEVEL_HOURS, -_LEAD_HOURS
    )
    features = (
        running_totals.dropna(subset="hour_number")
        .withColumn("usual_trips", baseline)
        .withColumn("expected", F.sum("usual_trips").over(level_window))
        .filter((F.col("hour_number") >= hours.start) & (F.col("total") > 0))
    )

    city_observed, city_expected = (
        F.sum(name).over(Window.partitionBy("hour_number"))
        for name in ("seen", "expected")
    )
    city_level = (city_observed + _CITY_PRIOR) / (city_expected + _CITY_PRIOR)
    zone_level = (F.col("seen") + _ZONE_PRIOR) / (
        F.col("expected") * city_level + _ZONE_PRIOR
    )
    hour_start = wallclock.hour_start("hour_number")
    return features.select(
        ZONE,
        hour_start.alias("hour_start"),
        wallclock.hour_start(F.col("hour_number") - 1).alias("issued_at"),
        "usual_trips",
        (F.col("usual_trips") * city_level * zone_level).alias("predicted_trips"),
        wallclock.date_of(hour_start).alias("forecast_date"),
    )


def _usable_from() -> Column:
    """Return the first forecast hour issued after publication and `_LEAD_HOURS` or more after pickup."""
    return F.greatest(
        F.col("hour_number") + _LEAD_HOURS, F.col("publish_hour") + 2
    ).alias("usable_from")


def _build_timeline(counts: DataFrame, span: range) -> DataFrame:
    """Union per-zone deltas, effective `at` an hour, with a zone-hour spine that has `hour_number`.

    A count is added to the baseline permanently, and to `recent` until its hour falls out of the
    level's lookback window.
    """
    expires_at = F.greatest(
        F.col("hour_number") + _LEAD_HOURS + _LEVEL_HOURS, "usable_from"
    )
    trips = F.col("trip_count")
    deltas = union_all(
        counts.select(
            ZONE,
            demand.hour_slot().alias("slot"),
            F.greatest(effective_at, F.lit(span.start)).alias("at"),
            total_delta.alias("trip_count"),
            recent_delta.alias("recent"),
        )
        for effective_at, total_delta, recent_delta in (
            (F.col("usable_from"), trips, trips),
            (expires_at, 0 * trips, -trips),
        )
    )
    deltas = deltas.groupBy(ZONE, "slot", "at").agg(
        *sum_columns("trip_count", "recent")
    )
    spine = counts.select(ZONE).distinct().select(ZONE, wallclock.explode_hours(span))
    spine = spine.withColumns({"slot": demand.hour_slot(), "at": F.col("hour_number")})
    return deltas.unionByName(spine, allowMissingColumns=True)


def _fit_city_profiles(
    counts: DataFrame, span: range, service_start: int
) -> tuple[Column, Column]:
    """Return the `demand.compute_city_profile` values for `hour_number` as of its issue time."""
    increments = np.zeros((len(span), demand.HOURS_PER_WEEK))
    usable_offset = F.greatest(F.col("usable_from") - span.start, F.lit(0))
    for offset, hour_of_week, trips in (
        counts.groupBy(usable_offset, demand.hour_of_week()).sum("trip_count").collect()
    ):
        increments[offset, hour_of_week] = trips
    fits = np.zeros((2, len(span)))
    for offset, (hour, city_counts) in enumerate(zip(span, increments.cumsum(axis=0))):
        profile = demand.compute_city_profile(
            city_counts, range(service_start, hour - _LEAD_HOURS + 1)
        )
        fits[:, offset] = np.array(profile)[
            :, (hour + demand.WEEK_OFFSET) % demand.HOURS_PER_WEEK
        ]
    offset = (F.col("hour_number") - span.start).cast("int")
    return F.lit(fits[0])[offset], F.lit(fits[1])[offset]


def _progress_path(database: Database, name: str) -> str:
    return f"{database.location}/_progress/nowcast_{name}"


def _aggregate_by_hour_of_week(counts: DataFrame) -> DataFrame:
    """Aggregate counts by zone and hour of week into `WEEK_TOTALS` rows."""
    hour = F.pmod("hour_number", F.lit(demand.HOURS_PER_WEEK)).alias("hour_number")
    totals = counts.groupBy(ZONE, hour).agg(*sum_columns(_TRIP_COUNT))
    return totals.withColumn(
        "week_date", wallclock.date_of(wallclock.hour_start("hour_number"))
    )


def _read_forecast_counts(database: Database, hours: range) -> DataFrame:
    """Read a reduced set of counts that gives the same forecasts for `hours` as the full history.

    Only recent counts are read at full granularity. The remainder of `WEEK_TOTALS` is too old to
    affect any demand level, so it is mapped to a single week before the recent counts.
    """
    first_date = wallclock.hour_number_to_date(
        hours.start - _LEAD_HOURS - 2 * _LEVEL_HOURS
    )
    first_hour = Period(first_date, first_date).hours.start
    history = database.read(HISTORY).filter(
        F.col("hour_number") >= first_hour - _LEAD_HOURS
    )
    live = database.read(LIVE_COUNTS).filter(F.col("usable_date") >= first_date)
    recent = history.unionByName(live, allowMissingColumns=True).select(
        *_COUNT_COLUMNS, "publish_hour"
    )

    negated_recent = recent.select(ZONE, "hour_number", -F.col(_TRIP_COUNT))
    older = _aggregate_by_hour_of_week(
        database.read(WEEK_TOTALS).select(*_COUNT_COLUMNS).union(negated_recent)
    )
    shift = (first_hour // demand.HOURS_PER_WEEK - 2) * demand.HOURS_PER_WEEK
    older = older.withColumn("hour_number", F.col("hour_number") + shift)
    return recent.unionByName(older, allowMissingColumns=True).select(
        *_COUNT_COLUMNS, _usable_from()
    )


def _publish_forecasts(database: Database, hours: range, first_live_hour: int) -> None:
    stored_start = filesystem.read_metadata(
        database.spark, _progress_path(database, "service_start")
    )
    service_start = (
        first_live_hour if stored_start is None else int(stored_start) // 24 * 24
    )
    with cached(_read_forecast_counts(database, hours)) as counts:
        forecasts = forecast_next_hours(counts, hours, service_start)
        is_replaced = wallclock.hour_number("hour_start").between(hours[0], hours[-1])
        database.rewrite_dates(
            FORECASTS,
            {wallclock.hour_number_to_date(hour) for hour in hours},
            lambda existing: existing.filter(~is_replaced).unionByName(forecasts),
        )
