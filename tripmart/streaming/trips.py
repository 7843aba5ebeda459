"""Streaming jobs over conformed trip records."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions import trip, wallclock
from tripmart.functions.measures import sum_columns, total_revenue, trip_count
from tripmart.functions.numbers import floor_div
from tripmart.functions.rules import all_not_null, is_charge, is_reversal, is_valid
from tripmart.functions.trip import ZONE
from tripmart.models import marts
from tripmart.models.fact import fact_rows
from tripmart.models.tables import DAILY_SUMS, FACT_TRIPS, MART_DAILY
from tripmart.operators.frames import broadcast_if_small, cached, cut_lineage
from tripmart.schema import DROPOFF, PICKUP, PICKUP_ZONE, TRIP_COLUMNS, TRIP_KEY
from tripmart.sources.database import Database
from tripmart.sources.table import Table
from tripmart.streaming import sinks

WINDOW_LENGTH = wallclock.HOUR
WINDOW_STEP = 15 * wallclock.MINUTE

# Maximum gap between consecutive pickups in the same session.
SESSION_GAP = 30 * wallclock.MINUTE

_TOTAL_COLUMNS = {"trip_count": "bigint", "total_revenue": "double"}

STREAMED_FACT = replace(
    FACT_TRIPS.with_columns(source_month="string", batch_id="bigint"),
    name="fact_trips_streamed",
    description="The fact rows of each landed file",
)

ZONE_WINDOWS = Table(
    "zone_demand_windows",
    "Pickups and revenue per zone in sliding windows",
    {
        ZONE: "bigint",
        "window_start": "timestamp_ntz",
        **_TOTAL_COLUMNS,
        "window_date": "date",
    },
    partition_by=("window_date",),
    cluster_by=(ZONE, "window_start"),
    is_summary=True,
)

SESSION_PARTS = Table(
    "zone_session_parts",
    "Each zone's sessions, cut at midnight",
    {
        ZONE: "bigint",
        "first_pickup": "timestamp_ntz",
        "last_pickup": "timestamp_ntz",
        **_TOTAL_COLUMNS,
        "pickup_date": "date",
    },
    partition_by=("pickup_date",),
    cluster_by=(ZONE, "first_pickup"),
    is_summary=True,
)

_BILL_COLUMNS = {
    **{name: TRIP_COLUMNS[name] for name in (*TRIP_KEY, DROPOFF)},
    "amount": "double",
}
_TALLY_COLUMNS = {"reversal_count": "bigint", "charge_count": "bigint"}

BILL_TALLIES = Table(
    "bill_tallies",
    "The charges and reversals that each batch brought, per trip and amount",
    {**_BILL_COLUMNS, **_TALLY_COLUMNS, "pickup_date": "date", "batch_id": "bigint"},
    partition_by=("pickup_date",),
    cluster_by=(PICKUP,),
)

REVERSALS = Table(
    "reversal_matches",
    "Each reversed amount of a trip, and how many of its reversals still lack a charge",
    {
        **_BILL_COLUMNS,
        **_TALLY_COLUMNS,
        "unmatched_count": "bigint",
        "pickup_date": "date",
    },
    partition_by=("pickup_date",),
)


def load_fact(
    trips: DataFrame, database: Database, every: str | None = None
) -> StreamingQuery:
    """Append fact rows from incoming files to `STREAMED_FACT` with exactly-once semantics."""
    database.create(STREAMED_FACT)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        sinks.append_batch(
            database, STREAMED_FACT, fact_rows(batch, "source_month"), batch_id
        )

    return sinks.for_each_batch(trips, database, "load_fact", every, process_batch)


def update_daily_mart(
    trips: DataFrame, database: Database, every: str | None = None
) -> StreamingQuery:
    """Maintain the daily mart, including past dates. The streaming state is one row per date.

    That state must cover all data in the mart, so a mart populated by batch jobs is rejected.
    """
    if database.is_stored(FACT_TRIPS) or database.is_stored(DAILY_SUMS):
        raise ValueError(
            "Batch jobs keep this daily mart; stream into a database of its own"
        )
    database.create(MART_DAILY)

    def upsert(updates: DataFrame, _batch_id: int) -> None:
        database.overwrite_partitions(MART_DAILY, updates)

    mart = marts.daily(fact_rows(trips))
    return sinks.for_each_batch(mart, database, "daily_mart", every, upsert)


def update_zone_windows(
    trips: DataFrame, database: Database, every: str | None = None
) -> StreamingQuery:
    """Maintain `ZONE_WINDOWS`: demand per zone in one-hour windows that slide every 15 minutes.

    Trips are pre-aggregated into 15-minute buckets, so only the aggregates are exploded into the
    four overlapping windows.
    """
    database.create(ZONE_WINDOWS)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        buckets = batch.groupBy(ZONE, _time_bucket(WINDOW_STEP)).agg(
            trip_count(), total_revenue()
        )
        first_bucket = F.col("step") - (WINDOW_LENGTH // WINDOW_STEP - 1)
        window_start = wallclock.from_micros(F.col("start") * WINDOW_STEP)
        windows = buckets.withColumn(
            "start", F.explode(F.sequence(first_bucket, "step"))
        ).withColumns(
            {
                "window_start": window_start,
                "window_date": wallclock.date_of(window_start),
            }
        )
        sinks.add_batch(
            database,
            ZONE_WINDOWS,
            windows.drop("step", "start"),
            batch_id,
            *_TOTAL_COLUMNS,
        )

    return sinks.for_each_batch(
        _select_zone_pickups(trips), database, "zone_windows", every, process_batch
    )


def track_sessions(
    trips: DataFrame, database: Database, every: str | None = None
) -> StreamingQuery:
    """Sessionize pickups into `SESSION_PARTS`, which `read_sessions` merges into full sessions.

    An airport session can last for months and contain a large share of all trips. Sessions are
    stored as one summary row per date, so a late-arriving trip rewrites only its own partition.
    """
    database.create(SESSION_PARTS)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Pickups in the same bucket of length SESSION_GAP always belong to the same session.
        parts = batch.groupBy(ZONE, trip.pickup_date(), _time_bucket(SESSION_GAP)).agg(
            F.min(PICKUP).alias("first_pickup"),
            F.max(PICKUP).alias("last_pickup"),
            trip_count(),
            total_revenue(),
        )
        sinks.merge_batch(
            database,
            SESSION_PARTS,
            parts.drop("step"),
            batch_id,
            lambda df: _merge_session_parts(df, ZONE, "pickup_date"),
        )

    return sinks.for_each_batch(
        _select_zone_pickups(trips), database, "zone_sessions", every, process_batch
    )


def read_sessions(database: Database) -> DataFrame:
    """Return all sessions per zone, including those that are still open."""
    return _merge_session_parts(database.read(SESSION_PARTS), ZONE)


def match_reversals(
    trips: DataFrame, database: Database, every: str | None = None
) -> StreamingQuery:
    """Maintain `REVERSALS` by matching reversals to charges, regardless of arrival order.

    Any charge may be reversed later, so all are retained in `BILL_TALLIES`. Both sides are counted
    rather than joined, which avoids fan-out from duplicate records. Each batch recomputes only
    those of its bills that have a reversal, and scans only their pickup time range.
    """
    database.create(BILL_TALLIES, REVERSALS)
    bills = trips.filter(
        all_not_null(*TRIP_KEY, DROPOFF) & (is_charge() | is_reversal())
    ).select(
        *TRIP_KEY,
        DROPOFF,
        F.abs("total_amount").alias("amount"),
        is_reversal().cast("long").alias("reversal_count"),
        is_charge().cast("long").alias("charge_count"),
        trip.pickup_date(),
    )
    bill_key = [*_BILL_COLUMNS, "pickup_date"]

    def aggregate_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*bill_key).agg(*sum_columns(*_TALLY_COLUMNS))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(aggregate_counts(batch)) as counts:
            sinks.append_batch(database, BILL_TALLIES, counts, batch_id)
            database.recover(REVERSALS)
            existing = database.read(REVERSALS).filter(
                REVERSALS.on_dates(REVERSALS.dates_in(counts))
            )
            newly_reversed = counts.filter(F.col("reversal_count") > 0).select(
                *bill_key
            )
            previously_reversed = counts.select(*bill_key).join(
                existing, bill_key, "semi"
            )
            changed_keys = cut_lineage(
                newly_reversed.union(previously_reversed).distinct()
            )
        dates = REVERSALS.dates_in(changed_keys)
        min_pickup, max_pickup = changed_keys.select(
            F.min(PICKUP).cast("string"), F.max(PICKUP).cast("string")
        ).first()
        is_in_range = F.col(PICKUP).between(
            *(F.lit(bound).cast("timestamp_ntz") for bound in (min_pickup, max_pickup))
        )
        changed_keys = broadcast_if_small(changed_keys)
        candidates = database.read(BILL_TALLIES).filter(
            BILL_TALLIES.on_dates(dates) & is_in_range
        )
        unmatched_count = F.greatest(
            F.col("reversal_count") - F.col("charge_count"), F.lit(0)
        )
        totals = aggregate_counts(candidates.join(changed_keys, bill_key, "semi"))
        matches = totals.withColumn("unmatched_count", unmatched_count)
        database.rewrite_dates(
            REVERSALS,
            dates,
            lambda df: df.join(changed_keys, bill_key, "anti").unionByName(matches),
        )

    return sinks.for_each_batch(
        bills, database, "reversal_matching", every, process_batch
    )


def _select_zone_pickups(trips: DataFrame) -> DataFrame:
    valid_trips = trips.filter(is_valid() & all_not_null(PICKUP_ZONE))
    return valid_trips.select(trip.pickup_zone(), PICKUP, "total_amount")


def _time_bucket(bucket_micros: int) -> Column:
    return floor_div(wallclock.micros(PICKUP), bucket_micros).alias("step")


def _merge_session_parts(parts: DataFrame, *keys: str) -> DataFrame:
    """Merge partial sessions that overlap or are at most `SESSION_GAP` apart."""
    window = Window.partitionBy(*keys).orderBy("first_pickup", "last_pickup")
    previous_end = F.max("last_pickup").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = wallclock.elapsed_micros("reached", "first_pickup") > SESSION_GAP
    session_id = F.count_if(is_new_session).over(window)
    sessionized = parts.withColumn("reached", previous_end).withColumn(
        "session", session_id
    )
    return (
        sessionized.groupBy(*keys, "session")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            *sum_columns(*_TOTAL_COLUMNS),
        )
        .drop("session")
    )
