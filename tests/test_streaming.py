"""Tests for streaming jobs: out-of-order data, micro-batch boundaries and replay after failure."""

import datetime as dt
import json
import random
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import odd_data
from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    at,
    list_data_files,
    day,
    create_df,
    rows,
    trip,
    create_df_from_tuples,
    write_file,
)
from tripmart.functions import wallclock
from tripmart.functions.rules import has_non_negative_fare
from tripmart.models import marts
from tripmart.models.fact import fact_rows
from tripmart.models.tables import FACT_TRIPS, MART_DAILY
from tripmart.plans import compaction
from tripmart.plans.corrections import CORRECTION_COLUMNS
from tripmart.schema import DROPOFF, TRIP_COLUMNS, conform
from tripmart.sources.database import Database
from tripmart.sources.datasets import read_table, valid_trips
from tripmart.sources.feed import MESSAGE_COLUMNS, parse_messages
from tripmart.sources.table import Table
from tripmart.streaming import corrections, feed, inputs, nowcast, sinks, trips

READERS = {
    inputs.trip_files: TRIP_COLUMNS,
    inputs.message_files: MESSAGE_COLUMNS,
    inputs.correction_files: CORRECTION_COLUMNS,
}


@pytest.fixture
def run(spark, database, tmp_path, monkeypatch):
    """Run a streaming job with one micro-batch per list of rows.

    The second batch fails after writing its output but before Spark commits it to the checkpoint.
    It is then replayed by a simulated application restart with an empty catalog.
    """
    original_for_each_batch = sinks.for_each_batch

    def failing_for_each_batch(stream, database, job, every, handle):
        def handle_then_fail(batch_df, batch_id):
            handle(batch_df, batch_id)
            if batch_id == 1:
                raise SimulatedJobFailure

        return original_for_each_batch(stream, database, job, every, handle_then_fail)

    def run_batches(reader, job, *batches):
        for batch_id, records in enumerate(batches):
            write_file(
                tmp_path / "landing" / f"{batch_id}.parquet", records, READERS[reader]
            )
            if batch_id == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(sinks, "for_each_batch", failing_for_each_batch)
                    job(
                        reader(spark, f"{tmp_path}/landing"), database=current_db
                    ).awaitTermination()
            current_db = Database(
                spark, f"{database.name}_{batch_id}", database.location
            )
            job(
                reader(spark, f"{tmp_path}/landing"), database=current_db
            ).awaitTermination()
        return current_db

    return run_batches


def make_message(message_id, published_at, record, sender=1):
    payload = json.dumps(record, default=str) if isinstance(record, dict) else record
    return dict(zip(MESSAGE_COLUMNS, (message_id, at(published_at), sender, payload)))


def test_fact_load_is_exactly_once_clustered_and_compactable(spark, run):
    batches = [odd_data.generate_records(60, seed) for seed in range(3)]
    database = run(inputs.trip_files, trips.load_fact, *batches)
    expected = rows(fact_rows(conform(create_df(spark, sum(batches, [])))))
    assert rows(database.read(trips.STREAMED_FACT), *FACT_TRIPS.columns) == expected
    for file in list_data_files(database.folder(trips.STREAMED_FACT)):
        zones = pq.read_table(file)["pickup_location_id"].drop_null().to_pylist()
        assert zones == sorted(zones)
    assert compaction.compact(database, trips.STREAMED_FACT)
    assert rows(database.read(trips.STREAMED_FACT), *FACT_TRIPS.columns) == expected


def test_replay_completes_partially_committed_batch(spark, database):
    table = Table(
        "log", "A test", {"date": "date", "batch_id": "bigint"}, partition_by=("date",)
    )
    dates = [(day("2023-01-05"),)] * 2 + [(day("2023-01-06"),)]
    sinks.append_batch(
        database, table, create_df_from_tuples(spark, dates, date="date"), 0
    )
    for records in (dates[:1], dates, dates):
        sinks.append_batch(
            database, table, create_df_from_tuples(spark, records, date="date"), 1
        )
    assert rows(database.read(table), "date") == sorted(dates * 2)


def test_batches_reuse_partitions_and_prune_reads_by_date(database, run):
    messages = [
        make_message(n, f"2023-01-{5 + n // 4:02} {n:02}:00", trip()) for n in range(8)
    ]
    batches = [[message] for message in messages[:5]]
    run(inputs.message_files, feed.stage_messages, *batches)
    assert compaction.compact(database, sinks.seen_messages_table("feed_ingest")) == {
        day("2023-01-05")
    }

    # Corrupt the first date's message ID files so the batch fails unless it prunes that partition.
    state_files = list_data_files(f"{database.location}/feed_ingest_seen_messages")
    assert len({file.parent for file in state_files}) == 2
    for file in state_files:
        if file.parent == min(state_files).parent:
            file.write_bytes(b"spoiled for this test")
    batch_df = create_df(database.spark, messages[4:], MESSAGE_COLUMNS)
    with sinks.deliveries(database, "feed_ingest", batch_df, 5) as deliveries:
        assert rows(deliveries, "message_id", "is_new") == [
            (4, False),
            (5, True),
            (6, True),
            (7, True),
        ]
    assert (
        len({file.parent for file in list_data_files(database.folder(feed.FEED_TRIPS))})
        == 1
    )


@pytest.mark.parametrize(
    ("hours", "slice_rows", "writers"), [(1, 1000, 1), (1, 100, 4), (40, 1000, 3)]
)
def test_many_or_large_hour_partitions_are_spread_across_write_tasks(
    spark, monkeypatch, hours, slice_rows, writers
):
    monkeypatch.setattr("tripmart.sources.table.LEAST_SLICE_ROWS", slice_rows)
    monkeypatch.setattr("tripmart.sources.table._cores", lambda rows: 3)
    table = Table(
        "ids", "A test", {"id": "bigint", "hour": "bigint"}, ("hour",), ("id",)
    )
    ids = spark.range(400).selectExpr("id", f"id % {hours} AS hour")
    partitioned = table.laid_out(
        table.in_ranges(ids, [400 // hours] * hours), is_grouped=True
    )
    assignments = partitioned.selectExpr(
        "spark_partition_id() AS writer", "hour", "id"
    ).collect()
    assert sorted(row.id for row in assignments) == list(range(400))
    assert len({row.writer for row in assignments}) == writers
    assert len({(row.writer, row.hour) for row in assignments}) < hours + writers


def test_streaming_daily_mart_matches_batch_mart(spark, run):
    batches = [odd_data.generate_records(80, seed) for seed in range(3)]
    database = run(inputs.trip_files, trips.update_daily_mart, *batches)
    expected = marts.daily(fact_rows(conform(create_df(spark, sum(batches, [])))))
    assert_same_rows(rows(database.read(MART_DAILY)), rows(expected))


def test_pickup_is_assigned_to_four_sliding_windows_across_midnight(run):
    second_batch = [trip("2023-01-06 00:14:59.999999"), trip(pulocationid=None)]
    database = run(
        inputs.trip_files,
        trips.update_zone_windows,
        [trip("2023-01-06 00:15")],
        second_batch,
    )
    windows = database.read(trips.ZONE_WINDOWS)
    assert rows(windows, "window_start", "trip_count", "total_revenue") == [
        (at("2023-01-05 23:15"), 1, 12),
        (at("2023-01-05 23:30"), 2, 24),
        (at("2023-01-05 23:45"), 2, 24),
        (at("2023-01-06 00:00"), 2, 24),
        (at("2023-01-06 00:15"), 1, 12),
    ]


def test_late_trip_merges_two_sessions(run):
    first_batch = [
        trip("2023-01-05 23:20"),
        trip("2023-01-06 00:20"),
        trip("2023-01-06 00:50:00.000001"),
    ]
    database = run(
        inputs.trip_files,
        trips.track_sessions,
        first_batch,
        [trip("2023-01-05 23:50")] * 2,
    )
    assert rows(trips.read_sessions(database)) == [
        (10, at("2023-01-05 23:20"), at("2023-01-06 00:20"), 4, 48),
        (10, at("2023-01-06 00:50:00.000001"), at("2023-01-06 00:50:00.000001"), 1, 12),
    ]


def test_reversals_match_charges_regardless_of_arrival_order(run):
    def make_transaction(zone, amount):
        return trip(pulocationid=zone, fare_amount=amount, total_amount=amount)

    first_batch = [
        make_transaction(1, 9.0),
        make_transaction(2, -9.0),
        make_transaction(2, -9.0),
        make_transaction(3, 9.0),
        make_transaction(None, -9.0),
    ]
    second_batch = [
        make_transaction(1, -9.0),
        make_transaction(2, 9.0),
        make_transaction(3, -8.0),
        make_transaction(1, 9.0),
    ]
    batches = first_batch, second_batch, [make_transaction(4, 9.0)]
    matches = run(inputs.trip_files, trips.match_reversals, *batches).read(
        trips.REVERSALS
    )
    count_columns = ("reversal_count", "charge_count", "unmatched_count")
    assert rows(matches, "pulocationid", *count_columns) == [
        (1, 1, 2, 0),
        (2, 2, 1, 1),
        (3, 1, 0, 1),
    ]


def test_each_message_is_staged_or_quarantined_once(spark, run):
    messages = odd_data.generate_messages(
        odd_data.generate_records(120, seed=8), seed=9
    )
    database = run(
        inputs.message_files, feed.stage_messages, *(messages[i::3] for i in range(3))
    )
    deduplicated = parse_messages(
        create_df(spark, messages, MESSAGE_COLUMNS).distinct()
    )
    staged = rows(database.read(feed.FEED_TRIPS), "message_id", *TRIP_COLUMNS)
    assert staged == rows(
        deduplicated.filter(has_non_negative_fare()), "message_id", *TRIP_COLUMNS
    )
    quarantined = rows(database.read(feed.MALFORMED_MESSAGES), *MESSAGE_COLUMNS)
    assert quarantined == rows(deduplicated.filter("is_malformed"), *MESSAGE_COLUMNS)


def test_borough_revenue_counts_retries_but_not_redeliveries(spark, run):
    lookup = create_df_from_tuples(
        spark, [(10, "East"), (11, None)], locationid="bigint", borough="string"
    )
    messages = [
        make_message(message_id, "2023-01-05 09:00", trip(pulocationid=zone))
        for message_id, zone in enumerate((10, 10, 11, 12, None))
    ]
    job = partial(feed.update_borough_revenue, lookup=lookup)
    revenue = run(inputs.message_files, job, messages[:3] * 2, messages).read(
        feed.BOROUGH_REVENUE
    )
    totals = rows(revenue, "borough", "trip_count", "total_revenue")
    assert totals == [("East", 2, 24), ("Unknown", 3, 36)]


def test_feed_health(run):
    messages = [
        make_message(1, "2023-01-05 09:10:00.9", trip()),
        make_message(2, "2023-01-05 09:10:01", trip()),
        make_message(3, "2023-01-05 09:20", "{cut off"),
        make_message(4, "2023-01-05 08:09:59.5", trip(), sender=None),
    ]
    database = run(
        inputs.message_files,
        feed.monitor_health,
        messages[1:3],
        messages + messages[:1],
    )
    assert rows(database.read(feed.FEED_HEALTH).drop("publish_date")) == [
        (at("2023-01-05 08:00"), None, 1, 1, 0, 0, -1),
        (at("2023-01-05 09:00"), 1, 6, 3, 1, 1, 3601),
    ]


def test_late_messages_are_counted_separately_and_routed_to_late_table_once(run):
    on_time = make_message(1, "2023-01-05 10:59:59.999999", trip("2023-01-05 08:59"))
    late = make_message(2, "2023-01-05 11:00", trip("2023-01-05 08:59"))
    database = run(
        inputs.message_files, feed.count_on_time, [], [late, late], [late, on_time]
    )
    counts = rows(database.read(feed.ON_TIME_DEMAND).drop("pickup_date"))
    assert counts == [(at("2023-01-05 08:00"), 10, 1, 1)]
    assert rows(database.read(feed.LATE_MESSAGES), *MESSAGE_COLUMNS) == [
        tuple(late.values())
    ]


def test_older_upsert_does_not_undo_newer_delete(run):
    def make_correction(correction_id, zone, change_type, issued_at):
        return trip(
            pulocationid=zone,
            correction_id=correction_id,
            change_type=change_type,
            issued_at=at(issued_at),
        )

    first_batch = [
        make_correction(1, 1, "delete", "2023-02-02"),
        make_correction(5, 2, "upsert", "2023-02-01"),
    ]
    second_batch = [
        make_correction(3, 1, "upsert", "2023-02-01"),
        make_correction(4, 2, "delete", "2023-02-01"),
    ]
    second_batch += [make_correction(6, 2, "hold", "2023-02-09")]
    database = run(
        inputs.correction_files,
        corrections.apply_corrections,
        first_batch,
        second_batch,
    )
    assert rows(
        corrections.read_current_trips(database), "pulocationid", "correction_id"
    ) == [(2, 5)]
    assert rows(
        database.read(corrections.REJECTED_STREAMED_CORRECTIONS), "correction_id"
    ) == [(6,)]


def test_nowcast_tracks_demand_surge_without_lookahead(spark, database, run):
    def make_hourly_trips(start_time, hours, trips_per_hour):
        pickups = (at(start_time) + dt.timedelta(hours=hour) for hour in range(hours))
        return [trip(pickup) for pickup in pickups for _ in range(trips_per_hour)]

    nowcast.seed(
        database,
        create_df(spark, make_hourly_trips("2023-01-01", 24 * 56, 10)),
        day("2023-02-26"),
    )
    live_trips = make_hourly_trips("2023-02-26", 12, 10) + make_hourly_trips(
        "2023-02-26 12:00", 24, 30
    )
    messages = [
        make_message(n, str(record[DROPOFF]), record)
        for n, record in enumerate(live_trips)
    ]
    batches = messages[:300], random.Random(0).sample(
        messages[250:], len(messages) - 250
    )
    job = partial(nowcast.publish_forecasts, live_from=day("2023-02-26"))
    forecasts = run(inputs.message_files, job, *batches).read(nowcast.FORECASTS)

    predicted = dict(rows(forecasts, "hour_start", "predicted_trips"))
    assert len(predicted) == forecasts.count() == 36
    assert predicted[at("2023-02-26 14:00")] == pytest.approx(10, rel=0.05)
    assert predicted[at("2023-02-27 12:00")] > 22


def test_nowcast_quarantines_far_future_messages_and_backfills_outages(
    spark, database, run
):
    nowcast.seed(database, create_df(spark, [trip("2023-02-20")]), day("2023-02-26"))
    live_trips = [
        trip(pickup)
        for pickup in ("2023-02-26 08:00", "2023-02-28 11:00", "2025-01-01")
    ]
    messages = [
        make_message(n, str(record[DROPOFF]), record)
        for n, record in enumerate(live_trips)
    ]
    job = partial(nowcast.publish_forecasts, live_from=day("2023-02-26"))
    database = run(inputs.message_files, job, messages[:1], messages[1:])
    expected_hours = [
        (at("2023-02-26") + dt.timedelta(hours=hour),) for hour in range(1, 61)
    ]
    assert rows(database.read(nowcast.FORECASTS), "hour_start") == expected_hours
    assert rows(database.read(nowcast.FUTURE_MESSAGES), "message_id") == [(2,)]


@pytest.mark.parametrize(
    ("arrivals", "expected"),
    [
        ({}, 100),
        ({90: 1}, 100),
        ({172: 1, 244: 1, 317: 1}, 244),
        ({101: 50, 9000: 20}, 101),
    ]
    + [({101: 5, 9000: 20, 9001: 1, 20_000: 1}, 9001)],
)
def test_feed_clock_requires_batch_majority_to_cross_large_gap(arrivals, expected):
    assert nowcast.advance_feed_clock(100, arrivals) == expected


def test_forecasts_use_full_history_and_late_messages_regardless_of_batch_boundaries(
    spark, tmp_path
):
    rng = random.Random(0)
    live_from = at("2023-02-26")
    history = [trip("2021-05-01", pulocationid=3)]
    history += [
        trip(live_from - dt.timedelta(hours=hour), pulocationid=hour % 2)
        for hour in range(1, 300)
    ]
    pickups = sorted(
        live_from + dt.timedelta(minutes=rng.randrange(2000)) for _ in range(40)
    )
    messages = [
        make_message(
            n,
            str(pickup + dt.timedelta(hours=rng.choice([0.3, 0.3, 5]))),
            trip(pickup, pulocationid=n % 2),
        )
        for n, pickup in enumerate(pickups)
    ]
    messages.append(
        make_message(99, "2023-02-27 06:30", trip("2023-02-26 01:00", pulocationid=4))
    )

    def run_nowcast(num_batches):
        database = Database.scratch(spark)
        landing_dir = tmp_path / str(num_batches)
        nowcast.seed(database, create_df(spark, history), live_from.date())
        batch_size = -(-len(messages) // num_batches)
        for offset in range(0, len(messages), batch_size):
            write_file(
                landing_dir / f"{offset}.parquet",
                messages[offset : offset + batch_size],
                MESSAGE_COLUMNS,
            )
            stream = inputs.message_files(spark, str(landing_dir))
            nowcast.publish_forecasts(
                stream, database, live_from.date()
            ).awaitTermination()
        return database

    database = run_nowcast(1)
    single_batch_rows = rows(database.read(nowcast.FORECASTS))
    for num_batches in (3, 10):
        assert_same_rows(
            rows(run_nowcast(num_batches).read(nowcast.FORECASTS)), single_batch_rows
        )

    # Running totals must match a full recompute from all counts. Service began 13 days earlier.
    history, live_counts = database.read(nowcast.HISTORY), database.read(
        nowcast.LIVE_COUNTS
    )
    counts = history.unionByName(live_counts, allowMissingColumns=True).selectExpr(
        "*", "greatest(hour_number + 3, publish_hour + 2) AS usable_from"
    )
    start_hour = (live_from - at("1970-01-01")).days * 24
    hours = range(
        start_hour + 1, start_hour + 1 + len({row[1] for row in single_batch_rows})
    )
    assert_same_rows(
        rows(nowcast.forecast_next_hours(counts, hours, start_hour - 13 * 24)),
        single_batch_rows,
    )
    first_hours = {
        zone: min(row[1] for row in single_batch_rows if row[0] == zone)
        for zone in (3, 4)
    }
    assert first_hours == {3: at("2023-02-26 01:00"), 4: at("2023-02-27 08:00")}


def test_nowcast_outperforms_zone_mean_baseline(spark, database, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    live_from = day("2023-03-25")
    valid_df = valid_trips(spark, data_dir)
    nowcast.seed(database, valid_df, live_from)
    read_table(spark, data_dir, "trip_feed").write.parquet(
        f"{tmp_path}/landing/all.parquet"
    )
    messages = inputs.message_files(spark, f"{tmp_path}/landing")
    nowcast.publish_forecasts(messages, database, live_from).awaitTermination()

    zone_column = "pickup_location_id"
    hour_start = wallclock.hour_start("hour_number")
    actual = database.read(nowcast.LIVE_COUNTS).groupBy(
        zone_column, hour_start.alias("hour_start")
    )
    actual = actual.agg(F.sum("trip_count").alias("trip_count"))
    hourly_mean = F.sum("trip_count") / (24 * (live_from - day("2023-01-01")).days)
    baseline = (
        database.read(nowcast.HISTORY)
        .groupBy(zone_column)
        .agg(hourly_mean.alias("mean"))
    )
    comparison = database.read(nowcast.FORECASTS).filter(
        "forecast_date <= '2023-04-05'"
    )
    comparison = (
        comparison.join(actual, [zone_column, "hour_start"], "left")
        .fillna(0)
        .join(baseline, zone_column)
    )
    error_exprs = (
        f"sum(pow({prediction} - trip_count, 2))"
        for prediction in ("predicted_trips", "mean")
    )
    model_error, baseline_error = comparison.selectExpr(*error_exprs).first()
    assert model_error < 0.92 * baseline_error
