"""Load, build, check and query taxi trip data on Spark."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tripmart.analytics import queries as analytics_queries
from tripmart.functions.rules import is_valid
from tripmart.models import dashboard, tables
from tripmart.models import queries as model_queries
from tripmart.plans import (
    build,
    compaction,
    corrections,
    incremental,
    ingest,
    reissue,
    repair,
)
from tripmart.plans import queries as plan_queries
from tripmart.prediction import queries as prediction_queries
from tripmart.quality import keys, reconciliation
from tripmart.quality import queries as quality_queries
from tripmart.session import build_session
from tripmart.sources import monthly_files
from tripmart.sources.database import Database
from tripmart.sources.lake import Lake
from tripmart.streaming import corrections as streamed_corrections
from tripmart.streaming import feed, inputs, nowcast, trips
from tripmart.warehouse import cli as warehouse_cli
from tripmart.warehouse import queries as warehouse_queries

Arguments = argparse.Namespace

_QUERY_MODULES = (
    model_queries,
    plan_queries,
    warehouse_queries,
    quality_queries,
    analytics_queries,
    prediction_queries,
)

# Each streaming job that needs nothing but its input, with the reader of that input.
_STREAMS = {
    "fact": (inputs.trip_files, trips.load_fact),
    "daily-mart": (inputs.trip_files, trips.update_daily_mart),
    "zone-windows": (inputs.trip_files, trips.update_zone_windows),
    "zone-sessions": (inputs.trip_files, trips.track_sessions),
    "reversals": (inputs.trip_files, trips.match_reversals),
    "feed": (inputs.message_files, feed.stage_messages),
    "feed-health": (inputs.message_files, feed.monitor_health),
    "on-time-demand": (inputs.message_files, feed.count_on_time),
    "corrections": (inputs.correction_files, streamed_corrections.apply_corrections),
}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every query that runs over a data folder in one call, by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tripmart").setLevel(logging.INFO)
    return args.command(args) or 0


def _run(args: Arguments) -> None:
    """Load the listed months and rebuild every model."""
    database = _database(args)
    build.load_and_build(args.source, args.months, args.lake, database)
    _show(build.compute_table_totals(database))


def _load(args: Arguments) -> None:
    """Load the listed months into the lake and the staged table."""
    ingest.ingest(args.source, args.months, args.lake, _database(args))


def _build(args: Arguments) -> None:
    """Rebuild the dimensions, the fact table and the marts from the staged table."""
    database = _database(args)
    build.build_models(database)
    _show(build.compute_table_totals(database))


def _check(args: Arguments) -> int:
    """Check the stored keys, and the marts against the fact table. Exits with 1 on a failure."""
    database = _database(args)
    results = keys.check_keys(database).collect()
    for row in results:
        print(
            f"{row.table_name}.{row.column_name} {row.check_name}: {row.failures} failures"
        )
    stale = (
        reconciliation.reconcile_marts_with_fact(database).filter("NOT agrees").count()
    )
    print(f"mart totals that differ from the fact table: {stale}")
    return int(stale > 0 or not all(row.passed for row in results))


def _dashboard(args: Arguments) -> None:
    """Show the dashboard's figures from the stored marts."""
    database = _database(args)
    daily = database.read(tables.MART_DAILY)
    _show(dashboard.summary_kpis(daily))
    _show(dashboard.trips_per_borough(database.read(tables.MART_LOCATION)))
    _show(dashboard.trips_per_day(daily))


def _fold(args: Arguments) -> None:
    """Fold months into the daily mart and the dimensions, without a rebuild."""
    database = _database(args)
    for month, rows in monthly_files.read_months(
        database.spark, args.source, args.months
    ).items():
        incremental.merge_into_daily_mart(database, month, ingest.clean_trips(rows))
        incremental.insert_new_dimension_members(
            database, month, ingest.clean_trips(rows)
        )


def _reissue(args: Arguments) -> None:
    """Swap republished months into the lake and refresh the dates that they touch."""
    database = _database(args)
    files = monthly_files.read_months(database.spark, args.source, args.months)
    reissue.replace_months(database, Lake(database.spark, args.lake), files)


def _correct(args: Arguments) -> None:
    """Merge vendors' corrections into the staged table, and refresh the dates that they touch."""
    database = _database(args)
    corrections.merge_and_refresh(
        database, database.spark.read.parquet(args.corrections)
    )


def _compact(args: Arguments) -> None:
    """Rewrite the fact table's fragmented dates."""
    print(
        f"Rewrote {len(compaction.compact(_database(args), tables.FACT_TRIPS))} dates"
    )


def _repair(args: Arguments) -> None:
    """Estimate the unusable distances and dropoffs of the staged table's paid trips."""
    database = _database(args)
    repair.repair_trips(database, database.read(tables.STAGED_TRIPS))


def _stream(args: Arguments) -> None:
    """Run a streaming job on the files that land in a folder."""
    database = _database(args)
    reader, job = _STREAMS[args.job]
    job(reader(database.spark, args.landing), database, args.every).awaitTermination()


def _borough_tile(args: Arguments) -> None:
    """Keep the live tile of revenue by borough current."""
    database = _database(args)
    messages = inputs.message_files(database.spark, args.landing)
    lookup = database.spark.read.parquet(args.zones)
    feed.update_borough_revenue(
        messages, lookup, database, args.every
    ).awaitTermination()


def _nowcast(args: Arguments) -> None:
    """Publish next-hour forecasts from the feed, with the staged table as history."""
    database = _database(args)
    if not database.is_stored(nowcast.HISTORY):
        nowcast.seed(
            database,
            database.read(tables.STAGED_TRIPS).filter(is_valid()),
            args.live_from,
        )
    messages = inputs.message_files(database.spark, args.landing)
    nowcast.publish_forecasts(
        messages, database, args.live_from, args.every
    ).awaitTermination()


def _query(args: Arguments) -> None:
    """Run a named query over a data folder."""
    result = get_named_queries()[args.name](build_session(args.master), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def _queries(_: Arguments) -> None:
    """List the named queries."""
    for name, function in get_named_queries().items():
        print(f"{name:28}{inspect.getdoc(function).splitlines()[0]}")


def _database(args: Arguments) -> Database:
    return Database(build_session(args.master), args.database, args.location)


def _show(rows: DataFrame) -> None:
    rows.show(40, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tripmart", description=__doc__)
    parser.add_argument(
        "--master", help="a Spark master; by default spark-submit's choice"
    )
    parser.add_argument("--database", default="trips", help="the catalog database")
    parser.add_argument(
        "--location", help="the database's folder, if the catalog lacks it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable) -> argparse.ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    for command in (_run, _load, _reissue, _fold):
        options = add(command)
        options.add_argument(
            "--source", required=True, help="the folder of monthly files"
        )
        options.add_argument("--months", required=True, nargs="+", metavar="YYYY-MM")
        if command is not _fold:
            options.add_argument(
                "--lake", required=True, help="the folder of cleaned months"
            )

    for command in (_build, _check, _dashboard, _compact, _repair, _queries):
        add(command)
    add(_correct).add_argument("corrections", help="a Parquet table of corrections")

    stream = add(_stream)
    tile = add(_borough_tile)
    forecast = add(_nowcast)
    stream.add_argument("job", choices=_STREAMS)
    tile.add_argument("--zones", required=True, help="the zone list, as Parquet")
    forecast.add_argument("--live-from", required=True, type=dt.date.fromisoformat)
    for options in (stream, tile, forecast):
        options.add_argument(
            "--landing", required=True, help="the folder in which files land"
        )
        options.add_argument(
            "--every", help="such as '1 minute'; by default, catch up and stop"
        )

    about = warehouse_cli.__doc__
    versioned = commands.add_parser("warehouse", help=about, description=about)
    warehouse_cli.add_commands(versioned, _database)

    query = add(_query)
    query.add_argument("name", choices=get_named_queries(), metavar="name")
    query.add_argument("--data", required=True, help="the data folder")
    query.add_argument("--output", help="a new folder for the whole result, as Parquet")
    return parser
