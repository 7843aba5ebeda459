"""Keep, publish and read a versioned warehouse."""

from __future__ import annotations

import argparse
import datetime as dt
from collections.abc import Callable
from functools import partial

from tripmart.models import dashboard, marts
from tripmart.models.fact import fact_rows
from tripmart.sources import monthly_files
from tripmart.sources.database import Database
from tripmart.sources.snapshots import Snapshot, Warehouse
from tripmart.streaming import inputs
from tripmart.warehouse import (
    audits,
    backfill,
    changes,
    daily_load,
    history,
    key_checks,
    publishing,
    serving,
    upkeep,
)

Arguments = argparse.Namespace


def add_commands(
    parser: argparse.ArgumentParser, database: Callable[[Arguments], Database]
) -> None:
    """Give a parser the warehouse's commands. `database` opens the one that the arguments name."""
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[[Database, Arguments], int | None],
    ) -> argparse.ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=lambda args: command(database(args), args))
        return options

    sync, column = add(_sync), add(_add_column)
    sync.add_argument("--source", required=True, help="the folder of monthly files")
    sync.add_argument("--months", required=True, nargs="+", metavar="YYYY-MM")
    column.add_argument("name")
    column.add_argument("type", help="a Spark SQL type, such as double")
    for options in (sync, column):
        options.add_argument(
            "--lake", required=True, help="the folder of cleaned months"
        )

    deliver, correct, publish, roll_back = map(
        add, (_deliver, _correct, _publish, _roll_back)
    )
    for options in (deliver, correct, publish, roll_back):
        options.add_argument(
            "--id", required=True, help="a retry must repeat it; no other run may"
        )
    deliver.add_argument("files", nargs="*", help="Parquet files, known by their names")
    deliver.add_argument("--withdraw", nargs="+", default=(), metavar="NAME")
    correct.add_argument("corrections", help="a Parquet table of corrections")
    for options in (deliver, correct):
        options.add_argument(
            "--allow", type=float, help="audit: the share of new key failures"
        )
        options.add_argument(
            "--allow-lost", type=float, help="audit: the share of lost trips"
        )
    publish.add_argument(
        "files", nargs="+", help="all source files of the new publication"
    )
    publish.add_argument(
        "--allow", required=True, type=float, help="the share of key failures"
    )
    roll_back.add_argument(
        "--keep-corrections", action="store_true", help="those merged since"
    )

    follow = add(_follow)
    follow.add_argument(
        "--landing", required=True, help="the folder in which corrections land"
    )
    follow.add_argument(
        "--every", help="such as '1 hour'; by default, catch up and stop"
    )

    record = add(_record)
    record.add_argument("--trips", help="a Parquet table of all filed trips")
    record.add_argument("--corrections", help="a Parquet table of corrections")
    as_of = add(_as_of)
    as_of.add_argument("instant", type=dt.datetime.fromisoformat)

    sql = add(_sql)
    serve = add(_serve)
    feed = add(_changes)
    sql.add_argument("statement")
    serve.add_argument(
        "--into", required=True, help="the catalog database of the views"
    )
    feed.add_argument("table")
    feed.add_argument(
        "--since", required=True, type=int, help="the version that the reader has"
    )
    feed.add_argument(
        "--output", required=True, help="a new folder for the changes, as Parquet"
    )
    for options in (sql, serve, feed, as_of):
        options.add_argument("--version", type=int, help="by default the latest")
    add(_unused).add_argument(
        "--keep", required=True, type=int, help="so many latest versions"
    )
    add(_keep_history)
    add(_check)
    add(_log)


def _sync(database: Database, args: Arguments) -> None:
    """Load whichever of the listed months are new, changed or missing from the lake."""
    findings = daily_load.load_months(args.source, args.months, args.lake, database)
    for month, finding in findings.items():
        print(f"{month}: {finding.status}")


def _deliver(database: Database, args: Arguments) -> int:
    """Add, replace or withdraw files, and refresh their dates. Exits with 1 if an audit refuses."""
    files = monthly_files.read_files(database.spark, args.files)
    load = partial(
        upkeep.load_files, Warehouse(database), args.id, files, args.withdraw
    )
    return _run_with_audit(load, args)


def _correct(database: Database, args: Arguments) -> int:
    """Merge vendors' corrections, and refresh their dates. Exits with 1 if an audit refuses."""
    corrections = database.spark.read.parquet(args.corrections)
    merge = partial(upkeep.merge_corrections, Warehouse(database), args.id, corrections)
    return _run_with_audit(merge, args)


def _follow(database: Database, args: Arguments) -> None:
    """Merge corrections as their files land, each batch by one commit."""
    landed = inputs.correction_files(database.spark, args.landing)
    upkeep.start_corrections_stream(landed, database, args.every).awaitTermination()


def _publish(database: Database, args: Arguments) -> int:
    """Rebuild out of sight, and publish if the key checks allow it. Exits with 1 if refused."""
    decision = publishing.publish(args.files, database, args.allow, args.id)
    print(
        f"{decision.outcome}: {decision.key_failures} key failures, {decision.valid_trips} trips"
    )
    return int(decision.outcome != publishing.PUBLISHED)


def _roll_back(database: Database, args: Arguments) -> int:
    """Restore what the current publication replaced. Exits with 1 if it replaced nothing."""
    outcome = publishing.roll_back(database, args.id, args.keep_corrections).outcome
    print(outcome)
    return int(outcome != publishing.ROLLED_BACK)


def _add_column(database: Database, args: Arguments) -> None:
    """Declare a further trip column, and fill in its history from the lake."""
    print(
        f"Rewrote {len(backfill.backfill(args.lake, database, args.name, args.type))} dates"
    )


def _check(database: Database, _: Arguments) -> int:
    """Check the trip ids of the dates that have changed. Exits with 1 if any date has failures."""
    totals = key_checks.summarize_results(
        key_checks.check_changed_dates(Warehouse(database))
    ).first()
    print("{} trips, {} without an id, {} ids repeated".format(*totals))
    return int(totals.null_ids + totals.duplicate_ids > 0)


def _keep_history(database: Database, _: Arguments) -> None:
    """Let the history of versions follow every delivery. Run it before the first correction."""
    upkeep.enable_history(Warehouse(database))


def _record(database: Database, args: Arguments) -> None:
    """Record filed trips or a delivery of corrections in the history of versions."""
    warehouse = Warehouse(database)
    read = database.spark.read.parquet
    if args.trips:
        history.record_trips(warehouse, read(args.trips))
    if args.corrections:
        history.record_corrections(warehouse, read(args.corrections))


def _as_of(database: Database, args: Arguments) -> None:
    """Show the headline figures as they stood at an instant, from the history of versions."""
    staged = history.as_of(_resolve_snapshot(database, args), args.instant)
    dashboard.summary_kpis(marts.daily(fact_rows(staged))).show(truncate=False)


def _sql(database: Database, args: Arguments) -> None:
    """Run a query over the tables of one version."""
    _resolve_snapshot(database, args).create_views()
    database.spark.sql(args.statement).show(40, truncate=False)


def _serve(database: Database, args: Arguments) -> None:
    """Show a version's tables as views of a catalog database, without copying them."""
    switched = serving.serve(
        _resolve_snapshot(database, args), Database(database.spark, args.into)
    )
    print(f"Switched {len(switched)} views")


def _changes(database: Database, args: Arguments) -> None:
    """Write the rows that a table has gained and lost since a version."""
    since = Warehouse(database).at(args.since)
    until = _resolve_snapshot(database, args)
    tables = {table.name: table for table in (*since.tables(), *until.tables())}
    if args.table not in tables:
        raise LookupError(f"Neither version has a table {args.table}")
    changes.between(tables[args.table], since, until).write.parquet(args.output)
    print(f"Changes up to version {until.version}")


def _log(database: Database, _: Arguments) -> None:
    """List the versions, each with the run that made it."""
    warehouse = Warehouse(database)
    for version in warehouse.versions():
        print(version, warehouse.at(version).reason)


def _unused(database: Database, args: Arguments) -> None:
    """List the folders that neither the latest versions nor a rollback would need."""
    warehouse = Warehouse(database)
    latest = warehouse.versions()[::-1][: args.keep]
    kept = [*latest, publishing.get_rollback_version(warehouse.current())]
    for folder in warehouse.unused_folders(kept):
        print(folder)


def _run_with_audit(deliver: Callable[..., Snapshot], args: Arguments) -> int:
    """Run a delivery within whichever limits the arguments give, and return the exit status."""
    shares = {"failure_share": args.allow, "lost_share": args.allow_lost}
    given = {name: share for name, share in shares.items() if share is not None}
    try:
        deliver(limits=audits.Limits(**given) if given else None)
    except audits.RefusedError as refusal:
        print(refusal)
        return 1
    return 0


def _resolve_snapshot(database: Database, args: Arguments) -> Snapshot:
    warehouse = Warehouse(database)
    return warehouse.current() if args.version is None else warehouse.at(args.version)
