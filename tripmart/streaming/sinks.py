"""Helpers for starting streaming queries and writing micro-batches idempotently."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripmart.functions import wallclock
from tripmart.functions.measures import sum_columns
from tripmart.operators.frames import cached, cut_lineage
from tripmart.sources import filesystem
from tripmart.sources.database import Database
from tripmart.sources.table import Table


def writer(
    stream: DataFrame, database: Database, job: str, every: str | None
) -> DataStreamWriter:
    """Build a stream writer that checkpoints next to the job's tables, keeping the two in sync.

    `every` sets a processing-time trigger, such as '1 minute'. Without it, the query processes all
    available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.queryName(f"{database.name}.{job}")
        .option("checkpointLocation", f"{database.location}/_progress/{job}")
        .trigger(**trigger)
    )


def for_each_batch(
    stream: DataFrame,
    database: Database,
    job: str,
    every: str | None,
    process_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Start a streaming query that calls `process_batch` with each micro-batch and its ID."""
    return (
        writer(stream, database, job, every)
        .outputMode("update")
        .foreachBatch(process_batch)
        .start()
    )


def append_batch(
    database: Database,
    table: Table,
    rows: DataFrame,
    batch_id: int,
    is_grouped: bool = False,
) -> None:
    """Append to a table with a `batch_id` column. A replayed batch adds only the missing rows."""
    rows = table.typed(rows.withColumn("batch_id", F.lit(batch_id)))
    marker_path = f"{database.location}/_progress/{table.name}_latest_batch"
    if filesystem.read_metadata(database.spark, marker_path) == batch_id:
        rows = cut_lineage(
            rows.exceptAll(database.read(table).filter(F.col("batch_id") == batch_id))
        )
        database.append(table, rows)
    else:
        filesystem.write_note(database.spark, marker_path, batch_id)
        database.append(table, rows, is_grouped)


def merge_batch(
    database: Database,
    table: Table,
    changes: DataFrame,
    batch_id: int,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite the affected date partitions by applying `merge_fn` to their existing and new rows."""
    with cached(changes):
        database.rewrite_dates(
            table,
            table.dates_in(changes),
            lambda existing: merge_fn(existing.unionByName(changes)),
            change_id=f"batch {batch_id}",
        )


def add_batch(
    database: Database, table: Table, changes: DataFrame, batch_id: int, *measures: str
) -> None:
    """Upsert a batch, adding its `measures` to existing rows that match on all other columns."""
    keys = [name for name in table.columns if name not in measures]
    merge_batch(
        database,
        table,
        changes,
        batch_id,
        lambda df: df.groupBy(*keys).agg(*sum_columns(*measures)),
    )


def seen_messages_table(job: str) -> Table:
    """Define the table of a job's processed message IDs. It can be compacted like any other."""
    return Table(
        f"{job}_seen_messages",
        "The ids of the messages that the job has handled",
        {
            "message_id": "bigint",
            "batch_id": "bigint",
            "seen_hour": "bigint",
            "seen_date": "date",
        },
        partition_by=("seen_date",),
        cluster_by=("seen_hour", "message_id"),
    )


@contextmanager
def deliveries(
    database: Database, job: str, batch: DataFrame, batch_id: int
) -> Iterator[DataFrame]:
    """Yield a batch's deduplicated messages with a `delivery_count` and an `is_new` flag.

    Also adds `publish_date` and `publish_hour`. These are unchanged on redelivery, so detecting a
    duplicate needs only one hour of IDs, however late it arrives and however long the job has run.
    """
    seen_table = seen_messages_table(job)
    database.create(seen_table)
    deduplicated = batch.groupBy(*batch.columns).agg(
        F.count("*").alias("delivery_count")
    )
    time_columns = {
        "publish_date": wallclock.date_of("published_at"),
        "publish_hour": wallclock.hour_number("published_at"),
    }
    with cached(deduplicated.withColumns(time_columns)) as incoming:
        hours, date_counts = [], Counter()
        for date, hour, count in incoming.groupBy(*time_columns).count().collect():
            hours.append(hour)
            date_counts[date] += count
        time_filter = seen_table.on_dates(date_counts) & (
            F.col("seen_hour").isin(hours) | F.isnull("seen_hour")
        )
        processed = database.read(seen_table).filter(
            time_filter & (F.col("batch_id") < batch_id)
        )
        seen_ids = processed.selectExpr("message_id", "false AS is_new")
        with cached(
            incoming.join(seen_ids, "message_id", "left").fillna({"is_new": True})
        ) as messages:
            yield messages
            new_ids = messages.filter("is_new").selectExpr(
                "message_id", "publish_hour AS seen_hour", "publish_date AS seen_date"
            )
            partitioned = seen_table.in_ranges(new_ids, date_counts.values())
            append_batch(database, seen_table, partitioned, batch_id, is_grouped=True)
