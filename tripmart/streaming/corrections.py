"""Maintain the latest correction for each trip from an out-of-order stream of corrections."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.operators.frames import cached, run_concurrently
from tripmart.plans import corrections
from tripmart.schema import PICKUP_ZONE
from tripmart.sources.database import Database
from tripmart.sources.table import Table
from tripmart.streaming import sinks

LATEST_CORRECTIONS = Table(
    "latest_corrections",
    "The latest correction of each trip. Deletes stay, to outrank older upserts that come late",
    corrections.CHANGE_COLUMNS,
    partition_by=("pickup_date",),
    cluster_by=(PICKUP_ZONE,),
)

REJECTED_STREAMED_CORRECTIONS = replace(
    corrections.REJECTED_CORRECTIONS.with_columns(batch_id="bigint"),
    name="rejected_streamed_corrections",
)


def apply_corrections(
    stream: DataFrame, database: Database, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch into `LATEST_CORRECTIONS` and quarantine invalid corrections."""
    database.create(LATEST_CORRECTIONS, REJECTED_STREAMED_CORRECTIONS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            deduplicate = corrections.latest_per_trip
            rejected_df = corrections.get_rejected_corrections(batch_df)
            changes_df = deduplicate(corrections.get_valid_corrections(batch_df))
            tasks = (
                partial(
                    sinks.merge_batch,
                    database,
                    LATEST_CORRECTIONS,
                    changes_df,
                    batch_id,
                    deduplicate,
                ),
                partial(
                    sinks.append_batch,
                    database,
                    REJECTED_STREAMED_CORRECTIONS,
                    rejected_df,
                    batch_id,
                ),
            )
            run_concurrently(database.spark, tasks)

    return sinks.for_each_batch(
        stream, database, "apply_corrections", every, process_batch
    )


def read_current_trips(database: Database) -> DataFrame:
    """Return the corrected values of the trips whose latest correction is an upsert."""
    return database.read(LATEST_CORRECTIONS).filter(
        F.col("change_type") == corrections.UPSERT
    )
