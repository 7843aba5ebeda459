"""Change data feed between two versions of a table, for syncing downstream replicas.

Data directories are immutable, so those shared by both versions are not read. The cost scales with
the rewritten dates, and jobs do not need to track changes at write time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.schema import quoted
from tripmart.sources.snapshots import Snapshot
from tripmart.sources.table import Table

COPIES = "copies"


def between(table: Table, from_snapshot: Snapshot, to_snapshot: Snapshot) -> DataFrame:
    """Return net row changes, with `copies` positive for inserts and negative for deletes.

    Trips have no unique key, so an update appears as a delete plus an insert. Rows are compared on
    the columns of `table` with null-safe equality. Rows that were rewritten unchanged, or inserted
    and then deleted in between, are omitted. Versions may be in either order; version 0 is empty.
    """
    inserted = to_snapshot.read_unshared(table, from_snapshot).withColumn(
        COPIES, F.lit(1)
    )
    deleted = from_snapshot.read_unshared(table, to_snapshot).withColumn(
        COPIES, F.lit(-1)
    )
    return _sum_copies(inserted.unionByName(deleted))


def apply_changes(replica: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply changes to a table replica and return its distinct rows with their `copies` count.

    The replica may already have a `copies` column. The job fails if the changes delete rows that
    are missing from the replica, which indicates a version mismatch.
    """
    row_counts = (
        replica if COPIES in replica.columns else replica.withColumn(COPIES, F.lit(1))
    )
    mismatch_error = F.raise_error(
        "The changes remove a row that the copy does not hold"
    )
    copies = F.when(F.col(COPIES) > 0, F.col(COPIES)).otherwise(mismatch_error)
    return _sum_copies(row_counts.unionByName(changes)).withColumn(COPIES, copies)


def _sum_copies(row_counts: DataFrame) -> DataFrame:
    """Sum `copies` per distinct row. Partial aggregation collapses duplicates before the shuffle."""
    grouped = row_counts.groupBy(
        *(quoted(name) for name in row_counts.columns if name != COPIES)
    )
    return grouped.agg(F.sum(COPIES).alias(COPIES)).filter(F.col(COPIES) != 0)
