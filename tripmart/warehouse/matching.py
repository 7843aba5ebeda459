"""Join trips to their corrections without shuffling the trips.

A correction has the same pickup date as its trip, and both tables are partitioned by that date.
Dates are therefore processed in batches whose corrections are small enough to broadcast, regardless
of the total volume. Each trip is then read and written by the same task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.frames import BROADCAST_ROW_LIMIT, batch_by_size
from tripmart.schema import TRIP_KEY
from tripmart.sources.snapshots import WriteBatch, Snapshot
from tripmart.sources.table import Dates, Table

_SizesByDate = Mapping[dt.date | None, int]


@dataclass(frozen=True)
class CorrectionJoin:
    """A join of trips to corrections, which `keys` reduces to at most one narrow row each."""

    changes: Table
    keys: Callable[[DataFrame], DataFrame]
    how: str
    on: Sequence[str] = TRIP_KEY

    def stored(
        self, snapshot: Snapshot, dates: Dates, read: Callable[[Dates], DataFrame]
    ) -> list[WriteBatch]:
        """Join trips from a date-partitioned table, calling `read` for each batch of dates.

        A date is shuffled only if its corrections alone exceed the broadcast limit.
        """
        row_counts = self._sizes(snapshot, dates)
        return [
            self._joined(
                snapshot, read(batch), {date: row_counts[date] for date in batch}
            )
            for batch in batch_by_size(row_counts, BROADCAST_ROW_LIMIT)
        ]

    def arrived(
        self, snapshot: Snapshot, dates: Dates, trips_df: DataFrame
    ) -> WriteBatch:
        """Join unpartitioned trips in one pass, since each batch would require a full scan."""
        return WriteBatch(
            self._joined(snapshot, trips_df, self._sizes(snapshot, dates)).rows
        )

    def _sizes(self, snapshot: Snapshot, dates: Dates) -> _SizesByDate:
        row_counts = dict.fromkeys(sorted(dates, key=str), 0)
        if snapshot.folders(self.changes, dates):
            by_date = snapshot.read(self.changes, dates).groupBy("pickup_date")
            row_counts.update(by_date.count().collect())
        return row_counts

    def _joined(
        self, snapshot: Snapshot, trips_df: DataFrame, row_counts: _SizesByDate
    ) -> WriteBatch:
        total = sum(row_counts.values())
        if not total and self.how == "left_anti":
            return WriteBatch(trips_df, is_grouped=True)
        keys_df = self.keys(snapshot.read(self.changes, row_counts))
        can_broadcast = total <= BROADCAST_ROW_LIMIT
        joined_df = trips_df.join(
            F.broadcast(keys_df) if can_broadcast else keys_df, list(self.on), self.how
        )
        return WriteBatch(joined_df, is_grouped=can_broadcast)
