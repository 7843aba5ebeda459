"""Date and time arithmetic on wall-clock timestamps (`timestamp_ntz`).

Meters record local time without a time zone. Spark's `date_format`, `date_trunc` and
`timestampdiff` convert such values through the session time zone, which shifts 02:30 to 03:30 when
daylight saving time starts. These expressions use only date parts and intervals, so their results
are independent of the session time zone.

A `time_col` argument is the name of a timestamp column or, where applicable, a date column.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions.numbers import as_column

# Durations in microseconds, the resolution of a timestamp.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE

_EPOCH_DATE = dt.date(1970, 1, 1)
_EPOCH = f"TIMESTAMP_NTZ '{_EPOCH_DATE}'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


@dataclass(frozen=True)
class Period:
    """An inclusive date range. Every day is treated as 24 hours long."""

    first: dt.date
    last: dt.date

    @property
    def hours(self) -> range:
        """The range of `hour_number` values covered by the period."""
        first_day, last_day = (
            (day - _EPOCH_DATE).days for day in (self.first, self.last)
        )
        return range(24 * first_day, 24 * (last_day + 1))

    def holds(self, time_col: str) -> Column:
        """Check whether a timestamp falls within the period."""
        return F.expr(
            f"date({time_col}) BETWEEN DATE '{self.first}' AND DATE '{self.last}'"
        )


def date_of(time_col: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return as_column(time_col).cast("date")


def hour_of_day(time_col: str) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return F.expr(f"bigint(hour({time_col}))")


def weekday(time_col: str) -> Column:
    """Return the day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return F.expr(f"bigint(dayofweek({time_col}))")


def is_weekend(time_col: str) -> Column:
    """Return true for Saturday and Sunday, and false for other days or null input."""
    return F.expr(f"coalesce(dayofweek({time_col}) IN (1, 7), false)")


def month_start(time_col: str) -> Column:
    """Return the first day of the month, a cheaper grouping key than `month_key`."""
    return F.expr(f"trunc(date({time_col}), 'month')")


def hour_number(time_col: str) -> Column:
    """Return wall-clock hours since 1970-01-01, a compact key that increases by 1 each hour."""
    return F.expr(f"unix_date(date({time_col})) * 24L + hour({time_col})")


def hour_start(epoch_hour: Column | str) -> Column:
    """Return the start timestamp of an `hour_number`."""
    return from_micros(as_column(epoch_hour) * HOUR)


def hour_number_to_date(epoch_hour: int) -> dt.date:
    """Convert an `hour_number` to a date."""
    return _EPOCH_DATE + dt.timedelta(epoch_hour // 24)


def explode_hours(hours: range) -> Column:
    """Generate one row per `hour_number` in a range, for gap-filling a time series."""
    return F.expr(f"explode(sequence({hours[0]}L, {hours[-1]}L)) AS hour_number")


def add_hours(date_expr: str, hours_expr: str) -> Column:
    """Add a number of hours to midnight on the given date."""
    return F.expr(
        f"CAST({date_expr} AS timestamp_ntz) + INTERVAL 1 HOUR * {hours_expr}"
    )


def hour_floor(time_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    return add_hours(f"date({time_col})", f"hour({time_col})")


def micros(time_col: str) -> Column:
    """Return wall-clock microseconds since 1970-01-01 00:00."""
    return elapsed_micros(_EPOCH, time_col)


def from_micros(epoch_micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp. This is the inverse of `micros`."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * epoch_micros


def elapsed_micros(start: str, end: str) -> Column:
    """Return the exact microseconds from `start` to `end`, negative if `end` is earlier."""
    return F.expr(f"({end} - {start}) div {_MICROSECOND}")


def month_key(time_col: str) -> Column:
    """Format a timestamp as yyyy-MM."""
    return F.expr(
        f"lpad(year({time_col}), 4, '0') || '-' || lpad(month({time_col}), 2, '0')"
    )


def hour_key(time_col: str) -> Column:
    """Format a timestamp as yyyyMMddHH, the key of the calendar dimension."""
    return _format_time_key(time_col, "month", "day", "hour")


def second_key(time_col: str) -> Column:
    """Format a timestamp as yyyyMMddHHmmss."""
    return _format_time_key(time_col, "month", "day", "hour", "minute", "second")


def _format_time_key(time_col: str, *parts: str) -> Column:
    """Format a timestamp as a four-digit year followed by two digits for each of `parts`."""
    key_expr = f"bigint(year({time_col}))"
    for part in parts:
        key_expr = f"({key_expr}) * 100 + {part}({time_col})"
    return F.expr(f"lpad(string({key_expr}), {4 + 2 * len(parts)}, '0')")
