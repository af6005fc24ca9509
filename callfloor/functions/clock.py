"""Arithmetic on wall-clock timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from callfloor.functions.columns import ColumnLike, as_column

HALF_HOUR_S = 1800
HOUR_S = 3600
DAY_S = 86400


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("bigint")


def add_seconds(timestamp: ColumnLike, seconds: ColumnLike | int) -> Column:
    """Add a number of seconds to a timestamp."""
    return F.timestamp_add(
        "SECOND", F.lit(seconds) if isinstance(seconds, int) else seconds, timestamp
    )


def epoch_seconds(timestamp: ColumnLike) -> Column:
    """Return the wall-clock seconds since 1970-01-01 00:00:00."""
    return seconds_between(_epoch(), timestamp)


def period_index(timestamp: ColumnLike, length_s: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the epoch."""
    return F.floor(epoch_seconds(timestamp) / length_s)


def period_start(index: ColumnLike, length_s: int) -> Column:
    """Return the start timestamp of a period, given its :func:`period_index`."""
    return add_seconds(_epoch(), as_column(index) * length_s)


def date_of(timestamp: ColumnLike) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(timestamp).cast("date")


def start_of_day(date: ColumnLike) -> Column:
    """Return the timestamp of midnight at the start of the date."""
    return as_column(date).cast("timestamp_ntz")


def second_of_day(timestamp: ColumnLike) -> Column:
    """Return the seconds since midnight."""
    return F.pmod(epoch_seconds(timestamp), F.lit(DAY_S))


def parse_time_of_day(text: ColumnLike) -> Column:
    """Parse a time such as ``8:00`` into seconds since midnight, or null if no time is found."""
    hours, minutes = (
        F.regexp_extract(text, r"(\d{1,2}):(\d{2})", group).try_cast("bigint")
        for group in (1, 2)
    )
    return hours * HOUR_S + minutes * 60


def dates_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return an array of dates from ``start`` to a later ``end``, inclusive. Accepts dates or timestamps."""
    return F.transform(
        F.sequence(F.unix_date(date_of(start)), F.unix_date(date_of(end))),
        F.date_from_unix_date,
    )


def overlap_seconds(*intervals: tuple[ColumnLike, ColumnLike]) -> Column:
    """Return the length in seconds of the intersection of all ``(start, end)`` intervals."""
    starts, ends = zip(*intervals)
    return F.greatest(seconds_between(F.greatest(*starts), F.least(*ends)), F.lit(0))


def month_of(date: ColumnLike) -> Column:
    """Format the date as ``yyyy-MM``."""
    return F.substring_index(as_column(date).cast("string"), "-", 2)


def week_start(date: ColumnLike) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(date, "week")
