"""Lenient readers for the text fields of a position message.

The feed sends times, coordinates and stop-level delays as text. These
expressions turn them into typed values and yield NULL for anything that does
not read cleanly, so that one bad field never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 instant: date, 'T', time with optional fraction, then 'Z' or an offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"

# An integer written as text: optional sign and digits, spaces around allowed.
INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def instant(text: Column) -> Column:
    """Read an ISO-8601 instant (``Z`` or ``+HH:mm``); anything else is NULL.

    Impossible dates and times (``2026-02-30``) are NULL as well. The result is
    an absolute point in time, independent of the session time zone.
    """
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def coordinate(coordinates: Column, index: int) -> Column:
    """Entry ``index`` of the coordinate array as a double, NULL if missing or not a number."""
    return F.get(coordinates, index).try_cast("double")


def integer_text(text: Column) -> Column:
    """Integer text (``-12``, `` 40 ``) as an int; anything else is NULL."""
    return F.when(text.rlike(INTEGER_TEXT), F.trim(text).try_cast("int"))


def epoch_micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def utc_hour(ts: Column) -> Column:
    """Truncate an instant to its UTC hour, whatever the session time zone."""
    m = F.unix_micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(MICROS_PER_HOUR)))


def utc_window_start(ts: Column, minutes: int) -> Column:
    """Start of the ``minutes``-long window, aligned to the epoch, holding an instant."""
    width = minutes * 60 * MICROS_PER_SECOND
    m = F.unix_micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(width)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    m = F.unix_micros(ts)
    return F.date_from_unix_date(((m - F.pmod(m, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int"))


def central_european_hour(ts: Column) -> Column:
    """Hour of the day (0-23) in Central European time.

    UTC+1 in winter and UTC+2 in summer; summer time runs from the last Sunday
    of March to the last Sunday of October, switching at 01:00 UTC.
    """
    m = F.unix_micros(ts)
    year = F.year(utc_date(ts))

    def switch(month: int) -> Column:
        last_sunday = F.next_day(F.make_date(year, F.lit(month), F.lit(24)), "Sun")
        return F.unix_date(last_sunday).cast("long") * MICROS_PER_DAY + MICROS_PER_HOUR

    summer = (m >= switch(3)) & (m < switch(10))
    local = m + F.when(summer, F.lit(2 * MICROS_PER_HOUR)).otherwise(F.lit(MICROS_PER_HOUR))
    return (F.pmod(local, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")
