"""Time conversions between epoch milliseconds, timestamps and elapsed hours."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MILLIS_PER_HOUR = 3_600_000
# The first and last millisecond of the years 1 to 9999.
FIRST_MILLIS, LAST_MILLIS = -62_135_596_800_000, 253_402_300_799_999


def epoch_ms_to_timestamp(c: Column) -> Column:
    """The instant of an epoch-millisecond value; exact, unlike dividing by 1000 as a double.
    A value outside the years 1 to 9999, such as a time in nanoseconds, gives null."""
    return F.when(c.between(FIRST_MILLIS, LAST_MILLIS), F.timestamp_millis(c))


def positive_epoch_ms_to_timestamp(c: Column) -> Column:
    """Event time only for a positive epoch value, else null."""
    return F.when(c > 0, epoch_ms_to_timestamp(c))


def parse_instant(value: str | dt.datetime | dt.date) -> dt.datetime:
    """An aware UTC datetime from ISO text (``Z`` or no zone means UTC), a datetime or a date."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def instant_micros(value: str | dt.datetime | dt.date) -> int:
    v = parse_instant(value)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    delta = v - epoch
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def hours_since(c: Column, as_of_micros: int, kind: str = "timestamp") -> Column:
    """Hours from a time column's value to ``as_of``; negative for a future value.

    ``kind`` is ``timestamp``, ``date`` or ``epoch_ms``.
    """
    if kind == "epoch_ms":
        micros = F.unix_micros(epoch_ms_to_timestamp(c.cast("long")))
    elif kind == "date":
        micros = F.unix_micros(c.cast("timestamp"))
    else:
        micros = F.unix_micros(c.cast("timestamp"))
    return (F.lit(as_of_micros) - micros) / F.lit(float(MICROS_PER_HOUR))


def utc_date(c: Column) -> Column:
    return F.to_date(c)
