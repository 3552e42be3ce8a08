"""Instants passed between the driver and Spark, exact to the microsecond.

Parameters such as ``as_of`` are aware UTC datetimes on the driver. They enter
plans as ``timestamp_micros`` literals and leave them as epoch microseconds,
so neither the Python process zone nor the session zone can shift them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def to_utc(value) -> dt.datetime | None:
    """An aware UTC datetime from a datetime (naive means UTC), a date or ISO text."""
    if value is None:
        return None
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def micros(value) -> int:
    delta = to_utc(value) - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def instant(value) -> Column:
    """A timestamp literal for ``value``; None gives a typed NULL, which matches no row."""
    if value is None:
        return F.lit(None).cast("timestamp")
    return F.timestamp_micros(F.lit(micros(value)))


def from_micros(us: int | None) -> dt.datetime | None:
    return None if us is None else _EPOCH + dt.timedelta(microseconds=us)


def max_instant(df: DataFrame, column: str) -> dt.datetime | None:
    """Greatest value of a timestamp column, read on the driver as one exact value."""
    return from_micros(df.agg(F.unix_micros(F.max(column))).first()[0])
