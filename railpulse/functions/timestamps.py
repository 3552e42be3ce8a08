"""Instants and calendar dates.

Feed text timestamps are extended ISO 8601 date-times. Everything here is a
plain Column expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from railpulse.settings import LOCAL_ZONE

# YYYY-MM-DDTHH:MM, optional :SS and fraction, then Z or a +hh:mm / -hh:mm offset.
_ISO_WITH_OPTIONAL_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?\z"
_ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})\z"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_instant(c, require_offset: bool = False) -> Column:
    """Text → instant; NULL for NULL, empty, compact, impossible or any other text.

    Without an offset the text is read as UTC (the session zone is UTC).
    With ``require_offset`` text lacking ``Z`` or an offset gives NULL.
    """
    s = _as_col(c)
    pattern = _ISO_WITH_OFFSET if require_offset else _ISO_WITH_OPTIONAL_OFFSET
    # Spark's parser wants seconds, so add ':00' when they are missing.
    with_seconds = F.regexp_replace(s, r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(?=[Z+-]|$)", "$1:00")
    return F.when(s.rlike(pattern), F.try_to_timestamp(with_seconds))


def date_prefix(c) -> Column:
    """The ``YYYY-MM-DD`` date a text starts with, whatever follows; NULL for other text and impossible dates."""
    s = _as_col(c)
    dated = s.rlike(r"^\d{4}-\d{2}-\d{2}") & ~s.startswith("0000")
    return F.when(dated, F.substring(s, 1, 10).try_cast("date"))


def local_date(c, zone: str = LOCAL_ZONE) -> Column:
    """Calendar date of an instant in ``zone``."""
    return F.to_date(F.from_utc_timestamp(_as_col(c), zone))


def local_midnight(date_col, zone: str = LOCAL_ZONE) -> Column:
    """The instant at which ``date_col`` begins in ``zone``."""
    return F.to_utc_timestamp(_as_col(date_col).cast("timestamp"), zone)


def utc_date(c) -> Column:
    """UTC calendar date of an instant (the session zone is UTC)."""
    return F.to_date(_as_col(c))


def whole_minutes_between(start, end) -> Column:
    """Elapsed whole minutes from ``start`` to ``end``, truncated toward zero.

    Uses microseconds since the epoch, so daylight-saving changes do not shift
    the result; the division is exact decimal arithmetic on a whole multiple.
    """
    micros = F.unix_micros(_as_col(end)) - F.unix_micros(_as_col(start))
    per_minute = 60_000_000
    # Spark's % keeps the dividend's sign, so this removes the part toward zero.
    whole = (micros - micros % F.lit(per_minute)).cast("decimal(20,0)")
    return (whole / F.lit(per_minute).cast("decimal(20,0)")).cast("bigint")
