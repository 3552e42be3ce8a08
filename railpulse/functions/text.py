"""Readable labels and text renderings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from railpulse.settings import LOCAL_ZONE


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def humanize_code(c) -> Column:
    """``STOP_MOVED`` → ``Stop Moved``: underscores become spaces, words capitalised."""
    return F.initcap(F.translate(_as_col(c), "_", " "))


def round_half_even(c, digits: int) -> Column:
    """Round a double to ``digits`` decimals from its exact binary value, ties to even.

    ``format_number`` rounds the exact binary expansion half-to-even, which is what
    Python's ``round`` does; ``round``/``bround`` first go through the shortest decimal.
    """
    pattern = "0." + "0" * digits if digits > 0 else "0"
    return F.call_function("format_number", _as_col(c), F.lit(pattern)).cast("double")


def _one_decimal(c: Column) -> Column:
    return F.call_function("format_number", c, F.lit("0.0"))


def duration_label(c) -> Column:
    """Minutes → ``N/A`` (NULL or negative), ``59 min``, ``1.2 hrs`` or ``1.0 days``."""
    m = _as_col(c).cast("double")
    return (
        F.when(m.isNull() | (m < 0), F.lit("N/A"))
        .when(m < 60, F.concat(F.floor(m).cast("bigint").cast("string"), F.lit(" min")))
        .when(m < 1440, F.concat(_one_decimal(m / 60), F.lit(" hrs")))
        .otherwise(F.concat(_one_decimal(m / 1440), F.lit(" days")))
    )


def local_time_label(c, zone: str = LOCAL_ZONE, suffix: str = "ET") -> Column:
    """Instant → ``Jun 30, 2024 11:05 PM ET`` in ``zone``; NULL gives ``N/A``."""
    local = F.from_utc_timestamp(_as_col(c), zone)
    text = F.concat(F.date_format(local, "MMM dd, yyyy hh:mm a"), F.lit(" " + suffix))
    return F.coalesce(text, F.lit("N/A"))


def render_string_list(c) -> Column:
    """List of text → ``['a', 'b']``; NULL or empty list gives NULL.

    Items go in single quotes, or double quotes when they hold an apostrophe;
    a NULL item is written ``None``.
    """
    items = _as_col(c)
    quoted = F.transform(
        items,
        lambda x: F.when(x.isNull(), F.lit("None"))
        .when(x.contains("'"), F.concat(F.lit('"'), x, F.lit('"')))
        .otherwise(F.concat(F.lit("'"), x, F.lit("'"))),
    )
    return F.when(F.size(items) > 0, F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]")))
