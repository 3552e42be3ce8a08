"""Numeric parsing and unit conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed decimal number such as 12, -3, +4 or 2.5.
_DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"

_NUMBER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text_to_double(c) -> Column:
    """Text of an optionally signed decimal number → double; anything else → NULL."""
    s = _as_col(c)
    return F.when(s.rlike(_DECIMAL_TEXT), s.cast("double"))


def variant_kind(v) -> Column:
    """JSON type of a variant value: ``number``, ``string`` or ``other`` (NULL and missing included)."""
    kind = F.schema_of_variant(_as_col(v))
    is_number = kind.isin(*_NUMBER_KINDS) | kind.startswith("DECIMAL")
    return F.when(is_number, F.lit("number")).when(kind == "STRING", F.lit("string")).otherwise(F.lit("other"))


def variant_number_or_decimal_text(v) -> Column:
    """A JSON number, or JSON text of a signed decimal number, as a double; else NULL."""
    kind = variant_kind(v)
    return (
        F.when(kind == "number", F.try_variant_get(_as_col(v), "$", "double"))
        .when(kind == "string", decimal_text_to_double(F.try_variant_get(_as_col(v), "$", "string")))
    )


def celsius_to_fahrenheit(c) -> Column:
    return _as_col(c) * 9 / 5 + 32


def kmh_to_mph(c) -> Column:
    return _as_col(c) * 0.621371


def metres_to_miles(c) -> Column:
    return _as_col(c) * 0.000621371
