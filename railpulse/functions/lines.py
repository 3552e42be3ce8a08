"""Routes and lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def route_line(c) -> Column:
    """Line name of a route id: three exact ids, and any id starting with ``Green``; else NULL."""
    r = F.col(c) if isinstance(c, str) else c
    return (
        F.when(r == "Red", F.lit("Red Line"))
        .when(r == "Orange", F.lit("Orange Line"))
        .when(r == "Blue", F.lit("Blue Line"))
        .when(r.startswith("Green"), F.lit("Green Line"))
    )
