"""Builds small landing folders with the same layout and types as landed feeds.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import SparkSession
from pyspark.sql import types as T

UTC = dt.timezone.utc

PULLS = T.StructType(
    [
        T.StructField("pull_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("pulled_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("error", T.StringType()),
    ]
)
ALERTS = T.StructType(
    [
        T.StructField("pull_id", T.LongType()),
        T.StructField("pulled_at", T.TimestampType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("id", T.StringType()),
        T.StructField(
            "attributes",
            T.StructType(
                [
                    T.StructField(
                        "informed_entity",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("route", T.StringType()),
                                    T.StructField("route_type", T.LongType()),
                                    T.StructField("stop", T.StringType()),
                                ]
                            )
                        ),
                    ),
                    T.StructField(
                        "active_period",
                        T.ArrayType(T.StructType([T.StructField("start", T.StringType()), T.StructField("end", T.StringType())])),
                    ),
                    T.StructField("duration_certainty", T.StringType()),
                    T.StructField("header", T.StringType()),
                    T.StructField("description", T.StringType()),
                    T.StructField("cause", T.StringType()),
                    T.StructField("effect", T.StringType()),
                    T.StructField("severity", T.LongType()),
                    T.StructField("created_at", T.StringType()),
                    T.StructField("updated_at", T.StringType()),
                ]
            ),
        ),
    ]
)
ROUTES = T.StructType(
    [
        T.StructField("pull_id", T.LongType()),
        T.StructField("pulled_at", T.TimestampType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("id", T.StringType()),
        T.StructField(
            "attributes",
            T.StructType(
                [
                    T.StructField("long_name", T.StringType()),
                    T.StructField("short_name", T.StringType()),
                    T.StructField("type", T.LongType()),
                    T.StructField("color", T.StringType()),
                    T.StructField("text_color", T.StringType()),
                    T.StructField("description", T.StringType()),
                    T.StructField("direction_destinations", T.ArrayType(T.StringType())),
                    T.StructField("direction_names", T.ArrayType(T.StringType())),
                    T.StructField("sort_order", T.LongType()),
                ]
            ),
        ),
    ]
)
GATES = T.StructType(
    [
        T.StructField("pull_id", T.LongType()),
        T.StructField("pulled_at", T.TimestampType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("attributes", T.StringType()),
    ]
)
_MEASURE = T.StructType([T.StructField("value", T.DoubleType()), T.StructField("unitCode", T.StringType())])
WEATHER = T.StructType(
    [
        T.StructField("pull_id", T.LongType()),
        T.StructField("pulled_at", T.TimestampType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField(
            "properties",
            T.StructType(
                [
                    T.StructField("timestamp", T.StringType()),
                    T.StructField("temperature", _MEASURE),
                    T.StructField("windSpeed", _MEASURE),
                    T.StructField("precipitationLastHour", _MEASURE),
                    T.StructField("relativeHumidity", _MEASURE),
                    T.StructField("visibility", _MEASURE),
                ]
            ),
        ),
    ]
)


def ts(text: str) -> dt.datetime:
    """An aware UTC instant from 'YYYY-MM-DD HH:MM'."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def alert(alert_id, routes, start=None, end=None, effect="DELAY", cause="SIGNAL_PROBLEM", created="2024-03-09T15:00:00Z",
          periods=None, header="Delays", severity=5, certainty="KNOWN"):
    """Attributes of one alert entry; ``routes`` may hold None for an entity without a route."""
    if periods is None:
        periods = [(start, end)]
    return {
        "id": alert_id,
        "attributes": (
            [(r, 1, f"S{i}") for i, r in enumerate(routes)],
            [p for p in periods],
            certainty, header, "Made-up description", cause, effect, severity, created, created,
        ),
    }


class LandingBuilder:
    """Collects made-up pulls and rows, then writes them as landed tables."""

    def __init__(self):
        self._ids = itertools.count(1000)
        self.pulls: list[tuple] = []
        self.alerts: list[tuple] = []
        self.routes: list[tuple] = []
        self.gates: list[tuple] = []
        self.weather: list[tuple] = []

    def pull(self, feed: str, at: dt.datetime, status: int = 200, error: str | None = None, landed: dt.datetime | None = None) -> int:
        pid = next(self._ids)
        self.pulls.append((pid, feed, at, landed or at + dt.timedelta(seconds=30), status, error))
        return pid

    def alert_pull(self, at: dt.datetime, entries: list[dict], status: int = 200) -> int:
        pid = self.pull("alerts", at, status)
        for pos, e in enumerate(entries):
            self.alerts.append((pid, at, 0, pos, e["id"], e["attributes"]))
        return pid

    def write(self, spark: SparkSession, folder: str) -> str:
        spark.createDataFrame(self.pulls, PULLS).write.parquet(f"{folder}/feed_pulls.parquet")
        spark.createDataFrame(self.alerts, ALERTS).write.parquet(f"{folder}/alert_snapshots.parquet")
        spark.createDataFrame(self.routes, ROUTES).write.parquet(f"{folder}/route_records.parquet")
        spark.createDataFrame(self.gates, GATES).write.parquet(f"{folder}/gate_entries.parquet")
        spark.createDataFrame(self.weather, WEATHER).write.parquet(f"{folder}/weather_observations.parquet")
        return folder
