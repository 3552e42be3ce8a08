"""Reading the landing area and its pull log.

The landing area holds one table per feed plus ``feed_pulls``, the log of every
attempt to pull a feed. Each landed row carries the ``pull_id`` of its pull.
A pull is *successful* when its HTTP status is 200 and no error page ended it;
rows of any other pull are quarantined, never loaded.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.operators.sizing import bounded_broadcast
from railpulse.settings import BROADCAST_ROW_LIMIT

# The landed layout of each table. Reads never infer it: a file that lacks a field gives
# NULLs, and fields that a feed adds are left out until they are listed here.
_ENTRY = "pull_id bigint, pulled_at timestamp, page_no int, pos int"
_MEASURE = "struct<value: double, unitCode: string>"
LANDED_SCHEMAS = {
    "feed_pulls": "pull_id bigint, feed string, pulled_at timestamp, landed_at timestamp, http_status int, error string",
    "alert_snapshots": f"""{_ENTRY}, id string, attributes struct<
        informed_entity: array<struct<route: string, route_type: bigint, stop: string>>,
        active_period: array<struct<start: string, end: string>>,
        duration_certainty: string, header: string, description: string, cause: string, effect: string,
        severity: bigint, created_at: string, updated_at: string>""",
    "route_records": f"""{_ENTRY}, id string, attributes struct<
        long_name: string, short_name: string, type: bigint, color: string, text_color: string, description: string,
        direction_destinations: array<string>, direction_names: array<string>, sort_order: bigint>""",
    "gate_entries": f"{_ENTRY}, attributes string",
    "weather_observations": f"""{_ENTRY}, station_id string, properties struct<
        timestamp: string, temperature: {_MEASURE}, windSpeed: {_MEASURE}, precipitationLastHour: {_MEASURE},
        relativeHumidity: {_MEASURE}, visibility: {_MEASURE}>""",
}
FEED_TABLES = ("alert_snapshots", "route_records", "gate_entries", "weather_observations")


class Landing:
    """The landed feed tables under one directory (``<dir>/<table>.parquet``)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._small_log: bool | None = None

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(LANDED_SCHEMAS[name]).parquet(f"{self.path}/{name}.parquet")

    @property
    def pulls(self) -> DataFrame:
        return self.table("feed_pulls")

    @property
    def pull_log_is_small(self) -> bool:
        """Whether the whole pull log fits the broadcast limit (checked once; one row per pull attempt)."""
        if self._small_log is None:
            self._small_log = self.pulls.limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT
        return self._small_log


def is_successful() -> "F.Column":
    return (F.col("http_status") == 200) & F.col("error").isNull()


def successful_pulls(pulls: DataFrame, feed: str) -> DataFrame:
    """``pull_id, pulled_at`` of the successful pulls of one feed."""
    return pulls.filter((F.col("feed") == feed) & is_successful()).select("pull_id", "pulled_at")


def rejected_pulls(pulls: DataFrame) -> DataFrame:
    """Pulls whose rows must not be loaded, with the reason."""
    return pulls.filter(~is_successful()).select(
        "pull_id",
        "feed",
        "pulled_at",
        "http_status",
        F.when(F.col("http_status") != 200, F.lit("http_status")).otherwise(F.lit("error_page")).alias("reason"),
    )


def only_pulls(rows: DataFrame, pulls: DataFrame, small_pulls: bool = False) -> DataFrame:
    """Rows whose ``pull_id`` is among ``pulls`` (a semi-join against the pull log).

    ``small_pulls`` says the caller already checked the whole pull log against
    the broadcast limit, so any subset of it may be broadcast without a count.
    """
    ids = pulls.select("pull_id")
    return rows.join(F.broadcast(ids) if small_pulls else bounded_broadcast(ids), "pull_id", "left_semi")


def latest_pulled_at(pulls: DataFrame) -> dt.datetime | None:
    """Greatest ``pulled_at`` of a pull set, read on the driver as one value."""
    return pulls.agg(F.max("pulled_at")).first()[0]


def pull_at_or_before(pulls: DataFrame, as_of) -> int | None:
    """Id of the pull with the greatest ``pulled_at`` at or before ``as_of`` (ties: greatest id)."""
    row = (
        pulls.filter(F.col("pulled_at") <= F.lit(as_of))
        .agg(F.max_by("pull_id", F.struct("pulled_at", "pull_id")).alias("pull_id"))
        .first()
    )
    return row["pull_id"] if row else None


def quarantined_rows(landing: Landing, table: str) -> DataFrame:
    """Rows of ``table`` that belong to rejected pulls, kept apart from the loaded data."""
    return only_pulls(landing.table(table), rejected_pulls(landing.pulls), landing.pull_log_is_small)


def count_quarantined(rejected: DataFrame, quarantined: list[DataFrame]) -> DataFrame:
    """Every rejected pull with its reason and how many rows it landed anyway (repeats included)."""
    landed = reduce(DataFrame.unionByName, [rows.select("pull_id") for rows in quarantined])
    counts = landed.groupBy("pull_id").agg(F.count(F.lit(1)).alias("landed_rows"))
    return (
        rejected.join(counts, "pull_id", "left")
        .select(
            "pull_id", "feed", "pulled_at", "http_status", "reason",
            F.coalesce(F.col("landed_rows"), F.lit(0).cast("bigint")).alias("landed_rows"),
        )
    )


def read_feed_pages(spark: SparkSession, path: str, table: str) -> tuple[DataFrame, DataFrame]:
    """Landed JSON lines of a feed under its fixed layout, and the malformed records set apart.

    A record is malformed if it is no JSON object or holds a value of another type than
    the layout says; its text is kept whole in the second result's ``record``.
    """
    schema = LANDED_SCHEMAS[table]
    parsed = spark.read.text(path).select(
        F.from_json("value", f"{schema}, malformed string", {"columnNameOfCorruptRecord": "malformed"}).alias("r"), "value"
    )
    sound = parsed.where("r.malformed IS NULL").select("r.*").drop("malformed")
    return sound, parsed.where("r.malformed IS NOT NULL").select(F.col("value").alias("record"))
