"""Daily weather rows emitted once each UTC day has closed.

Pulls count in the order in which they landed; one without a landing time counts as
landed when it was made. The watermark seen by a pull is the greatest usable observation
time among pulls that arrived before it, minus ``delay``; its observations on days that
ended at or before that watermark are late and ignored. The others are thinned to each
station-hour's earliest report and kept in a table partitioned by day. After each batch,
the days that the watermark has passed since the last one are closed: their daily rows
are added, and no later report can change them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpulse import settings as S
from railpulse.plans.tables import PART, LayerTables
from railpulse.sources import weather as weather_feed
from railpulse.sources.landing import is_successful
from railpulse.streaming.pull_log import read_pull_log, rows_of_pulls

DAILY_COLUMNS = ("observation_date", "station_id", *weather_feed.DAILY_MEASURES)
HOURLY_COLUMNS = (
    "station_id", "hour_start", "observed_at", "pulled_at", "page_no", "pos",
    "temperature_f", "wind_speed_mph", "precipitation_mm", "humidity_percent", "visibility_miles",
)


def _day_end_us(day) -> "F.Column":
    return F.unix_micros(F.date_add(day, 1).cast("timestamp"))


class DailyWeatherState:
    """Applies batches of landed weather pulls to the tables under ``store``."""

    def __init__(self, spark: SparkSession, rows_dir: str, store: str, delay: dt.timedelta):
        self.tables = LayerTables(spark, store)
        self.rows_dir = rows_dir
        self.delay_us = int(delay.total_seconds() * 1_000_000)

    def latest_before(self, batch_id: int) -> int | None:
        """Greatest observation time of all earlier batches, in microseconds."""
        seen = self.tables.read("weather_pulls")
        return None if seen is None else seen.where(F.col("batch_id") < batch_id).agg(F.max("latest_us")).first()[0]

    def apply(self, log_rows: DataFrame, batch_id: int) -> None:
        """Take in one batch. Repeating it after a stop changes nothing: it sees the same earlier batches."""
        tables = self.tables
        pulls = log_rows.filter((F.col("feed") == S.FEED_OBSERVATIONS) & is_successful()).select(
            "pull_id", "pulled_at", F.coalesce("landed_at", "pulled_at").alias("arrived_at")
        )
        usable = weather_feed.usable_observations(rows_of_pulls(tables.spark.read.parquet(self.rows_dir), pulls), pulls)
        latest = usable.groupBy("pull_id").agg(F.unix_micros(F.max("observed_at")).alias("latest_us"))
        arrived = pulls.join(latest, "pull_id", "left").withColumn("batch_id", F.lit(batch_id)).checkpoint()

        before = self.latest_before(batch_id)
        earlier = Window.orderBy("arrived_at", "pull_id").rowsBetween(Window.unboundedPreceding, -1)
        seen = F.greatest(F.max("latest_us").over(earlier), F.lit(before).cast("long"))
        marks = arrived.select("pull_id", (seen - self.delay_us).alias("watermark_us"))
        in_time = F.col("watermark_us").isNull() | (_day_end_us(F.to_date("observed_at")) > F.col("watermark_us"))
        on_time = usable.join(marks, "pull_id").filter(in_time).select(*HOURLY_COLUMNS)
        tables.keep_first("hourly_weather", on_time, ["observed_at", "pulled_at", "page_no", "pos"])

        newest = arrived.agg(F.greatest(F.max("latest_us"), F.lit(before).cast("long"))).first()[0]
        if newest is not None:
            self.close_days(None if before is None else before - self.delay_us, newest - self.delay_us)
        tables.rewrite("weather_pulls", arrived)

    def close_days(self, after_us: int | None, up_to_us: int) -> None:
        """Add the daily rows of the days that ended after one watermark and at or before another."""
        ended = _day_end_us(F.col(PART))
        closed = (ended <= up_to_us) if after_us is None else (ended <= up_to_us) & (ended > after_us)
        hours = self.tables.read("hourly_weather", closed)
        day = F.to_date("hour_start").alias("observation_date")
        daily = hours.groupBy(day, "station_id").agg(*weather_feed.daily_measures())
        self.tables.merge("daily_weather", daily.select(*DAILY_COLUMNS))


def stream_daily_weather(
    spark: SparkSession,
    log_dir: str,
    rows_dir: str,
    store: str,
    checkpoint_dir: str,
    delay: dt.timedelta = dt.timedelta(hours=24),
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the weather stream over everything landed so far; return the closed daily rows."""
    state = DailyWeatherState(spark, rows_dir, store, delay)
    query = (
        read_pull_log(spark, log_dir, max_files_per_trigger)
        .writeStream.foreachBatch(state.apply)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    daily = state.tables.read("daily_weather")
    if daily is not None:
        return daily.select(*DAILY_COLUMNS)
    schema = ", ".join(["observation_date date", "station_id string"] + [f"{c} double" for c in weather_feed.DAILY_MEASURES])
    return spark.createDataFrame([], schema)
