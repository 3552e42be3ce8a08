"""Weather-observation feed: station reports → hourly thinning → daily weather per station.

Each daily pull asks for the previous UTC day. Busy hours carry bursts of
special reports, so only each station-hour's earliest report counts, whole,
NULL measures included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railpulse.functions.numbers import celsius_to_fahrenheit, kmh_to_mph, metres_to_miles
from railpulse.functions.text import round_half_even
from railpulse.functions.timestamps import parse_iso_instant, utc_date
from railpulse.operators.keyed import first_per_key
from railpulse.settings import SOURCE_WEATHER
from railpulse.sources.landing import only_pulls

STAGE_WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("observation_date", T.DateType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("avg_temperature_f", T.DoubleType()),
        T.StructField("max_temperature_f", T.DoubleType()),
        T.StructField("total_precipitation_mm", T.DoubleType()),
        T.StructField("avg_wind_speed_mph", T.DoubleType()),
        T.StructField("avg_humidity_percent", T.DoubleType()),
        T.StructField("min_visibility_miles", T.DoubleType()),
        T.StructField("ingestion_source", T.StringType()),
        T.StructField("ingestion_timestamp", T.TimestampType()),
    ]
)
STAGE_WEATHER_COLUMNS = tuple(f.name for f in STAGE_WEATHER_SCHEMA.fields)
WEATHER_KEYS = ("observation_date", "station_id")
DAILY_MEASURES = STAGE_WEATHER_COLUMNS[2:8]


def usable_observations(observations: DataFrame, pulls: DataFrame, small_pulls: bool = False) -> DataFrame:
    """Observations of the given pulls whose timestamp carries ``Z`` or an offset, in US units.

    Columns: pull_id, pulled_at, station_id, page_no, pos, observed_at, hour_start and the five measures.
    """
    p = F.col("properties")
    rows = only_pulls(observations, pulls, small_pulls).select(
        "pull_id", "pulled_at", "station_id", "page_no", "pos",
        parse_iso_instant(p["timestamp"], require_offset=True).alias("observed_at"),
        celsius_to_fahrenheit(p["temperature"]["value"]).alias("temperature_f"),
        kmh_to_mph(p["windSpeed"]["value"]).alias("wind_speed_mph"),
        p["precipitationLastHour"]["value"].alias("precipitation_mm"),
        p["relativeHumidity"]["value"].alias("humidity_percent"),
        metres_to_miles(p["visibility"]["value"]).alias("visibility_miles"),
    )
    usable = rows.filter(F.col("observed_at").isNotNull())
    return usable.withColumn("hour_start", F.date_trunc("hour", "observed_at"))


def requested_day(pulled_at: Column) -> Column:
    """The UTC day a daily weather pull asks for: the day before it ran."""
    return F.date_sub(utc_date(pulled_at), 1)


def first_per_station_hour(usable: DataFrame, per_pull: bool) -> DataFrame:
    """Earliest whole observation per station and UTC hour.

    Per pull (``per_pull``) ties break on page and position; across pulls, on
    the earlier pull first.
    """
    if per_pull:
        return first_per_key(usable, ["pull_id", "station_id", "hour_start"], ["observed_at", "page_no", "pos"])
    return first_per_key(usable, ["station_id", "hour_start"], ["observed_at", "pulled_at", "page_no", "pos"])


def exact_decimal(c: Column) -> Column:
    """A double as the decimal of its shortest text, so sums and means are exact and order-free."""
    return c.cast("decimal(38,18)")


def daily_measures() -> list[Column]:
    """Daily aggregates of thinned hourly rows, rounded half-even to two decimals.

    Means and sums are taken in exact decimal arithmetic, then turned into the
    nearest double and rounded from its binary value. Partial aggregates may
    combine in any order across tasks; the result does not depend on it.
    """
    def mean(c: str) -> Column:
        return F.avg(exact_decimal(F.col(c))).cast("double")

    precipitation = F.coalesce(F.sum(exact_decimal(F.col("precipitation_mm"))).cast("double"), F.lit(0.0))
    return [
        round_half_even(mean("temperature_f"), 2).alias("avg_temperature_f"),
        round_half_even(F.max("temperature_f"), 2).alias("max_temperature_f"),
        round_half_even(precipitation, 2).alias("total_precipitation_mm"),
        round_half_even(mean("wind_speed_mph"), 2).alias("avg_wind_speed_mph"),
        round_half_even(mean("humidity_percent"), 2).alias("avg_humidity_percent"),
        round_half_even(F.min("visibility_miles"), 2).alias("min_visibility_miles"),
    ]


def daily_weather_by_pull(observations: DataFrame, pulls: DataFrame, small_pulls: bool = False) -> DataFrame:
    """Daily weather rows each given pull would stage: its requested day, every station with a usable report."""
    usable = usable_observations(observations, pulls, small_pulls).filter(
        utc_date("observed_at") == requested_day(F.col("pulled_at"))
    )
    hourly = first_per_station_hour(usable, per_pull=True)
    daily = hourly.groupBy("pull_id", "station_id").agg(
        F.max("pulled_at").alias("ingestion_timestamp"), *daily_measures()
    )
    return daily.select(
        "pull_id",
        requested_day(F.col("ingestion_timestamp")).alias("observation_date"),
        "station_id",
        *DAILY_MEASURES,
        F.lit(SOURCE_WEATHER).alias("ingestion_source"),
        "ingestion_timestamp",
    )


def first_observation_per_hour(observations: DataFrame, pulls: DataFrame, small_pulls: bool = False) -> DataFrame:
    """All usable observations thinned to the first report of each station-hour, unrounded."""
    hourly = first_per_station_hour(usable_observations(observations, pulls, small_pulls), per_pull=False)
    return hourly.select(
        "station_id", "hour_start", "observed_at", "temperature_f", "wind_speed_mph",
        "precipitation_mm", "humidity_percent", "visibility_miles",
    )


def stage_rows(by_pull: DataFrame) -> DataFrame:
    return by_pull.select(*STAGE_WEATHER_COLUMNS).to(STAGE_WEATHER_SCHEMA)
