"""Layer transforms: stage rows → bronze → silver → gold.

All functions are DataFrame → DataFrame. Bronze keeps the last staged
version of every key; silver renames, types and cleans; gold joins sources
for reporting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.functions.lines import route_line
from railpulse.functions.text import humanize_code
from railpulse.functions.timestamps import local_date, local_midnight, utc_date, whole_minutes_between
from railpulse.operators.intervals import distinct_in_force_per_day, pairs_in_force
from railpulse.operators.keyed import latest_per_key
from railpulse.plans.clock import instant
from railpulse.settings import GRACE_MINUTES, HOME_STATION, LOCAL_ZONE, ROUTE_TYPE_LABELS, SENTINEL_LOCAL_DATE
from railpulse.sources.alerts import ALERT_KEYS
from railpulse.sources.ridership import RIDERSHIP_KEYS, STAGE_RIDERSHIP_COLUMNS
from railpulse.sources.routes import STAGE_ROUTE_COLUMNS
from railpulse.sources.weather import DAILY_MEASURES, STAGE_WEATHER_COLUMNS, WEATHER_KEYS

SILVER_ALERT_COLUMNS = (
    "alert_id", "route_id", "alert_start_date", "alert_end_date", "alert_start_ts", "alert_end_ts",
    "alert_header", "alert_description", "alert_cause", "alert_effect", "alert_severity",
    "alert_duration_certainty", "alert_created_at", "alert_updated_at", "alert_duration_minutes",
    "ingestion_timestamp", "ingestion_source",
)
ROUTE_ATTRIBUTE_COLUMNS = ("route_name", "route_description", "route_type", "route_color", "route_destinations")
GOLD_ALERT_COLUMNS = SILVER_ALERT_COLUMNS[:15] + ROUTE_ATTRIBUTE_COLUMNS + SILVER_ALERT_COLUMNS[15:]
LINE_DAY_COLUMNS = (
    "service_date", "route_name", "ridership", "line_alert_count", *DAILY_MEASURES,
    "ridership_ingestion_timestamp", "weather_ingestion_timestamp",
)


# ---------------------------------------------------------------- bronze

def latest_staged(by_pull: DataFrame, keys, columns) -> DataFrame:
    """Bronze from per-pull stage rows: each key's row from the latest pull that staged it.

    Equivalent to upserting every pull's stage in pulled_at order, computed in
    one aggregation (ties on pulled_at break on the larger pull id).
    """
    latest = latest_per_key(by_pull, list(keys), ["ingestion_timestamp", "pull_id"])
    return latest.select(*columns)


def bronze_routes(by_pull: DataFrame) -> DataFrame:
    return latest_staged(by_pull, ["route_id"], STAGE_ROUTE_COLUMNS)


def bronze_ridership(by_pull: DataFrame) -> DataFrame:
    return latest_staged(by_pull, RIDERSHIP_KEYS, STAGE_RIDERSHIP_COLUMNS)


def bronze_weather(by_pull: DataFrame) -> DataFrame:
    return latest_staged(by_pull, WEATHER_KEYS, STAGE_WEATHER_COLUMNS)


def mark_live(bronze: DataFrame, stage: DataFrame) -> DataFrame:
    """Bronze alert rows with ``live``: is the (alert, route) in the current stage snapshot?"""
    keys = list(ALERT_KEYS)
    snapshot = stage.select(*keys).distinct().withColumn("_live", F.lit(True))
    return bronze.join(snapshot, keys, "left").withColumn("live", F.coalesce(F.col("_live"), F.lit(False))).drop("_live")


# ---------------------------------------------------------------- silver

def _is_placeholder(ts, zone: str) -> "F.Column":
    return ts.isNull() | (local_date(ts, zone) == F.lit(SENTINEL_LOCAL_DATE).cast("date"))


def silver_alerts(
    bronze: DataFrame,
    stage: DataFrame,
    as_of,
    zone: str = LOCAL_ZONE,
    grace_minutes: int = GRACE_MINUTES,
) -> DataFrame:
    """Cleaned alerts with repaired starts, explicit, open or inferred ends, dates, labels and durations.

    * Start: the feed's start unless missing or on local 1969-12-31, else local
      midnight of the creation date (NULL without one).
    * End: an explicit non-placeholder end; else open (NULL) while the alert
      and route are still in the stage snapshot; else last seen plus the grace.
    * Duration: whole minutes to the end, or to ``as_of`` while open.
    """
    live = mark_live(bronze, stage)
    start = F.col("active_period_start")
    end = F.col("active_period_end")
    created_date = local_date("created_at", zone)
    start_ts = F.when(~_is_placeholder(start, zone), start).otherwise(local_midnight(created_date, zone))
    end_ts = (
        F.when(~_is_placeholder(end, zone), end)
        .when(F.col("live"), F.lit(None).cast("timestamp"))
        .otherwise(F.col("ingestion_timestamp") + F.make_dt_interval(mins=F.lit(grace_minutes)))
    )
    staged = live.select(
        "alert_id",
        F.col("route").alias("route_id"),
        start_ts.alias("alert_start_ts"),
        end_ts.alias("alert_end_ts"),
        "header", "description", "cause", "effect", "severity", "duration_certainty",
        "created_at", "updated_at", "ingestion_timestamp", "ingestion_source",
    )
    return staged.select(
        "alert_id",
        "route_id",
        local_date("alert_start_ts", zone).alias("alert_start_date"),
        local_date("alert_end_ts", zone).alias("alert_end_date"),
        "alert_start_ts",
        "alert_end_ts",
        F.col("header").alias("alert_header"),
        F.col("description").alias("alert_description"),
        humanize_code("cause").alias("alert_cause"),
        humanize_code("effect").alias("alert_effect"),
        F.col("severity").alias("alert_severity"),
        humanize_code("duration_certainty").alias("alert_duration_certainty"),
        local_date("created_at", zone).alias("alert_created_at"),
        local_date("updated_at", zone).alias("alert_updated_at"),
        whole_minutes_between("alert_start_ts", F.coalesce(F.col("alert_end_ts"), instant(as_of))).alias(
            "alert_duration_minutes"
        ),
        "ingestion_timestamp",
        "ingestion_source",
    )


def silver_routes(bronze: DataFrame) -> DataFrame:
    """Route dimension: readable names and a rail-type label (0 light, 1 heavy, else the number)."""
    label = F.col("route_type").cast("string")
    for code, text in ROUTE_TYPE_LABELS.items():
        label = F.when(F.col("route_type") == code, F.lit(text)).otherwise(label)
    return bronze.select(
        "route_id",
        F.col("long_name").alias("route_name"),
        F.col("description").alias("route_description"),
        label.alias("route_type"),
        F.col("color").alias("route_color"),
        F.col("direction_destinations").alias("route_destinations"),
        "ingestion_timestamp",
        "ingestion_source",
    )


def silver_ridership(bronze: DataFrame) -> DataFrame:
    return bronze.select(
        "service_date",
        F.col("route_or_line").alias("route_name"),
        F.col("total_gated_entries").alias("ridership"),
        "ingestion_timestamp",
        "ingestion_source",
    )


def silver_weather(bronze: DataFrame) -> DataFrame:
    return bronze.select("observation_date", "station_id", *DAILY_MEASURES, "ingestion_timestamp", "ingestion_source")


# ---------------------------------------------------------------- gold

def gold_rail_alerts(alerts: DataFrame, routes: DataFrame) -> DataFrame:
    """Silver alerts with their route's attributes; unknown routes keep NULL attributes.

    The route dimension holds one row per route id; adaptive execution measures
    it at run time and broadcasts it when it is small, else keeps a shuffled join.
    """
    dim = routes.select("route_id", *ROUTE_ATTRIBUTE_COLUMNS)
    return alerts.join(dim, "route_id", "left").select(*GOLD_ALERT_COLUMNS)


def alert_line_intervals(alerts: DataFrame, as_of) -> DataFrame:
    """Alerts with a line and an inclusive local-date interval; open ends run to the UTC date of ``as_of``.

    Alerts without a start, off the rail lines, or with an inverted interval are dropped.
    """
    today = utc_date(instant(as_of))
    return (
        alerts.select(
            route_line("route_id").alias("route_name"),
            "alert_id",
            "route_id",
            F.col("alert_start_date").alias("_start"),
            F.coalesce(F.col("alert_end_date"), today).alias("_end"),
        )
        .filter(F.col("route_name").isNotNull() & F.col("_start").isNotNull())
        .filter(F.col("_start") <= F.col("_end"))
    )


def with_line_alert_counts(ridership: DataFrame, alerts: DataFrame, as_of) -> DataFrame:
    """Ridership rows with ``line_alert_count``: distinct alerts in force on the line that day (0 when none)."""
    intervals = alert_line_intervals(alerts, as_of).select("route_name", "alert_id", "_start", "_end")
    return distinct_in_force_per_day(
        ridership, intervals, "route_name", "service_date", "alert_id", "_start", "_end", "line_alert_count"
    )


def line_alert_counts(ridership: DataFrame, alerts: DataFrame, as_of) -> DataFrame:
    """Distinct alerts in force per ridership line-day (0 when none)."""
    days = ridership.select("service_date", "route_name")
    return with_line_alert_counts(days, alerts, as_of)


def join_active_intervals(ridership: DataFrame, alerts: DataFrame, as_of) -> DataFrame:
    """Each ridership line-day with every alert-route row in force on its line that day."""
    days = ridership.select("service_date", "route_name")
    intervals = alert_line_intervals(alerts, as_of)
    return pairs_in_force(days, intervals, "route_name", "service_date", "_start", "_end").select(
        "service_date", "route_name", "alert_id", "route_id"
    )


def line_day_facts(
    ridership: DataFrame,
    alerts: DataFrame,
    weather: DataFrame,
    as_of,
    station: str = HOME_STATION,
) -> DataFrame:
    """Per line and service day: riders, distinct alerts in force, and one station's weather."""
    station_days = weather.filter(F.col("station_id") == station).select(
        F.col("observation_date").alias("service_date"),
        *DAILY_MEASURES,
        F.col("ingestion_timestamp").alias("weather_ingestion_timestamp"),
    )
    days = ridership.select(
        "service_date", "route_name", "ridership",
        F.col("ingestion_timestamp").alias("ridership_ingestion_timestamp"),
    )
    # One weather row per day: adaptive execution broadcasts it once its real size is known.
    facts = with_line_alert_counts(days, alerts, as_of).join(station_days, "service_date", "left")
    return facts.select(*LINE_DAY_COLUMNS)
