"""Checks of the cleaned tables, to run before anyone reports from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse import settings as S
from railpulse.plans.jobs import Feeds
from railpulse.plans.tables import KEYS, LayerTables

CHECKS = ("keys", "alert_start", "alert_interval", "alert_route", "ridership_day", "weather_day", "alert_hour")


def outcome(check: str, checked, failed, *item: Column) -> Column:
    """One check of one item, or of ``checked`` equal ones; a failing item is described as JSON."""
    return F.struct(
        F.lit(check).alias("check_name"),
        F.when(failed > 0, F.to_json(F.struct(*item))).alias("item"),
        F.lit(checked).cast("long").alias("checked"),
        failed.cast("long").alias("failed"),
    )


def key_check(table: str, rows: Column) -> Column:
    """All ``rows`` of a key fail if there are several or if a part of the key is NULL."""
    keys = KEYS[table]
    lacking = F.array_contains(F.array(*[F.col(k).isNull() for k in keys]), True)
    return outcome("keys", rows, F.when(lacking | (rows > 1), rows).otherwise(0), F.lit(table).alias("table"), *map(F.col, keys))


def check_keys(rows: DataFrame, table: str) -> DataFrame:
    return rows.groupBy(*KEYS[table]).agg(F.count("*").alias("n")).select(key_check(table, F.col("n")).alias("o"))


def check_alerts(alerts: DataFrame, routes: DataFrame) -> DataFrame:
    """Keys, starts, intervals and routes of alerts, from one aggregation by key."""
    known = routes.select("route_id").distinct().withColumn("known", F.lit(True))
    by_key = (
        alerts.groupBy("alert_id", "route_id")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("alert_start_ts").isNull()).alias("no_start"),
            F.count_if(F.col("alert_end_ts") < F.col("alert_start_ts")).alias("inverted"),
        )
        .join(known, "route_id", "left")
    )
    n, key = F.col("n"), (F.col("alert_id"), F.col("route_id"))
    outcomes = [
        key_check("silver_alerts", n),
        outcome("alert_start", n, F.col("no_start"), *key),
        outcome("alert_interval", n, F.col("inverted"), *key),
        outcome("alert_route", n, F.when(F.col("known"), 0).otherwise(n), *key),
    ]
    return by_key.select(F.explode(F.array(*outcomes)).alias("o"))


def check_present(expected: DataFrame, held: DataFrame, check: str) -> DataFrame:
    """Every row of ``expected`` fails that ``held``, with the same columns, lacks."""
    found = expected.join(held.distinct().withColumn("held", F.lit(True)), expected.columns, "left")
    return found.select(outcome(check, 1, F.when(F.col("held"), 0).otherwise(1), *map(F.col, expected.columns)).alias("o"))


def every(rows: DataFrame, column: str, step: str) -> DataFrame:
    """All values of a date or time column from its least to its greatest, ``step`` apart."""
    return rows.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).select(
        F.explode(F.expr(f"sequence(lo, hi, interval {step})")).alias(column)
    )


def audit_layers(
    spark: SparkSession, landing_dir: str, as_of=None, station: str = S.HOME_STATION, store: str | None = None
) -> DataFrame:
    """How many items each check of the silver tables looked at, and how many failed.

    Broken or repeated keys; alerts without a start, ending before it or on unknown routes;
    days without ridership of a line; ridership days without weather of ``station``; hours
    without an alert snapshot. The failing items are stored as the table ``failed_items``.
    """
    tables = LayerTables(spark, store)
    f = Feeds(spark, landing_dir, alert_texts=False)
    as_of = f.resolve(as_of, feed="")
    # The keys alone, each read by several checks: the feeds behind them are read once.
    ridership = f.ridership_silver(as_of).select(*KEYS["silver_ridership"]).checkpoint()
    weather = f.weather_silver(as_of).select(*KEYS["silver_weather"]).checkpoint()
    routes = f.route_silver(as_of).select(*KEYS["silver_routes"]).checkpoint()
    lines = F.explode(F.array(*map(F.lit, S.RIDERSHIP_LINES))).alias("route_name")
    home = weather.where(F.col("station_id") == station).select(F.col("observation_date").alias("service_date"))
    hours = f.ok_pulls(S.FEED_ALERTS, as_of).select(F.date_trunc("hour", "pulled_at").alias("hour"))
    outcomes = [
        check_keys(routes, "silver_routes"),
        check_keys(ridership, "silver_ridership"),
        check_keys(weather, "silver_weather"),
        check_alerts(f.alert_silver(as_of), routes),
        check_present(every(ridership, "service_date", "1 day").select("service_date", lines), ridership, "ridership_day"),
        check_present(ridership.select("service_date").distinct(), home, "weather_day"),
        check_present(every(hours, "hour", "1 hour"), hours, "alert_hour"),
    ]
    found = outcomes[0]
    for more in outcomes[1:]:
        found = found.unionByName(more)
    # One row per failing item, and one for all the others of a check.
    summed = found.select("o.*").groupBy("check_name", "item").agg(F.sum("checked").alias("checked"), F.sum("failed").alias("failed"))
    summed = summed.checkpoint()
    tables.replace("failed_items", summed.where("failed > 0").select("check_name", "item", "failed"))
    names = spark.createDataFrame([(c,) for c in CHECKS], "check_name string")
    return (
        names.join(summed, "check_name", "left")
        .groupBy("check_name")
        .agg(F.coalesce(F.sum("checked"), F.lit(0)).alias("checked"), F.coalesce(F.sum("failed"), F.lit(0)).alias("failed"))
    )
