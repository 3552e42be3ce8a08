"""All tables behind the dashboard, built together from one copy of the gold layer."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse import settings as S
from railpulse.plans import layers
from railpulse.plans import measures as M
from railpulse.plans.jobs import Feeds
from railpulse.plans.tables import LayerTables


def dashboard_tables(gold: DataFrame, line_days: DataFrame, as_of, lines: Sequence[str]) -> dict[str, DataFrame]:
    """Every dashboard table by name, from enriched alerts and the trailing year's line-days."""
    trailing = M.trailing_alerts(gold, as_of, lines)
    return {
        "alert_kpis": M.alert_kpis(gold, as_of, lines),
        "median_alert_duration": M.median_alert_duration(gold),
        "active_alert_listing": M.alert_listing(M.active_alerts(gold, as_of, lines)),
        "upcoming_alert_listing": M.alert_listing(M.upcoming_alerts(gold, as_of, lines)),
        "alerts_by_route": M.alerts_by_route(trailing),
        "alerts_by_month": M.alerts_by_month(trailing),
        "top_cause_shares": M.top_category_shares(M.top_categories(trailing, "alert_cause")),
        "top_effect_shares": M.top_category_shares(M.top_categories(trailing, "alert_effect")),
        "avg_duration_by_cause": M.avg_duration_by(trailing, "alert_cause"),
        "avg_duration_by_effect": M.avg_duration_by(trailing, "alert_effect"),
        "cause_share_by_route": M.share_by_route(trailing, "alert_cause"),
        "effect_share_by_route": M.share_by_route(trailing, "alert_effect"),
        "cause_effect_counts": M.cause_effect_counts(trailing),
        "monthly_ridership_vs_alerts": M.monthly_ridership_vs_alerts(line_days),
        "ridership_by_weekday": M.ridership_by_weekday(line_days),
        "temperature_trend_points": M.weather_trend_points(line_days, "avg_temperature_f"),
        "precipitation_trend_points": M.weather_trend_points(line_days, "total_precipitation_mm"),
    }


def publish_dashboard(
    spark: SparkSession, landing_dir: str, as_of=None, lines: Sequence[str] = M.ALL_LINES, store: str | None = None
) -> DataFrame:
    """Store all dashboard tables for one instant and choice of lines; returns each one's number of rows.

    The feeds are read once: enriched alerts and line-days are stored first, as
    ``dashboard_alerts`` and ``dashboard_line_days``, and every table is computed from
    them. Each table is replaced whole in the folder ``store``.
    """
    f = Feeds(spark, landing_dir)
    as_of = f.resolve(as_of, S.FEED_ALERTS)
    tables = LayerTables(spark, store)
    gold = tables.replace("dashboard_alerts", f.gold_alerts(as_of))
    ridership = M.trailing_ridership(f.ridership_silver(as_of), lines)
    line_days = tables.replace("dashboard_line_days", layers.line_day_facts(ridership, gold, f.weather_silver(as_of), as_of))
    stored = {name: tables.replace(name, rows) for name, rows in dashboard_tables(gold, line_days, as_of, lines).items()}
    counts = [rows.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count")) for name, rows in stored.items()]
    return reduce(DataFrame.unionByName, counts)
