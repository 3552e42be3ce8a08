"""Report entry points: measures over the gold tables of one landing directory.

Each function takes ``(spark, landing_dir)`` and keyword parameters:
``as_of`` (default: the newest successful alert pull) and ``lines``
(default: all four rail lines).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from railpulse import settings as S
from railpulse.plans import layers
from railpulse.plans import measures as M
from railpulse.plans.jobs import Feeds

ALL_LINES = M.ALL_LINES


def _gold(spark: SparkSession, landing_dir: str, as_of, texts: bool = False):
    f = Feeds(spark, landing_dir, alert_texts=texts)
    as_of = f.resolve(as_of, S.FEED_ALERTS)
    return f.gold_alerts(as_of), as_of


def _trailing(spark, landing_dir, as_of, lines, texts: bool = False) -> DataFrame:
    gold, as_of = _gold(spark, landing_dir, as_of, texts)
    return M.trailing_alerts(gold, as_of, lines)


def _trailing_facts(spark, landing_dir, as_of, lines) -> DataFrame:
    """Line-day facts of the trailing year, cut to it before alerts and weather are joined."""
    f = Feeds(spark, landing_dir, alert_texts=False)
    as_of = f.resolve(as_of, S.FEED_ALERTS)
    ridership = M.trailing_ridership(f.ridership_silver(as_of), lines)
    return layers.line_day_facts(ridership, f.alert_silver(as_of), f.weather_silver(as_of), as_of, S.HOME_STATION)


# ------------------------------------------------------------------ alert scopes and listings

def filter_by_lines(spark: SparkSession, landing_dir: str, as_of=None, lines: Sequence[str] = ALL_LINES) -> DataFrame:
    """Enriched alerts on the routes of the chosen lines."""
    gold, _ = _gold(spark, landing_dir, as_of, texts=True)
    return M.filter_by_lines(gold, lines)


def trailing_alerts(spark: SparkSession, landing_dir: str, as_of=None, lines: Sequence[str] = ALL_LINES) -> DataFrame:
    """Enriched alerts on the chosen lines that started within the trailing twelve months."""
    return _trailing(spark, landing_dir, as_of, lines, texts=True)


def active_alerts(spark: SparkSession, landing_dir: str, as_of=None, lines: Sequence[str] = ALL_LINES) -> DataFrame:
    """Alert rows in force at ``as_of`` on the chosen lines."""
    gold, as_of = _gold(spark, landing_dir, as_of, texts=True)
    return M.active_alerts(gold, as_of, lines)


def upcoming_alerts(spark: SparkSession, landing_dir: str, as_of=None, lines: Sequence[str] = ALL_LINES) -> DataFrame:
    """Alert rows on the chosen lines starting after ``as_of``."""
    gold, as_of = _gold(spark, landing_dir, as_of, texts=True)
    return M.upcoming_alerts(gold, as_of, lines)


def active_alert_listing(spark: SparkSession, landing_dir: str, as_of=None, lines: Sequence[str] = ALL_LINES) -> DataFrame:
    """Readable listing of the alerts in force."""
    return M.alert_listing(active_alerts(spark, landing_dir, as_of, lines))


def upcoming_alert_listing(spark: SparkSession, landing_dir: str, as_of=None, lines: Sequence[str] = ALL_LINES) -> DataFrame:
    """Readable listing of the alerts scheduled to start later."""
    return M.alert_listing(upcoming_alerts(spark, landing_dir, as_of, lines))


def alert_kpis(spark: SparkSession, landing_dir: str, as_of=None, lines: Sequence[str] = ALL_LINES) -> DataFrame:
    """Headline counts: active rows, upcoming rows, routes with an active alert."""
    gold, as_of = _gold(spark, landing_dir, as_of)
    return M.alert_kpis(gold, as_of, lines)


def median_alert_duration(spark: SparkSession, landing_dir: str, as_of=None) -> DataFrame:
    """Median duration over all enriched alert rows, with its label."""
    gold, _ = _gold(spark, landing_dir, as_of)
    return M.median_alert_duration(gold)


def data_freshness(spark: SparkSession, landing_dir: str, as_of=None) -> DataFrame:
    """Latest ingestion and data date of each silver source, by default as of the newest successful pull of any feed."""
    f = Feeds(spark, landing_dir, alert_texts=False)
    as_of = f.resolve(as_of, "")
    return M.data_freshness(f.alert_silver(as_of), f.route_silver(as_of), f.ridership_silver(as_of), f.weather_silver(as_of))


def category_domains(spark: SparkSession, landing_dir: str, as_of=None, lines: Sequence[str] = ALL_LINES) -> DataFrame:
    """Sorted distinct causes and effects among alert rows on the chosen lines."""
    gold, _ = _gold(spark, landing_dir, as_of)
    return M.category_domains(M.filter_by_lines(gold, lines))


# ------------------------------------------------------------------ trailing-year breakdowns

def alerts_by_route(spark: SparkSession, landing_dir: str, as_of=None, lines: Sequence[str] = ALL_LINES) -> DataFrame:
    """Trailing-year alert rows per route."""
    return M.alerts_by_route(_trailing(spark, landing_dir, as_of, lines))


def alerts_by_month(spark: SparkSession, landing_dir: str, as_of=None, lines: Sequence[str] = ALL_LINES) -> DataFrame:
    """Trailing-year alert rows per start month."""
    return M.alerts_by_month(_trailing(spark, landing_dir, as_of, lines))


def avg_duration_by_cause(spark: SparkSession, landing_dir: str, as_of=None, lines: Sequence[str] = ALL_LINES) -> DataFrame:
    """Mean trailing-year alert duration per cause."""
    return M.avg_duration_by(_trailing(spark, landing_dir, as_of, lines), "alert_cause")


def avg_duration_by_effect(spark: SparkSession, landing_dir: str, as_of=None, lines: Sequence[str] = ALL_LINES) -> DataFrame:
    """Mean trailing-year alert duration per effect."""
    return M.avg_duration_by(_trailing(spark, landing_dir, as_of, lines), "alert_effect")


def cause_effect_counts(spark: SparkSession, landing_dir: str, as_of=None, lines: Sequence[str] = ALL_LINES) -> DataFrame:
    """Trailing-year alert rows per observed cause and effect."""
    return M.cause_effect_counts(_trailing(spark, landing_dir, as_of, lines))


def cause_effect_matrix(spark: SparkSession, landing_dir: str, as_of=None, lines: Sequence[str] = ALL_LINES) -> DataFrame:
    """Cause by effect table of trailing-year alert rows."""
    return M.cause_effect_matrix(_trailing(spark, landing_dir, as_of, lines))


def top_causes(spark: SparkSession, landing_dir: str, as_of=None, k: int = 10, lines: Sequence[str] = ALL_LINES) -> DataFrame:
    """The ``k`` most frequent trailing-year causes."""
    return M.top_categories(_trailing(spark, landing_dir, as_of, lines), "alert_cause", k)


def top_effects(spark: SparkSession, landing_dir: str, as_of=None, k: int = 10, lines: Sequence[str] = ALL_LINES) -> DataFrame:
    """The ``k`` most frequent trailing-year effects."""
    return M.top_categories(_trailing(spark, landing_dir, as_of, lines), "alert_effect", k)


def top_cause_shares(spark: SparkSession, landing_dir: str, as_of=None, k: int = 10, lines: Sequence[str] = ALL_LINES) -> DataFrame:
    """Each top cause's share of the rows among the top causes."""
    return M.top_category_shares(top_causes(spark, landing_dir, as_of, k, lines))


def top_effect_shares(spark: SparkSession, landing_dir: str, as_of=None, k: int = 10, lines: Sequence[str] = ALL_LINES) -> DataFrame:
    """Each top effect's share of the rows among the top effects."""
    return M.top_category_shares(top_effects(spark, landing_dir, as_of, k, lines))


def cause_share_by_route(spark: SparkSession, landing_dir: str, as_of=None, lines: Sequence[str] = ALL_LINES) -> DataFrame:
    """Count and percentage of each route's trailing-year rows per cause."""
    return M.share_by_route(_trailing(spark, landing_dir, as_of, lines), "alert_cause")


def effect_share_by_route(spark: SparkSession, landing_dir: str, as_of=None, lines: Sequence[str] = ALL_LINES) -> DataFrame:
    """Count and percentage of each route's trailing-year rows per effect."""
    return M.share_by_route(_trailing(spark, landing_dir, as_of, lines), "alert_effect")


# ------------------------------------------------------------------ ridership views

def trailing_ridership(spark: SparkSession, landing_dir: str, as_of=None, lines: Sequence[str] = ALL_LINES) -> DataFrame:
    """Line-day facts of the chosen lines within twelve months of the latest service date."""
    return _trailing_facts(spark, landing_dir, as_of, lines)


def monthly_ridership_vs_alerts(spark: SparkSession, landing_dir: str, as_of=None, lines: Sequence[str] = ALL_LINES) -> DataFrame:
    """Per month and line: total ridership and mean daily alerts in force."""
    return M.monthly_ridership_vs_alerts(_trailing_facts(spark, landing_dir, as_of, lines))


def ridership_by_weekday(spark: SparkSession, landing_dir: str, as_of=None, lines: Sequence[str] = ALL_LINES) -> DataFrame:
    """Mean daily ridership per weekday and line over the trailing year."""
    return M.ridership_by_weekday(_trailing_facts(spark, landing_dir, as_of, lines))


def temperature_trend(spark: SparkSession, landing_dir: str, as_of=None, lines: Sequence[str] = ALL_LINES) -> DataFrame:
    """Least-squares line of daily ridership on mean temperature."""
    return M.weather_trend(_trailing_facts(spark, landing_dir, as_of, lines), "avg_temperature_f")


def precipitation_trend(spark: SparkSession, landing_dir: str, as_of=None, lines: Sequence[str] = ALL_LINES) -> DataFrame:
    """Least-squares line of daily ridership on total precipitation."""
    return M.weather_trend(_trailing_facts(spark, landing_dir, as_of, lines), "total_precipitation_mm")


def temperature_trend_points(spark: SparkSession, landing_dir: str, as_of=None, lines: Sequence[str] = ALL_LINES) -> DataFrame:
    """Line-days behind the temperature trend, with fitted ridership."""
    return M.weather_trend_points(_trailing_facts(spark, landing_dir, as_of, lines), "avg_temperature_f")


def precipitation_trend_points(spark: SparkSession, landing_dir: str, as_of=None, lines: Sequence[str] = ALL_LINES) -> DataFrame:
    """Line-days behind the precipitation trend, with fitted ridership."""
    return M.weather_trend_points(_trailing_facts(spark, landing_dir, as_of, lines), "total_precipitation_mm")


def alert_reliability_by_line(spark: SparkSession, landing_dir: str, as_of=None, lines: Sequence[str] = ALL_LINES) -> DataFrame:
    """Per month and line over the trailing year: service days, disrupted days, their share and mean alerts."""
    return M.alert_reliability_by_line(_trailing_facts(spark, landing_dir, as_of, lines))
