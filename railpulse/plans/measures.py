"""Reliability and ridership measures over the gold tables.

Each measure is DataFrame → DataFrame. Scopes differ on purpose: KPIs and
listings look at all alert rows on the chosen lines, breakdowns at the
trailing year by start date, and ridership views at the trailing year of
service dates. Counts are of alert-route rows, not distinct alerts. NULL
categories are dropped before grouping, so they leave denominators too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions.text import duration_label, local_time_label
from railpulse.functions.timestamps import utc_date
from railpulse.operators.stats import least_squares, share_of_total, tenth_percent, top_k_counts, with_fitted
from railpulse.plans.clock import instant
from railpulse.settings import RIDERSHIP_LINES, routes_for_lines

ALL_LINES = RIDERSHIP_LINES
LISTING_COLUMNS = ("alert_id", "route", "effect", "cause", "start_date", "end_label", "duration_label", "header", "description")


# ------------------------------------------------------------------ scopes

def filter_by_lines(gold: DataFrame, lines: Sequence[str] = ALL_LINES) -> DataFrame:
    """Alert rows whose route belongs to one of ``lines``; an empty list gives no rows."""
    routes = routes_for_lines(lines)
    if not routes:
        return gold.filter(F.lit(False))
    return gold.filter(F.col("route_id").isin(*routes))


def trailing_alerts(gold: DataFrame, as_of, lines: Sequence[str] = ALL_LINES, months: int = 12) -> DataFrame:
    """Alert rows on ``lines`` starting on or after the UTC date of ``as_of`` minus ``months``; no upper bound."""
    since = F.add_months(utc_date(instant(as_of)), -months)
    return filter_by_lines(gold, lines).filter(F.col("alert_start_date") >= since)


def trailing_ridership(facts: DataFrame, lines: Sequence[str] = ALL_LINES, months: int = 12) -> DataFrame:
    """Line-days of ``lines`` within ``months`` of the latest service date of all lines.

    The latest date comes from a window over all line-days, a few per calendar day, so
    that what they are computed from is read once.
    """
    latest = F.max("service_date").over(Window.partitionBy(F.lit(0)))
    recent = facts.withColumn("_latest", latest).where(F.col("service_date") >= F.add_months("_latest", -months)).drop("_latest")
    return recent.filter(F.col("route_name").isin(*lines)) if lines else recent.filter(F.lit(False))


def active_alerts(gold: DataFrame, as_of, lines: Sequence[str] = ALL_LINES) -> DataFrame:
    """Rows in force at ``as_of``: started, and with no end or an end at or after ``as_of``."""
    t = instant(as_of)
    return filter_by_lines(gold, lines).filter(
        (F.col("alert_start_ts") <= t) & (F.col("alert_end_ts").isNull() | (F.col("alert_end_ts") >= t))
    )


def upcoming_alerts(gold: DataFrame, as_of, lines: Sequence[str] = ALL_LINES) -> DataFrame:
    """Rows starting strictly after ``as_of``, whatever their end."""
    return filter_by_lines(gold, lines).filter(F.col("alert_start_ts") > instant(as_of))


def alert_listing(alerts: DataFrame) -> DataFrame:
    """Readable listing: route, effect, cause, start date, end (or ``Ongoing``), duration label, text."""
    return alerts.select(
        "alert_id",
        F.col("route_id").alias("route"),
        F.col("alert_effect").alias("effect"),
        F.col("alert_cause").alias("cause"),
        F.col("alert_start_date").alias("start_date"),
        F.coalesce(F.date_format("alert_end_date", "yyyy-MM-dd"), F.lit("Ongoing")).alias("end_label"),
        duration_label("alert_duration_minutes").alias("duration_label"),
        F.col("alert_header").alias("header"),
        F.col("alert_description").alias("description"),
    )


# ------------------------------------------------------------------ headline numbers

def alert_kpis(gold: DataFrame, as_of, lines: Sequence[str] = ALL_LINES) -> DataFrame:
    """Active rows, upcoming rows and routes with an active row, in one pass."""
    t = instant(as_of)
    is_active = (F.col("alert_start_ts") <= t) & (F.col("alert_end_ts").isNull() | (F.col("alert_end_ts") >= t))
    is_upcoming = F.col("alert_start_ts") > t
    return filter_by_lines(gold, lines).agg(
        F.count_if(is_active).cast("bigint").alias("active_alerts"),
        F.count_if(is_upcoming).cast("bigint").alias("upcoming_alerts"),
        F.count_distinct(F.when(is_active, F.col("route_id"))).cast("bigint").alias("impacted_routes"),
    )


def median_alert_duration(gold: DataFrame) -> DataFrame:
    """Exact, interpolated median of all durations, with its label."""
    m = gold.agg(F.median(F.col("alert_duration_minutes").cast("double")).alias("median_minutes"))
    return m.select("median_minutes", duration_label("median_minutes").alias("median_label"))


def data_freshness(alerts: DataFrame, routes: DataFrame, ridership: DataFrame, weather: DataFrame) -> DataFrame:
    """Latest ingestion and data date per source, with a New York time label."""
    def one(df: DataFrame, source: str, date_col: str | None) -> DataFrame:
        latest_date = F.max(date_col) if date_col else F.lit(None).cast("date")
        return df.agg(
            F.lit(source).alias("source"),
            F.max("ingestion_timestamp").alias("latest_ingestion"),
            latest_date.alias("latest_data_date"),
        )

    rows = (
        one(alerts, "alerts", None)
        .unionByName(one(routes, "routes", None))
        .unionByName(one(ridership, "ridership", "service_date"))
        .unionByName(one(weather, "weather", "observation_date"))
    )
    return rows.withColumn("label", local_time_label("latest_ingestion"))


# ------------------------------------------------------------------ breakdowns

def alerts_by_route(trailing: DataFrame) -> DataFrame:
    return trailing.groupBy("route_id").agg(F.count(F.lit(1)).alias("alert_count"))


def alerts_by_month(trailing: DataFrame) -> DataFrame:
    month = F.trunc("alert_start_date", "month").alias("month")
    return trailing.groupBy(month).agg(F.count(F.lit(1)).alias("alert_count"))


def avg_duration_by(trailing: DataFrame, category: str) -> DataFrame:
    """Mean duration per category value (negatives included), with its label."""
    kept = trailing.filter(F.col("alert_duration_minutes").isNotNull() & F.col(category).isNotNull())
    means = kept.groupBy(category).agg(F.avg("alert_duration_minutes").alias("avg_minutes"))
    return means.select(category, "avg_minutes", duration_label("avg_minutes").alias("avg_label"))


def cause_effect_counts(trailing: DataFrame) -> DataFrame:
    kept = trailing.filter(F.col("alert_cause").isNotNull() & F.col("alert_effect").isNotNull())
    return kept.groupBy("alert_cause", "alert_effect").agg(F.count(F.lit(1)).alias("alert_count"))


def cause_effect_matrix(trailing: DataFrame) -> DataFrame:
    """Causes as rows, one column per observed effect, zeros where a pair never occurs.

    The effect domain is small (a code list), so it is read first and passed to
    ``pivot`` to keep the pivot a single aggregation. The counts, one per pair of
    codes, are kept, so that alerts are not computed again for the table itself.
    """
    counts = cause_effect_counts(trailing).checkpoint()
    effects = [r[0] for r in counts.select("alert_effect").distinct().orderBy("alert_effect").collect()]
    wide = counts.groupBy("alert_cause").pivot("alert_effect", effects).agg(F.sum("alert_count"))
    return wide.fillna(0, subset=effects) if effects else wide


def category_domains(scoped: DataFrame) -> DataFrame:
    """Distinct non-NULL causes and effects, ranked within each kind in code-point order."""
    values = (
        scoped.select(F.lit("cause").alias("kind"), F.col("alert_cause").alias("value"))
        .unionByName(scoped.select(F.lit("effect").alias("kind"), F.col("alert_effect").alias("value")))
        .filter(F.col("value").isNotNull())
        .distinct()
    )
    w = Window.partitionBy("kind").orderBy("value")
    return values.withColumn("rank", F.row_number().over(w).cast("int"))


def top_categories(trailing: DataFrame, category: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of a category (NULLs dropped)."""
    return top_k_counts(trailing, category, k)


def top_category_shares(top: DataFrame) -> DataFrame:
    """Each top value's share of the rows counted among the top values only."""
    return share_of_total(top, "alert_count", "share_percent")


def share_by_route(trailing: DataFrame, category: str) -> DataFrame:
    """Count and one-decimal percentage of each route's rows per category value."""
    kept = trailing.filter(F.col(category).isNotNull())
    counts = kept.groupBy("route_id", category).agg(F.count(F.lit(1)).alias("alert_count"))
    total = F.sum("alert_count").over(Window.partitionBy("route_id"))
    return counts.withColumn("pct", tenth_percent(F.col("alert_count"), total))


# ------------------------------------------------------------------ ridership views

def monthly_ridership_vs_alerts(trailing: DataFrame) -> DataFrame:
    """Per month and line: total riders and the mean daily count of alerts in force."""
    month = F.trunc("service_date", "month").alias("month")
    return trailing.groupBy(month, "route_name").agg(
        F.sum("ridership").alias("ridership"),
        F.avg("line_alert_count").alias("line_alert_count"),
    )


def ridership_by_weekday(trailing: DataFrame) -> DataFrame:
    """Mean riders per weekday (Monday = 1) and line."""
    return trailing.groupBy(
        F.date_format("service_date", "EEEE").alias("day_of_week"),
        (F.weekday("service_date") + 1).cast("int").alias("weekday_number"),
        "route_name",
    ).agg(F.avg("ridership").alias("avg_ridership"))


def weather_trend(trailing: DataFrame, x: str) -> DataFrame:
    """Least-squares line of daily ridership on one weather measure, pooled over lines."""
    return least_squares(trailing, "ridership", x)


def weather_trend_points(trailing: DataFrame, x: str) -> DataFrame:
    """Line-days behind :func:`weather_trend` with their fitted ridership."""
    used = trailing.filter(F.col(x).isNotNull() & F.col("ridership").isNotNull()).select(
        "service_date", "route_name", x, "ridership"
    )
    return with_fitted(used, weather_trend(trailing, x), x)


def alert_reliability_by_line(trailing: DataFrame) -> DataFrame:
    """Per month and line: service days, days with an alert in force, their share and mean alerts per day."""
    month = F.trunc("service_date", "month").alias("month")
    agg = trailing.groupBy(month, "route_name").agg(
        F.count(F.lit(1)).alias("service_days"),
        F.count_if(F.col("line_alert_count") > 0).cast("bigint").alias("disrupted_days"),
        F.avg("line_alert_count").alias("mean_alerts"),
    )
    return agg.select(
        "month", "route_name", "service_days", "disrupted_days",
        (F.col("disrupted_days") / F.col("service_days")).alias("disrupted_share"), "mean_alerts",
    )


def order_by_date(df: DataFrame, column: str, descending: bool = False) -> DataFrame:
    """Sort a final, small result by a date column for display (NULL dates last).

    Use on results only: a sort is a range-partitioned shuffle, so the plans
    above end without one.
    """
    key = F.col(column).desc_nulls_last() if descending else F.col(column).asc_nulls_last()
    return df.orderBy(key)
