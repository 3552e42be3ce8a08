"""Questions planners ask of the feeds: how long alerts last and whom they reach, who rides when, what weather does.

Each function takes ``(spark, landing_dir)`` and keyword parameters with defaults.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpulse import settings as S
from railpulse.functions.lines import route_line
from railpulse.functions.text import humanize_code
from railpulse.functions.timestamps import whole_minutes_between
from railpulse.operators.intervals import merge_overlaps, totals_within
from railpulse.operators.timeline import number_snapshots
from railpulse.plans.clock import instant
from railpulse.plans.jobs import Feeds
from railpulse.plans.reports import ALL_LINES, trailing_ridership
from railpulse.sources.alerts import ALERT_KEYS
from railpulse.sources.landing import only_pulls
from railpulse.sources.ridership import parse_gate_entries

CLOCK_TIME = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
SLOT_MINUTES = 30
# A day is compared with the same weekday of this many weeks before and after it.
WEEKS_AROUND = 8
LEAST_COMPARED = 8


def feed_presences(f: Feeds, as_of, *further: Column) -> DataFrame:
    """Runs of consecutive successful snapshots that hold an alert and route, one row per run.

    ``open`` runs reach the newest snapshot; the others close the grace time after their last
    one, and ``minutes`` is how long they stayed (NULL while open). ``further`` aggregates may
    order a run's rows by ``idx``. Stated end times play no part.
    """
    snapshots = number_snapshots(f.ok_pulls(S.FEED_ALERTS, as_of))
    newest = snapshots.agg(F.max("idx").alias("newest"))
    seen = f.alert_flat(as_of).select(*ALERT_KEYS, "pull_id", "cause", "active_period_end").join(snapshots, "pull_id")
    # Consecutive snapshots keep the same distance to the row number; a key has one row a snapshot at most.
    run = F.col("idx") - F.row_number().over(Window.partitionBy(*ALERT_KEYS).orderBy("idx"))
    runs = (
        seen.withColumn("run", run)
        .groupBy(*ALERT_KEYS, "run")
        .agg(F.min("pulled_at").alias("first_seen"), F.max("pulled_at").alias("last_seen"), F.max("idx").alias("last_idx"), *further)
        .crossJoin(F.broadcast(newest))
        .withColumn("open", F.col("last_idx") == F.col("newest"))
    )
    end = F.col("last_seen") + F.make_dt_interval(mins=F.lit(S.GRACE_MINUTES))
    return runs.withColumn("minutes", F.when(~F.col("open"), whole_minutes_between("first_seen", end))).drop("last_idx", "newest")


def alert_time_to_close(spark: SparkSession, landing_dir: str, as_of=None) -> DataFrame:
    """Per cause, how long alerts stayed in the feed: median and 90th percentile of closed presences."""
    f = Feeds(spark, landing_dir, alert_texts=False)
    runs = feed_presences(f, f.resolve(as_of, S.FEED_ALERTS), F.max_by("cause", "idx").alias("cause"))
    closed = runs.where("not open and cause is not null")
    return closed.groupBy(humanize_code("cause").alias("alert_cause")).agg(
        F.count("*").alias("closed_episodes"),
        F.percentile("minutes", 0.5).alias("median_minutes"),
        F.percentile("minutes", 0.9).alias("p90_minutes"),
    )


def published_entries(f: Feeds, as_of, texts: Sequence[str], by: Sequence[str], *further: Column) -> DataFrame:
    """Gated entries per service date, line and ``by``, as each line-day's latest pull published them.

    ``texts`` names the JSON keys that ``by`` and the ``further`` aggregates need. The feed is
    read once: entries are summed per pull first, then a day's few pulls are compared.
    """
    entries = only_pulls(f.table("gate_entries"), f.ok_pulls(S.FEED_GATE_ENTRIES, as_of), f.small)
    summed = (
        parse_gate_entries(entries, texts=texts)
        .where(F.col("route_or_line").isin(*S.RIDERSHIP_LINES) & F.col("service_date").isNotNull())
        .groupBy("service_date", F.col("route_or_line").alias("route_name"), "pulled_at", "pull_id", *by)
        .agg(F.sum(F.coalesce("gated_entries", F.lit(0.0))).alias("entries"), *further)
    )
    latest = F.max(F.struct("pulled_at", "pull_id")).over(Window.partitionBy("service_date", "route_name"))
    return summed.withColumn("latest", latest).where("pull_id = latest.pull_id").drop("latest")


def station_demand_profile(spark: SparkSession, landing_dir: str, as_of=None) -> DataFrame:
    """Mean gated entries per line, station, weekday and half-hour slot over all published days."""
    f = Feeds(spark, landing_dir)
    slot = ["stop_id", "time_period"]
    name = F.max("station_name").alias("station_name")
    slots = published_entries(f, f.resolve(as_of, S.FEED_GATE_ENTRIES), [*slot, "station_name"], slot, name)
    line_day = Window.partitionBy("service_date", "route_name")
    # One row of each line-day stands for the day, so that days can be added up.
    published = slots.withColumn("day", (F.row_number().over(line_day.orderBy(*slot)) == 1).cast("long"))
    weekday = F.date_format("service_date", "EEEE").alias("day_of_week")
    profile = published.groupBy("route_name", "stop_id", weekday, "time_period").agg(
        F.max("station_name").alias("station_name"), F.sum("entries").alias("total_entries"), F.sum("day").alias("day")
    )
    days = F.sum("day").over(Window.partitionBy("route_name", "day_of_week"))
    return profile.withColumn("days", days).select(
        "route_name", "stop_id", "day_of_week", "time_period", "station_name", "total_entries", "days",
        (F.col("total_entries") / F.col("days")).alias("avg_entries"),
    )


def weather_impact_by_bucket(
    spark: SparkSession,
    landing_dir: str,
    as_of=None,
    lines: Sequence[str] = ALL_LINES,
    temperature_width: float = 10.0,
    precipitation_edges: Sequence[float] = (0.0, 0.01, 2.5, 10.0),
) -> DataFrame:
    """Mean daily ridership per line and weather bucket, next to what the straight-line trends predict.

    Buckets and both trends over all line-days come from one pass with two grouping sets.
    """
    t, p = F.col("avg_temperature_f"), F.col("total_precipitation_mm")
    wet = F.lit(float(precipitation_edges[0]))
    for edge in precipitation_edges[1:]:
        wet = F.when(p >= edge, F.lit(float(edge))).otherwise(wet)
    days = trailing_ridership(spark, landing_dir, as_of, lines).where("ridership is not null").select(
        "route_name", "ridership", t, p,
        (F.floor(t / temperature_width) * F.lit(float(temperature_width))).cast("double").alias("temperature_from"),
        F.when(p.isNotNull(), wet).alias("precipitation_from"),
    )
    buckets = ["route_name", "temperature_from", "precipitation_from"]
    grouped = days.groupingSets([[F.col(b) for b in buckets], []], *buckets).agg(
        F.grouping_id().alias("level"),
        F.count("*").alias("line_days"),
        F.avg("ridership").alias("avg_ridership"),
        F.avg(t).alias("t"),
        F.avg(p).alias("p"),
        *[F.regr_slope("ridership", x).alias(f"{n}_slope") for n, x in (("t", t), ("p", p))],
        *[F.regr_intercept("ridership", x).alias(f"{n}_intercept") for n, x in (("t", t), ("p", p))],
    )

    def fitted(n: str):
        # The grand total's trend, carried to every bucket: there are few of them.
        def overall(c: str):
            return F.max(F.when(F.col("level") > 0, F.col(c))).over(Window.partitionBy())

        return overall(f"{n}_intercept") + overall(f"{n}_slope") * F.col(n)

    return (
        grouped.withColumn("temperature_fitted", fitted("t"))
        .withColumn("precipitation_fitted", fitted("p"))
        .where("level = 0 and temperature_from is not null and precipitation_from is not null")
        .select(*buckets, "line_days", "avg_ridership", "temperature_fitted", "precipitation_fitted")
    )


def alert_rider_exposure(spark: SparkSession, landing_dir: str, as_of=None) -> DataFrame:
    """Riders who entered an alert's line in the half-hours during which it was in force, also in part.

    An open alert runs to ``as_of``. Times are New York wall-clock times, as the gates record
    them. An alert on several branches of a line reaches each rider once; one that met no
    half-hour with records is left out, as are records without a clock time.
    """
    f = Feeds(spark, landing_dir, alert_texts=False)
    as_of = f.resolve(as_of, S.FEED_ALERTS)
    begins = F.concat_ws(" ", "service_date", F.regexp_extract("time_period", CLOCK_TIME, 0)).cast("timestamp")
    slots = (
        published_entries(f, as_of, ["time_period"], ["time_period"])
        .where(F.col("time_period").rlike(CLOCK_TIME))
        .groupBy("route_name", begins.alias("begins"))
        .agg(F.sum("entries").alias("entries"))
    )
    start = F.from_utc_timestamp("alert_start_ts", S.LOCAL_ZONE)
    end = F.from_utc_timestamp(F.coalesce("alert_end_ts", instant(as_of)), S.LOCAL_ZONE)
    in_force = (
        f.alert_silver(as_of)
        .select("alert_id", route_line("route_id").alias("route_name"), start.alias("start"), end.alias("end"))
        .where("route_name IS NOT NULL AND start <= end")
        # A half-hour that began this much earlier still reaches into the alert.
        .withColumn("start", F.col("start") - F.make_dt_interval(mins=F.lit(SLOT_MINUTES)))
    )
    spans = merge_overlaps(in_force, ["alert_id", "route_name"], "start", "end", apart=lambda start, reach: start >= reach)
    return (
        totals_within(slots, spans, "route_name", "begins", "entries", "start", "end")
        .groupBy("alert_id", "route_name")
        .agg(F.sum("total").alias("riders"), F.sum("number").alias("half_hours"))
        .where("half_hours > 0")
    )


def array_median(values: Column) -> Column:
    """The exact median of a short array without NULLs; NULL for an empty one."""
    ordered, n = F.sort_array(values), F.size(values)
    middle = [F.get(ordered, F.floor((n - odd) / 2).cast("int")) for odd in (1, 0)]
    return (middle[0] + middle[1]) / 2


def unusual_days(facts: DataFrame, factor: float) -> DataFrame:
    """Line-days of ``facts`` whose ridership is further from the usual than ``factor`` times the usual distance.

    The usual is the median of the same weekday in the weeks around, the day itself left out;
    days with fewer than ``LEAST_COMPARED`` such neighbours are not judged.
    """
    day = F.unix_date("service_date")
    same_weekday = Window.partitionBy("route_name", F.weekday("service_date")).orderBy(day)
    reach = 7 * WEEKS_AROUND
    around = [F.collect_list("ridership").over(same_weekday.rangeBetween(*days)) for days in ((-reach, -1), (1, reach))]
    return (
        facts.withColumn("around", F.concat(*around))
        .where(F.size("around") >= LEAST_COMPARED)
        .withColumn("expected", array_median(F.col("around")))
        .withColumn("spread", array_median(F.transform("around", lambda x: F.abs(x - F.col("expected")))))
        .where(F.abs(F.col("ridership") - F.col("expected")) > F.lit(float(factor)) * F.col("spread"))
        .drop("around")
    )


def unusual_ridership_days(spark: SparkSession, landing_dir: str, as_of=None, factor: float = 4.5) -> DataFrame:
    """Days on which a line carried far more or fewer riders than usual, with that day's alerts and weather."""
    f = Feeds(spark, landing_dir, alert_texts=False)
    return unusual_days(f.facts(f.resolve(as_of, S.FEED_ALERTS)), factor).select(
        "service_date", "route_name", "ridership", "expected", "spread",
        "line_alert_count", "avg_temperature_f", "total_precipitation_mm",
    )
