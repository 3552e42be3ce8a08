"""How long the alerts now in the feed will last."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpulse import settings as S
from railpulse.plans.clock import instant, max_instant
from railpulse.plans.insights import feed_presences
from railpulse.plans.jobs import Feeds
from railpulse.sources.alerts import ALERT_KEYS

TEST_DAYS = 182
# A group of past alerts speaks for itself from this many on.
LEAST_ALIKE = 10
# Past durations are kept as this many steps from the shortest to the longest.
STEPS = 100


def estimate_minutes(wanted: DataFrame, known: DataFrame) -> DataFrame:
    """``wanted`` with ``estimate``, learned from the durations (``minutes``) of ``known``.

    Both have ``edition`` (which known rows a wanted one may learn from), ``cause`` and
    ``stated``, the minutes to the end stated at first, or NULL; wanted ones have ``elapsed``,
    the minutes they have lasted already. A stated end that still lies ahead is taken at its
    word if such ends came closer to the truth in the past than the usual duration. All others
    get the middle duration of those past alerts that lasted longer than ``elapsed``: of the same
    cause, and likewise with or without a stated end, as far as there are enough of them.
    """
    has_end = F.col("stated").isNotNull()
    known = known.select("edition", has_end.alias("has_end"), F.coalesce("cause", F.lit("")).alias("alike"), "stated", "minutes")
    known = known.checkpoint()  # one slim row per past alert, read for every level
    found = wanted.withColumn("has_end", has_end).withColumn("alike", F.coalesce("cause", F.lit("")))
    steps = F.array(*[F.lit(i / STEPS) for i in range(STEPS + 1)])
    usual = []
    for level, least in ((["edition", "has_end", "alike"], LEAST_ALIKE), (["edition", "has_end"], LEAST_ALIKE), (["edition"], 1)):
        name = f"usual_{len(level)}"
        past = known.groupBy(*level).agg(F.percentile("minutes", steps).alias(name), F.count("*").alias("n"))
        found = found.join(past.where(F.col("n") >= least).drop("n"), level, "left")
        # Half of the longer ones lie on either side of the middle between `elapsed` and the end.
        shorter = F.size(F.filter(name, lambda m: m <= F.col("elapsed")))
        usual.append(F.get(name, F.floor((shorter + STEPS + 1) / 2).cast("int")))
    ends = known.where("has_end")
    middle = ends.groupBy("edition").agg(F.median("minutes").alias("middle"))
    missed = [F.avg(F.abs(F.col("minutes") - F.col(guess))) for guess in ("stated", "middle")]
    trust = ends.join(middle, "edition").groupBy("edition").agg((missed[0] <= missed[1]).alias("trusted"))
    by_word = F.when(F.coalesce("trusted", F.lit(True)) & (F.col("stated") > F.col("elapsed")), F.col("stated"))
    estimate = F.greatest(F.coalesce(by_word, *usual, F.lit(float(S.GRACE_MINUTES))), F.col("elapsed"))
    return found.join(trust, "edition", "left").select(*wanted.columns, estimate.alias("estimate"))


def alert_duration_forecast(spark: SparkSession, landing_dir: str, as_of=None) -> DataFrame:
    """Minutes that each alert now in the feed will have lasted when it closes, with a test.

    ``minutes`` is NULL for alerts still open. Those that appeared in the latest half-year and
    closed since are the test: their estimates know only what the feed held before it, and how
    the alert looked when it appeared.
    """
    f = Feeds(spark, landing_dir, alert_texts=False)
    as_of = f.resolve(as_of, S.FEED_ALERTS)
    cut = as_of and as_of - dt.timedelta(days=TEST_DAYS)
    first = F.min_by(F.struct("cause", "active_period_end"), "idx").alias("first")
    runs = feed_presences(f, as_of, first)
    end, seen = F.unix_micros("first.active_period_end"), F.unix_micros("first_seen")
    runs = runs.select(
        *ALERT_KEYS,
        F.row_number().over(Window.partitionBy(*ALERT_KEYS).orderBy("first_seen")).alias("episode"),
        "first_seen", "last_seen", "open", "minutes", "first.cause",
        F.when(end > seen, (end - seen) / 60e6).alias("stated"),
        F.when(F.col("open"), F.ceil((F.unix_micros(instant(as_of)) - seen) / 60e6)).otherwise(0).cast("double").alias("elapsed"),
    ).checkpoint()  # one row per run, read as past and as question
    closed = runs.where("NOT open")
    # Closed by then: a later snapshot before the cut no longer held the alert.
    closed_by_cut = F.col("last_seen") < instant(cut and max_instant(f.ok_pulls(S.FEED_ALERTS, cut), "pulled_at"))
    editions = F.array_compact(F.array(F.lit("now"), F.when(closed_by_cut, F.lit("test"))))
    known = closed.withColumn("edition", F.explode(editions))
    wanted = runs.where(F.col("open") | (F.col("first_seen") > instant(cut)))
    wanted = wanted.withColumn("edition", F.when(F.col("open"), F.lit("now")).otherwise(F.lit("test")))
    return estimate_minutes(wanted, known).select(*ALERT_KEYS, "episode", "first_seen", "minutes", "estimate")
