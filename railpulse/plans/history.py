"""Alert and ridership history across snapshots.

* Presence episodes and a lifecycle change log per alert and route.
* Headline KPIs as they stood at every snapshot, without rebuilding silver
  once per snapshot: each appearance contributes at its own snapshot, and
  each gap after a run contributes over a range of snapshots, found by a
  sweep (+1/-1 per range, running sum over the snapshot number).
* The start date each gate-entry pull should request.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions.timestamps import local_date, local_midnight
from railpulse.operators.runs import any_changed, presence_runs, with_previous
from railpulse.operators.timeline import number_snapshots, rank_at_or_before, snapshot_buckets
from railpulse.plans.clock import from_micros
from railpulse.settings import BROADCAST_ROW_LIMIT, GRACE_MINUTES, LOCAL_ZONE, RIDERSHIP_LINES, SENTINEL_LOCAL_DATE, routes_for_lines
from railpulse.sources.alerts import ALERT_KEYS

TRACKED_VALUES = (
    "active_period_start", "active_period_end", "duration_certainty", "header", "description",
    "cause", "effect", "severity", "created_at", "updated_at",
)
LONG_TEXTS = ("header", "description")
# The values of an alert that decide whether it counts as active or upcoming.
COUNTED_VALUES = ("active_period_start", "active_period_end", "created_at", "ingestion_timestamp")


class _Snapshots:
    """The numbered successful pulls (one row per pull, bounded by the schedule), size-checked once."""

    def __init__(self, pulls: DataFrame):
        self.indexed = number_snapshots(pulls)
        self.small = self.indexed.limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT

    def side(self, *cols: str) -> DataFrame:
        """Columns of the numbered pulls, marked for broadcast when the check passed."""
        df = self.indexed.select(*cols) if cols else self.indexed
        return F.broadcast(df) if self.small else df


def _presence(flat: DataFrame, snaps: _Snapshots) -> DataFrame:
    """Flattened alert rows with the number of their snapshot (``idx``)."""
    return flat.join(snaps.side("pull_id", "idx"), "pull_id")


def alert_presence_episodes(flat: DataFrame, pulls: DataFrame) -> DataFrame:
    """Maximal runs of consecutive successful snapshots holding each (alert, route).

    ``pulls`` are the successful alert pulls in scope; failed pulls are not
    among them, so they neither break nor extend a run.
    """
    keys = list(ALERT_KEYS)
    snaps = _Snapshots(pulls)
    pres = _presence(flat, snaps).select(*keys, "idx")
    runs = presence_runs(pres, keys)
    last = snaps.indexed.agg(F.max("idx").alias("_last"))
    at = snaps.side("idx", "pulled_at")
    return (
        runs.join(at.withColumnRenamed("idx", "start_idx").withColumnRenamed("pulled_at", "first_seen"), "start_idx")
        .join(at.withColumnRenamed("idx", "end_idx").withColumnRenamed("pulled_at", "last_seen"), "end_idx")
        .crossJoin(F.broadcast(last))
        .select(
            *keys,
            "episode",
            "first_seen",
            "last_seen",
            (F.col("end_idx") - F.col("start_idx") + 1).cast("bigint").alias("pulls"),
            (F.col("end_idx") == F.col("_last")).alias("open"),
        )
    )


def alert_lifecycle_events(flat: DataFrame, pulls: DataFrame) -> DataFrame:
    """Open, update, close and reopen events per (alert, route) across successful snapshots."""
    keys = list(ALERT_KEYS)
    snaps = _Snapshots(pulls)
    # Digests stand for the long texts, which need not travel to be compared.
    compared = [F.md5(c).alias(c) if c in LONG_TEXTS else F.col(c) for c in TRACKED_VALUES]
    pres = _presence(flat, snaps).select(*keys, "idx", *compared)
    runs = presence_runs(pres.select(*keys, "idx"), keys)
    last = snaps.indexed.agg(F.max("idx").alias("_last"))
    opens = runs.select(
        *keys, F.col("start_idx").alias("idx"),
        F.when(F.col("episode") == 1, F.lit("open")).otherwise(F.lit("reopen")).alias("event"),
    )
    closes = (
        runs.crossJoin(F.broadcast(last))
        .filter(F.col("end_idx") < F.col("_last"))
        .select(*keys, (F.col("end_idx") + 1).alias("idx"), F.lit("close").alias("event"))
    )
    updates = (
        with_previous(pres, keys, TRACKED_VALUES)
        .filter(any_changed(TRACKED_VALUES))
        .select(*keys, "idx", F.lit("update").alias("event"))
    )
    events = opens.unionByName(closes).unionByName(updates)
    return events.join(snaps.side(), "idx").select(*keys, "pull_id", "pulled_at", "event")


def _repaired_start(zone: str):
    start = F.col("active_period_start")
    placeholder = start.isNull() | (local_date(start, zone) == F.lit(SENTINEL_LOCAL_DATE).cast("date"))
    return F.when(~placeholder, start).otherwise(local_midnight(local_date("created_at", zone), zone))


def _explicit_end(zone: str):
    end = F.col("active_period_end")
    placeholder = end.isNull() | (local_date(end, zone) == F.lit(SENTINEL_LOCAL_DATE).cast("date"))
    return F.when(~placeholder, end)


def kpi_history(
    flat: DataFrame,
    pulls: DataFrame,
    lines: Sequence[str] = RIDERSHIP_LINES,
    zone: str = LOCAL_ZONE,
    grace_minutes: int = GRACE_MINUTES,
) -> DataFrame:
    """Active rows, upcoming rows and routes with an active row, at every successful snapshot.

    Equals the headline KPIs computed with ``as_of`` set to each snapshot's
    pull time. At snapshot i, a present (alert, route) is live: its end is the
    explicit one or open. Between a run's last snapshot e and the next run
    (or the end), its row is the one seen at e and its end is explicit or
    ``t_e`` plus the grace; the snapshots where that row is active or upcoming
    form one contiguous range, turned into +1/-1 events.
    """
    keys = list(ALERT_KEYS)
    routes = routes_for_lines(lines)
    snaps = _Snapshots(pulls)
    indexed = snaps.indexed
    span = indexed.agg(
        F.unix_micros(F.min("pulled_at")).alias("first"), F.unix_micros(F.max("pulled_at")).alias("last"), F.count("idx").alias("n")
    ).first()
    first_time, last_time, n = from_micros(span["first"]), from_micros(span["last"]), span["n"]
    scoped = flat.filter(F.col("route").isin(*routes)) if routes else flat.filter(F.lit(False))
    pres = _presence(scoped, snaps).select(
        *keys, "idx", F.col("ingestion_timestamp").alias("t"),
        _repaired_start(zone).alias("start_ts"), _explicit_end(zone).alias("end_ts"),
    )

    # Live contributions: each appearance at its own snapshot.
    live_active = (F.col("start_ts") <= F.col("t")) & (F.col("end_ts").isNull() | (F.col("end_ts") >= F.col("t")))
    live = pres.groupBy("route", "idx").agg(
        F.count_if(live_active).alias("live_active"),
        F.count_if(F.col("start_ts") > F.col("t")).alias("live_upcoming"),
    )

    # Gap contributions: from a run's end to the next run's start.
    runs = presence_runs(pres.select(*keys, "idx"), keys)
    nxt = runs.select(*keys, (F.col("episode") - 1).alias("episode"), F.col("start_idx").alias("next_start"))
    gaps = (
        runs.join(nxt, [*keys, "episode"], "left")
        .select(*keys, F.col("end_idx").alias("idx"), F.coalesce(F.col("next_start"), F.lit(n + 1)).alias("next_start"))
        .filter(F.col("idx") + 1 <= F.col("next_start") - 1)
        .join(pres, [*keys, "idx"])
        .filter(F.col("start_ts").isNotNull())
        .withColumn("end_eff", F.coalesce(F.col("end_ts"), F.col("t") + F.make_dt_interval(mins=F.lit(grace_minutes))))
        .withColumn("start_less_1us", F.col("start_ts") - F.expr("INTERVAL 1 MICROSECOND"))
    )
    buckets = snapshot_buckets(indexed)
    gaps = rank_at_or_before(gaps, "start_less_1us", "before_start", buckets, first_time, last_time, n)
    gaps = rank_at_or_before(gaps, "end_eff", "through_end", buckets, first_time, last_time, n)
    a_lo = F.greatest(F.col("idx") + 1, F.col("before_start") + 1)
    a_hi = F.least(F.col("next_start") - 1, F.col("through_end"))
    u_lo = F.col("idx") + 1
    u_hi = F.least(F.col("next_start") - 1, F.col("before_start"))
    ranges = gaps.select("route", a_lo.alias("a_lo"), a_hi.alias("a_hi"), u_lo.alias("u_lo"), u_hi.alias("u_hi"))

    def event(at, da, du, keep):
        return F.when(keep, F.struct(at.alias("idx"), F.lit(da).alias("da"), F.lit(du).alias("du")))

    has_active = F.col("a_lo") <= F.col("a_hi")
    has_upcoming = F.col("u_lo") <= F.col("u_hi")
    # All four range boundaries come from one pass; absent ranges give NULL events, dropped below.
    boundaries = F.array(
        event(F.col("a_lo"), 1, 0, has_active),
        event(F.col("a_hi") + 1, -1, 0, has_active),
        event(F.col("u_lo"), 0, 1, has_upcoming),
        event(F.col("u_hi") + 1, 0, -1, has_upcoming),
    )
    events = (
        ranges.select("route", F.explode(boundaries).alias("_e"))
        .filter(F.col("_e").isNotNull())
        .select("route", "_e.idx", "_e.da", "_e.du")
    )
    per_step = events.groupBy("route", "idx").agg(F.sum("da").alias("da"), F.sum("du").alias("du"))
    w = Window.partitionBy("route").orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    swept = per_step.select(
        "route", "idx", F.sum("da").over(w).alias("gap_active_at"), F.sum("du").over(w).alias("gap_upcoming_at")
    )
    # The running sums change only at event steps; carry the last value to every snapshot.
    # Every (snapshot, route) pair: the routes are a short fixed list of ids.
    grid = snaps.side("idx").crossJoin(F.broadcast(scoped.select("route").distinct()))
    carried = (
        grid.join(swept, ["route", "idx"], "left")
        .withColumn("gap_active", F.last("gap_active_at", ignorenulls=True).over(w))
        .withColumn("gap_upcoming", F.last("gap_upcoming_at", ignorenulls=True).over(w))
        .join(live, ["route", "idx"], "left")
        .select(
            "route", "idx",
            (F.coalesce("gap_active", F.lit(0)) + F.coalesce("live_active", F.lit(0))).alias("active"),
            (F.coalesce("gap_upcoming", F.lit(0)) + F.coalesce("live_upcoming", F.lit(0))).alias("upcoming"),
        )
    )
    per_pull = carried.groupBy("idx").agg(
        F.sum("active").cast("bigint").alias("active_alerts"),
        F.sum("upcoming").cast("bigint").alias("upcoming_alerts"),
        F.count_if(F.col("active") > 0).cast("bigint").alias("impacted_routes"),
    )
    zero = F.lit(0).cast("bigint")
    return indexed.join(per_pull, "idx", "left").select(
        "pull_id",
        "pulled_at",
        F.coalesce("active_alerts", zero).alias("active_alerts"),
        F.coalesce("upcoming_alerts", zero).alias("upcoming_alerts"),
        F.coalesce("impacted_routes", zero).alias("impacted_routes"),
    )


def late_data_lookback(by_pull: DataFrame, pulls: DataFrame, months: int = 2) -> DataFrame:
    """Start date each successful gate-entry pull should request.

    ``max_stored_date`` is the latest service date any earlier successful pull
    stored (bronze never deletes, so it is a running maximum); the request
    starts on the first of the month ``months`` before it, or on 1 January of
    the pull's UTC year when nothing is stored.
    """
    staged = by_pull.groupBy("pull_id").agg(F.max("service_date").alias("_max"))
    w = Window.orderBy("pulled_at", "pull_id").rowsBetween(Window.unboundedPreceding, -1)
    ordered = pulls.join(staged, "pull_id", "left").withColumn("max_stored_date", F.max("_max").over(w))
    since = F.coalesce(
        F.trunc(F.add_months("max_stored_date", -months), "month"),
        F.make_date(F.year("pulled_at"), F.lit(1), F.lit(1)),
    )
    return ordered.select("pull_id", "pulled_at", "max_stored_date", since.alias("since_date"))


def reread_months(by_pull: DataFrame, lookback: DataFrame) -> DataFrame:
    """Daily rows each pull delivers from its start date on, the part of its months that is loaded again."""
    since = lookback.select("pull_id", "since_date")
    return by_pull.join(since, "pull_id").where(F.col("service_date") >= F.col("since_date")).select(*by_pull.columns)
