"""Entry points: each reads a landing directory and returns one result DataFrame.

Every function takes ``(spark, landing_dir)`` plus keyword parameters with
defaults. Instant parameters default to the newest successful pull of the
relevant feed, and are resolved once on the driver as one value.

The stage, bronze, silver and gold functions store their table and return it as
stored. ``store`` is the folder of the stored tables; calls that name the same one
build on each other, and without it a call starts from a new, empty one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse import settings as S
from railpulse.plans import layers
from railpulse.plans.clock import from_micros, instant, to_utc
from railpulse.plans.refresh import NEWEST, RefreshPass, store_silver, store_silver_alerts
from railpulse.plans.tables import LayerTables
from railpulse.session import prepare
from railpulse.sources import alerts as alert_feed
from railpulse.sources import landing as L
from railpulse.sources import ridership as ridership_feed
from railpulse.sources import routes as route_feed
from railpulse.sources import weather as weather_feed

DEFAULT_PREV_AS_OF = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)


class Feeds:
    """One landing directory and the pull sets the layers are built from.

    Without ``alert_texts`` alert headers and descriptions are NULL and never read:
    counts and durations do not need the bulk of the alert feed.
    """

    def __init__(self, spark: SparkSession, landing_dir: str, alert_texts: bool = True):
        self.spark = prepare(spark)
        self.alert_texts = alert_texts
        self.landing = L.Landing(spark, landing_dir)
        self._newest: dict[str, tuple[dt.datetime, int]] | None = None

    def newest_pulls(self) -> dict[str, tuple[dt.datetime, int]]:
        """Per feed, the newest successful pull's time and id, read once in one aggregate."""
        if self._newest is None:
            rows = (
                self.landing.pulls.filter(L.is_successful())
                .groupBy("feed")
                .agg(
                    F.unix_micros(F.max("pulled_at")).alias("t"),
                    F.max_by("pull_id", F.struct("pulled_at", "pull_id")).alias("id"),
                )
                .collect()
            )
            self._newest = {r["feed"]: (from_micros(r["t"]), r["id"]) for r in rows}
        return self._newest

    @property
    def small(self) -> bool:
        """The pull log fits the broadcast limit, so pull subsets join by broadcast."""
        return self.landing.pull_log_is_small

    def table(self, name: str) -> DataFrame:
        rows = self.landing.table(name)
        if name == "alert_snapshots" and not self.alert_texts:
            slim = F.struct(
                *[
                    (F.lit(None).cast("string") if name in ("header", "description") else F.col("attributes")[name]).alias(name)
                    for name in rows.schema["attributes"].dataType.names
                ]
            )
            return rows.withColumn("attributes", slim)
        return rows

    def ok_pulls(self, feed: str, as_of=None) -> DataFrame:
        pulls = L.successful_pulls(self.landing.pulls, feed)
        if as_of is not None:
            pulls = pulls.filter(F.col("pulled_at") <= instant(as_of))
        return pulls

    def default_as_of(self, feed: str) -> dt.datetime | None:
        """When the feed's newest successful pull was made; for an empty ``feed``, that of any feed."""
        times = [at for name, (at, _) in self.newest_pulls().items() if feed in ("", name)]
        return max(times, default=None)

    def resolve(self, as_of, feed: str = S.FEED_ALERTS) -> dt.datetime | None:
        return to_utc(as_of) if as_of is not None else self.default_as_of(feed)

    # -------------------------------------------------------- alerts
    def alert_flat(
        self, as_of=None, pulls: DataFrame | None = None, values: Sequence[str] = alert_feed.STAGE_ALERT_COLUMNS[2:]
    ) -> DataFrame:
        pulls = self.ok_pulls(S.FEED_ALERTS, as_of) if pulls is None else pulls
        return alert_feed.flatten_alerts(self.table("alert_snapshots"), pulls, small_pulls=self.small, values=values)

    def alert_stage_pull(self, as_of) -> int | None:
        newest_at, newest_id = self.newest_pulls().get(S.FEED_ALERTS, (None, None))
        if newest_at is None or to_utc(as_of) >= newest_at:
            return newest_id
        return L.pull_at_or_before(self.ok_pulls(S.FEED_ALERTS), instant(as_of))

    def rows_of_pull(self, table: str, pull_id) -> DataFrame:
        """Landed rows of one pull; the equality reaches the Parquet scan as a pushed filter."""
        return self.table(table).filter(F.col("pull_id") == F.lit(pull_id))

    def alert_stage(self, as_of) -> DataFrame:
        pull_id = self.alert_stage_pull(as_of)
        pulls = self.ok_pulls(S.FEED_ALERTS).filter(F.col("pull_id") == F.lit(pull_id))
        flat = alert_feed.flatten_alerts(self.rows_of_pull("alert_snapshots", pull_id), pulls, small_pulls=self.small)
        return alert_feed.stage_rows(flat)

    def alert_bronze(self, as_of=None, pulls: DataFrame | None = None) -> DataFrame:
        pulls = self.ok_pulls(S.FEED_ALERTS, as_of) if pulls is None else pulls
        return alert_feed.latest_alerts(self.table("alert_snapshots"), pulls, small_pulls=self.small)

    def alert_silver(self, as_of) -> DataFrame:
        return layers.silver_alerts(self.alert_bronze(as_of), self.alert_stage(as_of), as_of)

    # -------------------------------------------------------- routes
    def route_by_pull(self, as_of=None, pulls: DataFrame | None = None) -> DataFrame:
        pulls = self.ok_pulls(S.FEED_ROUTES, as_of) if pulls is None else pulls
        return route_feed.routes_by_pull(self.table("route_records"), pulls, small_pulls=self.small)

    def route_stage(self, as_of) -> DataFrame | None:
        """Routes of the newest successful pull at or before ``as_of``; None without one."""
        pull_id = L.pull_at_or_before(self.ok_pulls(S.FEED_ROUTES), instant(as_of))
        if pull_id is None:
            return None
        pulls = self.ok_pulls(S.FEED_ROUTES).filter(F.col("pull_id") == F.lit(pull_id))
        records = self.rows_of_pull("route_records", pull_id)
        return route_feed.stage_rows(route_feed.routes_by_pull(records, pulls, small_pulls=self.small))

    def route_silver(self, as_of) -> DataFrame:
        return layers.silver_routes(layers.bronze_routes(self.route_by_pull(as_of)))

    # -------------------------------------------------------- ridership
    def ridership_by_pull(self, as_of=None, pulls: DataFrame | None = None) -> DataFrame:
        pulls = self.ok_pulls(S.FEED_GATE_ENTRIES, as_of) if pulls is None else pulls
        return ridership_feed.daily_ridership_by_pull(self.table("gate_entries"), pulls, small_pulls=self.small)

    def ridership_stage(self, as_of) -> DataFrame | None:
        """Daily entries of the newest successful pull at or before ``as_of`` that landed rows; None without one."""
        landed = self.table("gate_entries").select("pull_id").distinct()
        candidates = self.ok_pulls(S.FEED_GATE_ENTRIES, as_of).join(landed, "pull_id", "left_semi")
        pull_id = L.pull_at_or_before(candidates, instant(as_of))
        if pull_id is None:
            return None
        pulls = self.ok_pulls(S.FEED_GATE_ENTRIES).filter(F.col("pull_id") == F.lit(pull_id))
        entries = self.rows_of_pull("gate_entries", pull_id)
        return ridership_feed.stage_rows(ridership_feed.daily_ridership_by_pull(entries, pulls, small_pulls=self.small))

    def ridership_silver(self, as_of) -> DataFrame:
        return layers.silver_ridership(layers.bronze_ridership(self.ridership_by_pull(as_of)))

    # -------------------------------------------------------- weather
    def weather_by_pull(self, as_of=None, pulls: DataFrame | None = None) -> DataFrame:
        pulls = self.ok_pulls(S.FEED_OBSERVATIONS, as_of) if pulls is None else pulls
        return weather_feed.daily_weather_by_pull(self.table("weather_observations"), pulls, small_pulls=self.small)

    def weather_stage(self, as_of, first_look: int = 8) -> DataFrame | None:
        """Daily weather of the newest successful pull at or before ``as_of`` that has any; None without one.

        The newest few pulls are read first and, if they are all without a usable report, ever more.
        """
        pulls = self.ok_pulls(S.FEED_OBSERVATIONS, as_of)
        looked, known = first_look, pulls.count()
        while known:
            newest = pulls.orderBy(F.desc("pulled_at"), F.desc("pull_id")).limit(looked)
            ids = [r[0] for r in newest.select("pull_id").collect()] if looked == first_look else None
            rows = self.table("weather_observations")
            rows = rows.where(F.col("pull_id").isin(ids)) if ids else rows
            by_pull = weather_feed.daily_weather_by_pull(rows, newest, self.small)
            pull_id = by_pull.agg(F.max_by("pull_id", F.struct("ingestion_timestamp", "pull_id"))).first()[0]
            if pull_id is not None:
                chosen = pulls.filter(F.col("pull_id") == F.lit(pull_id))
                rows = self.rows_of_pull("weather_observations", pull_id)
                return weather_feed.stage_rows(weather_feed.daily_weather_by_pull(rows, chosen, self.small))
            if looked >= known:
                break
            looked *= 16
        return None

    def weather_silver(self, as_of) -> DataFrame:
        return layers.silver_weather(layers.bronze_weather(self.weather_by_pull(as_of)))

    # -------------------------------------------------------- gold
    def gold_alerts(self, as_of) -> DataFrame:
        return layers.gold_rail_alerts(self.alert_silver(as_of), self.route_silver(as_of))

    def facts(self, as_of, station: str = S.HOME_STATION) -> DataFrame:
        return layers.line_day_facts(
            self.ridership_silver(as_of), self.alert_silver(as_of), self.weather_silver(as_of), as_of, station
        )


# ------------------------------------------------------------------ feeds and stages

def flatten_alerts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every successful alert pull flattened to one typed row per pull, alert and qualifying route."""
    f = Feeds(spark, landing_dir)
    return f.alert_flat()


def stage_alerts(spark: SparkSession, landing_dir: str, as_of=None, store: str | None = None) -> DataFrame:
    """The alert stage: flattened rows of the newest successful alert pull at or before ``as_of``."""
    f = Feeds(spark, landing_dir)
    return LayerTables(spark, store).replace("stage_alerts", f.alert_stage(f.resolve(as_of, S.FEED_ALERTS)))


def _stored_stage(spark: SparkSession, store: str | None, name: str, rows: DataFrame | None, schema) -> DataFrame:
    """Replace a stage table; without a usable pull it stays as it was."""
    tables = LayerTables(spark, store)
    stage = tables.read(name) if rows is None else tables.replace(name, rows)
    return spark.createDataFrame([], schema) if stage is None else stage


def stage_routes(spark: SparkSession, landing_dir: str, as_of=None, store: str | None = None) -> DataFrame:
    """The route stage: rapid-transit routes of the newest successful route pull at or before ``as_of``."""
    f = Feeds(spark, landing_dir)
    rows = f.route_stage(f.resolve(as_of, S.FEED_ROUTES))
    return _stored_stage(spark, store, "stage_routes", rows, route_feed.STAGE_ROUTES_SCHEMA)


def stage_ridership(spark: SparkSession, landing_dir: str, as_of=None, store: str | None = None) -> DataFrame:
    """Daily gated entries of the newest successful gate-entry pull at or before ``as_of`` that landed rows."""
    f = Feeds(spark, landing_dir)
    rows = f.ridership_stage(f.resolve(as_of, S.FEED_GATE_ENTRIES))
    return _stored_stage(spark, store, "stage_ridership", rows, ridership_feed.STAGE_RIDERSHIP_SCHEMA)


def stage_weather(spark: SparkSession, landing_dir: str, as_of=None, store: str | None = None) -> DataFrame:
    """Daily weather per station for the day asked by the newest usable weather pull at or before ``as_of``."""
    f = Feeds(spark, landing_dir)
    rows = f.weather_stage(f.resolve(as_of, S.FEED_OBSERVATIONS))
    return _stored_stage(spark, store, "stage_weather", rows, weather_feed.STAGE_WEATHER_SCHEMA)


def rejected_feed_pulls(spark: SparkSession, landing_dir: str, store: str | None = None) -> DataFrame:
    """Every pull whose rows must not be loaded, with the reason and the rows it landed anyway.

    Those rows are set apart in one table per feed, named ``quarantined_`` and the landed table.
    """
    f = Feeds(spark, landing_dir)
    tables = LayerTables(spark, store)
    apart = [tables.replace(f"quarantined_{name}", L.quarantined_rows(f.landing, name)) for name in L.FEED_TABLES]
    return L.count_quarantined(L.rejected_pulls(f.landing.pulls), apart)


def normalize_service_dates(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Calendar service date of every landed gate-entry feature, whatever its pull."""
    f = Feeds(spark, landing_dir)
    return ridership_feed.normalize_service_dates(f.table("gate_entries"))


def parse_feed_timestamps(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Parsed instants of every landed alert entry, whatever its pull."""
    f = Feeds(spark, landing_dir)
    return alert_feed.parse_feed_timestamps(f.table("alert_snapshots"))


def first_observation_per_hour(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Weather observations of successful pulls thinned to each station-hour's first report."""
    f = Feeds(spark, landing_dir)
    return weather_feed.first_observation_per_hour(f.table("weather_observations"), f.ok_pulls(S.FEED_OBSERVATIONS), f.small)


def daily_ridership_by_pull(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Backfill: the daily gated-entry rows every successful gate-entry pull would stage."""
    return Feeds(spark, landing_dir).ridership_by_pull()


def daily_weather_by_pull(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Backfill: the daily weather rows every successful weather pull would stage."""
    return Feeds(spark, landing_dir).weather_by_pull()


# ------------------------------------------------------------------ bronze

def bronze_alerts(spark: SparkSession, landing_dir: str, as_of=None, store: str | None = None) -> DataFrame:
    """Last staged version of every alert and route seen by successful pulls up to ``as_of``."""
    f = Feeds(spark, landing_dir)
    return LayerTables(spark, store).merge("bronze_alerts", f.alert_bronze(f.resolve(as_of, S.FEED_ALERTS)), newest=NEWEST)


def bronze_routes(spark: SparkSession, landing_dir: str, as_of=None, store: str | None = None) -> DataFrame:
    """Last staged version of each rapid-transit route up to ``as_of``."""
    f = Feeds(spark, landing_dir)
    staged = layers.bronze_routes(f.route_by_pull(f.resolve(as_of, S.FEED_ROUTES)))
    return LayerTables(spark, store).merge("bronze_routes", staged, newest=NEWEST)


def bronze_ridership(spark: SparkSession, landing_dir: str, as_of=None, store: str | None = None) -> DataFrame:
    """Latest daily gated-entry total per date and line across overlapping pulls up to ``as_of``."""
    f = Feeds(spark, landing_dir)
    staged = layers.bronze_ridership(f.ridership_by_pull(f.resolve(as_of, S.FEED_GATE_ENTRIES)))
    return LayerTables(spark, store).merge("bronze_ridership", staged, newest=NEWEST)


def bronze_weather(spark: SparkSession, landing_dir: str, as_of=None, store: str | None = None) -> DataFrame:
    """Latest daily weather row per date and station up to ``as_of``."""
    f = Feeds(spark, landing_dir)
    staged = layers.bronze_weather(f.weather_by_pull(f.resolve(as_of, S.FEED_OBSERVATIONS)))
    return LayerTables(spark, store).merge("bronze_weather", staged, newest=NEWEST)


def mark_live(spark: SparkSession, landing_dir: str, as_of=None) -> DataFrame:
    """Each bronze alert and route with whether it is still in the stage snapshot at ``as_of``."""
    f = Feeds(spark, landing_dir)
    as_of = f.resolve(as_of, S.FEED_ALERTS)
    marked = layers.mark_live(f.alert_bronze(as_of), f.alert_stage(as_of))
    return marked.select("alert_id", "route", "live", F.col("ingestion_timestamp").alias("last_seen"))


# ------------------------------------------------------------------ silver and gold

def silver_alerts(spark: SparkSession, landing_dir: str, as_of=None, store: str | None = None) -> DataFrame:
    """Cleaned alerts at ``as_of``: repaired starts, inferred ends, local dates, labels, durations."""
    f = Feeds(spark, landing_dir)
    as_of = f.resolve(as_of, S.FEED_ALERTS)
    return store_silver_alerts(LayerTables(spark, store), f.alert_bronze(as_of), f.alert_stage(as_of), as_of)


def silver_routes(spark: SparkSession, landing_dir: str, as_of=None, store: str | None = None) -> DataFrame:
    """Route dimension with readable names and rail-type labels."""
    f = Feeds(spark, landing_dir)
    bronze = layers.bronze_routes(f.route_by_pull(f.resolve(as_of, S.FEED_ROUTES)))
    return store_silver(LayerTables(spark, store), "routes", bronze)


def silver_ridership(spark: SparkSession, landing_dir: str, as_of=None, store: str | None = None) -> DataFrame:
    """Conformed daily ridership per date and line."""
    f = Feeds(spark, landing_dir)
    bronze = layers.bronze_ridership(f.ridership_by_pull(f.resolve(as_of, S.FEED_GATE_ENTRIES)))
    return store_silver(LayerTables(spark, store), "ridership", bronze)


def silver_weather(spark: SparkSession, landing_dir: str, as_of=None, store: str | None = None) -> DataFrame:
    """Conformed daily weather per date and station."""
    f = Feeds(spark, landing_dir)
    bronze = layers.bronze_weather(f.weather_by_pull(f.resolve(as_of, S.FEED_OBSERVATIONS)))
    return store_silver(LayerTables(spark, store), "weather", bronze)


def gold_rail_alerts(spark: SparkSession, landing_dir: str, as_of=None, store: str | None = None) -> DataFrame:
    """Alerts enriched with their route's attributes, stored and published as the view ``gold_rail_alerts``."""
    f = Feeds(spark, landing_dir)
    return LayerTables(spark, store).publish("gold_rail_alerts", f.gold_alerts(f.resolve(as_of, S.FEED_ALERTS)))


def line_day_facts(
    spark: SparkSession, landing_dir: str, as_of=None, station: str = S.HOME_STATION, store: str | None = None
) -> DataFrame:
    """Per line and service day: riders, distinct alerts in force and the home station's weather.

    Stored by service month and published as the view ``line_day_facts``.
    """
    f = Feeds(spark, landing_dir, alert_texts=False)
    return LayerTables(spark, store).publish("line_day_facts", f.facts(f.resolve(as_of, S.FEED_ALERTS), station))


def line_alert_counts(spark: SparkSession, landing_dir: str, as_of=None) -> DataFrame:
    """Distinct alerts in force per line and service day."""
    f = Feeds(spark, landing_dir, alert_texts=False)
    as_of = f.resolve(as_of, S.FEED_ALERTS)
    return layers.line_alert_counts(f.ridership_silver(as_of), f.alert_silver(as_of), as_of)


def join_active_intervals(spark: SparkSession, landing_dir: str, as_of=None) -> DataFrame:
    """Each line-day of ridership paired with every alert in force on that line that day."""
    f = Feeds(spark, landing_dir, alert_texts=False)
    as_of = f.resolve(as_of, S.FEED_ALERTS)
    return layers.join_active_intervals(f.ridership_silver(as_of), f.alert_silver(as_of), as_of)


# ------------------------------------------------------------------ incremental refresh pieces

def rows_since_high_water(spark: SparkSession, landing_dir: str, prev_as_of=DEFAULT_PREV_AS_OF, as_of=None) -> DataFrame:
    """Bronze alert rows at ``as_of`` ingested at or after the high water of silver at ``prev_as_of``."""
    from railpulse.plans import incremental

    f = Feeds(spark, landing_dir)
    as_of = f.resolve(as_of, S.FEED_ALERTS)
    return incremental.rows_since_high_water(f.alert_bronze(as_of), f.alert_silver(to_utc(prev_as_of)))


def select_reprocess_rows(spark: SparkSession, landing_dir: str, prev_as_of=DEFAULT_PREV_AS_OF, as_of=None) -> DataFrame:
    """Bronze alert rows a silver refresh from ``prev_as_of`` to ``as_of`` must recompute."""
    from railpulse.plans import incremental

    f = Feeds(spark, landing_dir)
    as_of = f.resolve(as_of, S.FEED_ALERTS)
    return incremental.select_reprocess_rows(f.alert_bronze(as_of), f.alert_silver(to_utc(prev_as_of)))


def upsert_by_key(spark: SparkSession, landing_dir: str, prev_as_of=DEFAULT_PREV_AS_OF, as_of=None) -> DataFrame:
    """Bronze alerts at ``prev_as_of`` with the stage at ``as_of`` applied by key (validated first)."""
    from railpulse.plans import incremental

    f = Feeds(spark, landing_dir)
    as_of = f.resolve(as_of, S.FEED_ALERTS)
    return incremental.upsert_alerts(f.alert_bronze(to_utc(prev_as_of)), f.alert_stage(as_of))


def sync_columns(spark: SparkSession, landing_dir: str, prev_as_of=DEFAULT_PREV_AS_OF, as_of=None) -> DataFrame:
    """Stored bronze alerts at ``prev_as_of`` brought to the layout of the live-marked rows at ``as_of``.

    Shows the merge rule on a real layout change: a column the incoming layout
    adds (``live``) appears as a typed NULL, columns it lacks are dropped, and
    changed types are cast.
    """
    from railpulse.operators.keyed import sync_columns as sync

    f = Feeds(spark, landing_dir)
    as_of = f.resolve(as_of, S.FEED_ALERTS)
    stored = f.alert_bronze(to_utc(prev_as_of))
    incoming = layers.mark_live(f.alert_bronze(as_of), f.alert_stage(as_of))
    return sync(stored, incoming.schema)


# ------------------------------------------------------------------ history

def alert_presence_episodes(spark: SparkSession, landing_dir: str, as_of=None) -> DataFrame:
    """Maximal runs of consecutive successful snapshots in which each alert and route was present."""
    from railpulse.plans import history

    f = Feeds(spark, landing_dir)
    as_of = f.resolve(as_of, S.FEED_ALERTS)
    return history.alert_presence_episodes(f.alert_flat(as_of), f.ok_pulls(S.FEED_ALERTS, as_of))


def alert_lifecycle_events(spark: SparkSession, landing_dir: str, as_of=None) -> DataFrame:
    """When each alert and route opened, changed, closed and reopened across snapshots."""
    from railpulse.plans import history

    f = Feeds(spark, landing_dir)
    as_of = f.resolve(as_of, S.FEED_ALERTS)
    return history.alert_lifecycle_events(f.alert_flat(as_of), f.ok_pulls(S.FEED_ALERTS, as_of))


def kpi_history(spark: SparkSession, landing_dir: str, lines: Sequence[str] = S.RIDERSHIP_LINES) -> DataFrame:
    """Headline alert counts as they stood at every successful alert snapshot."""
    from railpulse.plans import history

    f = Feeds(spark, landing_dir)
    flat = f.alert_flat(values=history.COUNTED_VALUES)
    return history.kpi_history(flat, f.ok_pulls(S.FEED_ALERTS), lines)


def late_data_lookback(spark: SparkSession, landing_dir: str, store: str | None = None) -> DataFrame:
    """Start date each successful gate-entry pull should request; its months from there on are merged into bronze."""
    from railpulse.plans import history

    f = Feeds(spark, landing_dir)
    by_pull = f.ridership_by_pull().checkpoint()  # daily rows, read for the dates and for the months
    since = history.late_data_lookback(by_pull, f.ok_pulls(S.FEED_GATE_ENTRIES))
    reread = layers.bronze_ridership(history.reread_months(by_pull, since))
    LayerTables(spark, store).merge("bronze_ridership", reread, newest=NEWEST)
    return since


# ------------------------------------------------------------------ refresh

def refresh_layers(
    spark: SparkSession, landing_dir: str, as_of=None, station: str = S.HOME_STATION, store: str | None = None
) -> DataFrame:
    """One pass from landed feeds to gold at ``as_of``; returns the stored line-day facts."""
    f = Feeds(spark, landing_dir)
    return RefreshPass(f, LayerTables(spark, store), f.resolve(as_of, S.FEED_ALERTS), station).run()
