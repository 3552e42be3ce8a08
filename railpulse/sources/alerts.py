"""Service-alert feed: landed snapshot entries → typed alert rows.

Each successful alert pull is a complete snapshot of the live feed. An entry
is one alert object; it gives one row per qualifying route it informs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railpulse.functions.timestamps import parse_iso_instant
from railpulse.operators.keyed import first_per_key, latest_per_key
from railpulse.settings import EXCLUDED_EFFECTS, RAPID_TRANSIT_ROUTES, SOURCE_ALERTS
from railpulse.sources.landing import only_pulls

# Stage (and bronze) alert schema, fixed so a load never infers types.
STAGE_ALERTS_SCHEMA = T.StructType(
    [
        T.StructField("alert_id", T.StringType()),
        T.StructField("route", T.StringType()),
        T.StructField("active_period_start", T.TimestampType()),
        T.StructField("active_period_end", T.TimestampType()),
        T.StructField("duration_certainty", T.StringType()),
        T.StructField("header", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("cause", T.StringType()),
        T.StructField("effect", T.StringType()),
        T.StructField("severity", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("ingestion_source", T.StringType()),
        T.StructField("ingestion_timestamp", T.TimestampType()),
    ]
)
ALERT_KEYS = ("alert_id", "route")
STAGE_ALERT_COLUMNS = tuple(f.name for f in STAGE_ALERTS_SCHEMA.fields)


def _qualifying_entries(
    snapshots: DataFrame, pulls: DataFrame, routes: Sequence[str], excluded_effects: Sequence[str], small_pulls: bool
) -> DataFrame:
    """One untyped row per entry of the given pulls and qualifying route that it informs, repeated entries included.

    An entry lists a route once for each of its stops. It is copied once a route, so that
    picking an entry per key does not sort its texts once a stop.
    """
    effect = F.col("attributes.effect")
    entries = only_pulls(snapshots, pulls, small_pulls).filter(effect.isNull() | ~effect.isin(*excluded_effects))
    exploded = entries.select(
        "pull_id", "pulled_at", "page_no", "pos", "id", "attributes",
        F.explode(F.array_distinct("attributes.informed_entity.route")).alias("route"),
    ).filter(F.col("route").isin(*routes))
    return exploded.select(
        "pull_id",
        F.col("id").alias("alert_id"),
        "route",
        "page_no", "pos",
        F.get(F.col("attributes.active_period"), 0).alias("period"),
        F.col("attributes.duration_certainty").alias("duration_certainty"),
        F.col("attributes.header").alias("header"),
        F.col("attributes.description").alias("description"),
        F.col("attributes.cause").alias("cause"),
        F.col("attributes.effect").alias("effect"),
        F.col("attributes.severity").alias("severity"),
        F.col("attributes.created_at").alias("created_text"),
        F.col("attributes.updated_at").alias("updated_text"),
        "pulled_at",
    )


def _typed(entries: DataFrame, *keep: str) -> DataFrame:
    return entries.select(
        *keep,
        "pull_id",
        "alert_id",
        "route",
        parse_iso_instant(F.col("period.start")).alias("active_period_start"),
        parse_iso_instant(F.col("period.end")).alias("active_period_end"),
        "duration_certainty",
        "header",
        "description",
        "cause",
        "effect",
        F.col("severity").cast("bigint").alias("severity"),
        parse_iso_instant("created_text").alias("created_at"),
        parse_iso_instant("updated_text").alias("updated_at"),
        F.lit(SOURCE_ALERTS).alias("ingestion_source"),
        F.col("pulled_at").alias("ingestion_timestamp"),
    )


def flatten_alerts(
    snapshots: DataFrame,
    pulls: DataFrame,
    routes: Sequence[str] = RAPID_TRANSIT_ROUTES,
    excluded_effects: Sequence[str] = EXCLUDED_EFFECTS,
    small_pulls: bool = False,
    values: Sequence[str] = STAGE_ALERT_COLUMNS[2:],
) -> DataFrame:
    """One typed row per (pull, alert, qualifying route) for the given (successful) pulls.

    Repeats — an id listed twice, a pull landed twice — keep the first in page
    and position order. Period bounds come from the first active period only.
    Nearly every row is kept, so all are typed and cut to ``values`` before the
    first is picked, which sorts whole rows.
    """
    entries = _qualifying_entries(snapshots, pulls, routes, excluded_effects, small_pulls)
    keys, order = ["pull_id", *ALERT_KEYS], ["page_no", "pos"]
    return first_per_key(_typed(entries, *order).select(*keys, *values, *order), keys, order).drop(*order)


def latest_alerts(
    snapshots: DataFrame,
    pulls: DataFrame,
    routes: Sequence[str] = RAPID_TRANSIT_ROUTES,
    excluded_effects: Sequence[str] = EXCLUDED_EFFECTS,
    small_pulls: bool = False,
) -> DataFrame:
    """Bronze alerts: of the rows of :func:`flatten_alerts`, each alert and route's from its newest pull.

    An alert stays in the feed for many snapshots. One aggregate picks its newest entry
    before anything is shuffled or parsed, so its earlier appearances go nowhere.
    """
    entries = _qualifying_entries(snapshots, pulls, routes, excluded_effects, small_pulls)
    order = ["pulled_at", "pull_id", *[-F.col(c) for c in ("page_no", "pos")]]
    return _typed(latest_per_key(entries, ALERT_KEYS, order)).select(*STAGE_ALERT_COLUMNS)


def stage_rows(flat: DataFrame) -> DataFrame:
    """Flattened rows of one pull as a stage table: drop ``pull_id`` and apply the fixed schema."""
    return flat.select(*STAGE_ALERT_COLUMNS).to(STAGE_ALERTS_SCHEMA)


def parse_feed_timestamps(snapshots: DataFrame) -> DataFrame:
    """Parsed instants of every landed alert entry, whatever its pull's status.

    Rows landed twice are identical, so one row is kept per (pull, page, position).
    """
    entries = snapshots.select(
        "pull_id", "page_no", "pos", "id",
        F.col("attributes.created_at").alias("c"),
        F.col("attributes.updated_at").alias("u"),
        F.get(F.col("attributes.active_period"), 0).alias("p"),
    ).dropDuplicates(["pull_id", "page_no", "pos"])
    return entries.select(
        "pull_id", "page_no", "pos",
        F.col("id").alias("alert_id"),
        parse_iso_instant("c").alias("created_at"),
        parse_iso_instant("u").alias("updated_at"),
        parse_iso_instant(F.col("p.start")).alias("period_start"),
        parse_iso_instant(F.col("p.end")).alias("period_end"),
    )
