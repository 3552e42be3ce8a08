"""Incremental refresh pieces: high water marks, reprocess selection and keyed upserts of alert tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.operators.keyed import upsert_by_key
from railpulse.sources.alerts import ALERT_KEYS

EPOCH_TEXT = "1970-01-01 00:00:00"


def high_water(target: DataFrame, column: str = "ingestion_timestamp") -> DataFrame:
    """One row, ``_hw``: the target's greatest ``column``, or 1970-01-01 00:00 UTC when empty."""
    return target.agg(F.coalesce(F.max(column), F.lit(EPOCH_TEXT).cast("timestamp")).alias("_hw"))


def rows_since_high_water(source: DataFrame, target: DataFrame, column: str = "ingestion_timestamp") -> DataFrame:
    """Source rows ingested at or after the target's latest ingestion (equality included).

    The mark is a one-row aggregate, broadcast to the scan.
    """
    mark = high_water(target, column)
    return source.crossJoin(F.broadcast(mark)).filter(F.col(column) >= F.col("_hw")).drop("_hw")


def open_alert_ids(silver: DataFrame) -> DataFrame:
    """Distinct alert ids with at least one open silver row (no end date), on any route."""
    return silver.filter(F.col("alert_end_date").isNull()).select("alert_id").distinct()


def select_reprocess_rows(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Bronze rows a silver refresh must recompute: new since the high water, or of an alert still open.

    The OR of two conditions is a left join to the distinct open ids with a
    marker, then one filter, so each bronze row appears once.
    """
    mark = high_water(silver)
    opened = open_alert_ids(silver).withColumn("_open", F.lit(True))
    flagged = bronze.crossJoin(F.broadcast(mark)).join(opened, "alert_id", "left")
    keep = (F.col("ingestion_timestamp") >= F.col("_hw")) | F.col("_open").isNotNull()
    return flagged.filter(keep).select(*bronze.columns)


def upsert_alerts(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply one alert stage to a bronze alert table by (alert_id, route)."""
    return upsert_by_key(target, updates, ALERT_KEYS)
