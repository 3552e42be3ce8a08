"""The stored layers: partitioned Parquet tables in folders under one root.

Any Spark job can read them as they are. A merge rewrites only the partitions in which
a row really changed, by Spark's dynamic partition overwrite, which puts the new files
in place when the whole write has succeeded. There is one writer at a time; merges are
keyed, so a pass that stopped halfway is made good by running it again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.operators.keyed import first_per_key, sync_columns, upsert_by_key, validate_update_keys, with_checked_keys
from railpulse.session import checkpoint_root

PART = "part"
# Alerts are spread by id, daily tables by month, so that one refresh touches few partitions.
_BY_ALERT, _WHOLE = "pmod(hash(alert_id), 16)", "0"
PARTITIONED_BY = {
    "bronze_alerts": _BY_ALERT,
    "silver_alerts": _BY_ALERT,
    "gold_rail_alerts": _BY_ALERT,
    "bronze_routes": _WHOLE,
    "silver_routes": _WHOLE,
    "bronze_ridership": "trunc(service_date, 'month')",
    "silver_ridership": "trunc(service_date, 'month')",
    "bronze_weather": "trunc(observation_date, 'month')",
    "silver_weather": "trunc(observation_date, 'month')",
    "line_day_facts": "trunc(service_date, 'month')",
    "hourly_weather": "to_date(hour_start)",
    "daily_weather": "trunc(observation_date, 'month')",
    "arrivals": "batch_id",
    "weather_pulls": "batch_id",
}
KEYS = {
    "bronze_alerts": ("alert_id", "route"),
    "silver_alerts": ("alert_id", "route_id"),
    "gold_rail_alerts": ("alert_id", "route_id"),
    "bronze_routes": ("route_id",),
    "silver_routes": ("route_id",),
    "bronze_ridership": ("service_date", "route_or_line"),
    "silver_ridership": ("service_date", "route_name"),
    "bronze_weather": ("observation_date", "station_id"),
    "silver_weather": ("observation_date", "station_id"),
    "line_day_facts": ("service_date", "route_name"),
    "hourly_weather": ("station_id", "hour_start"),
    "daily_weather": ("observation_date", "station_id"),
}


class LayerTables:
    """Reads and writes the tables under ``root``; without one, under a new folder of the session's shared one."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        shared = checkpoint_root(spark)
        self.root = root.rstrip("/") if root else f"{shared}/railpulse-layers-{uuid.uuid4().hex[:12]}"

    def _stored(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/{name}")
        except AnalysisException as missing:
            if missing.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def read(self, name: str, partitions: Column | None = None) -> DataFrame | None:
        """The table's rows as they are now, or None if nothing was ever written to it.

        ``partitions`` is a condition on ``part``, the partition column, and limits what is read.
        """
        rows = self._stored(name)
        if rows is None:
            return None
        return (rows if partitions is None else rows.where(partitions)).drop(PART)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the whole table."""
        rows.write.mode("overwrite").parquet(f"{self.root}/{name}")
        return self.read(name)

    def append(self, name: str, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(f"{self.root}/{name}")

    def rewrite(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace the partitions that ``rows`` fall in; the others keep their files."""
        parted = rows.withColumn(PART, F.expr(PARTITIONED_BY[name])).hint("rebalance", PART)
        writer = parted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(PART).parquet(f"{self.root}/{name}")
        stored = self.read(name)
        return rows.limit(0) if stored is None else stored

    def beside(self, name: str, rows: DataFrame) -> DataFrame | None:
        """Stored rows of the partitions that ``rows`` fall in; their list is as short as the calendar or the buckets."""
        stored = self._stored(name)
        if stored is None:
            return None
        touched = [r[0] for r in rows.select(F.expr(PARTITIONED_BY[name])).distinct().collect()]
        return stored.where(F.col(PART).isin(touched)).drop(PART)

    def merge(self, name: str, updates: DataFrame, newest: str | None = None) -> DataFrame:
        """Upsert ``updates`` by the table's key and return the whole table.

        NULL and repeated keys are rejected and leave the table as it was. With ``newest``,
        an update older than the stored row by that column is ignored, so pulls may be
        applied in any order. Updates equal to the stored rows rewrite nothing.
        """
        keys = list(KEYS[name])
        if self._stored(name) is None:
            return self.rewrite(name, with_checked_keys(updates, keys))
        updates = updates.checkpoint()  # read several times below
        validate_update_keys(updates, keys)
        held = self.beside(name, updates)
        held = sync_columns(held, updates.schema)
        values = F.struct(*[c for c in updates.columns if c not in keys])
        compared = updates.withColumn("_new", values).join(held.select(*keys, values.alias("_old")), keys, "left")
        differs = ~F.col("_new").eqNullSafe(F.col("_old"))
        if newest:
            differs = differs & (F.col("_old").isNull() | (F.col("_new")[newest] >= F.col("_old")[newest]))
        changed = compared.where(differs).select(*updates.columns)
        touched = self.beside(name, changed)
        if touched.isEmpty() and changed.isEmpty():
            return self.read(name)
        return self.rewrite(name, upsert_by_key(touched, changed, keys, validate=False))

    def keep_first(self, name: str, rows: DataFrame, order: Sequence[str]) -> DataFrame:
        """Add ``rows`` and keep, per key, the row that comes first by ``order``."""
        rows = rows.checkpoint()
        held = self.beside(name, rows)
        merged = rows if held is None else held.select(*rows.columns).unionByName(rows)
        return self.rewrite(name, first_per_key(merged, KEYS[name], order))

    def publish(self, name: str, updates: DataFrame) -> DataFrame:
        """Merge ``updates`` and make the table a view of its own name, for SQL and reads of single columns."""
        rows = self.merge(name, updates)
        rows.createOrReplaceTempView(name)
        return rows
