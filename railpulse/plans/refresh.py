"""Storing each layer, and one pass over all of them: landed feeds → stage → bronze → silver → gold.

Every step compares what it is given with what is stored, so it does the same whether a
pass starts from nothing, follows another, picks up a pull that landed late or repeats
one that stopped: only rows that the next layer does not hold yet are computed anew.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse import settings as S
from railpulse.plans import layers
from railpulse.plans.clock import instant, max_instant
from railpulse.plans.incremental import open_alert_ids
from railpulse.plans.tables import KEYS, LayerTables

NEWEST = "ingestion_timestamp"


def store_silver_alerts(tables: LayerTables, bronze: DataFrame, stage: DataFrame, as_of) -> DataFrame:
    """Merge cleaned alerts: rows seen anew, and every route of alerts that are still open."""
    silver = tables.read("silver_alerts")
    if silver is not None:
        opened = open_alert_ids(silver).withColumn("_open", F.lit(True))
        held = silver.select("alert_id", F.col("route_id").alias("route"), F.col(NEWEST).alias("_held"))
        known = bronze.join(held, ["alert_id", "route"], "left").join(opened, "alert_id", "left")
        bronze = known.where(~F.col("_held").eqNullSafe(F.col(NEWEST)) | F.col("_open")).select(*bronze.columns)
    return tables.merge("silver_alerts", layers.silver_alerts(bronze, stage, as_of))


def store_silver(tables: LayerTables, source: str, bronze: DataFrame) -> DataFrame:
    """Merge the conformed rows of routes, ridership or weather that silver does not hold yet."""
    name = f"silver_{source}"
    conformed = getattr(layers, name)(bronze)
    silver = tables.read(name)
    if silver is not None:
        held = silver.select(*KEYS[name], NEWEST)
        conformed = conformed.join(held, held.columns, "left_anti").select(*conformed.columns)
    return tables.merge(name, conformed)


class RefreshPass:
    """A refresh of every layer at one ``as_of`` in one set of tables."""

    def __init__(self, feeds, tables: LayerTables, as_of, station: str = S.HOME_STATION):
        self.feeds, self.tables, self.as_of, self.station = feeds, tables, as_of, station
        names = (S.FEED_ALERTS, S.FEED_ROUTES, S.FEED_GATE_ENTRIES, S.FEED_OBSERVATIONS)
        usable = [feeds.ok_pulls(f, as_of).select("pull_id", F.lit(f).alias("feed"), instant(as_of).alias("as_of")) for f in names]
        self.new_pulls = reduce(DataFrame.unionByName, usable)
        applied = tables.read("applied_pulls")
        if applied is not None:
            before = max_instant(applied, "as_of")
            if before and before > as_of:
                raise ValueError(f"the tables are already refreshed to {before}, after {as_of}")
            self.new_pulls = self.new_pulls.join(applied, ["pull_id", "feed"], "left_anti")
        self.new_pulls = self.new_pulls.checkpoint()

    def new_pulls_of(self, feed: str) -> DataFrame:
        """Usable pulls that no finished pass has applied, however old they are."""
        new = self.new_pulls.where(F.col("feed") == feed)
        return self.feeds.ok_pulls(feed, self.as_of).join(new, "pull_id", "left_semi")

    def alerts(self) -> DataFrame:
        stage = self.tables.replace("stage_alerts", self.feeds.alert_stage(self.as_of))
        updates = self.feeds.alert_bronze(pulls=self.new_pulls_of(S.FEED_ALERTS))
        bronze = self.tables.merge("bronze_alerts", updates, newest=NEWEST)
        return store_silver_alerts(self.tables, bronze, stage, self.as_of)

    def daily(self, source: str, by_pull: DataFrame, stage: DataFrame | None) -> DataFrame:
        """Stage, bronze and silver of routes, ridership or weather; without a usable pull the stage stays as it was."""
        if stage is not None:
            self.tables.replace(f"stage_{source}", stage)
        bronze = self.tables.merge(f"bronze_{source}", getattr(layers, f"bronze_{source}")(by_pull), newest=NEWEST)
        return store_silver(self.tables, source, bronze)

    def run(self) -> DataFrame:
        f, as_of = self.feeds, self.as_of
        alerts = self.alerts()
        routes = self.daily("routes", f.route_by_pull(pulls=self.new_pulls_of(S.FEED_ROUTES)), f.route_stage(as_of))
        ridership = self.daily(
            "ridership", f.ridership_by_pull(pulls=self.new_pulls_of(S.FEED_GATE_ENTRIES)), f.ridership_stage(as_of)
        )
        weather = self.daily("weather", f.weather_by_pull(pulls=self.new_pulls_of(S.FEED_OBSERVATIONS)), f.weather_stage(as_of))
        self.tables.publish("gold_rail_alerts", layers.gold_rail_alerts(alerts, routes))
        facts = self.tables.publish("line_day_facts", layers.line_day_facts(ridership, alerts, weather, as_of, self.station))
        # Last, so that a pass that stopped before is repeated whole.
        self.tables.append("applied_pulls", self.new_pulls)
        return facts
