"""Alert state kept current as hourly snapshots land.

A snapshot closes the alerts that it lacks, so it counts only when it is known to be
whole: the pull log says that the pull succeeded, and a note in the landing area says
that its rows are all there. The two arrive as streams, in either order. Pulls with both
are merged into bronze, where the newest pull of an alert and route wins, however late
others land; the stage is the newest pull applied so far; silver follows from both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse import settings as S
from railpulse.plans import layers
from railpulse.plans.clock import from_micros
from railpulse.plans.refresh import NEWEST, store_silver_alerts
from railpulse.plans.tables import LayerTables
from railpulse.sources import alerts as alert_feed
from railpulse.sources.landing import successful_pulls
from railpulse.streaming.pull_log import read_arrivals, rows_of_pulls


class AlertSnapshotState:
    """Applies batches of arrivals to the tables under ``store``."""

    def __init__(self, spark: SparkSession, rows_dir: str, store: str):
        self.tables = LayerTables(spark, store)
        self.rows_dir = rows_dir

    def complete_pulls(self) -> DataFrame:
        """Successful pulls whose rows have landed too and that were not applied yet."""
        arrivals = self.tables.read("arrivals")
        landed = arrivals.where("landed_rows IS NOT NULL").select("pull_id")
        ready = successful_pulls(arrivals, S.FEED_ALERTS).join(landed, "pull_id", "left_semi")
        applied = self.tables.read("applied_pulls")
        return ready if applied is None else ready.join(applied, "pull_id", "left_anti")

    def apply(self, arrivals: DataFrame, batch_id: int) -> None:
        """Take in one batch; a repeated one overwrites its own arrivals and applies nothing twice."""
        tables = self.tables
        tables.rewrite("arrivals", arrivals.withColumn("batch_id", F.lit(batch_id)))
        pulls = self.complete_pulls().distinct().checkpoint()
        newest = pulls.agg(
            F.unix_micros(F.max("pulled_at")).alias("t"), F.max_by("pull_id", F.struct("pulled_at", "pull_id")).alias("id")
        ).first()
        if newest["t"] is None:
            return
        applied = tables.read("applied_pulls")
        before = applied.agg(F.unix_micros(F.max("pulled_at"))).first()[0] if applied is not None else None
        as_of = from_micros(max(newest["t"], before or newest["t"]))
        rows = rows_of_pulls(tables.spark.read.parquet(self.rows_dir), pulls)
        bronze = tables.merge("bronze_alerts", alert_feed.latest_alerts(rows, pulls), newest=NEWEST)
        if before is None or newest["t"] >= before:
            snapshot = alert_feed.flatten_alerts(rows.filter(F.col("pull_id") == F.lit(newest["id"])), pulls)
            stage = tables.replace("stage_alerts", alert_feed.stage_rows(snapshot))
        else:
            stage = tables.read("stage_alerts")
        store_silver_alerts(tables, bronze, stage, as_of)
        tables.append("applied_pulls", pulls)


def stream_alert_snapshots(
    spark: SparkSession,
    log_dir: str,
    landed_dir: str,
    rows_dir: str,
    store: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the alert stream over everything landed so far, then return the stored silver alerts.

    Progress is checkpointed in ``checkpoint_dir``; calling again after more
    pulls land resumes where the last run stopped.
    """
    state = AlertSnapshotState(spark, rows_dir, store)
    query = (
        read_arrivals(spark, log_dir, landed_dir, max_files_per_trigger)
        .writeStream.foreachBatch(state.apply)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    silver = state.tables.read("silver_alerts")
    if silver is None:
        nothing = spark.createDataFrame([], alert_feed.STAGE_ALERTS_SCHEMA)
        return layers.silver_alerts(nothing, nothing, None)
    return silver
