"""Spark session settings the library relies on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every entry point needs: instants are UTC, adaptive execution re-plans joins and partitions.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split size is min(maxPartitionBytes, max(openCost, input / cores)): a small
    # open cost lets small, parse-heavy inputs use every core, while large inputs
    # stay capped by maxPartitionBytes.
    "spark.sql.files.openCostInBytes": str(1 << 20),
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the library needs to an existing session, and see that it can write checkpoints."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints: ``spark.checkpoint.dir``.

    When the session names none (a local run), a fresh temporary folder is
    made and set, so later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="railpulse-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("railpulse")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark

