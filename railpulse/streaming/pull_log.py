"""The streams of what landed, and the lookup of a batch's landed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PULL_LOG_SCHEMA = "pull_id long, feed string, pulled_at timestamp, landed_at timestamp, http_status int, error string"
# One row per landed pull file, written after its rows; a pull without any rows has one too.
LANDED_SCHEMA = "pull_id long, landed_rows long"


def _files(spark: SparkSession, folder: str, schema: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_pull_log(spark: SparkSession, log_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of pull-log rows from parquet files landing in ``log_dir``, oldest files first."""
    return _files(spark, log_dir, PULL_LOG_SCHEMA, max_files_per_trigger)


def read_arrivals(spark: SparkSession, log_dir: str, landed_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One stream of both signs that a pull is there: its log row, and the note that its rows have landed."""
    log = read_pull_log(spark, log_dir, max_files_per_trigger)
    landed = _files(spark, landed_dir, LANDED_SCHEMA, max_files_per_trigger)
    return log.unionByName(landed, allowMissingColumns=True)


def rows_of_pulls(rows: DataFrame, pulls: DataFrame) -> DataFrame:
    """Landed rows of the given pulls.

    When the landing area is partitioned by ``pull_month`` (the first day of
    the pull's UTC month), the batch's months prune the scan to the folders it
    needs; a batch spans few months, so the list is short.
    """
    if "pull_month" in rows.columns:
        months = [r[0] for r in pulls.select(F.trunc(F.to_date("pulled_at"), "month")).distinct().collect()]
        rows = rows.filter(F.col("pull_month").isin(*months)).drop("pull_month")
    return rows.join(pulls.select("pull_id"), "pull_id", "left_semi")
