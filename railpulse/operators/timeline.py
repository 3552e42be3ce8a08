"""Mapping instants onto a numbered sequence of snapshot times.

``rank_at_or_before(x)`` is the number of snapshots taken at or before ``x``.
The snapshot log is bounded by its schedule (one row per pull), not by data
volume; it is cut into hour buckets so the lookup is an equi-join on the hour
plus a range check, never a scan of every pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.operators.sizing import bounded_broadcast


def number_snapshots(pulls: DataFrame, time_col: str = "pulled_at", id_col: str = "pull_id") -> DataFrame:
    """``idx`` 1..n by time (ties by id). One window over the small pull log."""
    w = Window.orderBy(time_col, id_col)
    return pulls.select(id_col, time_col, F.row_number().over(w).alias("idx"))


def snapshot_buckets(indexed: DataFrame, time_col: str = "pulled_at") -> DataFrame:
    """Hour buckets of each interval ``[t_i, t_{i+1})`` with its rank ``i`` (last interval: one hour)."""
    w = Window.orderBy("idx")
    ranges = indexed.select(
        "idx",
        F.col(time_col).alias("_lo"),
        F.lead(time_col).over(w).alias("_hi"),
    )
    last_hour = F.col("_lo") + F.expr("INTERVAL 1 HOUR")
    hi = F.coalesce(F.col("_hi"), last_hour)
    first_hour = F.date_trunc("hour", "_lo")
    last_hour_of_range = F.greatest(first_hour, F.date_trunc("hour", hi - F.expr("INTERVAL 1 MICROSECOND")))
    hours = F.sequence(first_hour, last_hour_of_range, F.expr("INTERVAL 1 HOUR"))
    return ranges.select(F.col("idx").alias("_rank"), "_lo", F.col("_hi"), F.explode(hours).alias("_bucket"))


def rank_at_or_before(df: DataFrame, x: str, out: str, buckets: DataFrame, first_time, last_time, n: int) -> DataFrame:
    """Add ``out``: how many snapshots were taken at or before the instant in column ``x``.

    ``first_time``/``last_time`` are the first and last snapshot instants and
    ``n`` their count (driver scalars). NULL ``x`` gives NULL.
    """
    b = bounded_broadcast(buckets)
    inside = (F.col(x) >= F.lit(first_time)) & (F.col(x) < F.lit(last_time))
    # Only instants inside the snapshot span look up a bucket; the intervals
    # partition that span, so exactly one bucket row passes the range check.
    keyed = df.withColumn("_bucket", F.when(inside, F.date_trunc("hour", F.col(x))))
    joined = keyed.join(b, "_bucket", "left").filter(
        F.col("_rank").isNull() | ((F.col("_lo") <= F.col(x)) & (F.col("_hi").isNull() | (F.col(x) < F.col("_hi"))))
    )
    picked = joined.withColumn(
        "_r",
        F.when(F.col(x).isNull(), F.lit(None))
        .when(F.col(x) < F.lit(first_time), F.lit(0))
        .when(F.col(x) >= F.lit(last_time), F.lit(n))
        .otherwise(F.col("_rank")),
    )
    return picked.drop("_rank", "_lo", "_hi", "_bucket").withColumnRenamed("_r", out)
