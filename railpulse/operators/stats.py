"""Statistics over DataFrames: least-squares lines, top-k with shares, percentages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def least_squares(df: DataFrame, y: str, x: str) -> DataFrame:
    """One-row ordinary least squares of ``y`` on ``x`` with an intercept, over rows where both are set.

    Columns ``slope, intercept, r2, n``. Slope and intercept are NULL when
    fewer than two rows or all x are equal; r2 is also NULL when all y are equal.
    The regression aggregates combine map-side, so this is one pass.
    """
    used = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    fit = used.agg(
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("_r2"),
        F.var_pop(y).alias("_vy"),
        F.count(F.lit(1)).alias("n"),
    )
    r2 = F.when(F.col("slope").isNotNull() & (F.col("_vy") > 0), F.col("_r2"))
    return fit.select("slope", "intercept", r2.alias("r2"), F.col("n").cast("bigint").alias("n"))


def with_fitted(df: DataFrame, fit: DataFrame, x: str, out: str = "fitted") -> DataFrame:
    """Rows of ``df`` with ``intercept + slope * x`` from a one-row fit (broadcast: it has one row)."""
    one = fit.select("slope", "intercept")
    return df.crossJoin(F.broadcast(one)).withColumn(out, F.col("intercept") + F.col("slope") * F.col(x)).drop(
        "slope", "intercept"
    )


def top_k_counts(df: DataFrame, key: str, k: int, out: str = "alert_count") -> DataFrame:
    """The ``k`` most frequent non-NULL values of ``key`` with their counts; ties broken by value.

    Counting combines map-side; the ordered limit keeps only ``k`` rows per task.
    """
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(out))
    return counts.orderBy(F.col(out).desc(), F.col(key).asc()).limit(k)


def share_of_total(df: DataFrame, count: str, out: str) -> DataFrame:
    """Each row's percentage of the column total (for small frames such as a top-k)."""
    total = F.sum(count).over(Window.partitionBy())
    return df.withColumn(out, F.lit(100.0) * F.col(count) / total)


def tenth_percent(part: Column, whole: Column) -> Column:
    """``part / whole × 100`` in doubles, then to one decimal by rounding ``× 10`` half-to-even."""
    pct = part.cast("double") / whole.cast("double") * 100.0
    return F.rint(pct * 10) / 10
