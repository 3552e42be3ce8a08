"""Models of daily ridership: what moves it, and what it will be before it is published."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse import settings as S
from railpulse.functions.timestamps import utc_date
from railpulse.plans.clock import instant
from railpulse.plans.jobs import Feeds
from railpulse.plans.measures import ALL_LINES
from railpulse.plans.reports import trailing_ridership

DRIVERS = ("line_alert_count", "avg_temperature_f", "total_precipitation_mm", "weekend")
TEST_DAYS = 91


def multiple_regression(df: DataFrame, group: str, y: str, terms: Sequence[str]) -> DataFrame:
    """Ordinary least squares of ``y`` on an intercept and ``terms``, per group.

    Rows with a NULL in any of the columns are left out. Means and covariances are
    aggregated by Spark, map-side first, so a group may have any number of rows; only its
    few sums are then solved. Returns a row per group and term with ``coefficient``,
    ``std_error`` and ``n``. A constant term has neither; an ambiguous solution has none
    at all; without spare rows there are no errors.
    """
    columns = [*terms, y]
    doubles = df.select(group, *[F.col(c).cast("double").alias(c) for c in columns]).dropna(subset=columns)
    sums = doubles.groupBy(group).agg(
        F.count("*").alias("n"),
        F.array(*[F.avg(c) for c in columns]).alias("means"),
        F.array(*[F.min(c) < F.max(c) for c in terms]).alias("varies"),
        F.array(*[F.covar_pop(a, b) for a, b in combinations_with_replacement(columns, 2)]).alias("covariances"),
    )

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for line in batch.itertuples(index=False):
                fitted = solve_line(line.n, np.array(line.means), np.array(line.varies, dtype=bool), np.array(line.covariances))
                rows += [(line[0], term, *fit, line.n) for term, fit in zip(("intercept", *terms), fitted, strict=True)]
            yield pd.DataFrame(rows, columns=[group, "term", "coefficient", "std_error", "n"]).astype(
                {"coefficient": "Float64", "std_error": "Float64"}
            )

    return sums.mapInPandas(solve, f"{group} string, term string, coefficient double, std_error double, n long")


def solve_line(n: int, means: np.ndarray, varies: np.ndarray, covariances: np.ndarray) -> list[tuple]:
    """(coefficient, standard error) of the intercept and each term, from means and pairwise covariances."""
    size = len(means)
    spread = np.zeros((size, size))
    spread[np.triu_indices(size)] = covariances
    spread = np.triu(spread) + np.triu(spread, 1).T
    used = np.flatnonzero(varies)
    scale = np.sqrt(np.diag(spread)[used])
    shared, with_y = spread[np.ix_(used, used)], spread[used, -1]
    correlation = shared / np.outer(scale, scale)
    if n < len(used) + 1 or np.linalg.matrix_rank(correlation, tol=1e-9, hermitian=True) < len(used):
        return [(None, None)] * size
    inverse = np.linalg.inv(correlation) / np.outer(scale, scale)
    slopes = inverse @ with_y
    spare = n - len(used) - 1
    errors = None
    if spare:
        residual = max(n * (spread[-1, -1] - slopes @ with_y), 0.0) / spare
        around = means[used] @ inverse @ means[used]
        errors = np.sqrt(residual / n * np.array([1 + around, *np.diag(inverse)]))
    fitted = [(None, None)] * size
    for place, value in enumerate([means[-1] - slopes @ means[used], *slopes]):
        term = 0 if place == 0 else used[place - 1] + 1
        fitted[term] = (float(value), None if errors is None else float(errors[place]))
    return fitted


def ridership_drivers(spark: SparkSession, landing_dir: str, as_of=None, lines: Sequence[str] = ALL_LINES) -> DataFrame:
    """What an alert, a degree, a millimetre of rain and a weekend each add to a line's daily riders, taken jointly."""
    days = trailing_ridership(spark, landing_dir, as_of, lines)
    weekend = (F.weekday("service_date") >= 5).cast("double")
    return multiple_regression(days.withColumn("weekend", weekend), "route_name", "ridership", DRIVERS)


def usual_ridership(known: DataFrame) -> DataFrame:
    """Median ridership per ``edition``, line and weekday, with coarser medians where ``route_name`` or ``weekday`` is NULL."""
    levels = [["edition", "route_name", "weekday"], ["edition", "route_name"], ["edition"]]
    return known.groupingSets([[F.col(c) for c in level] for level in levels], *levels[0]).agg(F.median("ridership").alias("usual"))


def nowcast(ridership: DataFrame, as_of) -> DataFrame:
    """Estimates for the last published quarter, as a test, and for every day since, up to ``as_of``.

    A day is expected to be like the line's usual same weekday, by the median of all
    published ones; a line without such days like its usual day, and a new line like the
    usual day of all. The test knows nothing published after its start.
    """
    # A row per line and day, read several times below, stands for all landed entries.
    ridership = ridership.select("service_date", "route_name", "ridership").checkpoint()
    last = ridership.agg(F.max("service_date").alias("last"))
    days = ridership.crossJoin(F.broadcast(last))
    in_test = F.col("service_date") > F.date_sub("last", TEST_DAYS)
    editions = F.when(in_test, F.array(F.lit("now"))).otherwise(F.array(F.lit("test"), F.lit("now")))
    known = days.where("ridership IS NOT NULL").select(
        F.explode(editions).alias("edition"), "route_name", F.weekday("service_date").alias("weekday"), "ridership"
    )
    test = days.where(in_test).select(F.lit("test").alias("edition"), "service_date", "route_name", "ridership")
    today = utc_date(instant(as_of))
    unpublished = F.when(F.col("last") < today, F.sequence(F.date_add("last", 1), today))
    coming = days.select("route_name", "last").distinct().select(
        F.lit("now").alias("edition"), F.explode(unpublished).alias("service_date"), "route_name",
        F.lit(None).cast("double").alias("ridership"),
    )
    wanted = test.unionByName(coming).withColumn("weekday", F.weekday("service_date"))
    usual = usual_ridership(known).checkpoint()  # a few rows per line, joined three times
    by_weekday = usual.where("weekday IS NOT NULL")
    by_line = usual.where("weekday IS NULL AND route_name IS NOT NULL").select("edition", "route_name", F.col("usual").alias("of_line"))
    of_all = usual.where("route_name IS NULL").select("edition", F.col("usual").alias("of_all"))
    found = (
        wanted.join(by_weekday, ["edition", "route_name", "weekday"], "left")
        .join(by_line, ["edition", "route_name"], "left")
        .join(of_all, "edition", "left")
    )
    estimate = F.greatest(F.coalesce("usual", "of_line", "of_all", F.lit(0.0)), F.lit(0.0))
    return found.select("service_date", "route_name", "ridership", estimate.alias("estimate"))


def ridership_nowcast(spark: SparkSession, landing_dir: str, as_of=None) -> DataFrame:
    """Each line's daily ridership for the months not yet published, with a test on the latest published quarter."""
    f = Feeds(spark, landing_dir, alert_texts=False)
    as_of = f.resolve(as_of, S.FEED_ALERTS)
    return nowcast(f.ridership_silver(as_of), as_of)
