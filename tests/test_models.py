"""Regressions against a direct solution, estimates against always guessing the mean."""

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from railpulse.plans import dashboard, jobs, measures, reports
from railpulse.plans.models import multiple_regression, nowcast
from railpulse.plans.tables import LayerTables
from support import assert_same_rows, data_root


def direct(rows):
    x = np.array([[1.0, *r[1:-1]] for r in rows])
    y = np.array([r[-1] for r in rows])
    b = np.linalg.lstsq(x, y, rcond=None)[0]
    s2 = ((y - x @ b) ** 2).sum() / (len(x) - x.shape[1])
    return b, np.sqrt(s2 * np.diag(np.linalg.inv(x.T @ x)))


def test_regression_equals_direct_solution(spark):
    rng = random.Random(4)
    rows = [("A", rng.random() * 9, 60 + rng.random(), rng.gauss(50_000, 900)) for _ in range(200)]
    odd = [("constant", 1.0, float(i), 2.0 * i * i) for i in range(9)]
    same = [("ambiguous", float(i), 2.0 * i, float(i % 3)) for i in range(9)]
    few = [("exact", 1.0, 5.0, 7.0), ("exact", 2.0, 6.5, 8.0), ("exact", 3.0, 2.0, 1.0)]
    lacking = [("A", None, 1.0, 1.0), ("empty", 1.0, None, 1.0)]
    df = spark.createDataFrame([*rows, *odd, *same, *few, *lacking], "line string, a double, b double, y double")
    found = {(r.line, r.term): r for r in multiple_regression(df, "line", "y", ["a", "b"]).collect()}
    assert len(found) == 12 and found["A", "a"].n == 200
    for i, term in enumerate(("intercept", "a", "b")):
        value, error = (v[i] for v in direct(rows))
        assert found["A", term].coefficient == pytest.approx(value, rel=1e-7)
        assert found["A", term].std_error == pytest.approx(error, rel=1e-7)
        assert found["ambiguous", term].coefficient is found["ambiguous", term].std_error is None
        assert found["exact", term].coefficient is not None and found["exact", term].std_error is None
    assert found["constant", "a"].coefficient is None
    assert found["constant", "b"].coefficient == pytest.approx(direct([(r[0], *r[2:]) for r in odd])[0][1])


def test_nowcast_error_and_odd_lines(spark):
    feeds = jobs.Feeds(spark, f"{data_root()}/sf0.01", alert_texts=False)
    as_of = feeds.resolve(None)
    known = feeds.ridership_silver(as_of).select("service_date", "route_name", "ridership")
    last = known.agg(F.max("service_date")).first()[0]
    new_line = spark.createDataFrame([(last, "New Line", 5.0)], known.schema)
    found = nowcast(known.unionByName(new_line), as_of).toPandas()
    assert found.estimate.notna().all() and (found.estimate >= 0).all()
    days_ahead = (as_of.date() - last).days
    assert days_ahead > 0 and found.ridership.isna().sum() == 5 * days_ahead
    cut = last - dt.timedelta(days=91)
    means = {r[0]: r[1] for r in known.where(F.col("service_date") <= F.lit(cut)).groupBy("route_name").agg(F.avg("ridership")).collect()}
    test = found[found.ridership.notna() & found.route_name.isin(means)]
    assert test.service_date.min() > cut
    error = (test.estimate - test.ridership).abs().mean()
    assert error <= (test.route_name.map(means) - test.ridership).abs().mean()
    changed = known.withColumn("ridership", F.when(F.col("service_date") > F.lit(cut), 0.0).otherwise(F.col("ridership")))
    again = nowcast(changed, as_of).where("ridership IS NOT NULL").toPandas()
    assert_same_rows(again[["service_date", "route_name", "estimate"]], test[["service_date", "route_name", "estimate"]])


def test_dashboard_tables_equal_their_queries(spark, tmp_path):
    folder, store = f"{data_root()}/sf0.001", str(tmp_path / "dashboard")
    counts = {r.table_name: r.row_count for r in dashboard.publish_dashboard(spark, folder, lines=["Red Line"], store=store).collect()}
    assert len(counts) == 17 and set(counts) <= set(os.listdir(store))
    tables = LayerTables(spark, store)
    for name in ("alert_kpis", "top_cause_shares", "ridership_by_weekday", "temperature_trend_points"):
        expected = getattr(reports, name)(spark, folder, lines=["Red Line"]).toPandas()
        assert_same_rows(tables.read(name).toPandas(), expected, name)
        assert counts[name] == len(expected)


def test_measures_run_from_the_published_view(spark):
    folder = f"{data_root()}/sf0.001"
    as_of = jobs.Feeds(spark, folder).resolve(None)
    jobs.gold_rail_alerts(spark, folder)
    found = measures.alert_kpis(spark.table("gold_rail_alerts"), as_of)
    assert found.collect() == reports.alert_kpis(spark, folder).collect()
