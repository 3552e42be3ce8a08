"""Feed-quality and planning queries against plain recomputation on the smallest sample and made-up rows."""

import datetime as dt
import json

import numpy as np
import pandas as pd
import pytest
from railpulse.plans import insights, jobs, reports
from support import scale_dir


@pytest.fixture(scope="module")
def folder():
    return scale_dir("sf0.001")


def test_time_to_close_equals_episodes(spark, folder):
    episodes = jobs.alert_presence_episodes(spark, folder).where("not open").toPandas()
    flat = jobs.flatten_alerts(spark, folder).select("alert_id", "route", "ingestion_timestamp", "cause").toPandas()
    rows = episodes.merge(flat, left_on=["alert_id", "route", "last_seen"], right_on=["alert_id", "route", "ingestion_timestamp"])
    rows = rows[rows.cause.notna()]
    rows["minutes"] = (rows.last_seen - rows.first_seen).dt.total_seconds() // 60 + 30
    expected = {c.replace("_", " ").title(): g.minutes.to_numpy() for c, g in rows.groupby("cause")}
    got = insights.alert_time_to_close(spark, folder).collect()
    assert {r.alert_cause for r in got} == set(expected)
    for r in got:
        minutes = expected[r.alert_cause]
        assert r.closed_episodes == len(minutes)
        assert (r.median_minutes, r.p90_minutes) == pytest.approx(tuple(np.quantile(minutes, [0.5, 0.9])))


def test_station_profile_adds_up_to_ridership(spark, folder):
    silver = jobs.silver_ridership(spark, folder).toPandas()
    silver["day_of_week"] = pd.to_datetime(silver.service_date).dt.day_name()
    by_day = silver.groupby(["route_name", "day_of_week"]).ridership.agg(["sum", "count"])
    got = insights.station_demand_profile(spark, folder).toPandas()
    assert not got.duplicated(["route_name", "stop_id", "day_of_week", "time_period"]).any()
    grouped = got.groupby(["route_name", "day_of_week"])
    assert grouped.total_entries.sum().to_dict() == pytest.approx(by_day["sum"].to_dict())
    assert grouped.days.min().to_dict() == grouped.days.max().to_dict() == by_day["count"].to_dict()


def test_weather_buckets_equal_plain_grouping(spark, folder):
    days = reports.trailing_ridership(spark, folder).toPandas().dropna(
        subset=["ridership", "avg_temperature_f", "total_precipitation_mm"]
    )
    days["t"] = np.floor(days.avg_temperature_f / 10) * 10
    days["p"] = [max(e for e in (0, 0.01, 2.5, 10) if e <= mm) for mm in days.total_precipitation_mm]
    fit = reports.temperature_trend(spark, folder).first()
    days["fitted"] = fit.intercept + fit.slope * days.avg_temperature_f
    expected = days.groupby(["route_name", "t", "p"]).agg(n=("t", "size"), mean=("ridership", "mean"), fitted=("fitted", "mean"))
    got = insights.weather_impact_by_bucket(spark, folder).toPandas().set_index(["route_name", "temperature_from", "precipitation_from"])
    assert set(got.index) == set(expected.index) and len(got) == len(expected)
    got = got.loc[expected.index]
    assert (got.line_days == expected.n).all()
    assert np.allclose(got.avg_ridership, expected["mean"]) and np.allclose(got.temperature_fitted, expected.fitted)
    assert got.precipitation_fitted.notna().all()
