"""Estimated alert durations: the test rows against plain rules, and made-up past alerts with known answers."""

import datetime as dt

import pytest

from landing import LandingBuilder
from railpulse.plans import jobs
from railpulse.plans.durations import alert_duration_forecast, estimate_minutes
from support import scale_dir

PAST = "edition string, cause string, stated double, minutes long"
ASKED = "edition string, cause string, stated double, elapsed double"


def estimates(spark, asked, past):
    rows = [(i, *row) for i, row in enumerate(asked)]
    found = estimate_minutes(spark.createDataFrame(rows, f"id int, {ASKED}"), spark.createDataFrame(past, PAST))
    return [r.estimate for r in found.orderBy("id").collect()]


def test_estimates_learn_from_alike_alerts(spark):
    past = [("now", "FIRE", None, m) for m in range(100, 201, 10)]
    past += [("now", "RARE", None, 5000), ("test", "FIRE", None, 7)]
    past += [("now", "WORKS", m + 5.0, m) for m in range(1000, 3000, 100)]
    past += [("test", "WORKS", 9e6 * (m % 2), m) for m in range(1000, 1020)]
    asked = [
        ("now", "FIRE", None, 0.0),
        ("now", "FIRE", None, 150.0),
        ("now", "FIRE", None, 9000.0),
        ("now", "RARE", None, 0.0),
        ("now", None, None, 0.0),
        ("now", "WORKS", 77.0, 0.0),
        ("test", "WORKS", 77.0, 0.0),
        ("unknown", "FIRE", None, 0.0),
        ("unknown", "FIRE", 44.0, 45.0),
    ]
    got = estimates(spark, asked, past)
    assert got == pytest.approx([150, 175, 9000, 155, 155, 77, 1009.5, 30, 45], abs=1)


def test_forecast_is_as_good_as_the_better_plain_rule(spark):
    folder = scale_dir("sf0.1")
    as_of = jobs.Feeds(spark, folder).resolve(None).replace(tzinfo=None)
    cut = as_of - dt.timedelta(days=182)
    found = alert_duration_forecast(spark, folder).toPandas()
    keys = ["alert_id", "route", "episode", "first_seen"]
    episodes = jobs.alert_presence_episodes(spark, folder).toPandas()
    wanted = episodes[episodes.open | (episodes.first_seen > cut)]
    assert len(found) == len(wanted) == len(found.merge(wanted, on=keys))
    assert found.estimate.notna().all()
    still_open = found[found.minutes.isna()]
    assert len(still_open) == wanted.open.sum()
    assert (still_open.estimate >= (as_of - still_open.first_seen).dt.total_seconds() / 60).all()

    past = jobs.alert_presence_episodes(spark, folder, as_of=cut).where("NOT open").toPandas()
    usual = ((past.last_seen - past.first_seen).dt.total_seconds() // 60 + 30).median()
    flat = jobs.flatten_alerts(spark, folder).select("alert_id", "route", "ingestion_timestamp", "active_period_end").toPandas()
    test = found[found.minutes.notna()].merge(
        flat, left_on=["alert_id", "route", "first_seen"], right_on=["alert_id", "route", "ingestion_timestamp"]
    )
    stated = (test.active_period_end - test.first_seen).dt.total_seconds() / 60
    plain = [(test.minutes - guess).abs().mean() for guess in (usual, stated.where(stated > 0).fillna(usual))]
    assert len(test) >= 50 and len(past) >= 50
    # Allowed: a tenth more than always the median, or the stated end where there is one.
    assert (test.minutes - test.estimate).abs().mean() <= 1.1 * min(plain)


def test_forecast_without_alerts_is_empty(spark, tmp_path):
    assert alert_duration_forecast(spark, LandingBuilder().write(spark, str(tmp_path / "in"))).count() == 0
