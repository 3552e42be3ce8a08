"""Measures over a few made-up alerts and line-days, with the expected values written out."""

import datetime as dt

import pytest

from landing import LandingBuilder, alert, ts
from railpulse.functions.text import humanize_code, local_time_label
from railpulse.plans import jobs, layers, measures

MAY, JUNE = dt.date(2024, 5, 31), dt.date(2024, 6, 1)
ALERTS = "route_id string, alert_start_date date, alert_cause string, alert_effect string, alert_duration_minutes long"


@pytest.fixture(scope="module")
def alerts(spark):
    rows = [
        ("Red", MAY, "Fire", "Delay", 30),
        ("Red", JUNE, "Fire", "Delay", 90),
        ("Red", JUNE, "Fire", "Detour", None),
        ("Blue", JUNE, "Weather", "Delay", -10),
        ("Blue", JUNE, None, "Detour", 2880),
        ("Blue", dt.date(2023, 6, 14), "Old", "Delay", 5),
        ("Mattapan", JUNE, "Other line", "Delay", 5),
    ]
    return measures.trailing_alerts(spark.createDataFrame(rows, ALERTS), ts("2024-06-15 12:00"))


@pytest.fixture(scope="module")
def days(spark):
    rows = [
        (MAY, "Red Line", 100.0, 2, 50.0, 0.0),
        (JUNE, "Red Line", 300.0, 0, 60.0, 1.0),
        (dt.date(2024, 6, 8), "Red Line", 500.0, 1, 70.0, None),
        (JUNE, "Blue Line", 40.0, 0, None, 1.0),
        (dt.date(2023, 6, 7), "Blue Line", 7.0, 9, 1.0, 1.0),
    ]
    schema = "service_date date, route_name string, ridership double, line_alert_count long, avg_temperature_f double, rain double"
    return measures.trailing_ridership(spark.createDataFrame(rows, schema))


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_scopes_leave_out_old_rows_and_other_lines(alerts, days):
    assert alerts.count() == 5 and days.count() == 4
    assert measures.filter_by_lines(alerts, ["Blue Line"]).count() == 2
    assert measures.filter_by_lines(alerts, []).count() == 0


def test_alert_counts(alerts):
    assert rows(measures.alerts_by_route(alerts)) == {("Red", 3), ("Blue", 2)}
    assert rows(measures.alerts_by_month(alerts)) == {(dt.date(2024, 5, 1), 1), (JUNE, 4)}
    assert rows(measures.cause_effect_counts(alerts)) == {("Fire", "Delay", 2), ("Fire", "Detour", 1), ("Weather", "Delay", 1)}
    matrix = measures.cause_effect_matrix(alerts)
    assert matrix.columns == ["alert_cause", "Delay", "Detour"]
    assert rows(matrix) == {("Fire", 2, 1), ("Weather", 1, 0)}
    assert measures.cause_effect_matrix(alerts.where("alert_cause IS NULL")).count() == 0


def test_mean_durations(alerts):
    assert rows(measures.avg_duration_by(alerts, "alert_cause")) == {("Fire", 60.0, "1.0 hrs"), ("Weather", -10.0, "N/A")}
    by_effect = rows(measures.avg_duration_by(alerts, "alert_effect"))
    assert by_effect == {("Delay", 110 / 3, "36 min"), ("Detour", 2880.0, "2.0 days")}


def test_ridership_views(days):
    assert rows(measures.monthly_ridership_vs_alerts(days)) == {
        (dt.date(2024, 5, 1), "Red Line", 100.0, 2.0), (JUNE, "Red Line", 800.0, 0.5), (JUNE, "Blue Line", 40.0, 0.0),
    }
    assert rows(measures.ridership_by_weekday(days)) == {
        ("Friday", 5, "Red Line", 100.0), ("Saturday", 6, "Red Line", 400.0), ("Saturday", 6, "Blue Line", 40.0),
    }
    assert rows(measures.alert_reliability_by_line(days)) == {
        (dt.date(2024, 5, 1), "Red Line", 1, 1, 1.0, 2.0), (JUNE, "Red Line", 2, 1, 0.5, 0.5), (JUNE, "Blue Line", 1, 0, 0.0, 0.0),
    }


def test_trend_points_lie_on_the_line(days):
    fit = measures.weather_trend(days, "avg_temperature_f").first()
    assert (fit.slope, fit.intercept) == pytest.approx((20.0, -900.0))
    points = measures.order_by_date(measures.weather_trend_points(days, "avg_temperature_f"), "service_date", descending=True)
    assert [r[-1] for r in points.collect()] == pytest.approx([500.0, 300.0, 100.0])


def test_labels(spark):
    codes = {"SIGNAL_PROBLEM": "Signal Problem", "delay": "Delay", None: None}
    found = spark.createDataFrame([(c,) for c in codes], "c string").select("c", humanize_code("c").alias("label")).collect()
    assert {r.c: r.label for r in found} == codes
    times = [(ts("2024-07-01 03:05"),), (ts("2024-01-01 17:00"),), (None,)]
    found = spark.createDataFrame(times, "t timestamp").select(local_time_label("t").alias("label")).collect()
    assert [r.label for r in found] == ["Jun 30, 2024 11:05 PM ET", "Jan 01, 2024 12:00 PM ET", "N/A"]


def test_alerts_get_their_routes_attributes(spark):
    columns = layers.GOLD_ALERT_COLUMNS
    of_route = layers.ROUTE_ATTRIBUTE_COLUMNS
    own = ", ".join(f"{c} string" for c in columns if c not in of_route)
    known = [tuple("Red" if c == "route_id" else "x" for c in columns if c not in of_route)]
    unknown = [tuple("Gone" if c == "route_id" else "x" for c in columns if c not in of_route)]
    routes = spark.createDataFrame([("Red", *of_route)], ", ".join(f"{c} string" for c in ("route_id", *of_route)))
    found = {r.route_id: r for r in layers.gold_rail_alerts(spark.createDataFrame(known + unknown, own), routes).collect()}
    assert all(found["Red"][c] == c and found["Gone"][c] is None for c in of_route) and len(found) == 2


def test_lifecycle_sees_changed_texts_only(spark, tmp_path):
    made = LandingBuilder()
    for hour, header in enumerate(["Delays", "Delays", "Longer delays", None, None]):
        made.alert_pull(ts(f"2024-03-10 0{hour}:00"), [alert("1", ["Red"], header=header)])
    events = jobs.alert_lifecycle_events(spark, made.write(spark, str(tmp_path / "in"))).orderBy("pulled_at").collect()
    assert [(r.pulled_at.hour, r.event) for r in events] == [(0, "open"), (2, "update"), (3, "update")]
