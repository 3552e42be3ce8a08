"""Riders reached by alerts, unusual days and checks of the cleaned tables, against plain recomputation."""

import datetime as dt
import json
from statistics import median

import pandas as pd
import pytest

from landing import LandingBuilder, alert, ts
from railpulse.plans import audit, insights, jobs
from railpulse.plans.tables import LayerTables
from support import scale_dir


def gate(day, slot, count, line="Green Line"):
    return json.dumps({"service_date": day, "time_period": slot, "route_or_line": line, "gated_entries": count, "stop_id": "S1"})


def test_exposure_counts_half_hours_in_force(spark, tmp_path):
    slots = [("(013) 06:00:00 - 06:29:59", 1), ("(014) 06:30:00 - 06:59:59", 10.25), ("07:00:00", 100), ("(048) 23:30:00 - 23:59:59", 1000)]
    made = LandingBuilder()
    pull = made.pull("gate_entries", ts("2024-01-20 00:00"))
    rows = [gate(f"2024-01-{day:02}", *slot) for day in (8, 10) for slot in slots]
    rows += [gate("2024-01-10", None, 5), gate("2024-01-10", "25:00:00", 5), gate("2024-01-10", "07:00:00", None)]
    made.gates += [(pull, ts("2024-01-20 00:00"), 0, pos, text) for pos, text in enumerate(rows)]
    local = "2024-01-10T{}:00-05:00"
    periods = {
        "inside": (local.format("06:10"), local.format("06:20")),
        "touching": (local.format("06:30"), local.format("07:00")),
        "night": ("2024-01-08T23:59:00-05:00", "2024-01-09T12:00:00-05:00"),
        "between": ("2024-01-09T00:00:00-05:00", "2024-01-10T06:00:00-05:00"),
        "inverted": (local.format("07:00"), local.format("06:00")),
        "before": ("2023-01-01T00:00:00Z", "2024-01-08T11:00:00Z"),
        "open": (local.format("06:59"), None),
        "later": ("2024-02-01T00:00:00Z", "2024-02-02T00:00:00Z"),
    }
    entries = [alert(name, ["Green-B", "Green-C"], *period) for name, period in periods.items()]
    made.alert_pull(ts("2024-01-21 00:00"), [*entries, alert("red", ["Red"], *periods["inside"])])
    got = insights.alert_rider_exposure(spark, made.write(spark, str(tmp_path / "in"))).collect()
    assert {r.alert_id: (r.route_name, r.riders, r.half_hours) for r in got} == {
        "inside": ("Green Line", 1.0, 1),
        "touching": ("Green Line", 10.25, 1),
        "night": ("Green Line", 1000.0, 1),
        "open": ("Green Line", 1110.25, 3),
    }


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_exposure_equals_comparing_all_pairs(spark, scale):
    folder = scale_dir(scale)
    feeds = jobs.Feeds(spark, folder, alert_texts=False)
    as_of = feeds.resolve(None)
    slots = insights.published_entries(feeds, as_of, ["time_period"], ["time_period"]).toPandas()
    slots["begins"] = pd.to_datetime(slots.service_date.astype(str) + " " + slots.time_period.str.extract(r"(\d\d:\d\d:\d\d)")[0])
    alerts = feeds.alert_silver(as_of).select("alert_id", "route_id", "alert_start_ts", "alert_end_ts").toPandas()
    lines = {"Red": "Red Line", "Orange": "Orange Line", "Blue": "Blue Line"}
    reached = {}
    for a in alerts.itertuples():
        line = "Green Line" if (a.route_id or "").startswith("Green") else lines.get(a.route_id)
        end = pd.Timestamp(as_of).tz_localize(None) if pd.isna(a.alert_end_ts) else a.alert_end_ts
        if line is None or pd.isna(a.alert_start_ts):
            continue
        start, end = (pd.Timestamp(t).tz_localize("UTC").tz_convert("America/New_York").tz_localize(None) for t in (a.alert_start_ts, end))
        if end >= start:
            met = slots[(slots.route_name == line) & (slots.begins < end) & (slots.begins + pd.Timedelta(minutes=30) > start)]
            reached.setdefault((a.alert_id, line), set()).update(met.index)
    expected = {k: (slots.entries[list(v)].sum(), slots.begins[list(v)].nunique()) for k, v in reached.items() if v}
    got = {(r.alert_id, r.route_name): (r.riders, r.half_hours) for r in insights.alert_rider_exposure(spark, folder).collect()}
    assert set(got) == set(expected) and expected
    for key, (riders, half_hours) in expected.items():
        assert got[key] == (pytest.approx(riders), half_hours)


def test_unusual_days_equal_plain_medians(spark):
    folder = scale_dir("sf0.01")
    found = insights.unusual_ridership_days(spark, folder).collect()
    got = {(r.service_date, r.route_name): (r.expected, r.spread) for r in found}
    facts = jobs.line_day_facts(spark, folder).select("service_date", "route_name", "ridership").collect()
    riders = {(r.service_date, r.route_name): r.ridership for r in facts}
    expected = {}
    for (day, line), own in riders.items():
        days = [day + dt.timedelta(7 * w) for w in range(-8, 9) if w]
        around = [riders[d, line] for d in days if (d, line) in riders]
        if len(around) >= 8:
            usual = median(around)
            spread = median(abs(x - usual) for x in around)
            if abs(own - usual) > 4.5 * spread:
                expected[day, line] = (usual, spread)
    assert got == expected and got


def test_unusual_days_across_the_epoch(spark):
    first = dt.date(1969, 12, 3)
    rows = [(first + dt.timedelta(7 * w), "A", 100.0 + w % 2 if w != 4 else 5.0) for w in range(9)]
    found = insights.unusual_days(spark.createDataFrame(rows, "service_date date, route_name string, ridership double"), 4.5)
    assert [(r.service_date, r.expected, r.spread) for r in found.collect()] == [(dt.date(1969, 12, 31), 100.5, 0.5)]


def test_audit_finds_each_fault(spark, tmp_path):
    made = LandingBuilder()
    pull = made.pull("gate_entries", ts("2024-01-20 00:00"))
    rows = [gate(f"2024-01-{day:02}", "07:00:00", 5, line) for day, line in ((8, "Red Line"), (10, "Red Line"), (10, "Blue Line"))]
    made.gates += [(pull, ts("2024-01-20 00:00"), 0, pos, text) for pos, text in enumerate(rows)]
    good = ("2024-01-10T06:00:00Z", "2024-01-10T07:00:00Z")
    made.alert_pull(ts("2024-01-21 00:10"), [alert("good", ["Red"], *good), alert("inverted", ["Red"], *reversed(good))])
    made.alert_pull(ts("2024-01-21 03:10"), [alert("no start", ["Blue"], None, good[1], created=None)])
    store = str(tmp_path / "audit")
    got = audit.audit_layers(spark, made.write(spark, str(tmp_path / "in")), store=store).collect()
    assert {r.check_name: (r.checked, r.failed) for r in got} == {
        "keys": (6, 0),
        "alert_start": (3, 1),
        "alert_interval": (3, 1),
        "alert_route": (3, 3),
        "ridership_day": (12, 9),
        "weather_day": (2, 2),
        "alert_hour": (4, 2),
    }
    failed = LayerTables(spark, store).read("failed_items").collect()
    assert len(failed) == 18
    assert [json.loads(r.item)["alert_id"] for r in failed if r.check_name == "alert_interval"] == ["inverted"]


def test_key_checks_count_repeated_and_missing_keys(spark):
    rows = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "route_id string")
    found = [r.o for r in audit.check_keys(rows, "silver_routes").collect()]
    assert sorted((o.checked, o.failed) for o in found) == [(1, 0), (1, 1), (2, 2)]


def test_audit_of_nothing_landed_is_all_zero(spark, tmp_path):
    got = audit.audit_layers(spark, LandingBuilder().write(spark, str(tmp_path / "in"))).collect()
    assert {(r.check_name, r.checked, r.failed) for r in got} == {(c, 0, 0) for c in audit.CHECKS}
