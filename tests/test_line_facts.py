"""Daily line facts and interval pairs on a made-up landing: branches, open ends, bad intervals, weather."""

import datetime as dt
import json

import pytest

from landing import LandingBuilder, alert, ts
from railpulse.plans import jobs, reports

AS_OF = ts("2024-03-05 12:00")


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    b = LandingBuilder()
    # Made-up alerts, all seen in the one pull at AS_OF (so open ends stay open).
    b.alert_pull(AS_OF, [
        alert("G", ["Green-B", "Green-C"], "2024-03-01T15:00:00Z", "2024-03-02T15:00:00Z"),
        alert("O", ["Orange"], "2024-03-03T15:00:00Z", None),  # open: runs to the UTC date of AS_OF
        alert("I", ["Red"], "2024-03-04T15:00:00Z", "2024-03-02T15:00:00Z"),  # inverted: matches nothing
        alert("N", ["Blue"], None, None, created=None),  # no start at all
        alert("R", ["Red"], "2024-03-01T15:00:00Z", "2024-03-01T16:00:00Z"),
    ])
    gp = b.pull("gate_entries", ts("2024-03-05 09:30"))
    pos = 0
    for day in range(1, 7):
        ms = int(dt.datetime(2024, 3, day, 5, tzinfo=dt.timezone.utc).timestamp() * 1000)
        for line in ("Red Line", "Orange Line", "Green Line", "Blue Line"):
            feature = {"ObjectId": pos, "service_date": ms, "route_or_line": line, "gated_entries": str(10 * day)}
            b.gates.append((gp, ts("2024-03-05 09:30"), 0, pos, json.dumps(feature)))
            pos += 1
    wp = b.pull("observations", ts("2024-03-03 11:00"))
    other = b.pull("observations", ts("2024-03-03 11:05"))
    b.weather.append((wp, ts("2024-03-03 11:00"), "WXHM", 0, 0, ("2024-03-02T10:00:00Z", (10.0, "u"), None, None, None, None)))
    b.weather.append((other, ts("2024-03-03 11:05"), "ELSE", 0, 0, ("2024-03-02T10:00:00Z", (30.0, "u"), None, None, None, None)))
    return b.write(spark, str(tmp_path_factory.mktemp("facts")))


def test_line_alert_counts(spark, landing):
    rows = {(r["route_name"], r["service_date"].day): r["line_alert_count"] for r in jobs.line_day_facts(spark, landing, as_of=AS_OF).collect()}
    green = [rows[("Green Line", d)] for d in range(1, 7)]
    orange = [rows[("Orange Line", d)] for d in range(1, 7)]
    red = [rows[("Red Line", d)] for d in range(1, 7)]
    blue = [rows[("Blue Line", d)] for d in range(1, 7)]
    assert green == [1, 1, 0, 0, 0, 0]  # two branches, one alert
    assert orange == [0, 0, 1, 1, 1, 0]  # open end stops at the UTC date of as_of
    assert red == [1, 0, 0, 0, 0, 0]  # the inverted interval counts nowhere
    assert blue == [0] * 6


def test_pairs_keep_branches_and_unmatched_days(spark, landing):
    pairs = jobs.join_active_intervals(spark, landing, as_of=AS_OF).collect()
    green_day1 = sorted(r["route_id"] for r in pairs if r["route_name"] == "Green Line" and r["service_date"].day == 1)
    assert green_day1 == ["Green-B", "Green-C"]
    blue = [r for r in pairs if r["route_name"] == "Blue Line"]
    assert len(blue) == 6 and all(r["alert_id"] is None and r["route_id"] is None for r in blue)


def test_home_station_weather_only(spark, landing):
    rows = {(r["route_name"], r["service_date"].day): r for r in jobs.line_day_facts(spark, landing, as_of=AS_OF).collect()}
    assert rows[("Red Line", 2)]["avg_temperature_f"] == 50.0
    assert rows[("Red Line", 3)]["avg_temperature_f"] is None
    assert len(rows) == 24


def test_top_causes_ties_and_shares(spark, tmp_path):
    b = LandingBuilder()
    entries = [alert(f"a{i}", ["Red"], "2024-03-01T00:00:00Z", cause=c) for i, c in enumerate("AABBCD")]
    entries.append(alert("n", ["Red"], "2024-03-01T00:00:00Z", cause=None))
    b.alert_pull(AS_OF, entries)
    folder = b.write(spark, str(tmp_path / "land"))
    top = [(r["alert_cause"], r["alert_count"]) for r in reports.top_causes(spark, folder, k=3).collect()]
    assert top[:2] in ([("A", 2), ("B", 2)], [("B", 2), ("A", 2)]) and top[2][1] == 1 and len(top) == 3
    shares = reports.top_cause_shares(spark, folder, k=3).collect()
    assert sum(r["share_percent"] for r in shares) == pytest.approx(100.0)
    domains = [(r["kind"], r["value"], r["rank"]) for r in reports.category_domains(spark, folder).collect() if r["kind"] == "cause"]
    assert [v for _, v, _ in sorted(domains, key=lambda x: x[2])] == ["A", "B", "C", "D"]
