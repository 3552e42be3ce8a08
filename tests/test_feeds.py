"""Feed flattening and parsing on made-up landed rows, odd values included."""

import datetime as dt
import json

import pytest

from landing import LandingBuilder, alert, ts
from railpulse.plans import jobs
from railpulse.settings import EXCLUDED_EFFECTS, RAPID_TRANSIT_ROUTES
from railpulse.sources import alerts as alert_feed


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    b = LandingBuilder()
    # Alerts: repeated and missing routes, a bus route, a NULL effect, an excluded effect, odd periods.
    b.alert_pull(ts("2024-05-01 10:00"), [
        alert("A1", ["Red", "Red", "Green-B", "Bus-1", None], "2024-05-01T08:00:00-04:00", None, effect=None),
        alert("A2", ["Orange"], "2024-05-01T08:00Z", effect="ELEVATOR_CLOSURE"),
        alert("A3", ["Blue"], periods=[("2024-05-02T09:30Z", "2024-05-02T10:00:00+00:00"), ("2024-06-01T00:00Z", None)]),
        alert("A4", ["Blue"], periods=[]),
        alert("A5", ["Red"], "junk", "20240310T060000"),
        alert("A6", ["Red"], "2024-13-45T00:00:00Z", "TBD", created=None),
        alert("A1", ["Red"], "2030-01-01T00:00:00Z"),  # the same id listed twice: the first entry wins
    ])
    b.alert_pull(ts("2024-05-01 11:00"), [alert("B1", ["Red"], "2024-05-01T08:00:00Z")], status=500)
    # Routes: a stale repeated id, apostrophes, NULL list items, an empty list.
    rp = b.pull("routes", ts("2024-04-01 09:00"))

    def attrs(name, t, dests):
        return (name, "", t, "C8102E", "FFFFFF", "Rapid Transit", dests, ["S", "N"], 1)

    b.routes += [
        (rp, ts("2024-04-01 09:00"), 0, 0, "Red", attrs("Red Line", 1, ["Ashby", "Fenwick/Quarry"])),
        (rp, ts("2024-04-01 09:00"), 0, 1, "Green-D", attrs("Green Line D", 0, ["O'Malley", "Union Square"])),
        (rp, ts("2024-04-01 09:00"), 0, 2, "Blue", attrs("Blue Line", 3, ["Cobalt", None])),
        (rp, ts("2024-04-01 09:00"), 0, 3, "Orange", attrs("Orange Line", None, [])),
        (rp, ts("2024-04-01 09:00"), 1, 0, "Red", attrs("Stale Red", 1, None)),
        (rp, ts("2024-04-01 09:00"), 1, 1, "39", attrs("Bus 39", 3, ["X"])),
    ]
    # Gate entries: number and text dates, junk counts, lines to drop.
    gp = b.pull("gate_entries", ts("2024-04-01 09:30"))
    feats = [
        {"ObjectId": 1, "service_date": 1704067200000, "route_or_line": "Red Line", "gated_entries": "10"},
        {"ObjectId": 2, "service_date": "2024-01-01", "route_or_line": "Red Line", "gated_entries": "2.5"},
        {"ObjectId": 3, "service_date": 1704067200000, "route_or_line": "Red Line", "gated_entries": "n/a"},
        {"ObjectId": 4, "service_date": 1704153600000, "route_or_line": "Blue Line", "gated_entries": "n/a"},
        {"ObjectId": 5, "service_date": None, "route_or_line": "Blue Line", "gated_entries": "7"},
        {"ObjectId": 6, "service_date": "1704067200000", "route_or_line": "Red Line", "gated_entries": "7"},
        {"ObjectId": 7, "service_date": "01/02/2024", "route_or_line": "Red Line", "gated_entries": "7"},
        {"ObjectId": 8, "service_date": 253402300800000, "route_or_line": "Red Line", "gated_entries": "7"},
        {"ObjectId": 9, "service_date": 1704067200000, "route_or_line": "red line", "gated_entries": "7"},
        {"ObjectId": 10, "service_date": 1704067200000, "route_or_line": "Orange Line ", "gated_entries": "7"},
        {"ObjectId": 11, "service_date": 1704067200000, "route_or_line": "Red Line", "gated_entries": "1,204"},
        {"ObjectId": 12, "service_date": 1704067200000, "route_or_line": "Red Line", "gated_entries": "-"},
        {"ObjectId": 13, "service_date": 1704067200000, "route_or_line": "Red Line", "gated_entries": 4},
        {"ObjectId": 14, "service_date": 1704067200000, "route_or_line": "Red Line", "gated_entries": "+1.5"},
        {"ObjectId": 15, "service_date": 1704067200000, "route_or_line": "Red Line"},
    ]
    b.gates += [(gp, ts("2024-04-01 09:30"), 0, i, json.dumps(f)) for i, f in enumerate(feats)]
    bad = b.pull("gate_entries", ts("2024-04-02 09:30"), error='{"code": 400}')
    b.gates.append((bad, ts("2024-04-02 09:30"), 0, 0, json.dumps(feats[0])))
    # Weather: three reports in two hours for the day before the pull, plus unusable rows.
    wp = b.pull("observations", ts("2024-01-02 11:00"))

    def m(v):
        return (v, "unit")

    obs = [
        ("2024-01-01T00:40:00+00:00", m(30.0)),
        ("2024-01-01T00:10:00Z", m(10.0)),
        ("2024-01-01T01:10:00Z", m(20.0)),
        ("2024-01-01T02:10:00", m(99.0)),  # no offset: unusable
        ("not-a-time", m(99.0)),
        ("2024-01-02T03:00:00Z", m(99.0)),  # the pull's own day: not staged
    ]
    for i, (t, temp) in enumerate(obs):
        b.weather.append((wp, ts("2024-01-02 11:00"), "WXHM", 0, i, (t, temp, None, m(None), None, None)))
    return b.write(spark, str(tmp_path_factory.mktemp("feeds")))


def test_flatten_alert_grain(spark, feeds):
    rows = {(r["alert_id"], r["route"]): r for r in jobs.flatten_alerts(spark, feeds).collect()}
    assert set(rows) == {("A1", "Red"), ("A1", "Green-B"), ("A3", "Blue"), ("A4", "Blue"), ("A5", "Red"), ("A6", "Red")}
    assert rows[("A1", "Red")]["active_period_start"] == dt.datetime(2024, 5, 1, 12, 0)
    assert rows[("A1", "Red")]["effect"] is None


def test_an_entry_is_sorted_once_a_route_not_once_a_stop(spark, feeds):
    f = jobs.Feeds(spark, feeds)
    pulls = f.ok_pulls("alerts")
    entries = alert_feed._qualifying_entries(f.table("alert_snapshots"), pulls, RAPID_TRANSIT_ROUTES, EXCLUDED_EFFECTS, True)
    copies = sorted((r["alert_id"], r["pos"], r["route"]) for r in entries.where("alert_id = 'A1'").collect())
    assert copies == [("A1", 0, "Green-B"), ("A1", 0, "Red"), ("A1", 6, "Red")]


def test_repeated_and_incomplete_alert_entries(spark, tmp_path):
    b = LandingBuilder()
    nowhere = alert("N1", [])
    nowhere["attributes"] = (None, *nowhere["attributes"][1:])
    b.alert_pull(ts("2024-05-01 10:00"), [alert("R1", ["Red", "Blue"], header="old"), alert(None, ["Red", "Red"], header=None)])
    b.alert_pull(ts("2024-05-01 11:00"), [
        alert("R1", ["Red", "Red"], header="first"), alert("R1", ["Red"], header="second"), nowhere, alert("N2", [None]),
    ])
    folder = b.write(spark, str(tmp_path))
    flat = {(r["pull_id"], r["alert_id"], r["route"], r["header"]) for r in jobs.flatten_alerts(spark, folder).collect()}
    assert flat == {
        (1000, "R1", "Red", "old"), (1000, "R1", "Blue", "old"), (1000, None, "Red", None), (1001, "R1", "Red", "first"),
    }
    newest = {(r["alert_id"], r["route"], r["header"]) for r in jobs.Feeds(spark, folder).alert_bronze().collect()}
    assert newest == {("R1", "Red", "first"), ("R1", "Blue", "old"), (None, "Red", None)}


def test_periods_and_timestamps(spark, feeds):
    rows = {r["alert_id"]: r for r in jobs.stage_alerts(spark, feeds).collect()}
    assert rows["A3"]["active_period_start"] == dt.datetime(2024, 5, 2, 9, 30)
    assert rows["A3"]["active_period_end"] == dt.datetime(2024, 5, 2, 10, 0)
    assert rows["A4"]["active_period_start"] is None and rows["A4"]["active_period_end"] is None
    assert rows["A5"]["active_period_start"] is None and rows["A5"]["active_period_end"] is None
    assert rows["A6"]["active_period_start"] is None and rows["A6"]["created_at"] is None


def test_parse_feed_timestamps_covers_every_entry(spark, feeds):
    rows = jobs.parse_feed_timestamps(spark, feeds).collect()
    assert len(rows) == 8  # the failed pull's entry too


def test_stage_routes(spark, feeds):
    rows = {r["route_id"]: r for r in jobs.stage_routes(spark, feeds).collect()}
    assert set(rows) == {"Red", "Green-D", "Blue", "Orange"}
    assert rows["Red"]["long_name"] == "Red Line"
    assert rows["Red"]["direction_destinations"] == "['Ashby', 'Fenwick/Quarry']"
    assert rows["Green-D"]["direction_destinations"] == "[\"O'Malley\", 'Union Square']"
    assert rows["Blue"]["direction_destinations"] == "['Cobalt', None]"
    assert rows["Orange"]["direction_destinations"] is None
    silver = {r["route_id"]: r["route_type"] for r in jobs.silver_routes(spark, feeds).collect()}
    assert silver == {"Red": "Heavy Rail", "Green-D": "Light Rail", "Blue": "3", "Orange": None}


def test_service_dates(spark, feeds):
    got = {r["object_id"]: (r["service_date"], r["raw_kind"]) for r in jobs.normalize_service_dates(spark, feeds).collect()}
    jan1 = dt.date(2024, 1, 1)
    assert got[1] == (jan1, "number")
    assert got[2] == (jan1, "string")
    assert got[5] == (None, "other")
    assert got[6] == (None, "string")
    assert got[7] == (None, "string")
    assert got[8] == (None, "number")


def test_stage_ridership_sums(spark, feeds):
    rows = {(str(r["service_date"]), r["route_or_line"]): r["total_gated_entries"] for r in jobs.stage_ridership(spark, feeds).collect()}
    # 10 + 2.5 + 4 + 1.5; 'n/a', '1,204', '-' and a missing count are skipped.
    assert rows == {("2024-01-01", "Red Line"): 18.0, ("2024-01-02", "Blue Line"): 0.0}


def test_rejected_pulls(spark, feeds):
    rows = {r["feed"]: (r["reason"], r["landed_rows"]) for r in jobs.rejected_feed_pulls(spark, feeds).collect()}
    assert rows == {"alerts": ("http_status", 1), "gate_entries": ("error_page", 1)}


def test_daily_weather(spark, feeds):
    rows = jobs.stage_weather(spark, feeds).collect()
    assert len(rows) == 1
    r = rows[0]
    assert str(r["observation_date"]) == "2024-01-01"
    assert (r["avg_temperature_f"], r["max_temperature_f"], r["total_precipitation_mm"]) == (59.0, 68.0, 0.0)
    assert r["avg_wind_speed_mph"] is None and r["avg_humidity_percent"] is None and r["min_visibility_miles"] is None
    hourly = jobs.first_observation_per_hour(spark, feeds).collect()
    assert sorted(h["temperature_f"] for h in hourly) == [50.0, 68.0, 99.0 * 9 / 5 + 32]


def test_landed_json_is_read_under_a_fixed_layout(spark, tmp_path):
    """Made-up records: one as expected, one with a field more and one less, two malformed."""
    from railpulse.sources.landing import Landing, read_feed_pages

    lines = [
        '{"pull_id": 1, "page_no": 0, "pos": 0, "id": "5", "attributes": {"header": "h", "severity": 3}}',
        '{"pull_id": 1, "page_no": 0, "pos": 1, "extra": [1], "attributes": {"banner": "new"}}',
        '{"pull_id": 1, "page_no": "first", "pos": 2}',
        "<html>busy</html>",
    ]
    (tmp_path / "page.json").write_text("\n".join(lines))
    sound, malformed = read_feed_pages(spark, str(tmp_path / "page.json"), "alert_snapshots")
    assert [(r.pos, r.id, r.attributes.header) for r in sound.orderBy("pos").collect()] == [(0, "5", "h"), (1, None, None)]
    assert {r.record for r in malformed.collect()} == set(lines[2:])
    sound.drop("page_no").withColumn("extra", sound.pos).write.parquet(str(tmp_path / "alert_snapshots.parquet"))
    again = Landing(spark, str(tmp_path)).table("alert_snapshots")
    assert again.columns == sound.columns and again.where("page_no IS NULL").count() == 2
