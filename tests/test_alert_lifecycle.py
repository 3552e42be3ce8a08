"""Alert start repair, end inference, local dates and durations on made-up snapshots.

New York moved from UTC-5 to UTC-4 at 2024-03-10 07:00 UTC; every alert was
created at 2024-03-09 15:00 UTC; the refresh runs at 2024-03-12 12:00 UTC.
"""

import datetime as dt

import pytest

from landing import LandingBuilder, alert, ts
from railpulse.plans import jobs, reports

AS_OF = ts("2024-03-12 12:00")
EPOCH = "1970-01-01T00:00:00+00:00"
EPOCH_LOCAL = "1969-12-31T19:00:00-05:00"

# (id, start text, end text, last seen, live, expected start, expected end, local start date, minutes)
CASES = [
    ("dst", "2024-03-10T06:00:00Z", "2024-03-10T08:00:00Z", "2024-03-10 07:00", False,
     "2024-03-10 06:00", "2024-03-10 08:00", "2024-03-10", 120),
    ("open", "2024-03-12T02:00:00Z", None, "2024-03-12 12:00", True,
     "2024-03-12 02:00", None, "2024-03-11", 600),
    ("vanished", "2024-03-11T10:00:00Z", None, "2024-03-11 13:00", False,
     "2024-03-11 10:00", "2024-03-11 13:30", "2024-03-11", 210),
    ("epoch-start", EPOCH, "2024-03-09T17:00:00Z", "2024-03-09 16:00", False,
     "2024-03-09 05:00", "2024-03-09 17:00", "2024-03-09", 720),
    ("epoch-end", "2024-03-12T11:00:00Z", EPOCH_LOCAL, "2024-03-12 12:00", True,
     "2024-03-12 11:00", None, "2024-03-12", 60),
    ("upcoming", "2024-03-13T12:00:00Z", None, "2024-03-12 12:00", True,
     "2024-03-13 12:00", None, "2024-03-13", -1440),
    ("withdrawn", "2024-03-13T12:00:00Z", None, "2024-03-12 10:00", False,
     "2024-03-13 12:00", "2024-03-12 10:30", "2024-03-13", -1530),
    ("future-end", "2024-03-12T08:00:00Z", "2024-03-14T08:00:00Z", "2024-03-12 09:00", False,
     "2024-03-12 08:00", "2024-03-14 08:00", "2024-03-12", 2880),
]


@pytest.fixture(scope="module")
def lifecycle_landing(spark, tmp_path_factory):
    b = LandingBuilder()
    by_time: dict[str, list] = {}
    for case in CASES:
        by_time.setdefault(case[3], []).append(alert(case[0], ["Red"], case[1], case[2]))
    for at in sorted(by_time):
        b.alert_pull(ts(at), by_time[at])
    return b.write(spark, str(tmp_path_factory.mktemp("lifecycle")))


def _naive(text):
    return None if text is None else dt.datetime.fromisoformat(text)


def test_start_end_dates_and_minutes(spark, lifecycle_landing):
    rows = {r["alert_id"]: r for r in jobs.silver_alerts(spark, lifecycle_landing, as_of=AS_OF).collect()}
    assert set(rows) == {c[0] for c in CASES}
    for cid, _, _, _, _, start, end, local_start, minutes in CASES:
        r = rows[cid]
        assert r["alert_start_ts"] == _naive(start), cid
        assert r["alert_end_ts"] == _naive(end), cid
        assert str(r["alert_start_date"]) == local_start, cid
        assert r["alert_duration_minutes"] == minutes, cid
        assert str(r["alert_created_at"]) == "2024-03-09"


def test_live_flags(spark, lifecycle_landing):
    live = {r["alert_id"]: r["live"] for r in jobs.mark_live(spark, lifecycle_landing, as_of=AS_OF).collect()}
    assert live == {c[0]: c[4] for c in CASES}


def test_active_and_upcoming_compare_instants(spark, lifecycle_landing):
    active = {r["alert_id"] for r in reports.active_alerts(spark, lifecycle_landing, as_of=AS_OF).collect()}
    upcoming = {r["alert_id"] for r in reports.upcoming_alerts(spark, lifecycle_landing, as_of=AS_OF).collect()}
    assert active == {"open", "epoch-end", "future-end"}
    assert upcoming == {"upcoming", "withdrawn"}
    kpis = reports.alert_kpis(spark, lifecycle_landing, as_of=AS_OF).first()
    assert (kpis["active_alerts"], kpis["upcoming_alerts"], kpis["impacted_routes"]) == (3, 2, 1)


def test_listing_labels(spark, lifecycle_landing):
    rows = {r["alert_id"]: r for r in reports.active_alert_listing(spark, lifecycle_landing, as_of=AS_OF).collect()}
    assert rows["open"]["end_label"] == "Ongoing"
    assert rows["open"]["duration_label"] == "10.0 hrs"
    assert rows["future-end"]["end_label"] == "2024-03-14"
    assert rows["future-end"]["duration_label"] == "2.0 days"
    assert rows["epoch-end"]["duration_label"] == "1.0 hrs"


@pytest.fixture(scope="module")
def replay_landing(spark, tmp_path_factory):
    b = LandingBuilder()
    x = alert("X", ["Red"], "2024-03-01T00:00:00Z")
    y = alert("Y", ["Blue"], "2024-03-01T00:00:00Z")
    b.alert_pull(ts("2024-03-12 10:00"), [x, y])
    b.alert_pull(ts("2024-03-12 11:00"), [x])
    b.alert_pull(ts("2024-03-12 11:30"), [], status=503)  # a failed pull changes nothing
    b.alert_pull(ts("2024-03-12 12:00"), [])  # a successful empty pull closes every open alert
    b.alert_pull(ts("2024-03-12 13:00"), [y])
    return b.write(spark, str(tmp_path_factory.mktemp("replay")))


REPLAY = [
    ("2024-03-12 10:00", None, None),
    ("2024-03-12 11:00", None, "2024-03-12 10:30"),
    ("2024-03-12 11:45", None, "2024-03-12 10:30"),
    ("2024-03-12 12:00", "2024-03-12 11:30", "2024-03-12 10:30"),
    ("2024-03-12 13:00", "2024-03-12 11:30", None),
]


@pytest.mark.parametrize("at,x_end,y_end", REPLAY)
def test_snapshot_replay(spark, replay_landing, at, x_end, y_end):
    ends = {r["alert_id"]: r["alert_end_ts"] for r in jobs.silver_alerts(spark, replay_landing, as_of=ts(at)).collect()}
    assert ends == {"X": _naive(x_end), "Y": _naive(y_end)}


def test_incremental_refresh_replays_to_the_same_state(spark, replay_landing, tmp_path):
    store = str(tmp_path / "store")
    for at, _, _ in REPLAY:
        jobs.refresh_layers(spark, replay_landing, as_of=ts(at), store=store)
    from railpulse.plans.tables import LayerTables

    stored = LayerTables(spark, store).read("silver_alerts")
    direct = jobs.silver_alerts(spark, replay_landing, as_of=ts(REPLAY[-1][0]))
    assert stored.exceptAll(direct).count() == 0 and direct.exceptAll(stored).count() == 0


def test_episodes_and_events(spark, replay_landing):
    eps = sorted(
        (r["alert_id"], r["episode"], r["pulls"], r["open"])
        for r in jobs.alert_presence_episodes(spark, replay_landing).collect()
    )
    assert eps == [("X", 1, 2, False), ("Y", 1, 1, False), ("Y", 2, 1, True)]
    events = sorted((r["alert_id"], str(r["pulled_at"]), r["event"]) for r in jobs.alert_lifecycle_events(spark, replay_landing).collect())
    assert events == [
        ("X", "2024-03-12 10:00:00", "open"),
        ("X", "2024-03-12 12:00:00", "close"),
        ("Y", "2024-03-12 10:00:00", "open"),
        ("Y", "2024-03-12 11:00:00", "close"),
        ("Y", "2024-03-12 13:00:00", "reopen"),
    ]


def test_kpi_history_matches_kpis_at_each_pull(spark, replay_landing):
    history = {r["pulled_at"]: r for r in jobs.kpi_history(spark, replay_landing).collect()}
    assert len(history) == 4
    for at, row in history.items():
        k = reports.alert_kpis(spark, replay_landing, as_of=at).first()
        assert (row["active_alerts"], row["upcoming_alerts"], row["impacted_routes"]) == (
            k["active_alerts"], k["upcoming_alerts"], k["impacted_routes"]
        ), at
