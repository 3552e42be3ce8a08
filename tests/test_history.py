"""History queries on the smallest sample agree with per-snapshot recomputation and brute force."""

import pytest

from railpulse.plans import jobs, reports
from support import scale_dir


@pytest.fixture(scope="module")
def folder():
    return scale_dir("sf0.001")


def test_kpi_history_equals_kpis_at_sampled_pulls(spark, folder):
    history = jobs.kpi_history(spark, folder).orderBy("pulled_at").collect()
    busy = [r for r in history if r["active_alerts"] or r["upcoming_alerts"]]
    step = max(1, len(busy) // 6)
    sample = busy[::step][:6] + history[:1] + history[-1:]
    for row in sample:
        k = reports.alert_kpis(spark, folder, as_of=row["pulled_at"]).first()
        assert (row["active_alerts"], row["upcoming_alerts"], row["impacted_routes"]) == (
            k["active_alerts"], k["upcoming_alerts"], k["impacted_routes"]
        ), row["pulled_at"]


def test_episodes_equal_brute_force(spark, folder):
    f = jobs.Feeds(spark, folder)
    pulls = [r["pull_id"] for r in f.ok_pulls("alerts").orderBy("pulled_at", "pull_id").collect()]
    index = {p: i for i, p in enumerate(pulls, 1)}
    seen: dict[tuple, list[int]] = {}
    for r in jobs.flatten_alerts(spark, folder).select("alert_id", "route", "pull_id").collect():
        seen.setdefault((r["alert_id"], r["route"]), []).append(index[r["pull_id"]])
    expect = set()
    for key, idxs in seen.items():
        idxs.sort()
        start, ep = idxs[0], 0
        for j, i in enumerate(idxs):
            if j + 1 == len(idxs) or idxs[j + 1] != i + 1:
                ep += 1
                expect.add((*key, ep, i - start + 1, i == len(pulls)))
                if j + 1 < len(idxs):
                    start = idxs[j + 1]
    got = {(r["alert_id"], r["route"], r["episode"], r["pulls"], r["open"]) for r in jobs.alert_presence_episodes(spark, folder).collect()}
    assert got == expect
