"""Stored layers: passes that stop, repeat, come late or build on each other, and what a merge rewrites."""

import os

import pytest
from pyspark.errors import PySparkException

from landing import LandingBuilder, alert, ts
from railpulse.operators.keyed import KeyValidationError
from railpulse.plans import jobs
from railpulse.plans.refresh import RefreshPass
from railpulse.plans.tables import LayerTables


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    b = LandingBuilder()
    x = alert("X", ["Red"], "2024-03-01T00:00:00Z")
    y = alert("Y", ["Green-B", "Green-C"], "2024-03-02T00:00:00Z", "2024-03-20T00:00:00Z")
    b.alert_pull(ts("2024-03-12 10:00"), [x, y])
    b.alert_pull(ts("2024-03-12 11:00"), [x])
    b.alert_pull(ts("2024-03-12 12:00"), [y])
    return b.write(spark, str(tmp_path_factory.mktemp("refresh")))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_pass_that_stopped_halfway_is_made_good(spark, landing, tmp_path):
    store = str(tmp_path / "store")
    jobs.refresh_layers(spark, landing, as_of=ts("2024-03-12 10:00"), store=store)
    RefreshPass(jobs.Feeds(spark, landing), LayerTables(spark, store), ts("2024-03-12 12:00")).alerts()  # and no further
    facts = jobs.refresh_layers(spark, landing, as_of=ts("2024-03-12 12:00"), store=store)
    tables = LayerTables(spark, store)
    assert _same(tables.read("silver_alerts"), jobs.silver_alerts(spark, landing, as_of=ts("2024-03-12 12:00")))
    assert _same(tables.read("gold_rail_alerts"), jobs.gold_rail_alerts(spark, landing, as_of=ts("2024-03-12 12:00")))
    assert _same(facts, jobs.line_day_facts(spark, landing, as_of=ts("2024-03-12 12:00")))


def files(folder):
    return sorted(name for _, _, names in os.walk(folder) for name in names if name.endswith(".parquet"))


@pytest.mark.parametrize("query", [jobs.bronze_alerts, jobs.silver_alerts, jobs.silver_routes, jobs.gold_rail_alerts])
def test_second_run_changes_nothing(spark, landing, tmp_path, query):
    store = str(tmp_path / "store")
    first = query(spark, landing, store=store).collect()
    written = files(store)
    assert first or query is jobs.silver_routes
    assert sorted(query(spark, landing, store=store).collect()) == sorted(first)
    assert files(store) == written


def test_merge_rewrites_only_partitions_with_changes(spark, tmp_path):
    tables = LayerTables(spark, str(tmp_path / "store"))
    schema = "service_date date, route_or_line string, total_gated_entries double, ingestion_timestamp timestamp"

    def day(text):
        return ts(text).date()

    old = [(day("2024-01-05"), "Red Line", 5.0, ts("2024-04-01")), (day("2024-02-05"), "Red Line", 6.0, ts("2024-04-01"))]
    tables.merge("bronze_ridership", spark.createDataFrame(old, schema))
    january, february = (f"{tables.root}/bronze_ridership/part=2024-0{m}-01" for m in (1, 2))
    before = files(january), files(february)
    new = [(day("2024-01-05"), "Red Line", 5.0, ts("2024-04-01")), (day("2024-02-05"), "Red Line", 9.0, ts("2024-07-01")),
           (day("2024-02-06"), "Red Line", 1.0, ts("2024-07-01"))]
    merged = tables.merge("bronze_ridership", spark.createDataFrame(new, schema), newest="ingestion_timestamp")
    assert sorted(r.total_gated_entries for r in merged.collect()) == [1.0, 5.0, 9.0]
    assert files(january) == before[0] and files(february) != before[1]
    late = [(day("2024-02-05"), "Red Line", 7.0, ts("2024-05-01"))]
    tables.merge("bronze_ridership", spark.createDataFrame(late, schema), newest="ingestion_timestamp")
    assert sorted(r.total_gated_entries for r in tables.read("bronze_ridership").collect()) == [1.0, 5.0, 9.0]
    for bad in ([new[0], new[0]], [(None, "Red Line", 1.0, ts("2024-07-01"))]):
        with pytest.raises(KeyValidationError):
            tables.merge("bronze_ridership", spark.createDataFrame(bad, schema))
        fresh = LayerTables(spark, str(tmp_path / "fresh"))
        with pytest.raises(PySparkException, match="NULL or repeated key"):
            fresh.merge("bronze_ridership", spark.createDataFrame(bad, schema))
        assert fresh.read("bronze_ridership") is None


def test_gold_views_are_published(spark, landing, tmp_path):
    jobs.refresh_layers(spark, landing, store=str(tmp_path / "store"))
    assert spark.table("gold_rail_alerts").select("alert_id", "route_id").count() == 3
    assert set(spark.table("line_day_facts").columns) >= {"service_date", "route_name", "line_alert_count"}


def test_pull_that_lands_late_is_applied(spark, tmp_path):
    b = LandingBuilder()
    x = alert("X", ["Red"], "2024-03-01T00:00:00Z")
    y = alert("Y", ["Blue"], "2024-03-02T00:00:00Z")
    b.alert_pull(ts("2024-03-12 10:00"), [x])
    b.alert_pull(ts("2024-03-12 12:00"), [x])
    store = str(tmp_path / "store")
    jobs.refresh_layers(spark, b.write(spark, str(tmp_path / "before")), store=store)
    b.alert_pull(ts("2024-03-12 11:00"), [x, y])
    landing = b.write(spark, str(tmp_path / "after"))
    jobs.refresh_layers(spark, landing, store=store)
    stored = LayerTables(spark, store).read("silver_alerts")
    assert {r.alert_id for r in stored.collect()} == {"X", "Y"}
    assert _same(stored, jobs.silver_alerts(spark, landing))
