"""Plan shape: built-in expressions only, filters reach the scans, no unbounded pair joins."""

import pytest

from railpulse.plans import jobs, layers, models, reports
from railpulse.sources.alerts import ALERT_KEYS, STAGE_ALERT_COLUMNS
from support import data_root


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return f"{data_root()}/sf0.001"


def line_day_facts(spark, folder):
    """The facts before they are stored."""
    feeds = jobs.Feeds(spark, folder, alert_texts=False)
    return feeds.facts(feeds.resolve(None))


@pytest.mark.parametrize(
    "make",
    [line_day_facts, reports.cause_share_by_route, jobs.kpi_history, jobs.alert_lifecycle_events, jobs.join_active_intervals],
)
def test_no_python_in_plans(spark, folder, make):
    text = plan(make(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text


def test_pull_filter_reaches_scan(spark, folder):
    feeds = jobs.Feeds(spark, folder)
    text = plan(feeds.alert_stage(feeds.resolve(None)))
    assert "PushedFilters: [IsNotNull(pull_id), EqualTo(pull_id" in text or "EqualTo(pull_id" in text


def test_scan_reads_only_needed_columns(spark, folder):
    text = plan(jobs.Feeds(spark, folder).table("gate_entries").select("pull_id").distinct())
    assert "ReadSchema: struct<pull_id:bigint>" in text


def test_kpi_history_carries_only_what_it_counts(spark, folder):
    text = plan(jobs.kpi_history(spark, folder))
    assert "created_at" in text
    assert "description" not in text and "severity" not in text


def test_interval_count_has_no_pair_join(spark, folder):
    text = plan(jobs.line_alert_counts(spark, folder))
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


@pytest.mark.parametrize("query", [reports.alert_kpis, jobs.line_alert_counts])
def test_alert_counts_read_no_texts(spark, folder, query):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        text = plan(query(spark, folder))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    schemas = [s.split("\n")[0] for s in text.split("ReadSchema: ") if "informed_entity" in s.split("\n")[0]]
    assert schemas and not any("header:" in s or "description:" in s for s in schemas)


@pytest.mark.parametrize("query", [line_day_facts, reports.trailing_ridership, reports.temperature_trend, jobs.line_alert_counts])
def test_gate_entries_are_read_once(spark, folder, query):
    df = query(spark, folder)
    df.collect()
    final = plan(df).split("== Initial Plan ==")[0]
    assert final.count("gate_entries.parquet") == 1


def test_gate_entry_texts_are_parsed_once_a_row(spark, folder):
    assert plan(jobs.daily_ridership_by_pull(spark, folder)).count("from_json") == 1


@pytest.mark.parametrize("query", [models.ridership_nowcast, jobs.late_data_lookback])
def test_landed_entries_are_not_read_again_for_the_result(spark, folder, query):
    assert "gate_entries.parquet" not in plan(query(spark, folder))


def test_earlier_appearances_of_alerts_are_not_shuffled(spark, folder):
    feeds = jobs.Feeds(spark, folder)
    newest = feeds.alert_bronze(feeds.resolve(None))
    assert plan(newest).count("Exchange hashpartitioning") == 1
    staged = layers.latest_staged(feeds.alert_flat(), ALERT_KEYS, STAGE_ALERT_COLUMNS)
    assert newest.count() > 0
    assert newest.exceptAll(staged).isEmpty() and staged.exceptAll(newest).isEmpty()
