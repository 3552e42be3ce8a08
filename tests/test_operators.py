"""Operators on small made-up frames: intervals, upserts, high water, labels, shares and fits."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from railpulse.functions.text import duration_label, round_half_even
from railpulse.operators.intervals import distinct_in_force_per_day, pairs_in_force
from railpulse.operators.keyed import KeyValidationError, first_per_key, latest_per_key, sync_columns, upsert_by_key
from railpulse.operators.runs import presence_runs
from railpulse.operators.stats import least_squares, tenth_percent
from railpulse.plans import history, incremental, layers, measures

D = dt.date


def test_distinct_alerts_per_day_counts_branches_once(spark):
    days = spark.createDataFrame([("Green Line", D(2024, 1, d)) for d in range(1, 5)], "route_name string, service_date date")
    iv = spark.createDataFrame(
        [("Green Line", "a", D(2024, 1, 1), D(2024, 1, 2)), ("Green Line", "a", D(2024, 1, 2), D(2024, 1, 3))],
        "route_name string, alert_id string, s date, e date",
    )
    out = distinct_in_force_per_day(days, iv, "route_name", "service_date", "alert_id", "s", "e", "n")
    assert [r["n"] for r in out.orderBy("service_date").collect()] == [1, 1, 1, 0]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["L1", "L2"]), st.integers(0, 5), st.integers(0, 20), st.integers(0, 8)), max_size=25))
def test_interval_sweep_equals_brute_force(spark, intervals):
    base = D(2024, 1, 1)
    rows = [(g, f"id{i}", base + dt.timedelta(s), base + dt.timedelta(s + n)) for g, i, s, n in intervals]
    days_rows = [(g, base + dt.timedelta(d)) for g in ("L1", "L2") for d in range(0, 30, 2)]
    days = spark.createDataFrame(days_rows, "g string, d date")
    iv = spark.createDataFrame(rows, "g string, id string, s date, e date")
    got = {(r["g"], r["d"]): r["n"] for r in distinct_in_force_per_day(days, iv, "g", "d", "id", "s", "e", "n").collect()}
    for g, day in days_rows:
        expect = len({i for gg, i, s, e in rows if gg == g and s <= day <= e})
        assert got[(g, day)] == expect
    pairs = pairs_in_force(days, iv, "g", "d", "s", "e").collect()
    expect_pairs = sum(max(1, sum(1 for gg, i, s, e in rows if gg == g and s <= day <= e)) for g, day in days_rows)
    assert len(pairs) == expect_pairs


def test_upsert_replaces_inserts_and_keeps(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    updates = spark.createDataFrame([("b", None), ("c", 3)], "k string, v int")
    once = upsert_by_key(target, updates, ["k"])
    assert sorted(once.collect()) == sorted([("a", 1), ("b", None), ("c", 3)])
    twice = upsert_by_key(once, updates, ["k"])
    assert sorted(twice.collect()) == sorted(once.collect())


@pytest.mark.parametrize("rows", [[("b", 1), ("b", 2)], [(None, 1)]])
def test_upsert_rejects_bad_keys(spark, rows):
    target = spark.createDataFrame([("a", 1)], "k string, v int")
    with pytest.raises(KeyValidationError):
        upsert_by_key(target, spark.createDataFrame(rows, "k string, v int"), ["k"])


def test_sync_columns_adds_drops_and_casts(spark):
    stored = spark.createDataFrame([("a", 1, "x")], "k string, v int, gone string")
    incoming = spark.createDataFrame([], "k string, v bigint, added double").schema
    out = sync_columns(stored, incoming)
    assert out.schema == incoming and out.collect() == [("a", 1, None)]


def test_first_and_latest_per_key(spark):
    df = spark.createDataFrame([("k", 2, "b"), ("k", 1, "a"), ("k", 3, "c"), ("j", 1, "z")], "key string, o int, v string")
    assert sorted(first_per_key(df, ["key"], ["o"]).collect()) == [("j", 1, "z"), ("k", 1, "a")]
    assert sorted(latest_per_key(df, ["key"], ["o"]).collect()) == [("j", 1, "z"), ("k", 3, "c")]


def test_rows_since_high_water_includes_equality(spark):
    t = lambda h: dt.datetime(2024, 1, 1, h)
    target = spark.createDataFrame([(t(11),)], "ingestion_timestamp timestamp")
    source = spark.createDataFrame([(t(10),), (t(11),), (t(12),)], "ingestion_timestamp timestamp")
    got = sorted(r[0].hour for r in incremental.rows_since_high_water(source, target).collect())
    assert got == [11, 12]
    empty = spark.createDataFrame([], "ingestion_timestamp timestamp")
    assert incremental.rows_since_high_water(source, empty).count() == 3


def test_late_data_lookback(spark):
    pulls = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1, 10)), (2, dt.datetime(2024, 4, 1, 10)), (3, dt.datetime(2024, 7, 1, 10))],
        "pull_id bigint, pulled_at timestamp",
    )
    staged = spark.createDataFrame([(2, D(2024, 1, 31)), (2, D(2023, 12, 5))], "pull_id bigint, service_date date")
    got = {r["pull_id"]: (r["max_stored_date"], r["since_date"]) for r in history.late_data_lookback(staged, pulls).collect()}
    assert got == {1: (None, D(2024, 1, 1)), 2: (None, D(2024, 1, 1)), 3: (D(2024, 1, 31), D(2023, 11, 1))}


def test_route_type_labels(spark):
    bronze = spark.createDataFrame(
        [(str(i), t) for i, t in enumerate([0, 1, 3, None])],
        "route_id string, route_type bigint",
    ).select("route_id", F.lit("n").alias("long_name"), "route_type", F.lit("c").alias("color"), F.lit("d").alias("description"),
             F.lit(None).cast("string").alias("direction_destinations"), F.lit("s").alias("ingestion_source"),
             F.current_timestamp().alias("ingestion_timestamp"))
    got = [r["route_type"] for r in layers.silver_routes(bronze).orderBy("route_id").collect()]
    assert got == ["Light Rail", "Heavy Rail", "3", None]


def test_duration_labels(spark):
    df = spark.createDataFrame([(v,) for v in [-1.0, 59.9, 60.0, 75.0, 1439.0, 1440.0, None, 2.5]], "m double")
    got = [r[0] for r in df.select(duration_label("m")).collect()]
    assert got == ["N/A", "59 min", "1.0 hrs", "1.2 hrs", "24.0 hrs", "1.0 days", "N/A", "2 min"]


def test_rounding_follows_the_binary_value(spark):
    df = spark.createDataFrame([(v,) for v in [2.675, 0.125, 0.375, 1.005, -0.125]], "x double")
    assert [r[0] for r in df.select(round_half_even("x", 2)).collect()] == [round(v, 2) for v in [2.675, 0.125, 0.375, 1.005, -0.125]]


def test_median_and_shares(spark):
    gold = spark.createDataFrame([(v,) for v in [1, 2, 3, 10, None]], "alert_duration_minutes bigint")
    r = measures.median_alert_duration(gold).first()
    assert (r["median_minutes"], r["median_label"]) == (2.5, "2 min")
    rows = [("R", "A")] + [("R", "B")] * 15 + [("R", None)] * 4
    df = spark.createDataFrame(rows, "route_id string, alert_cause string")
    got = {r["alert_cause"]: r["pct"] for r in measures.share_by_route(df, "alert_cause").collect()}
    assert got == {"A": 6.2, "B": 93.8}
    one = spark.createDataFrame([(1, 16)], "a long, b long").select(tenth_percent(F.col("a"), F.col("b"))).first()[0]
    assert one == 6.2


def test_least_squares(spark):
    df = spark.createDataFrame([(30.0, 100.0), (40.0, 120.0), (50.0, 140.0), (None, 999.0)], "x double, y double")
    r = least_squares(df, "y", "x").first()
    assert (r["slope"], r["intercept"], r["r2"], r["n"]) == (pytest.approx(2.0), pytest.approx(40.0), pytest.approx(1.0), 3)
    flat = spark.createDataFrame([(30.0, 5.0), (40.0, 5.0)], "x double, y double")
    r = least_squares(flat, "y", "x").first()
    assert r["slope"] == pytest.approx(0.0) and r["r2"] is None
    same_x = spark.createDataFrame([(1.0, 5.0), (1.0, 6.0)], "x double, y double")
    r = least_squares(same_x, "y", "x").first()
    assert r["slope"] is None and r["intercept"] is None and r["r2"] is None and r["n"] == 2


def test_active_at_the_boundary(spark):
    t = dt.datetime(2024, 3, 12, 12)
    gold = spark.createDataFrame([("a", "Red", t, t)], "alert_id string, route_id string, alert_start_ts timestamp, alert_end_ts timestamp")
    assert measures.active_alerts(gold, t).count() == 1
    assert measures.upcoming_alerts(gold, t).count() == 0
    assert measures.filter_by_lines(gold, []).count() == 0


@settings(max_examples=15, deadline=None)
@given(st.dictionaries(st.sampled_from(["a", "b", "c"]), st.sets(st.integers(1, 12), min_size=1), max_size=3))
def test_presence_runs_equal_brute_force(spark, presence):
    rows = [(k, i) for k, idxs in presence.items() for i in idxs]
    df = spark.createDataFrame(rows, "k string, idx int")
    got = sorted((r["k"], r["episode"], r["start_idx"], r["end_idx"]) for r in presence_runs(df, ["k"]).collect())
    expect = []
    for k, idxs in presence.items():
        ordered, ep, start = sorted(idxs), 0, None
        for j, i in enumerate(ordered):
            if start is None:
                start = i
            if j + 1 == len(ordered) or ordered[j + 1] != i + 1:
                ep += 1
                expect.append((k, ep, start, i))
                start = None
    assert got == sorted(expect)


def test_order_by_date(spark):
    df = spark.createDataFrame([(D(2024, 1, 2),), (None,), (D(2024, 1, 1),)], "d date")
    assert [r[0] for r in measures.order_by_date(df, "d", descending=True).collect()] == [D(2024, 1, 2), D(2024, 1, 1), None]
    assert [r[0] for r in measures.order_by_date(df, "d").collect()] == [D(2024, 1, 1), D(2024, 1, 2), None]
