"""Helpers shared by the tests: test-data location, DuckDB views and frame comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

LANDED_TABLES = ("feed_pulls", "alert_snapshots", "route_records", "gate_entries", "weather_observations")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


def scale_dir(name: str) -> str:
    return f"{data_root()}/{name}"


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the landed tables registered as views under their names."""
    con = duckdb.connect()
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (x is pd.NaT or (not isinstance(x, (list, dict, str)) and pd.isna(x))) else x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, label: str = "") -> None:
    """Compare two frames as multisets of rows (floats to six decimals, instants as naive UTC)."""
    assert list(actual.columns) == list(expected.columns), f"{label}: columns {list(actual.columns)} != {list(expected.columns)}"
    a, e = rows_of(actual, actual.columns), rows_of(expected, expected.columns)
    assert len(a) == len(e), f"{label}: {len(a)} rows != {len(e)} expected"
    mismatches = [(x, y) for x, y in zip(a, e) if x != y]
    assert not mismatches, f"{label}: {len(mismatches)} rows differ, first {mismatches[:2]}"
