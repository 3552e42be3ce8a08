"""Each query with a reference statement returns the same rows as DuckDB running it."""

import pytest

from railpulse.plans import jobs, reports
from railpulse.plans.reference_sql import reference_sql_texts
from support import assert_same_rows, data_root, duck

NAMES = sorted(reference_sql_texts())


def query(name):
    return getattr(jobs, name, None) or getattr(reports, name)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return f"{data_root()}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, folder, con, name):
    actual = query(name)(spark, folder).toPandas()
    expected = con.execute(reference_sql_texts()[name]).df()
    assert_same_rows(actual, expected, name)
