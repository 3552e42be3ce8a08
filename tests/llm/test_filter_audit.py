import duckdb
import pandas as pd
import pytest

from railpulse.llm.filter_audit import audit_filters, document_failures
from railpulse.llm.queries import filter_audit
from railpulse.llm.reference_sql import FILTER_AUDIT
from tests.support import assert_same_rows, scale_dir

COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def expected(documents: pd.DataFrame, labels: pd.DataFrame) -> pd.DataFrame:
    con = duckdb.connect()
    con.register("documents", documents)
    con.register("labels", labels)
    return con.sql(FILTER_AUDIT).df()


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_equals_running_every_document_through_every_order(spark, folder):
    path = scale_dir(folder)
    frames = [pd.read_parquet(f"{path}/{name}.parquet") for name in ("documents", "labels")]
    assert_same_rows(filter_audit(spark, path).toPandas()[COLUMNS], expected(*frames)[COLUMNS])


def test_odd_documents(spark):
    varied = " ".join(f"w{i}" for i in range(250))
    rows = [
        (5, varied, "a"),
        (3, varied, None),
        (4, varied, "a"),
        (1, None, ""),
        (2, "", "a"),
        (6, "word word \x0b\x1c " * 300, "a"),
        (7, "ÉCOLE " * 200, "b"),
        (8, "SHOUT 100%", "b"),
        (9, varied + " # " + "x" * 100_000, "b"),
    ]
    labels = [(3, 1, 0), (4, 1, 1), (5, None, None), (8, 0, 1), (99, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = audit_filters(document_failures(docs.withColumn("part", docs.text), marks), "ABCDE").toPandas()
    assert_same_rows(found[COLUMNS], expected(docs.toPandas(), marks.toPandas())[COLUMNS])
    assert audit_filters(document_failures(docs.limit(0), marks), "ABCDE").count() == 0


def test_rows_without_id_or_repeated(spark):
    rows = [(1, "same text", "a"), (1, "same text", "a"), (None, "same text", "a"), (2, "same text", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    repeats = document_failures(docs, labels).where("E").count()
    assert repeats == 1  # only document 2 has a smaller id with its text
