"""The queries over whole sample tables."""

import hashlib
import os

import pytest
from .test_personal_data import plain_spans

from railpulse.llm import queries


@pytest.fixture(scope="module")
def folder():
    return os.environ["TEST_DATA_DIR"] + "/sf0.001"


def test_personal_data_spans(spark, folder):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = queries.personal_data_spans(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for row in rows:
        expected = ["{}:{}:{}".format(*s) for s in plain_spans(texts[row.doc_id])]
        assert row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert set(expected) <= set(row.spans.split(","))  or not expected
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected)


def test_tokens_decode_to_the_texts(spark, folder):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for row in queries.document_tokens(spark, folder).collect():
        assert row.decoded_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()


def test_quality_sample_leaves_out_unseen_toxic_texts(spark, tmp_path):
    folder = os.environ["TEST_DATA_DIR"] + "/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    spark.read.parquet(f"{folder}/documents.parquet").write.parquet(f"{tmp_path}/documents.parquet")
    labels.where("doc_id % 2 = 0").write.parquet(f"{tmp_path}/labels.parquet")
    found = queries.quality_sample(spark, str(tmp_path)).join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    toxic = [r.kept for r in found if r.toxic == 1]
    good = [r.kept for r in found if r.toxic == 0 and r.quality == 1]
    assert sum(toxic) < 0.5 * len(toxic) and sum(good) > 0.8 * len(good)
