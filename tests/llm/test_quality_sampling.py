"""Importance resampling: separation of held-out labels, sample size and odd rows."""

import os

from pyspark.sql import functions as F

from railpulse.llm.quality_sampling import kth_highest, resample


def test_weights_separate_held_out_quality(spark):
    folder = os.environ["TEST_DATA_DIR"] + "/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    learned = F.col("doc_id") % 2 == 0
    found = resample(docs.join(labels, "doc_id", "left"), learned & (F.col("quality") == 1), share=0.9)
    assert found.where("kept").count() == 900
    rows = found.join(labels.where(~learned), "doc_id").collect()
    good, poor = ([r.log_weight for r in rows if r.quality == q] for q in (1, 0))
    above = sum(g > p for g in good for p in poor) / len(good) / len(poor)
    assert above > 0.7


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "a text"), (3, "a text"), (4, "x" * 100000), (5, "another text")]
    docs = spark.createDataFrame([(*r, 1.0, True) for r in rows], "doc_id long, text string, draw double, kept boolean")
    found = resample(docs, F.col("doc_id") == 3, share=1.0)
    assert found.where("kept").count() == 6
    assert found.where("doc_id = 3").select("draw").distinct().count() == 1
    assert resample(docs, F.lit(None).cast("boolean"), share=0.0).where("kept").count() == 0
    assert resample(docs.limit(0), F.lit(True), share=0.5).count() == 0


def test_kth_highest(spark):
    values = [float(i * i % 977) for i in range(5000)] + [1e9, -1e300]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 700, 4999, 5002):
        assert kth_highest(rows, "v", k) == sorted(values, reverse=True)[k - 1]
