"""Source mixing: shares, repeatability, Poisson spread and odd rows."""

from collections import Counter

from pyspark.sql import functions as F

from railpulse.llm.source_mixing import mix_sources, tempered_weights


def test_shares_follow_weights(spark):
    docs = spark.range(40000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 7, "big").when(F.col("id") % 10 < 9, "small").alias("source"),
        F.lit("t").alias("text"), F.lit(9).alias("copy"), F.lit(1).alias("n"),
    )
    weights = spark.createDataFrame([("big", 1.0), ("small", 2.0), (None, 1.0), ("absent", 5.0)], "source string, weight double")
    rows = mix_sources(docs, weights).cache()
    shares = Counter(r.source for r in rows.select("source").collect())
    total = sum(shares.values())
    assert rows.columns == ["doc_id", "source", "text", "n", "copy"]
    assert abs(total - 40000) < 1200
    assert abs(shares["small"] / total - 0.5) < 0.02 and abs(shares[None] / total - 0.25) < 0.02
    # Copies of one document follow a Poisson distribution of mean 2.5: variance equals mean.
    copies = Counter(r.doc_id for r in rows.where("source = 'small'").collect())
    numbers = [copies[i] for i in range(40000) if 7 <= i % 10 < 9]
    mean = sum(numbers) / len(numbers)
    assert abs(mean - 2.5) < 0.1 and abs(sum((n - mean) ** 2 for n in numbers) / len(numbers) - mean) < 0.2
    again = mix_sources(docs.repartition(3), weights)
    assert again.exceptAll(rows).count() == rows.exceptAll(again).count() == 0
    ids = [r.doc_id for r in rows.select("doc_id").limit(1000).collect()]
    assert ids != sorted(ids)


def test_odd_tables(spark):
    schema = "doc_id long, source string, text string"
    empty = spark.createDataFrame([], schema)
    assert mix_sources(empty, tempered_weights(empty)).count() == 0
    docs = spark.createDataFrame([(i, "one", None) for i in [1, 1, 2, 3]], schema)
    weights = spark.createDataFrame([("one", 0.0)], "source string, weight double")
    assert mix_sources(docs, weights).count() == 0
    repeated = Counter(r.doc_id for r in mix_sources(docs, tempered_weights(docs), seed=5).collect())
    assert repeated[1] % 2 == 0
    large = spark.range(2).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"))
    rare = large.unionByName(spark.range(10, 4010).select(F.col("id").alias("doc_id"), F.lit("r").alias("source")))
    weights = spark.createDataFrame([("s", 1.0), ("r", 1.0)], "source string, weight double")
    assert 1700 < mix_sources(rare, weights).where("source = 's'").count() < 2300
