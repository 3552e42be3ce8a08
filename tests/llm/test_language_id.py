"""Language profiles: held-out accuracy and odd texts."""

import os

from pyspark.sql import functions as F

from railpulse.llm.language_id import identify_languages, learn_profiles
from railpulse.llm.queries import document_languages

ENGLISH = "the cat sat on the mat and then the dog ran to the other side of the house with this and that"
GERMAN = "der hund und die katze sind nicht auf der strasse sondern in dem haus und schlafen auch noch"


def test_held_out_accuracy(spark):
    folder = os.environ["TEST_DATA_DIR"] + "/sf0.01"
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, folder).join(truth, "doc_id")
    assert found.count() == truth.count()
    right = found.where("held_out AND lang IS NOT NULL").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.95


def test_odd_texts(spark):
    labelled = spark.createDataFrame(
        [(1, ENGLISH, "en"), (2, GERMAN, "de"), (3, GERMAN, None), (4, None, "fr"), (5, "123", "es")],
        "doc_id long, text string, lang string",
    )
    profiles = learn_profiles(labelled)
    assert sorted(profiles) == ["de", "en"]
    rows = [(1, "the other house", 5), (2, "und die strasse", 5), (2, "und die strasse", 5), (3, None, 5), (4, "", 5),
            (5, " 12 ?! ", 5), (6, "THE DOG " * 20000, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    got = sorted((r.doc_id, r.lang_pred) for r in identify_languages(docs, profiles).collect())
    assert got == [(1, "en"), (2, "de"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (6, "en")]
    assert identify_languages(docs.limit(0), profiles).count() == 0
    assert {r.lang_pred for r in identify_languages(docs, learn_profiles(labelled.limit(0))).collect()} == {"und"}
