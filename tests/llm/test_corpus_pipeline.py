"""Every stage of the corpus pipeline on sample documents and on odd ones."""

import os

import corpus_pipeline


def test_stages(spark):
    folder = os.environ["TEST_DATA_DIR"] + "/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        counts.append(docs.count())
    read, known, single, redacted, mixed = counts
    assert read >= known > 0.95 * read and known > single == redacted
    assert abs(mixed - redacted) < 60
    texts = {r.doc_id: r.text for r in docs.collect()}
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert len(tokens) == mixed and all(r.decoded.decode() == texts[r.doc_id] for r in tokens)


def test_odd_documents(spark):
    rows = [(1, None, None, None, None), (2, "", "en", "s", 0), (3, "?!", "en", "s", 2), (4, "a b c", None, None, 5), (5, "a b c", "en", "s", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, table, "").count() <= 20
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert [r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, kept, "").collect()] == [4]


def test_no_row_is_lost_without_labels_or_clear_ids(spark):
    long = " ".join(f"word{i}" for i in range(80))
    rows = [(None, "one of a kind, without an id"), (None, long), (7, "seven says this"), (7, "and seven says that"),
            (7, "and seven says that"), (8, long + " more"), (9, "nine stands alone"), (10, "12345"), (11, None)]
    docs = spark.createDataFrame([(i, t, None, "s", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    known = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert known.count() == 7
    kept = sorted((r.text for r in corpus_pipeline.keep_one_of_each_group(spark, known, "").collect()))
    assert [t for t in kept if not t.startswith("word0")] == [
        "and seven says that", "nine stands alone", "one of a kind, without an id", "seven says this"
    ]
    assert len(kept) == 5
