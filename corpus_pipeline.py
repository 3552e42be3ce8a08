"""A training corpus from raw documents: filtered, deduplicated, redacted, mixed and encoded.

``STAGES`` names the steps in order. Each takes ``(spark, docs, folder)`` and works on
all that the step before it kept; ``run`` writes every result before the next step
reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm.byte_bpe import encode_documents
from railpulse.llm.language_id import UNDETERMINED, identify_languages, learn_profiles
from railpulse.llm.ngram_join import near_duplicate_groups
from railpulse.llm.personal_data import redact
from railpulse.llm.source_mixing import mix_sources, tempered_weights
from railpulse.llm.storage import limit_batches, stored

# A text this far from every profile has next to no common n-gram with any language.
LEAST_LANGUAGE_SCORE = 0.05


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text, without letters or unlike every labelled language.

    Where no document is labelled there is nothing to compare with, and all that have a letter stay.
    """
    limit_batches(spark)
    if docs.where("lang IS NOT NULL AND text IS NOT NULL").isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, learn_profiles(docs))
    kept = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return kept.select(docs.columns)


def with_distinct_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_id``: the ``doc_id`` where it is one of its kind, else a number below all of them.

    Rows that lack an id or share one are few; they are written once, so that their numbers hold.
    """
    counts = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 OR doc_id IS NULL").select("doc_id")
    named = docs.withColumn("row_id", F.col("doc_id"))
    if counts.isEmpty():
        return named
    least = docs.agg(F.coalesce(F.least(F.min("doc_id"), F.lit(0)), F.lit(0))).first()[0]
    same = docs["doc_id"].eqNullSafe(counts["doc_id"])
    unclear = docs.join(counts, same, "left_semi").withColumn("row_id", least - 1 - F.monotonically_increasing_id())
    return named.join(counts, same, "left_anti").unionByName(stored(unclear))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near copies (five words, similarity 0.8).

    Each row counts by itself, also where its ``doc_id`` is NULL or repeated.
    """
    rows = with_distinct_ids(docs)
    groups = near_duplicate_groups(rows.select(F.col("row_id").alias("doc_id"), "text"), width=5, percent=80)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row_id"))
    return rows.join(first, "row_id", "left_semi").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by marks and count characters anew."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents so that a source's share follows the square root of its size."""
    return mix_sources(docs, tempered_weights(docs, power=0.5)).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, with the bytes they decode to."""
    limit_batches(spark)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_documents(docs, ranks, decode=True)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", redact_personal_data),
    ("source mix", mix_to_target_weights),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
