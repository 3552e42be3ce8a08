"""Functions of ``(spark, folder)`` that apply the operators to the folder's tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm.byte_bpe import encode_documents
from railpulse.llm.filter_audit import audit_filters, document_failures
from railpulse.llm.language_id import identify_languages, learn_profiles
from railpulse.llm.ngram_join import near_duplicate_groups
from railpulse.llm.personal_data import KINDS, find_personal_data
from railpulse.llm.quality_sampling import resample
from railpulse.llm.repeated_passages import repeated_passages
from railpulse.llm.source_mixing import mix_sources, tempered_weights
from railpulse.llm.vector_dedup import near_duplicate_vectors
from railpulse.llm.vector_search import nearest_vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, similarity 0.85."""
    return near_duplicate_groups(_table(spark, folder, "documents"), width=4, percent=85)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    profiles = learn_profiles(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, folder: str, rank_path: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the decoded bytes.

    ``rank_path`` defaults to the multilingual ranks in the folder ``TOKENIZER_DIR`` names.
    """
    path = rank_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = encode_documents(_table(spark, folder, "documents"), path, decode=True)
    return tokens.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the fixed patterns, their digest, all spans."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["base"])
    found = find_personal_data(_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        *map(number, KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, repeated so that a source's share follows the square root of its size."""
    docs = _table(spark, folder, "documents")
    return mix_sources(docs, tempered_weights(docs, power=0.5))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage that a document shares with others, and whether its place is kept."""
    return repeated_passages(_table(spark, folder, "documents"))


def top_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best other vectors for every hundredth vector."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors whose cosine is at least 0.95."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"), cosine=0.95)


def quality_sample(spark: SparkSession, folder: str, learned: int = 5000) -> DataFrame:
    """As large a share of the documents as of the labels is good and not toxic, sampled towards these.

    The target model learns from at most ``learned`` of the good ones, picked by a hash of
    their id. Without labels nothing tells texts apart, and all are kept.
    """
    labels = _table(spark, folder, "labels").withColumn("good", F.expr("quality = 1 AND toxic = 0"))
    share = labels.agg(F.avg(F.col("good").cast("int"))).first()[0]
    good = labels.where("good").select("doc_id")
    targets = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(learned).withColumn("target", F.lit(True))
    docs = _table(spark, folder, "documents").select("doc_id", "text").join(F.broadcast(targets), "doc_id", "left")
    return resample(docs, F.col("target"), share=1.0 if share is None else share)


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Effects of five text filters on every source, for each order they could run in."""
    failures = document_failures(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return audit_filters(failures, "ABCDE")
