"""Language identification by rank-order profiles of letter n-grams.

A language's profile lists its most frequent n-grams in order. A text belongs to the
language whose profile orders the text's own most frequent n-grams most alike: the
out-of-place distance adds, over those n-grams, how far their ranks lie apart.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
PROFILE_SIZE = 300
LONGEST_NGRAM = 3
# Profiles are learned from at most this many labelled documents of each language.
LEARNED_PER_LANGUAGE = 500


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of the lower-cased text and their counts.

    Everything but letters counts as one space between words. An n-gram of up to
    three characters is packed into one integer, 21 bits a character.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    letter = _letters()[points]
    if not letter.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    points = np.concatenate(([0], np.where(letter, points, 0), [0]))
    points = points[np.concatenate(([True], (points[1:] != 0) | (points[:-1] != 0)))]
    grams, packed = [points[points > 0]], points
    for n in range(2, LONGEST_NGRAM + 1):
        packed = (packed[:-1] << 21) | points[n - 1 :]
        grams.append(packed)
    ordered = np.sort(np.concatenate(grams))
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    return ordered[starts], np.diff(np.append(starts, len(ordered)))


def most_frequent(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The profile: n-grams by falling count, ties by the n-gram itself."""
    return grams[np.argsort(-counts, kind="stable")[:PROFILE_SIZE]]


def learn_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """One profile per value of ``lang`` from ``doc_id, text, lang``.

    Rows without text or language teach nothing. Of each language at most
    ``LEARNED_PER_LANGUAGE`` whole documents are read, picked by a hash of their id;
    the driver receives ``PROFILE_SIZE`` n-grams per language.
    """
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        known.select("doc_id", "lang")
        .withColumn("place", F.row_number().over(by_hash))
        .where(F.col("place") <= LEARNED_PER_LANGUAGE)
        .select("doc_id", "lang")
    )

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                grams, counts = ngram_counts(text)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(grams), pa.string()), "gram": grams, "n": counts})

    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = (
        known.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("lang", "text")
        .mapInArrow(counted, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("place", F.row_number().over(by_count))
        .where(F.col("place") <= PROFILE_SIZE)
        .collect()
    )
    profiles: dict[str, list[tuple[int, int]]] = {}
    for row in rows:
        profiles.setdefault(row.lang, []).append((row.place, row.gram))
    return {lang: np.array([g for _, g in sorted(grams)], np.int64) for lang, grams in sorted(profiles.items())}


class ProfileRanks:
    """The ranks of every profile's n-grams, one row per language."""

    def __init__(self, profiles: dict[str, np.ndarray]):
        self.languages = list(profiles)
        self.grams = np.unique(np.concatenate([*profiles.values(), np.zeros(1, np.int64)]))
        self.ranks = np.full((len(profiles), len(self.grams)), -1)
        for row, grams in enumerate(profiles.values()):
            self.ranks[row, np.searchsorted(self.grams, grams)] = np.arange(len(grams))

    def classify(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how near it is: 1 for equal order, 0 for nothing in common."""
        own = most_frequent(*ngram_counts(text or ""))
        if not len(own) or not self.languages:
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        ranks = np.where(self.grams[at] == own, self.ranks[:, at], -1)
        apart = np.where(ranks >= 0, np.abs(ranks - np.arange(len(own))), PROFILE_SIZE)
        distance = apart.sum(axis=1)
        best = int(np.argmin(distance))
        return self.languages[best], 1 - float(distance[best]) / (PROFILE_SIZE * len(own))


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), predicted from the whole text alone.

    A null text, or one without a letter, gives ``und`` and 0. Equally near languages
    give the first by name. Existing columns of those names are replaced.
    """
    kept = docs.drop("lang_pred", "score")
    ranks = ProfileRanks(profiles)
    text_at = kept.columns.index("text")

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ranks.classify(t.as_py()) for t in batch.column(text_at)]
            lang, score = pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, lang, score], [*batch.schema.names, "lang_pred", "score"])

    schema = kept.limit(0).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return kept.mapInArrow(predicted, schema)
