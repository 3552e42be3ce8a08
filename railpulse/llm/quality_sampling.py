"""Selecting texts that resemble a target by importance resampling.

Two generative models count hashed n-grams of bytes: one over target texts, one over
all raw texts. The ratio of the two probabilities is a text's importance weight.
Adding Gumbel noise to log weights and taking the k highest samples k texts without
replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.llm.storage import stored

BUCKETS = 1 << 16
# Weights are those of a text of this many n-grams, so that length does not decide.
EVIDENCE = 100
BINS = 1024


def hashed_ngrams(text: str | None) -> np.ndarray:
    """A bucket for every three bytes of the text, the last ones filled up with line ends."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace") + b"\n\n", np.uint8).astype(np.uint32)
    packed = raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]
    return (packed * np.uint32(0x9E3779B1)) >> np.uint32(16)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of a whole task, one row a bucket, for target and raw texts."""
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for text, target in zip(batch.column("text").to_pylist(), batch.column("target").to_pylist(), strict=True):
            own = np.bincount(hashed_ngrams(text), minlength=BUCKETS)
            counts[1] += own
            if target:
                counts[0] += own
    used = np.flatnonzero(counts[1])
    yield pa.RecordBatch.from_pydict({"bucket": used, "target": counts[0, used], "raw": counts[1, used]})


def log_ratios(docs: DataFrame, is_target: Column) -> np.ndarray:
    """Log probability ratio of target to raw texts for each bucket, smoothed by one count.

    All texts are counted; the driver receives at most ``BUCKETS`` rows.
    """
    flagged = docs.select("text", F.coalesce(is_target, F.lit(False)).alias("target"))
    rows = (
        flagged.mapInArrow(_counted, "bucket long, target long, raw long")
        .groupBy("bucket").agg(F.sum("target").alias("target"), F.sum("raw").alias("raw"))
        .toArrow()
    )
    counts = np.ones((2, BUCKETS))
    counts[:, rows["bucket"].to_numpy()] += np.array([rows["target"].to_numpy(), rows["raw"].to_numpy()])
    target, raw = np.log(counts / counts.sum(axis=1, keepdims=True))
    return target - raw


def resample(docs: DataFrame, is_target: Column, share: float, seed: int = 23) -> DataFrame:
    """Sample a ``share`` of the documents in proportion to their importance weights.

    ``docs`` needs ``doc_id`` and ``text``; ``is_target`` marks the rows that the target
    model learns from (null: no). Returns one row per document: ``doc_id, log_weight,
    draw`` (log weight plus Gumbel noise hashed from seed and ``doc_id``) and ``kept``,
    true for the ``round(share * rows)`` highest draws. Null and empty texts weigh 0 as
    log weight. Rows equal in ``doc_id`` and draw are kept or dropped together.
    """
    ratios = log_ratios(docs, is_target)

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = map(hashed_ngrams, batch.column("text").to_pylist())
            weights = [EVIDENCE * float(ratios[g].mean()) if len(g) else 0.0 for g in grams]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(weights, pa.float64())], ["doc_id", "log_weight"])

    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) * F.lit(2.0**-53)
    draws = stored(
        docs.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(weighed, "doc_id long, log_weight double")
        .withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform)))
    )
    return draws.withColumn("kept", F.col("draw") >= F.lit(kth_highest(draws, "draw", round(share * draws.count()))))


def kth_highest(rows: DataFrame, column: str, k: int) -> float:
    """The exact k-th highest value of a double column (infinity for k = 0).

    Histograms narrow the range that holds it; the driver receives at most ``BINS``
    counts each time.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    if k < 1 or low is None:
        return float("inf")
    while low < high:
        width = (high - low) / BINS
        # Values past the last full bin, as rounding may leave, belong to it.
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(BINS - 1)) if width else F.lit(0)
        bins = (
            rows.where(F.col(column).between(low, high)).groupBy(place.alias("place"))
            .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
            .collect()
        )
        for found in sorted(bins, key=lambda b: -b.place):
            if k <= found.n:
                break
            k -= found.n
        if (found.low, found.high) == (low, high):
            break
        low, high = found.low, found.high
    return high
