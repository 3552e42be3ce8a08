"""Passages that several documents share, found by content-defined chunks.

A gear rolling hash over 32 bytes is taken at every place, and texts are cut where it
is the least for 16 bytes around. So equal passages are cut alike wherever they stand,
an insertion moves only the cuts next to it, and chunks have some 17 to 70 bytes.
Chunks are compared by digest; neighbouring repeated chunks that first stand in the same
document join into passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.llm.storage import stored

# Stretches without a least hash, such as one repeated word, are cut after so many bytes.
LONGEST_CHUNK = 512
# The inner chunks of a passage of 50 words cover at least this many bytes.
LEAST_BYTES = 120
_GEAR = np.random.default_rng(11).integers(0, 1 << 32, 256, dtype=np.uint32)


def chunk_ends(raw: bytes) -> np.ndarray:
    """The end of every chunk of ``raw``.

    The gear hash ``h = 2 * h + gear[byte]`` in 32 bits depends on 32 bytes, so five
    doublings of the window give it at every place at once.
    """
    h = _GEAR[np.frombuffer(raw, np.uint8)]
    for step in (1, 2, 4, 8, 16):
        h[step:] += h[:-step] << np.uint32(step)
    edge = np.full(16, np.iinfo(np.uint32).max, np.uint32)
    least = np.concatenate((edge, h, edge))
    for step in (1, 2, 4, 8):
        least[step:] = np.minimum(least[step:], least[:-step])
    before, after = least[15 : 15 + len(h)], least[32 : 32 + len(h)]
    cuts = np.flatnonzero((h < before) & (h <= after)) + 1
    ends = np.unique(np.append(cuts, len(raw))) if len(raw) else cuts[:0]
    lengths = np.diff(ends, prepend=0)
    if len(lengths) and lengths.max() > LONGEST_CHUNK:
        starts = ends - lengths
        ends = np.concatenate([
            np.append(np.arange(s + LONGEST_CHUNK, e, LONGEST_CHUNK), e) for s, e in zip(starts, ends, strict=True)
        ])
    return ends


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            raw = (text or "").encode("utf-8", "replace")
            ends = chunk_ends(raw)
            starts = [0, *ends[:-1].tolist()] if len(ends) else []
            digests = [xxhash.xxh3_64_intdigest(raw[s:e]) for s, e in zip(starts, ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": np.full(len(ends), doc_id, np.int64),
                "number": np.arange(len(ends), dtype=np.int32),
                "end": ends.astype(np.int32),
                "length": np.diff(ends, prepend=0).astype(np.int32),
                "digest": np.array(digests, np.uint64).view(np.int64),
                "last": ends == len(raw),
            })


def repeated_passages(docs: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Every place where a document repeats a passage of another document.

    ``docs`` needs a unique long ``doc_id`` and ``text``; other columns are ignored,
    and rows without ``doc_id`` take no part.
    Returns ``doc_id, start, end, first_doc_id, kept``: byte places in the UTF-8 text,
    the smallest document that holds each chunk of the passage, and whether this document is
    that one, so that dropping the other places leaves every chunk in its first document.
    A repeated stretch counts from ``least_bytes`` on; it is split into passages where the
    first document changes, and these may be shorter. A stretch is exact to one chunk where
    it borders on text of its own: a lone chunk there, cut alike by chance in later
    documents only, is no passage and stays in all of them. Repeats inside one document
    alone do not count. Null and empty texts have no passages.
    """
    chunks = stored(
        docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _chunks, "doc_id long, number int, end int, length int, digest long, last boolean"
        )
    )
    repeated = stored(
        chunks.groupBy("digest")
        .agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id"))
        .where("first_doc_id < last_doc_id")
        .drop("last_doc_id")
    )
    by_place = Window.partitionBy("doc_id").orderBy("number")
    moved = F.col("first_doc_id") != F.lag("first_doc_id").over(by_place)
    whole = Window.partitionBy("doc_id", "stretch")
    onward = whole.orderBy("passage")
    before, after = F.lag("first_doc_id").over(onward), F.lead("first_doc_id").over(onward)
    # The cut of such a chunk depends on the text around the stretch.
    blurred = (F.col("chunks") == 1) & (
        (before.isNull() & (after < F.col("first_doc_id")) & (F.col("start") > 0))
        | (after.isNull() & (before < F.col("first_doc_id")) & ~F.col("last"))
    )
    return (
        chunks.join(repeated, "digest")
        .withColumn("stretch", F.col("number") - F.row_number().over(by_place))
        .withColumn("moved", F.coalesce(moved, F.lit(False)).cast("long"))
        .withColumn("passage", F.sum("moved").over(by_place))
        .groupBy("doc_id", "stretch", "passage")
        .agg(
            F.min(F.col("end") - F.col("length")).alias("start"),
            F.max("end").alias("end"),
            F.first("first_doc_id").alias("first_doc_id"),
            F.max("last").alias("last"),
            F.count("*").alias("chunks"),
        )
        .withColumn("blurred", F.coalesce(blurred, F.lit(False)))
        .withColumn("bytes", F.sum(F.col("end") - F.col("start")).over(whole))
        .where((F.col("bytes") >= least_bytes) & ~F.col("blurred"))
        .select("doc_id", "start", "end", "first_doc_id", (F.col("first_doc_id") == F.col("doc_id")).alias("kept"))
    )
