"""Exact top-k search by inner product, with branch and bound over blocks of dimensions.

Vectors lie in columns: one array per dimension block. Scores are summed block by
block; the mass that a query and a candidate have left bounds what later blocks can
add, and candidates that cannot reach the k-th best any more are compacted away.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.llm.storage import stored

DIMENSIONS_AT_ONCE = 16
ROWS_AT_ONCE = 4096
# Sums of products of scaled components up to this size fit a long, over 2**14 dimensions.
# Vectors with larger ones are packed apart and compared in whole numbers of any size.
LARGEST_COMPONENT = float(1 << 24)
LARGEST_LONG = (1 << 63) - 1


def _packed(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    """Rows of up to ``ROWS_AT_ONCE`` vectors of one length: their ids and components."""
    for batch in batches:
        ids = batch.column("vec_id").to_numpy()
        alike: dict[tuple[int, bool], list[tuple[int, np.ndarray]]] = {}
        for vec_id, vector in zip(ids.tolist(), batch.column("embedding").to_pylist(), strict=True):
            if vector and None not in vector and np.isfinite(values := np.array(vector, np.float64)).all():
                large = bool(np.abs(values).max() > LARGEST_COMPONENT / scale - 1)
                alike.setdefault((len(vector), large), []).append((vec_id, values))
        for (length, large), rows in alike.items():
            for at in range(0, len(rows), ROWS_AT_ONCE):
                part = rows[at : at + ROWS_AT_ONCE]
                yield pa.RecordBatch.from_pydict({
                    "length": pa.array([length], pa.int32()),
                    "large": pa.array([large], pa.bool_()),
                    "ids": pa.array([np.array([r[0] for r in part], np.int64).tobytes()], pa.binary()),
                    "vectors": pa.array([np.array([r[1] for r in part]).T.tobytes()], pa.binary()),
                })


def _whole(components: np.ndarray, scale: int, large: bool) -> np.ndarray:
    """``floor(scale * x)`` of every component, as longs or as whole numbers of any size."""
    if not large:
        return np.floor(components * scale).astype(np.int64)
    exact = np.vectorize(lambda x: math.floor(Fraction(x) * scale), otypes=[object])
    return exact(components)


def best_of_block(query: np.ndarray, columns: np.ndarray, left: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of all candidates that may be among the ``k`` best.

    ``columns`` holds one row per dimension; ``left[b]`` is the length that each
    candidate has in the blocks from ``b`` on.
    """
    alive = np.arange(columns.shape[1])
    score = np.zeros(len(alive), columns.dtype)
    for b, at in enumerate(range(0, len(query), DIMENSIONS_AT_ONCE)):
        dims = slice(at, at + DIMENSIONS_AT_ONCE)
        score = score + query[dims] @ columns[dims, alive]
        rest = np.linalg.norm(query[at + DIMENSIONS_AT_ONCE :].astype(np.float64)) * left[b + 1][alive] * (1 + 1e-9)
        if len(alive) > k:
            about = score.astype(np.float64)
            least = np.partition(about - rest, len(alive) - k)[len(alive) - k]
            keep = about + rest >= least - np.abs(least) * 1e-9
            alive, score = alive[keep], score[keep]
    return alive, score


def _searched(batches: Iterator[pa.RecordBatch], k: int, scale: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            if row["length"] != row["query_length"]:
                continue
            ids, query_ids = (np.frombuffer(row[c], np.int64) for c in ("ids", "query_ids"))
            large = row["large"] or row["query_large"]
            columns, queries = (
                _whole(np.frombuffer(row[c]).reshape(row["length"], -1), scale, large) for c in ("vectors", "queries")
            )
            squares = np.square(columns.astype(np.float64))
            starts = range(0, row["length"] + DIMENSIONS_AT_ONCE, DIMENSIONS_AT_ONCE)
            left = [np.sqrt(squares[at:].sum(axis=0)) for at in starts]
            for query_id, query in zip(query_ids, queries.T, strict=True):
                # One more than k, as the query's own row may be among them.
                places, scores = best_of_block(query, columns, left, k + 1)
                other = ids[places] != query_id
                found, scores = ids[places][other], scores[other]
                if large:
                    scores = np.array([max(-LARGEST_LONG, min(LARGEST_LONG, s)) for s in scores], np.int64)
                best = np.lexsort((found, -scores))[:k]
                yield pa.RecordBatch.from_pydict({
                    "query_id": np.full(len(best), query_id), "vec_id": found[best], "score": scores[best],
                })


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` other vectors of the highest inner product with each query.

    Both tables need ``vec_id`` and ``embedding``. Components become
    ``floor(scale * x)``, so scores are exact whole numbers, held to the range of a long;
    ties go to the smaller ``vec_id``. Vectors that are null, empty or hold a null or
    non-finite component take no part, nor do rows without ``vec_id``, and vectors meet only those of their own
    length. Returns ``query_id, rank`` (from 1), ``vec_id, score``. Queries are
    compared with all vectors in packed blocks; each pair of blocks sends on at most
    ``k`` rows a query.
    """
    schema = "length int, large boolean, ids binary, vectors binary"

    def packed(rows: DataFrame) -> DataFrame:
        named = rows.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long"), "embedding")
        return named.mapInArrow(lambda b: _packed(b, scale), schema)

    blocks = stored(packed(queries)).select(
        F.col("length").alias("query_length"), F.col("large").alias("query_large"),
        F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        packed(vectors)
        .crossJoin(blocks)
        .mapInArrow(lambda b: _searched(b, k, scale), "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
