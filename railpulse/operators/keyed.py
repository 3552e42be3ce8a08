"""Keyed tables: first or latest row per key, upserts and column syncing.

Row selection per key is written as an aggregate (``min_by``/``max_by`` of a
struct) rather than a window, so Spark combines partial results map-side
before the shuffle: a key holding a large share of the rows never has to be
sorted inside one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], pick) -> DataFrame:
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    order_struct = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)])
    picked = df.groupBy(*keys).agg(pick(F.struct(*payload), order_struct).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in payload]).select(*df.columns)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row that comes first by ``order`` (ascending, NULLs first)."""
    return _pick_per_key(df, keys, order, F.min_by)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row that comes last by ``order``."""
    return _pick_per_key(df, keys, order, F.max_by)


class KeyValidationError(ValueError):
    """Raised when an update batch has NULL or repeated keys."""


def validate_update_keys(updates: DataFrame, keys: Sequence[str]) -> None:
    """Reject an update batch with a NULL key or a key that occurs twice.

    Runs one aggregation job; only two numbers reach the driver.
    """
    keys = list(keys)
    has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    per_key = updates.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.max(has_null.cast("int")).alias("_null"))
    row = per_key.agg(
        F.coalesce(F.max("_null"), F.lit(0)).alias("nulls"),
        F.coalesce(F.max("_n"), F.lit(0)).alias("max_n"),
    ).first()
    if row["nulls"]:
        raise KeyValidationError(f"update batch has a NULL key in {keys}")
    if row["max_n"] > 1:
        raise KeyValidationError(f"update batch repeats a key in {keys}")


def with_checked_keys(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``updates`` as they are, but reading them fails if a key is NULL or occurs twice.

    For a first load, which would otherwise be computed once more just to validate it.
    Rows that come from an aggregate on the same keys are not shuffled again.
    """
    has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    repeated = F.count(F.lit(1)).over(Window.partitionBy(*keys)) > 1
    problem = F.raise_error(F.lit(f"update batch has a NULL or repeated key in {list(keys)}")).cast("boolean")
    return updates.withColumn("_sound", F.when(has_null | repeated, problem).otherwise(True)).where("_sound").drop("_sound")


def upsert_by_key(target: DataFrame, updates: DataFrame, keys: Sequence[str], validate: bool = True) -> DataFrame:
    """Replace target rows whose key is in ``updates``, insert new keys, keep the rest.

    The incoming row wins without comparing timestamps. The result has the
    columns of ``updates`` (see :func:`sync_columns`). Both sides are hash
    partitioned on the key for the anti-join, which Spark can reuse downstream.
    """
    if validate:
        validate_update_keys(updates, keys)
    aligned = sync_columns(target, updates.schema)
    kept = aligned.join(updates.select(*keys), list(keys), "left_anti")
    return kept.unionByName(updates)


def sync_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bring ``df`` to ``schema``: add missing columns as typed NULLs, drop extra ones, cast changed types."""
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif present[field.name] != field.dataType:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)
