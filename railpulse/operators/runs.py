"""Runs of consecutive presence over an ordered sequence of snapshots.

Snapshots are numbered 1..n in time order (``idx``). A key is *present* at
the snapshots that list it. Run boundaries are found with anti-joins on
(key, idx ± 1): equi-joins hash-partitioned on the full (key, idx), so a key
present in every snapshot spreads over all tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def presence_runs(presence: DataFrame, keys: Sequence[str], idx: str = "idx") -> DataFrame:
    """Maximal runs of consecutive ``idx`` per key: ``keys, episode, start_idx, end_idx``.

    ``presence`` holds one row per (key, idx). Episodes are numbered from 1 in
    time order; only run starts and ends (few per key) are ordered per key.
    """
    keys = list(keys)
    pres = presence.select(*keys, idx)
    after = pres.select(*keys, (F.col(idx) + 1).alias(idx))
    before = pres.select(*keys, (F.col(idx) - 1).alias(idx))
    starts = pres.join(after, [*keys, idx], "left_anti")
    ends = pres.join(before, [*keys, idx], "left_anti")
    w = Window.partitionBy(*keys).orderBy(idx)
    starts = starts.select(*keys, F.col(idx).alias("start_idx"), F.row_number().over(w).alias("episode"))
    ends = ends.select(*keys, F.col(idx).alias("end_idx"), F.row_number().over(w).alias("episode"))
    return starts.join(ends, [*keys, "episode"]).select(*keys, F.col("episode").cast("int"), "start_idx", "end_idx")


def with_previous(presence: DataFrame, keys: Sequence[str], value_cols: Sequence[str], idx: str = "idx") -> DataFrame:
    """Rows present at both ``idx`` and ``idx - 1``, with the earlier values as ``prev_<col>``."""
    keys = list(keys)
    prev = presence.select(
        *keys, (F.col(idx) + 1).alias(idx), *[F.col(c).alias(f"prev_{c}") for c in value_cols]
    )
    return presence.join(prev, [*keys, idx], "inner")


def any_changed(value_cols: Sequence[str]):
    """True when any value differs from its ``prev_`` copy; two NULLs count as equal."""
    changed = F.lit(False)
    for c in value_cols:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    return changed
