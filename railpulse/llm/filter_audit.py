"""What each filter of a chain removes, in every order the chain could run in.

Documents are first counted by the set of filters they fail, a cell per set; with a
handful of filters that is a short table per part of the corpus, whatever its size.
All subsets of active filters are then walked in Gray-code order, one filter toggled
at a time, so that a cell's survivors change only when its count of active failures
leaves or reaches zero. Every step of every order is a difference of two states.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"
STEP_COLUMNS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def words_of(text: Column) -> Column:
    """The words of a text: its longest runs without white space, in order."""
    return F.filter(F.split(text, WORD_GAP), lambda word: word != "")


def text_failures(text: Column) -> dict[str, Column]:
    """Failure conditions that look at one text only; a NULL text is an empty one."""
    text = F.coalesce(text, F.lit(""))
    words = words_of(text)
    n_words, distinct = F.size(words).cast("long"), F.size(F.array_distinct(words)).cast("long")
    length = F.length(text).cast("long")
    capitals = length - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": n_words < 200,
        "B": 100 * distinct < 50 * n_words,
        "C": 100 * capitals > 2 * length,
        "D": text.rlike(r"[#$%&*|]"),
    }


def repeats_earlier(docs: DataFrame, digest: str) -> DataFrame:
    """``docs`` with ``repeats``: some row with a smaller ``doc_id`` has the same digest.

    The smallest id of each digest is found by an aggregate and marked by a join on
    digest and id together, so that a text with very many copies stays spread over tasks.
    A row without an id repeats nothing, and nothing repeats it.
    """
    first = docs.groupBy(digest).agg(F.min("doc_id").alias("doc_id")).where("doc_id IS NOT NULL")
    marked = docs.join(first.withColumn("_first", F.lit(True)), [digest, "doc_id"], "left")
    return marked.withColumn("repeats", F.col("doc_id").isNotNull() & F.col("_first").isNull()).drop("_first")


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: ``part`` (its source), failures A to E, and whether it is labelled good or toxic.

    A: under 200 words. B: under half of the words are distinct. C: over 2 % capitals.
    D: holds one of ``#$%&*|``. E: the whole text repeats a document with a smaller id.
    Texts are read once and only their digests are shuffled. NULL sources count as ``""``;
    where an id has several labels, one that says good or toxic is enough.
    """
    known = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    digests = docs.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("part"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("_digest"),
        *[failed.alias(name) for name, failed in text_failures(F.col("text")).items()],
    )
    marked = repeats_earlier(digests, "_digest").withColumnRenamed("repeats", "E")
    unlabelled = F.lit(False)
    return marked.join(known, "doc_id", "left").select(
        "part", *"ABCDE", F.coalesce("good", unlabelled).alias("good"), F.coalesce("toxic", unlabelled).alias("toxic")
    )


def walk_subsets(cells: np.ndarray) -> np.ndarray:
    """Survivors under every subset of active filters.

    ``cells[mask]`` holds the counts of documents that fail exactly the filters in
    ``mask``; the result has one row of summed counts per subset.
    """
    masks = np.arange(len(cells))
    states = np.zeros_like(cells)
    active_failures = np.zeros(len(cells), dtype=np.int64)
    surviving = cells.sum(axis=0)
    states[0] = surviving
    subset = 0
    for step in range(1, len(cells)):
        toggled = step & -step
        subset ^= toggled
        hit = (masks & toggled) != 0
        if subset & toggled:
            surviving = surviving - cells[hit & (active_failures == 0)].sum(axis=0)
            active_failures[hit] += 1
        else:
            active_failures[hit] -= 1
            surviving = surviving + cells[hit & (active_failures == 0)].sum(axis=0)
        states[subset] = surviving
    return states


def order_effects(cells: np.ndarray, filters: Sequence[str]) -> pd.DataFrame:
    """One row per order of ``filters`` and step, from the counts (documents, good, toxic) of each cell."""
    states = walk_subsets(cells)
    masks = np.arange(len(cells))
    failing = {f: cells[(masks >> i) & 1 == 1, 0].sum() for i, f in enumerate(filters)}
    rows = []
    for order in permutations(range(len(filters))):
        before = 0
        for step, i in enumerate(order, start=1):
            after = before | 1 << i
            lost = states[before] - states[after]
            name = filters[i]
            rows.append(
                ("".join(filters[j] for j in order), step, name, states[after][0], lost[0],
                 failing[name] - lost[0], cells[1 << i, 0], lost[1], lost[2])
            )
            before = after
    effects = pd.DataFrame(rows, columns=["filter_order", "step", "filter", *STEP_COLUMNS[:-1]])
    effects["shapley"] = effects.groupby("filter")["removed"].transform("sum")
    return effects


def audit_filters(failures: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Effects of every order of ``filters`` in every part of a corpus.

    ``failures`` has a row per document: string ``part``, a boolean column per filter
    (one letter each; true: fails; NULL: passes) and booleans ``good`` and ``toxic``.
    Returns per part, order and step how many documents are left (``kept``) and removed,
    how many fail the step's filter but were gone before (``redundant``), fail no other
    filter (``unique_fails``), were removed though good or toxic, and the filter's
    removals summed over all orders (``shapley``). An empty table gives no rows.
    """
    width = len(filters)
    mask = sum(F.when(F.col(name), 1 << i).otherwise(0) for i, name in enumerate(filters))
    cells = failures.groupBy("part", mask.alias("mask")).agg(
        F.count("*").alias("docs"),
        F.count_if("good").alias("good"),
        F.count_if("toxic").alias("toxic"),
    )

    def effects(part: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((1 << width, 3), dtype=np.int64)
        counts[part["mask"]] = part[["docs", "good", "toxic"]]
        found = order_effects(counts, filters)
        found.insert(0, "part", part["part"].iloc[0])
        return found.drop(columns="filter")

    counted = ", ".join(f"{name} long" for name in STEP_COLUMNS)
    return cells.groupBy("part").applyInPandas(effects, f"part string, filter_order string, step int, {counted}")

