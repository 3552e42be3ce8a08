"""The trie of conversation prefixes: where conversations share turns, and what sharing saves.

Conversations become paths of turn digests, so no text is shuffled. Copies of a
conversation are merged first, and the distinct paths are dealt to tasks by range:
every subtree then lies within one task, but for the prefixes of a task's first and
last path. Each task peels its paths from the deepest level upwards. Conversations that
end at a level join the nodes that came up from below, the nodes of the level are
finished, their last turn is stripped, and what is left is regrouped one level higher,
until the root. Nodes that other tasks may share are handed on as partial sums and
peeled once more together; there are at most two of them per task and level.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.llm.filter_audit import words_of
from railpulse.llm.storage import stored

IDS_PER_BLOCK = 1 << 16
ROWS_PER_BATCH = 20_000
NO_ENDS = hashlib.sha256(b"").hexdigest()
NODE_FIELDS = (
    "key string, parent string, depth long, words long, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, shared boolean"
)
NODE_COLUMNS = tuple(part.split()[0] for part in NODE_FIELDS.split(", "))


def _turn_digest(turn: Column) -> Column:
    role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
    return F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32)


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """``conv_id``, the digests of its turns (``path``) and the words of each turn's text."""
    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    return conversations.where("conv_id IS NOT NULL").select(
        "conv_id",
        F.transform(turns, _turn_digest).alias("path"),
        F.transform(turns, lambda t: F.size(words_of(F.coalesce(t["text"], F.lit("")))).cast("long")).alias("words"),
    )


def distinct_paths(paths: DataFrame) -> DataFrame:
    """One row per distinct path: its smallest ``conv_id``, its number of conversations and a digest of their ids.

    Ids are gathered in blocks of neighbouring values, which spreads the copies of a very
    common conversation over tasks; the digest then takes the blocks in order, one at a time.
    """
    blocks = paths.groupBy(
        F.sha2(F.array_join("path", ""), 256).alias("end"), F.floor(F.col("conv_id") / IDS_PER_BLOCK).alias("block")
    ).agg(F.first("path").alias("path"), F.first("words").alias("words"), F.sort_array(F.collect_set("conv_id")).alias("ids"))
    listed = blocks.select(
        "end", "block", "path", "words",
        F.col("ids")[0].alias("conv_id"), F.size("ids").cast("long").alias("n_convs"), F.array_join("ids", ",").alias("ids"),
    )
    in_order = listed.repartition("end").sortWithinPartitions("end", "block")
    return in_order.mapInPandas(_merge_blocks, "path array<string>, words array<long>, conv_id long, n_convs long, ends_sha256 string")


def _merge_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["path", "words", "conv_id", "n_convs", "ends_sha256"]
    end, merged, digest = None, None, None
    for batch in batches:
        done = []
        for row in batch.itertuples(index=False):
            if row.end == end:
                merged[3] += row.n_convs
                digest.update(b"," + row.ids.encode())
                continue
            if merged:
                done.append((*merged, digest.hexdigest()))
            end, merged, digest = row.end, [row.path, row.words, row.conv_id, row.n_convs], hashlib.sha256(row.ids.encode())
        yield pd.DataFrame(done, columns=columns)
    if merged:
        yield pd.DataFrame([(*merged, digest.hexdigest())], columns=columns)


@dataclass
class Node:
    """What is known of a prefix so far. ``keys[d]`` and ``words[d]`` describe its first ``d`` turns."""

    keys: list | dict
    words: list | dict
    conv_id: int
    n_convs: int
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ends_sha256: str | None = None
    waiting: list = field(default_factory=list)

    def absorb(self, other: Node) -> None:
        self.conv_id = min(self.conv_id, other.conv_id)
        self.n_convs += other.n_convs
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.saved_tokens += other.saved_tokens
        self.ends_sha256 = self.ends_sha256 or other.ends_sha256
        self.waiting += other.waiting

    def row(self, depth: int, parent_conv_id: int | None, shared: bool = False) -> tuple:
        parent = self.keys[depth - 1] if depth else None
        return (self.keys[depth], parent, depth, self.words[depth], self.conv_id, parent_conv_id, self.n_convs,
                self.n_children, self.n_leaves, self.saved_tokens, self.ends_sha256 or NO_ENDS if not shared else self.ends_sha256, shared)


def peel(ending: dict[int, list[Node]], shared: set[str]) -> Iterator[tuple]:
    """Rows of all prefixes of the given nodes, which ``ending`` lists by depth.

    A finished node's row waits for its parent, whose smallest conversation it names.
    Nodes whose key is in ``shared`` are not finished: their sums are returned as they
    are, and the rows below them without ``parent_conv_id``.
    """
    surviving: dict[str, Node] = {}
    for depth in range(max(ending, default=-1), -1, -1):
        for node in ending.pop(depth, []):
            below = surviving.get(node.keys[depth])
            if below:
                node.absorb(below)
            surviving[node.keys[depth]] = node
        stripped: dict[str, Node] = {}
        for key, node in surviving.items():
            if key in shared:
                yield from node.waiting
                yield node.row(depth, None, shared=True)
                # Nothing counts twice: the parent only learns that it exists, and is shared as well.
                up = Node(node.keys, node.words, node.conv_id, 0)
            else:
                node.n_leaves = node.n_leaves if node.n_children else 1
                node.saved_tokens += (node.n_convs - 1) * node.words[depth]
                for row in node.waiting:
                    yield (*row[:5], node.conv_id, *row[6:])
                up = Node(node.keys, node.words, node.conv_id, node.n_convs, 1, node.n_leaves, node.saved_tokens,
                          waiting=[node.row(depth, None)])
            if not depth:
                yield from up.waiting
                continue
            above = stripped.setdefault(node.keys[depth - 1], up)
            if above is not up:
                above.absorb(up)
        surviving = stripped


def _frames(rows: Iterator[tuple]) -> Iterator[pd.DataFrame]:
    while batch := list(islice(rows, ROWS_PER_BATCH)):
        frame = pd.DataFrame(batch, columns=NODE_COLUMNS)
        yield frame.astype({"parent_conv_id": "Int64"})


def _prefix_keys(path: list[str]) -> list[str]:
    keys = [""]
    for turn in path:
        keys.append(hashlib.sha256((keys[-1] + turn).encode()).hexdigest()[:32])
    return keys


def _peel_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Peel one task's paths; the prefixes of its first and last path may go on in other tasks."""
    ending = defaultdict(list)
    first = last = None
    for batch in batches:
        for row in batch.itertuples(index=False):
            path = list(row.path)
            node = Node(_prefix_keys(path), [0, *row.words], row.conv_id, row.n_convs, ends_sha256=row.ends_sha256)
            ending[len(path)].append(node)
            first = min(first or (path, node.keys), (path, node.keys))
            last = max(last or (path, node.keys), (path, node.keys))
    if first:
        yield from _frames(peel(ending, {*first[1], *last[1]}))


def _peel_shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Peel the partial sums of all tasks together."""
    nodes: dict[int, dict[str, Node]] = defaultdict(dict)
    for batch in batches:
        for row in batch.itertuples(index=False):
            keys = {row.depth: row.key, row.depth - 1: row.parent}
            node = Node(keys, {row.depth: row.words}, row.conv_id, row.n_convs, row.n_children, row.n_leaves,
                        row.saved_tokens, row.ends_sha256)
            known = nodes[row.depth].setdefault(row.key, node)
            if known is not node:
                known.absorb(node)
    yield from _frames(peel({depth: list(level.values()) for depth, level in nodes.items()}, set()))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Every distinct prefix of the conversations, from the empty one down, with what lies below it.

    ``conversations`` has a long ``conv_id`` and ``turns``, an array of (role, text) in
    order. NULL roles and texts are empty, NULL turns are none; a conversation without
    turns ends at the root. Rows without ``conv_id`` take no part, and rows equal in id
    and turns count once. An empty table gives no rows.

    Returns per prefix: ``conv_id``, the smallest that starts with it; ``depth``, its
    turns; ``parent_conv_id`` of the prefix one turn shorter; ``n_convs`` that start with
    it; ``n_children``; ``n_leaves``, childless prefixes among it and those below it;
    ``saved_tokens``, the words that need not be read again if each shared turn at or
    below it is read once; ``ends_sha256``, SHA-256 of the comma-joined ids that end here.
    """
    spread = distinct_paths(conversation_paths(conversations)).repartitionByRange("path")
    # Written once: a second run might cut the ranges elsewhere.
    nodes = stored(spread.mapInPandas(_peel_paths, NODE_FIELDS))
    top = nodes.where("shared").repartition(1).mapInPandas(_peel_shared, NODE_FIELDS)
    below_top = (
        nodes.where("NOT shared AND parent_conv_id IS NULL").drop("parent_conv_id")
        .join(top.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent")
    )
    whole = nodes.where("NOT shared AND parent_conv_id IS NOT NULL").unionByName(below_top).unionByName(top)
    return whole.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
