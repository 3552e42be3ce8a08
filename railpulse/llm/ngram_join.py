"""Near-duplicate documents by an exact Jaccard join on word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. Sets are put in one global order, frequent shingles last. If two sets
overlap in ``t`` shingles, their first ``size - t + m`` shingles share at least
``m``. Each document picks its own ``m``: where the plain prefix (``m = 1``) holds
frequent shingles, a longer prefix that must match more often leaves fewer
candidates. Only candidates are verified on whole sets.

Links are looked for in two steps, so that a large group of near copies never
expands into all its pairs. First every document is held against one central
document of its prefix buckets; then only candidates that these links have not yet
joined are compared. No candidate is dropped, so components are exact up to
collisions of 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.llm.components import connected_components
from railpulse.llm.shingles import shingle_set
from railpulse.llm.storage import limit_batches, stored

# A shingle counts as frequent from one in this many documents on, so there are at
# most FREQUENT_SHARE times the mean set size of them, whatever the corpus holds.
FREQUENT_SHARE = 20_000
MOST_MATCHES = 4
# Shingles that a task sorts together to find the frequent ones, 32 MB.
SHINGLES_AT_ONCE = 1 << 22
# Bits of the map that tells tasks which documents have candidates, 8 MB at most.
MAP_BITS = 1 << 26


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by ``100 * intersection >= percent * union``.

    ``docs`` needs a unique long ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per document: ``doc_id, n_shingles, component_id`` (the smallest
    ``doc_id`` reachable by links, itself included). Null texts and texts without
    words have no shingles and stay alone; equal sets always link.
    """
    limit_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    frequent = _frequent_shingles(texts, width)
    profiles = stored(
        texts.mapInArrow(
            lambda batches: _profiles(batches, width, percent, *frequent),
            "doc_id long, n_shingles long, set_key string, matches int, prefix array<long>",
        )
    )
    groups = profiles.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("rep"))
    members = stored(
        profiles.select("doc_id", "n_shingles", "set_key")
        .join(groups, "set_key", "left")
        .select("doc_id", "n_shingles", F.coalesce("rep", "doc_id").alias("rep"))
    )
    index = _prefix_index(profiles, members)
    central = _verified(texts, _central_pairs(index, percent), width, percent)
    first = stored(connected_components(central))
    rest = _verified(texts, _unjoined_pairs(index, first, percent), width, percent)
    components = connected_components(central.unionByName(rest))
    return (
        members.join(components, F.col("rep") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "rep").alias("component_id"))
    )


def _frequent_shingles(texts: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Frequent shingles, sorted, and the number of documents that hold each.

    Every document is counted, but a task's counts leave out shingles that are rare in
    some of its portions, so they are lower bounds. They only set the order of shingles
    and the choice of prefix lengths.
    """
    total = texts.count()
    rows = (
        texts.select("text")
        .mapInArrow(lambda batches: _repeated_shingles(batches, width), "shingle long, n long")
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= max(2, total / FREQUENT_SHARE))
        .toArrow()
    )
    shingles = rows.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], rows.column("n").to_numpy()[order]


def _repeated_shingles(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Shingles that several texts of a portion hold, and how many do.

    A shingle that stays under half its share of a portion adds nothing there.
    """
    for ordered, texts in _portions(batches, width):
        ordered.sort()
        # Whether a shingle equals the one before it: this changes at both ends of every run of equal ones.
        same = np.concatenate(([False], ordered[1:] == ordered[:-1], [False]))
        ends = np.flatnonzero(same[1:] != same[:-1])
        counts = ends[1::2] - ends[::2] + 1
        keep = counts >= max(2, texts / (2 * FREQUENT_SHARE))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ordered[ends[::2][keep]].view(np.int64)), pa.array(counts[keep])], ["shingle", "n"]
        )


def _portions(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, int]]:
    """The shingle sets of many texts one after another, and the number of these texts.

    All portions share one array of ``SHINGLES_AT_ONCE``, so each is to be used before
    the next is asked for. A larger set makes a portion of its own.
    """
    room, end, texts = np.empty(SHINGLES_AT_ONCE, np.uint64), 0, 0
    for text in (text for batch in batches for text in batch.column("text")):
        found = shingle_set(text.as_py(), width)
        if end + len(found) > len(room):
            yield room[:end], texts
            end = texts = 0
        if len(found) > len(room):
            yield found, 1
            continue
        room[end : end + len(found)] = found
        end, texts = end + len(found), texts + 1
    yield room[:end], texts


def _profiles(
    batches: Iterator[pa.RecordBatch], width: int, percent: int, frequent: np.ndarray, counts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Per document: set size, a key of the whole set, required matches and the prefix."""
    for batch in batches:
        sizes, keys, matches, prefixes = [], [], [], []
        for text in batch.column("text"):
            shingles = shingle_set(text.as_py(), width)
            ordered, cost = _ordered(shingles, frequent, counts)
            required = -(-percent * len(shingles) // 100)
            most = min(MOST_MATCHES, required)
            # Candidates of m matches: at most the bucket entries met, divided by m. Past
            # `reach`, a common shingle comes too late for sets of equal size to link.
            reach = len(shingles) * (100 - percent) // (100 + percent)
            met = np.cumsum(cost)[reach : reach + most]
            m = int(np.argmin(met / np.arange(1, len(met) + 1))) + 1 if len(met) else 0
            sizes.append(len(shingles))
            keys.append(xxhash.xxh3_128_hexdigest(shingles.tobytes()))
            matches.append(m)
            # A copy, so that the rest of the set does not stay in memory.
            prefixes.append(ordered[: len(shingles) - required + m].view(np.int64).copy())
        ends = np.cumsum([0, *map(len, prefixes)])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(sizes, pa.int64()),
                pa.array(keys, pa.string()),
                pa.array(matches, pa.int32()),
                pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(np.concatenate([*prefixes, np.zeros(0, np.int64)]))
                ),
            ],
            ["doc_id", "n_shingles", "set_key", "matches", "prefix"],
        )


def _ordered(shingles: np.ndarray, frequent: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingles in the global order (count if frequent, then hash) with their counts."""
    cost = np.ones(len(shingles), np.int64)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
        cost = np.where(frequent[at] == shingles, counts[at], cost)
    order = np.argsort(cost, kind="stable")
    return shingles[order], cost[order]


def _prefix_index(profiles: DataFrame, members: DataFrame) -> DataFrame:
    """One row per distinct set and prefix shingle that some other set's prefix holds too.

    Most shingles have one holder: they are counted first, so that only bare hashes
    are grouped over all rows.
    """
    distinct_sets = members.where("doc_id = rep and n_shingles > 0").select("doc_id")
    rows = stored(
        profiles.join(distinct_sets, "doc_id", "left_semi").select(
            "doc_id", F.col("n_shingles").alias("size"), "matches", F.posexplode("prefix").alias("pos", "shingle")
        )
    )
    shared = rows.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1").select("shingle")
    return stored(rows.join(shared, "shingle", "left_semi"))


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two sets that share a prefix shingle can still overlap enough.

    Up to ``m - 1`` shared shingles lie before the one at hand, the rest at or after it.
    """
    after = F.least(F.col(f"{a}.size") - F.col(f"{a}.pos"), F.col(f"{b}.size") - F.col(f"{b}.pos"))
    before = F.least(f"{a}.matches", f"{b}.matches") - 1
    return (after + before) * (100 + percent) >= (F.col(f"{a}.size") + F.col(f"{b}.size")) * percent


def _central_pairs(index: DataFrame, percent: int) -> DataFrame:
    """Each document with the central document that most of its prefix buckets name.

    The central document of a bucket is the one with the fewest rarer shingles.
    """
    centrals = index.groupBy("shingle").agg(F.min(F.struct("pos", "doc_id", "size", "matches")).alias("central"))
    own = F.struct("doc_id", "size", "pos", "matches")
    return (
        index.join(centrals, "shingle")
        .select(own.alias("x"), "central")
        .where("x.doc_id <> central.doc_id")
        .where(_may_link("x", "central", percent))
        .groupBy(F.col("x.doc_id").alias("a"), F.col("central.doc_id").alias("b"))
        .count()
        .groupBy("a")
        .agg(F.max_by("b", F.struct("count", -F.col("b"))).alias("b"))
    )


def _unjoined_pairs(index: DataFrame, joined: DataFrame, percent: int) -> DataFrame:
    """Candidates with enough common prefix shingles whose components still differ."""
    rows = index.join(joined, F.col("doc_id") == F.col("node"), "left")
    rows = stored(rows.withColumn("component", F.coalesce("component", "doc_id")).drop("node"))
    mixed = stored(
        rows.groupBy("shingle")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low <> high")
        .select("shingle")
    )
    rows = stored(rows.join(mixed, "shingle", "left_semi"))
    return (
        rows.alias("x")
        .join(
            rows.alias("y"),
            (F.col("x.shingle") == F.col("y.shingle"))
            & (F.col("x.doc_id") < F.col("y.doc_id"))
            & (F.col("x.component") != F.col("y.component"))
            & _may_link("x", "y", percent),
        )
        .groupBy(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
        .agg(F.count("*").alias("common"), F.min(F.least("x.matches", "y.matches")).alias("needed"))
        .where("common >= needed")
        .select("a", "b")
    )


def _verified(texts: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough.

    Compressed texts travel to the pairs: they take a fraction of the room of their
    shingle hashes, which are computed again on arrival.
    """

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        last, ys = None, None
        for batch in batches:
            keep = []
            for b, x, y in zip(batch.column("b").to_pylist(), batch.column("x"), batch.column("y")):
                if b != last:
                    last, ys = b, shingle_set(unpack(y.as_py()).decode(), width)
                xs = shingle_set(unpack(x.as_py()).decode(), width)
                common = len(np.intersect1d(xs, ys, assume_unique=True))
                keep.append(common * 100 >= (len(xs) + len(ys) - common) * percent)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = stored(pairs)
    packed = stored(_packed_texts(texts, pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))))
    return stored(
        pairs.join(packed.select(F.col("doc_id").alias("a"), F.col("packed").alias("x")), "a")
        .join(packed.select(F.col("doc_id").alias("b"), F.col("packed").alias("y")), "b")
        .select("a", "b", "x", "y")
        .mapInArrow(similar, "a long, b long")
    )


def _packed_texts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Compressed texts of the ``wanted`` documents, and of few others.

    A bit map of hashed ids, which every task gets, spares a shuffle of all texts. It
    has MAP_BITS bits for any number of documents; a fuller one lets more others pass.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor().compress
        for batch in batches:
            found = [pack((t.as_py() or "").encode("utf-8", "replace")) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], ["doc_id", "packed"])

    place = F.pmod(F.xxhash64("doc_id"), F.lit(MAP_BITS))
    part, bit = F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("bit")
    bits = wanted.select(part, bit).groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits"))
    byte = F.conv(F.hex(F.expr("substring(bits, int(bit div 8) + 1, 1)")), 16, 10).cast("int")
    marked = F.floor(byte / F.pow(F.lit(2), F.col("bit") % 8)) % 2 == 1
    return (
        texts.select("doc_id", "text", part, bit)
        .join(F.broadcast(bits), "part")
        .where(marked)
        .select("doc_id", "text")
        .mapInArrow(packed, "doc_id long, packed binary")
    )
