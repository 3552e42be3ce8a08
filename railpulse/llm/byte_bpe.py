"""Byte-level BPE encoding and decoding of whole texts with DuckDB inside Spark tasks.

Each task keeps one in-memory DuckDB with the merge table of its vocabulary. The
distinct words of a batch become rows of (word, position, token); a recursive query
joins neighbours with the merge table and contracts every word's leftmost pair of
the lowest rank until no pair is left.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Words of more bytes than this contract one pair at a time from a heap instead: a
# query that touches every row of a word in each of its steps would grow with the square.
LONGEST_QUERIED = 200
# Words encoded by one query, and words a worker remembers: both bound its memory.
WORDS_PER_QUERY = 30_000
WORDS_REMEMBERED = 300_000
# Texts are taken together up to this many characters; a longer text goes alone.
CHARACTERS_AT_ONCE = 500_000

CONTRACT = """
WITH RECURSIVE tokens(live, word, pos, next, id) AS (
    SELECT true, word, pos, pos + 1, id FROM letters
    UNION ALL
    (WITH pairs AS MATERIALIZED (
        SELECT l.word, l.pos, l.next, l.id, r.next AS after, m.merged
        FROM tokens l
        LEFT JOIN tokens r ON r.word = l.word AND r.pos = l.next
        LEFT JOIN merges m ON m.first = l.id AND m.second = r.id
        WHERE l.live),
    best AS MATERIALIZED (
        SELECT word, arg_min(pos, (merged, pos)) AS kept, arg_min(next, (merged, pos)) AS gone
        FROM pairs WHERE merged IS NOT NULL GROUP BY word)
    SELECT kept IS NOT NULL, p.word, p.pos,
        CASE WHEN pos = kept THEN after ELSE p.next END,
        CASE WHEN pos = kept THEN merged ELSE id END
    FROM pairs p LEFT JOIN best USING (word)
    WHERE gone IS NULL OR gone <> pos)
)
SELECT word, id FROM tokens WHERE NOT live ORDER BY word, pos
"""


class ByteBpe:
    """One vocabulary of byte strings, ranked by the order in which they merge."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, rank_file.splitlines())}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        ranks = self.ranks
        merges = [
            (ranks[t[:i]], ranks[t[i:]], r)
            for t, r in ranks.items()
            for i in range(1, len(t))
            if t[:i] in ranks and t[i:] in ranks
        ]
        first, second, merged = (pa.array(c, pa.int32()) for c in zip(*merges, strict=True))
        self._table("merges", first=first, second=second, merged=merged)
        self.pieces = {r: t for t, r in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self._forget()

    def _table(self, name: str, **columns: pa.Array) -> None:
        self.db.register("incoming", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS FROM incoming")
        self.db.unregister("incoming")

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        if len(self.numbers) > WORDS_REMEMBERED:
            self._forget()
        numbers = self.numbers
        as_words = [
            np.fromiter((numbers.setdefault(w, len(numbers)) for w in self.split(t)), np.int64) for t in texts
        ]
        new = list(numbers)[len(self.ends) - 1 :]
        for at in range(0, len(new), WORDS_PER_QUERY):
            self._learn([w.encode("utf-8", "replace") for w in new[at : at + WORDS_PER_QUERY]])
        return [self._joined(words) for words in as_words]

    def _joined(self, words: np.ndarray) -> np.ndarray:
        start, length = self.ends[words], self.ends[words + 1] - self.ends[words]
        shift = np.repeat(start - (np.cumsum(length) - length), length)
        return self.ids[shift + np.arange(len(shift))]

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words and append their ids to the remembered ones."""
        short = [w if len(w) <= LONGEST_QUERIED else b"" for w in words]
        length = np.array([len(w) for w in short])
        number = np.repeat(np.arange(len(words), dtype=np.int32), length)
        position = np.arange(len(number)) - np.repeat(np.cumsum(length) - length, length)
        letters = self.byte_ids[np.frombuffer(b"".join(short), np.uint8)]
        self.db.register("letters", pa.table({"word": number, "pos": position.astype(np.int32), "id": letters}))
        found = self.db.sql(CONTRACT).to_arrow_table()
        self.db.unregister("letters")
        word, ids = found["word"].to_numpy(), found["id"].to_numpy()
        counts = np.bincount(word, minlength=len(words))
        for i in np.flatnonzero(length == 0):
            own = self._contract_long(words[i])
            at = counts[:i].sum()
            ids = np.concatenate((ids[:at], own, ids[at:]))
            counts[i] = len(own)
        self.ids = np.concatenate((self.ids, ids))
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(counts)))

    def _contract_long(self, word: bytes) -> np.ndarray:
        """The same contraction for one very long word, its pairs kept in a heap."""
        pieces: list[bytes | None] = [word[i : i + 1] for i in range(len(word))]
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))

        def pair(i: int) -> tuple[int, int, bytes] | None:
            if i < 0 or after[i] >= len(word):
                return None
            both = pieces[i] + pieces[after[i]]
            return (self.ranks[both], i, both) if both in self.ranks else None

        heap = [p for p in map(pair, range(len(word))) if p]
        heapq.heapify(heap)
        while heap:
            entry = heapq.heappop(heap)
            i = entry[1]
            if pieces[i] is None or pair(i) != entry:
                continue
            gone = after[i]
            pieces[i], pieces[gone], after[i] = entry[2], None, after[gone]
            if after[i] < len(word):
                before[after[i]] = i
            for changed in (pair(before[i]), pair(i)):
                if changed:
                    heapq.heappush(heap, changed)
        return np.array([self.ranks[p] for p in pieces if p is not None], np.int32)

    def decode(self, ids: list[np.ndarray]) -> list[bytes]:
        """The bytes that each sequence of token ids stands for; unknown ids stand for none."""
        return [b"".join(filter(None, map(self.pieces.get, i.tolist()))) for i in ids]


@lru_cache(maxsize=1)
def _vocabulary(rank_file: bytes) -> ByteBpe:
    """One vocabulary per Python worker, reused by its later tasks."""
    return ByteBpe(rank_file)


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``CHARACTERS_AT_ONCE``."""
    lengths = np.cumsum(pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(lengths):
        before = lengths[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(lengths, before + CHARACTERS_AT_ONCE, "right")))
        yield batch.slice(at, end - at)
        at = end


def encode_documents(docs: DataFrame, rank_path: str, decode: bool = False) -> DataFrame:
    """Token ids of every whole text, and with ``decode`` the bytes they stand for.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, repeated rows
    stay repeated and a null text counts as empty. ``rank_path`` is a file of base64
    tokens and ranks, read on the driver. Returns ``doc_id, n_tokens, ids`` (unsigned
    32-bit little-endian integers) and, if asked for, ``decoded`` (binary).
    """
    with open(rank_path, "rb") as file:
        rank_file = file.read()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _vocabulary(rank_file)
        for batch in (portion for whole in batches for portion in _portions(whole)):
            ids = bpe.encode([t or "" for t in batch.column("text").to_pylist()])
            columns = {
                "doc_id": batch.column("doc_id"),
                "n_tokens": pa.array([len(i) for i in ids], pa.int64()),
                "ids": pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()),
            }
            if decode:
                columns["decoded"] = pa.array(bpe.decode(ids), pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, n_tokens long, ids binary" + (", decoded binary" if decode else "")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encoded, schema)


def decode_documents(tokens: DataFrame, rank_path: str) -> DataFrame:
    """The bytes behind ``doc_id, ids`` as returned by :func:`encode_documents` (null ids: none)."""
    with open(rank_path, "rb") as file:
        rank_file = file.read()

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _vocabulary(rank_file)
        for batch in batches:
            ids = [np.frombuffer(i or b"", "<u4") for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(bpe.decode(ids), pa.binary())], ["doc_id", "decoded"]
            )

    return tokens.select(F.col("doc_id").cast("long"), "ids").mapInArrow(decoded, "doc_id long, decoded binary")
