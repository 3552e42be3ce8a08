"""Hashed word shingles of whole texts, computed on arrays of bytes."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

WORD_BREAKS = b" \t\n\x0b\x0c\r"
_BASE = 0x9E3779B97F4A7C15
_MIX = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """A random 64-bit value per byte (A-Z as a-z), and which bytes end a word."""
    values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    breaks = np.zeros(256, bool)
    breaks[list(WORD_BREAKS)] = True
    return values, breaks


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    up = np.cumprod(np.full(size, _BASE, np.uint64))
    return up, np.cumprod(np.full(size, inverse, np.uint64))


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX[0]
    h = (h ^ (h >> np.uint64(29))) * _MIX[1]
    return h ^ (h >> np.uint64(32))


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per white-space separated word, with A-Z lower-cased.

    A running sum of byte values times powers of the base gives every word's
    polynomial hash from its two ends, so no word is cut out of the text.
    """
    values, breaks = _tables()
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    gaps = np.concatenate(([-1], np.flatnonzero(breaks[raw]), [len(raw)]))
    long_enough = np.flatnonzero(np.diff(gaps) > 1)
    start, end = gaps[long_enough] + 1, gaps[long_enough + 1]
    up, down = _powers(max(1 << 17, 1 << len(raw).bit_length()))
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(values[raw] * up[: len(raw)], out=total[1:])
    return _mixed((total[end] - total[start]) * down[start])


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of ``width`` consecutive words.

    A text with fewer words gives the whole sequence as one shingle; a null text
    or one without words gives none.
    """
    words = word_hashes(text) if text else np.zeros(0, np.uint64)
    if not len(words):
        return words
    span = min(width, len(words))
    count = len(words) - span + 1
    weights = np.cumprod(np.full(width, _MIX[1], np.uint64))
    mixed = np.full(count, np.uint64(span))
    for i in range(span):
        mixed += words[i : i + count] * weights[i]
    ordered = np.sort(_mixed(mixed))
    return ordered[np.concatenate(([True], ordered[1:] != ordered[:-1]))]
