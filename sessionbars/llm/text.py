"""Words and shingles of raw UTF-8 text as 64-bit hashes, for use inside Spark tasks.

A word is a run of bytes other than space and the controls 0x09-0x0D; only A-Z are
lower-cased. `bytes.lower` and `bytes.split` follow exactly these two rules.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: Odd multipliers; a word's place in its shingle decides which one applies.
_PLACE = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def words(raw: bytes | None, lower: bool = True) -> list[bytes]:
    """The words of a text in order; none for null."""
    return (raw.lower() if lower else raw).split() if raw else []


def word_hashes(found: list[bytes]) -> np.ndarray:
    one = xxhash.xxh3_64_intdigest
    return np.fromiter((one(w) for w in found), dtype=np.uint64, count=len(found))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(32))) * _SPREAD
    x = (x ^ (x >> np.uint64(29))) * _SPREAD
    return x ^ (x >> np.uint64(32))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of `size` neighbouring words, in text order; a shorter text is one run."""
    if not len(hashes):
        return hashes
    width = min(size, len(hashes))
    total = np.full(len(hashes) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        total += hashes[k:len(hashes) - width + 1 + k] * _PLACE[k]
    return mix(total)


def shingle_set(raw: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a whole text."""
    return np.unique(windows(word_hashes(words(raw)), size))
