"""Words and word-shingle hashes of a text, shared by the set-based operators."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text: runs of characters other than ASCII white space,
    with A-Z lower-cased and every other character left as it is."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def shingle_hashes(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles of ``size`` words.

    A text of fewer words has one shingle, its whole word sequence; a text
    without words, or no text, has none.
    """
    words = words_of(text)
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    count = len(words) - size + 1
    mixed = np.full(count, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashed[i : i + count]) * _MIX
        mixed ^= mixed >> _SHIFT
    return np.unique(mixed)
