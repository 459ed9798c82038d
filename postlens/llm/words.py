"""Words of a text and their hashes, shared by the operators on word windows.

A word is a run of bytes other than space and U+0009 to U+000D, which is
exactly how ``bytes.split`` cuts UTF-8 text.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

#: Odd multipliers, one for each place in a window; words in another order get another hash.
PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5], dtype=np.uint64)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash for each word, the same in every process."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each window of ``size`` (at most 5) consecutive words."""
    count = max(0, len(hashes) - size + 1)
    out = np.zeros(count, np.uint64)
    for place in range(size):
        out += hashes[place : place + count] * PLACES[place]
    return out
