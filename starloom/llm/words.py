"""Words and word shingles of whole texts, hashed in numpy.

A word is a maximal run of bytes other than space and the control characters 9 to 13, with A-Z
lower-cased; other letters keep their case.
"""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)


def split_words(text: bytes) -> list[bytes]:
    return text.lower().split()


class WordHashes(dict):
    """64-bit hashes by word; forgets all of them when it holds ``limit`` words."""

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    values = (values ^ (values >> _HALF)) * _MULTIPLIER
    return values ^ (values >> _HALF)


def window_hashes(words: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash for each run of ``width`` hashed words; a shorter text is one run."""
    width = min(width, len(words))
    if not width:
        return np.empty(0, np.uint64)
    count = len(words) - width + 1
    total = np.full(count, width, np.uint64)
    for i in range(width):
        total = total * _MULTIPLIER + words[i:i + count]
    return mix(total)
