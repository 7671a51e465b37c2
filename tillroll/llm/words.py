"""Words of whole texts as 64-bit hashes, for operators that compare texts.

Words are runs of anything but ASCII white space; A-Z count as a-z.
"""

from __future__ import annotations

import numpy as np
import xxhash

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class WordHashes(dict):
    """64-bit hash of each word, computed once; forgets all when ``most`` are known."""

    def __init__(self, most: int = 300_000):
        super().__init__()
        self._most = most

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, text: str | None) -> np.ndarray:
        """Hashes of a text's words in order; none for a null text."""
        if len(self) > self._most:
            self.clear()
        words = split_words(text)
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def split_words(text: str | None) -> list[bytes]:
    """Lower-cased words (UTF-8). bytes.split and bytes.lower know ASCII only, as wanted."""
    return text.encode().lower().split() if text else []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit number over all bits (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct runs of ``size`` words, as sorted hashes.

    A text with fewer words has one: all its words. Without words there is none.
    """
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, np.uint64(size))
    for i in range(size):
        runs = mix(runs * _A + words[i : len(words) - size + 1 + i] * _B)
    return np.unique(runs)
