"""Word hashing shared by the jobs that compare texts by runs of words."""

from __future__ import annotations

import hashlib

import numpy as np

# Word hashes kept by one Python worker before its table is emptied.
MAX_CACHED_WORDS = 200_000

_MULTIPLIER = 0x9E3779B97F4A7C15


class WordHashes(dict):
    """64-bit hashes of words (bytes), computed once per worker and word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        value = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can pick a bin."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every run of ``width`` consecutive words, in order."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, width, np.uint64)
    for i in range(width):
        total = total * np.uint64(_MULTIPLIER) + hashes[i : i + n]
    return mix(total)


def shingle_set(hashes: np.ndarray, width: int) -> np.ndarray:
    """The sorted distinct shingles of a text; a shorter text is one shingle."""
    if not len(hashes):
        return np.empty(0, np.uint64)
    found = np.sort(runs(hashes, min(width, len(hashes))))
    return found[np.concatenate(([True], found[1:] != found[:-1]))]
