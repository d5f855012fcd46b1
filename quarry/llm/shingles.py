"""Hashing a text's words and word shingles, a whole text at a time."""

from __future__ import annotations

import numpy as np
import xxhash

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits."""
    values = (values ^ (values >> _HALF)) * _MIX
    values = (values ^ (values >> _HALF)) * _MIX
    return values ^ (values >> _HALF)


class WordHashes(dict):
    """64-bit hashes of the words seen so far, in at most about 30 MB.

    Words of over 40 bytes are hashed anew each time; beyond 200,000 others all are forgotten.
    """

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 40:
            if len(self) >= 200_000:
                self.clear()
            self[word] = value
        return value

    def by_line(self, text: str) -> tuple[np.ndarray, list[int]]:
        """As ``of``, with the word index at which each line starts."""
        words, starts = [], []
        for line in text.encode("utf-8").translate(_LOWER).split(b"\n"):
            starts.append(len(words))
            words += line.split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words)), starts

    def of(self, text: str) -> np.ndarray:
        """Hash of every word in order; words end at ASCII white space and A-Z equals a-z."""
        words = text.encode("utf-8").translate(_LOWER).split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; a shorter text is one run, no words none."""
    if not len(words):
        return words
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        runs = mixed(runs + words[i:len(words) - width + 1 + i])
    return np.unique(runs)
