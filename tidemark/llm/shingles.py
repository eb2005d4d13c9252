"""Hashes of words and word n-grams, computed inside Arrow batches.

Words are runs of bytes other than ASCII white space, which is what
``bytes.split`` returns; ``bytes.lower`` changes A-Z only.
"""

from __future__ import annotations

import numpy as np
import xxhash

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * MULTIPLIER
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def word_hashes(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of ``n`` words; none where there are fewer."""
    count = max(0, len(words) - n + 1)
    total = np.zeros(count, np.uint64)
    for i in range(n):
        total = total * MULTIPLIER + words[i : i + count]
    return mixed(total)


def shingle_set(text: bytes, n: int) -> np.ndarray:
    """The sorted distinct n-gram hashes of a lower-cased text. A text of fewer
    words counts as one shingle, an empty one has none."""
    words = word_hashes(text.lower())
    return np.unique(ngram_hashes(words, min(n, len(words)))) if len(words) else words
