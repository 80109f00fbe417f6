"""Hashed word shingles of a text, computed on whole byte arrays."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
_RANDOM = np.random.default_rng(20)
_BYTES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACES = _RANDOM.integers(1, 1 << 63, 1 << 12, dtype=np.uint64) | np.uint64(1)
_OFFSETS = _RANDOM.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash per word: A-Z lower-cased, words parted by blank, tab and line-break bytes."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    raw = np.frombuffer(b"".join(words), np.uint8)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(raw)) - np.repeat(starts, sizes)
    block = (place >> 12).astype(np.uint64)  # words over 4,096 bytes
    value = _BYTES[raw] * (_PLACES[place & 4095] + (block << np.uint64(1)))
    return mix(np.add.reduceat(value, starts) + sizes.astype(np.uint64))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words; a shorter text is one run, an empty one has none."""
    words = word_hashes(text)
    if not len(words):
        return words
    n = min(SHINGLE_WORDS, len(words))
    total = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        total += words[i:len(words) - n + 1 + i] * _OFFSETS[i]
    return np.unique(mix(total))
