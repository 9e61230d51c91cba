"""Hashes of words and word shingles, computed with numpy over the bytes of whole texts."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240229)
_LETTERS = _RANDOM.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_LETTERS[[32, *range(9, 14)]] = 0
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PLACES = _RANDOM.integers(1, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash per word of UTF-8 text, A-Z read as a-z.

    Words are runs of characters other than the space and the controls 9 to 13.
    """
    if not data:
        return np.zeros(0, np.uint64)
    letters = _LETTERS[_LOWER[np.frombuffer(data, np.uint8)]]
    inside = letters != 0
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    if not len(starts):
        return np.zeros(0, np.uint64)
    # A letter's weight depends on its place in the word, so the sum depends on their order.
    place = np.arange(starts[0], len(letters)) - np.repeat(starts, np.diff(starts, append=len(letters)))
    weight = _PLACES[place & 63]
    if place.max() > 63:
        weight = weight * mix((place >> 6).astype(np.uint64) + np.uint64(1)) | np.uint64(1)
    return mix(np.add.reduceat(letters[starts[0]:] * weight, starts - starts[0]))


def shingle_set(data: bytes, size: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``size`` words; a shorter text is one run."""
    words = word_hashes(data)
    if not len(words):
        return words
    runs = max(1, len(words) - size + 1)
    total = np.zeros(runs, np.uint64)
    for i in range(min(size, len(words))):
        total += words[i:i + runs] * _PLACES[i]
    return np.unique(mix(total + np.uint64(min(size, len(words)))))
