"""Hashes of words and of runs of words, computed for a whole text at once.

Words are what stands between ASCII white space.  All arithmetic is modulo
2**64.  A run's hash is a polynomial in its word hashes, so the hashes of all
runs of one length follow from prefix sums.
"""

from __future__ import annotations

import numpy as np

# Odd numbers, so that they have inverses.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, dtype=np.uint64))


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of ``text``, and where each word starts and ends."""
    data = np.frombuffer(text, dtype=np.uint8)
    inside = np.concatenate([[False], (data != 32) & ((data < 9) | (data > 13)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return data, edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = BASES[0]) -> np.ndarray:
    """A 64-bit hash of each word."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    letters = data[place + np.repeat(starts, lengths)].astype(np.uint64) + np.uint64(1)
    sums = np.add.reduceat(letters * _powers(base, int(lengths.max()))[place], first)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        sums = (sums ^ (sums >> np.uint64(shift))) * np.uint64(factor)
    return sums ^ (sums >> np.uint64(31))


def run_hashes(hashes: np.ndarray, length: int, base: int = BASES[1]) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words, by its first word."""
    count = len(hashes) - length + 1
    if count <= 0 or length <= 0:
        return np.zeros(0, dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(base, len(hashes)))])
    return (sums[length:] - sums[:-length]) * _powers(pow(base, -1, 1 << 64), count)
