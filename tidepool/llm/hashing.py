"""Hashes of word groups, computed for a whole text at once.

The hash of any run of words is read off a running sum over the text's bytes,
so that groups of every length cost a few array operations.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse
BYTE_CODES = np.random.default_rng(7).integers(0, 2 ** 64, 256, dtype=np.uint64)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (FACTOR, pow(FACTOR, -1, 2 ** 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps))
    return both[0], both[1]


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Hashes:
    """Hashes of any run of words in texts that are joined by single spaces."""

    def __init__(self, joined: bytes) -> None:
        raw = np.frombuffer(joined, np.uint8)
        spaces = np.flatnonzero(raw == 32)
        self.starts = np.concatenate([[0], spaces + 1])
        self.ends = np.concatenate([spaces, [len(raw)]])
        powers, self.inverse = _powers(1 << max(20, int(len(raw)).bit_length()))
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(BYTE_CODES[raw] * powers[:len(raw)], out=self.sums[1:])

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        at = self.starts[first]
        return mix((self.sums[self.ends[last]] - self.sums[at]) * self.inverse[at])
