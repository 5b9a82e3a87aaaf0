"""Words of a text as numbers, and hashes of the runs they form."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest


class Words:
    """A text's words as numbers: equal words have equal ``ids``, counted from 0.

    A word is a run of characters other than ASCII white space, which is what ``split``
    makes of bytes.
    """

    def __init__(self, text: str) -> None:
        raw = text.encode()
        found = raw.split()
        self.index = {w: i for i, w in enumerate(dict.fromkeys(found))}
        self.ids = np.fromiter(map(self.index.__getitem__, found), np.int64, len(found))
        #: Characters in words; white space takes one byte each.
        self.chars = len(text) - (len(raw) - sum(map(len, found)))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word, the same wherever the word occurs."""
        return np.fromiter(map(xxh3_64_intdigest, self.index), np.uint64, len(self.index))[self.ids]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (an invertible multiply-and-shift finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """64-bit hashes of all runs of ``width`` word hashes, in order."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n]
    return mix(out)
