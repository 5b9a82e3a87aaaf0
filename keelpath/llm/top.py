"""The best few rows of many groups, kept while parts of the rows pass by."""

from __future__ import annotations

import numpy as np


class Best:
    """For each group the ``top`` rows seen: highest score first, then by the columns after it.

    ``rows`` holds the group, the score and the other columns as 64-bit integers; ``least`` is the
    score below which a row of the group no longer matters.
    """

    def __init__(self, least: np.ndarray, top: int, columns: int) -> None:
        self.least, self.top = least.astype(np.int64), top
        self.rows = np.empty((2 + columns, 0), np.int64)

    def add(self, group: np.ndarray, score: np.ndarray, *columns: np.ndarray) -> None:
        rows = np.c_[self.rows, np.stack([group, score, *columns])]
        rows = rows[:, np.lexsort((*rows[:1:-1], -rows[1], rows[0]))]
        start = np.searchsorted(rows[0], np.arange(len(self.least)))
        place = np.arange(rows.shape[1]) - start[rows[0]]
        self.rows = rows[:, place < self.top]
        last = self.rows[:, place[place < self.top] == self.top - 1]
        self.least[last[0]] = last[1]
