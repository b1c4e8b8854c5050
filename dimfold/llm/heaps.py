"""Bounded lists of the best-scored ids of many owners at once."""

from __future__ import annotations

import numpy as np

LOWEST = np.iinfo(np.int64).min


class Heaps:
    """The ``size`` best (score, id) of each of ``count`` owners; equal scores
    rank by smaller id."""

    def __init__(self, count: int, size: int):
        self.size = size
        self.scores = np.full((count, size), LOWEST)
        self.ids = np.zeros((count, size), np.int64)

    def push(self, owners: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer ids, with their scores, to the owners beside them."""
        if not len(owners):
            return
        touched, place = np.unique(owners, return_inverse=True)
        rows = np.concatenate([np.repeat(np.arange(len(touched)), self.size), place])
        values = np.concatenate([self.scores[touched].ravel(), scores])
        names = np.concatenate([self.ids[touched].ravel(), ids])
        order = np.lexsort((names, -values, values == LOWEST, rows))
        starts = np.searchsorted(rows[order], np.arange(len(touched)))
        best = order[starts[:, None] + np.arange(self.size)]
        self.scores[touched], self.ids[touched] = values[best], names[best]

    def held(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(owner, score, id) of everything held."""
        owner, place = np.nonzero(self.scores > LOWEST)
        return owner, self.scores[owner, place], self.ids[owner, place]
