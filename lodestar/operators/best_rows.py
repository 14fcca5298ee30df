"""The best rows found so far for each of many queries, kept while a task reads its share of a table."""

from __future__ import annotations

import numpy as np


class Best:
    """The best ``k`` rows found so far for each query: highest scores, ties to the smaller id."""

    def __init__(self, n_queries: int, k: int, score_type: type):
        self.k = k
        self.query, self.id, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, score_type)
        lowest = -np.inf if np.issubdtype(score_type, np.floating) else np.iinfo(score_type).min
        self.least = np.full(n_queries, lowest, score_type)  # below this a row can't enter

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        query, ids, score = (np.concatenate(x) for x in ((self.query, query), (self.id, ids), (self.score, score)))
        order = np.lexsort((ids, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        order = order[rank < self.k]
        self.query, self.id, self.score = query[rank < self.k], ids[order], score[order]
        last = query[rank == self.k - 1]
        self.least[last] = self.score[np.searchsorted(self.query, last) + self.k - 1]
