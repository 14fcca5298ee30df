"""Exact top-k search by inner product over sparse integer vectors.

Scores are accumulated term at a time: a term's postings are the rows that have it, with their
weights, and each query row that has the term scatters its own weight times theirs into a dense
array of scores.  Nothing is skipped, so every score is exact.  A partition of each query's scores
then gives those that can be among its best.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.vector_blocks import Best, search_in_blocks

# Queries and rows of one dense array of scores, small enough for a processor's cache.
_TILE_QUERIES, _TILE_ROWS = 64, 2048
_exact = np.frompyfunc(int, 1, 1)


def _accumulate(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Scores of all rows (across) for all queries (down); both are given with a term in each line.

    Weights are whole numbers held as doubles.  Scores that could exceed 64 bits are added up as Python's integers.
    """
    bound = (np.abs(rows).max(axis=1) * np.abs(queries).max(axis=1)).sum()
    kind = np.int32 if bound < 2**31 else np.int64 if bound < 2**62 else object
    rows, queries = (_exact(x) if kind is object else x.astype(kind) for x in (rows, queries))
    scores = np.zeros((queries.shape[1], rows.shape[1]), kind)
    added = np.empty_like(scores)
    for weights, asked in zip(rows, queries):
        posting = np.flatnonzero(weights)
        if 2 * len(posting) > len(weights):  # most rows have the term: their weights are added as they lie
            scores += np.multiply.outer(asked, weights, out=added)
        elif len(posting):
            asking = np.flatnonzero(asked)
            scores[np.ix_(asking, posting)] += np.multiply.outer(asked[asking], weights[posting])
    return scores


def _searcher(k: int, scale: float):
    def searcher(query_ids: np.ndarray, queries: np.ndarray):
        queries = np.floor(queries * scale).T

        def search(batches: Iterable[tuple[np.ndarray, np.ndarray]]) -> Best:
            best = Best(len(query_ids), k, np.int64)
            for ids, rows in batches:
                rows = np.floor(rows * scale).T
                wanted = np.pad(queries, ((0, len(rows) - len(queries)), (0, 0)))
                for low in range(0, len(ids), _TILE_ROWS):
                    own, found = ids[low:low + _TILE_ROWS], []
                    for first in range(0, len(query_ids), _TILE_QUERIES):
                        block = slice(first, first + _TILE_QUERIES)
                        scores = _accumulate(wanted[:, block], rows[:, low:low + _TILE_ROWS])
                        least = best.least[block]
                        if len(own) > k + 1:  # one more, as the query's own row may be among them
                            at = len(own) - k - 1
                            highest = np.sort(scores, axis=1) if scores.dtype == object else np.partition(scores, at, axis=1)
                            least = np.maximum(least, highest[:, at])
                        query, row = np.nonzero(scores >= least[:, None])
                        other = own[row] != query_ids[block][query]
                        query, row = query[other], row[other]
                        found.append((query + first, own[row], scores[query, row].astype(np.int64)))
                    best.add(*(np.concatenate(x) for x in zip(*found)))
            return best
        return search
    return searcher


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: float = 64.0) -> DataFrame:
    """Each query's ``k`` rows with the highest integer inner product, ties to the smaller id.

    ``vectors`` and ``queries`` have ``id`` (long) and ``vector`` (array of numbers); a component x
    counts as ``floor(scale * x)``, and zeros are terms that a vector lacks.  A row with the query's
    own id is no result.  Returns ``query_id``, ``rank`` (from 1), ``id``, ``score`` (long); fewer
    than ``k`` rows if there are fewer.  Vectors that are null or hold null or non-finite components take no
    part; nor do null ids.  Vectors of other lengths lack the further terms.  A result whose score does not fit a
    long is an error.
    """
    return search_in_blocks(vectors.where(F.col("id").isNotNull()), queries.where(F.col("id").isNotNull()), k,
                            "long", _searcher(k, scale), lambda m: np.ones(len(m), bool))
