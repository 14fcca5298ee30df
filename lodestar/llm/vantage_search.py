"""Nearest neighbours by cosine with vantage-point trees.

Every task builds a tree over each shard of its vectors, scaled to unit length, where the straight
distance is a metric that orders vectors as the cosine does.  A node splits its vectors into those
within the median distance of its vantage point and those beyond.  By the triangle inequality a side
can be left out if it lies further from the query than the worst neighbour found so far.  That
radius is shrunk by a tunable factor, which leaves out more; at 1 the search is exact.  All queries
go down a tree together, as array operations.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.vector_blocks import Best, search_in_blocks

_LEAF = 128
_SHARD = 16384
# Matrix products may differ from the exact score by less than this.
_ROUNDING = 1e-9


class Node(NamedTuple):
    members: np.ndarray  # of a leaf
    vantage: np.ndarray | None = None
    radius: float = 0.0
    inner: Node | None = None
    outer: Node | None = None


def build(units: np.ndarray, members: np.ndarray) -> Node:
    if len(members) <= _LEAF:
        return Node(members)
    # The member furthest from an arbitrary one sees the others at the most varied distances.
    vantage = units[members[np.argmin(units[members] @ units[members[0]])]]
    distance = _distance(units[members] @ vantage)
    order = np.argsort(distance, kind="stable")
    half = len(members) // 2
    return Node(members[:0], vantage, float(distance[order[half]]),
                build(units, members[order[:half]]), build(units, members[order[half:]]))


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * cosine))


def _cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Row by row, always summed in the same order, so equal vectors get equal scores."""
    def total(x):
        out = np.zeros(len(x))
        for column in x.T:
            out += column
        return out
    return total(left * right) / (np.sqrt(total(left * left)) * np.sqrt(total(right * right)))


def _searcher(k: int, factor: float):
    def searcher(query_ids: np.ndarray, queries: np.ndarray):
        def search(batches: Iterable[tuple[np.ndarray, np.ndarray]]) -> Best:
            best = Best(len(queries), k, np.float64)
            for ids, rows in _shards(batches):
                wanted = np.pad(queries, ((0, 0), (0, rows.shape[1] - queries.shape[1])))
                units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
                asked = wanted / np.linalg.norm(wanted, axis=1, keepdims=True)
                home = np.full(len(queries), -1)

                def scan(members: np.ndarray, who: np.ndarray) -> None:
                    near = asked[who] @ units[members].T
                    least = best.least[who]
                    if len(members) > k + 1:
                        at = len(members) - k - 1
                        least = np.maximum(least, np.partition(near, at, axis=1)[:, at])
                    query, row = np.nonzero(near >= least[:, None] - _ROUNDING)
                    query, row = who[query], members[row]
                    other = ids[row] != query_ids[query]
                    query, row = query[other], row[other]
                    best.add(query, ids[row], _cosines(wanted[query], rows[row]))

                def visit(node: Node, who: np.ndarray, first: bool) -> None:
                    """First each query's own leaf, for a good radius; then all others that can't be left out."""
                    if not len(who):
                        return
                    if node.vantage is None:
                        if first:
                            home[who] = node.members[0]
                        else:
                            who = who[home[who] != node.members[0]]
                        if len(who):
                            scan(node.members, who)
                        return
                    beyond = _distance(asked[who] @ node.vantage) - node.radius
                    if first:
                        visit(node.inner, who[beyond < 0], True)
                        visit(node.outer, who[beyond >= 0], True)
                        return
                    reach = factor * _distance(np.maximum(best.least[who], -1.0)) + _ROUNDING
                    visit(node.inner, who[beyond <= reach], False)
                    visit(node.outer, who[-beyond <= reach], False)

                tree = build(units, np.arange(len(rows)))
                everyone = np.arange(len(queries))
                visit(tree, everyone, True)
                visit(tree, everyone, False)
            return best
        return search
    return searcher


def _shards(batches: Iterable[tuple[np.ndarray, np.ndarray]]) -> Iterable[tuple[np.ndarray, np.ndarray]]:
    held, n = [], 0

    def together():
        width = max(rows.shape[1] for _, rows in held)
        return (np.concatenate([ids for ids, _ in held]),
                np.concatenate([np.pad(rows, ((0, 0), (0, width - rows.shape[1]))) for _, rows in held]))
    for batch in batches:
        held.append(batch)
        n += len(batch[0])
        if n >= _SHARD:
            yield together()
            held, n = [], 0
    if held:
        yield together()


def nearest_by_cosine(vectors: DataFrame, queries: DataFrame, k: int = 5, factor: float = 0.5) -> DataFrame:
    """Each query's ``k`` nearest rows found, by cosine, ties to the smaller id.

    ``vectors`` and ``queries`` have ``id`` (long) and ``vector`` (array of numbers).  ``factor`` in
    (0, 1] shrinks the radius within which other parts of a tree are searched; 1 finds exactly the
    nearest.  A row with the query's own id is no result.  Returns ``query_id``, ``rank`` (from 1),
    ``id`` and ``score`` (the cosine in double precision); fewer than ``k`` rows if there are fewer.
    Vectors that are null or zero, or hold null or non-finite components, take no part; nor do null
    ids.  Shorter vectors count as filled with zeros.
    """
    if not 0 < factor <= 1:
        raise ValueError("factor must be above 0 and at most 1")
    return search_in_blocks(vectors.where(F.col("id").isNotNull()), queries.where(F.col("id").isNotNull()), k,
                            "double", _searcher(k, factor), lambda m: (m != 0).any(axis=1))
