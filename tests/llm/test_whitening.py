"""Whitening against numpy's eigenvectors of the covariance."""

from __future__ import annotations

import numpy as np
import pytest

from lodestar.llm.whitening import whiten


def _table(spark, rows):
    return spark.createDataFrame(rows, "id long, vector array<long>, n string, whitened int").repartition(5)


@pytest.mark.parametrize("width, wanted", [(3, 16), (40, 5)])
def test_whitened_vectors_are_projections_on_the_eigenvectors(spark, width, wanted):
    draw = np.random.default_rng(4)
    vectors = np.floor(draw.normal(size=(400, width)) * np.linspace(5, 90, width)).astype(int) + 10**12
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)]
    rows += [(i, vectors[7].tolist(), "x", 1) for i in range(400, 700)]  # copies don't count
    rows += [(None, vectors[7].tolist(), None, None), (701, None, "x", 1), (702, [None] * width, "x", 1), (703, [1], "x", 1)]
    got = {r.id: r for r in whiten(_table(spark, rows), wanted).collect()}
    assert got.keys() == {*range(700), None}

    n, k = len(vectors), min(wanted, width)
    centred = (vectors - vectors.min(axis=0)).astype(float)
    centred -= centred.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    want = centred @ directions[:, :k] / np.sqrt(values[:k])
    found = np.array([got[i].whitened for i in range(n)])
    assert np.abs(found * np.sign((found * want).sum(axis=0)) - want).max() < 1e-9
    assert got[650].whitened == got[7].whitened == got[None].whitened
    sums = [sum(int(x) for x in column) for column in vectors.T]
    for i in range(n):
        assert got[i].deviation == sum((n * int(x) - s) ** 2 for x, s in zip(vectors[i], sums))
    assert got[0].n == n and got[0].identity_error < 1e-9
    assert got[0].explained == pytest.approx((values[:k] / values.sum()).tolist(), rel=1e-9)


def test_directions_without_variance_are_left_out(spark):
    flat = [(i, [i, 2 * i, 5], None, None) for i in range(20)]
    assert {len(r.whitened) for r in whiten(_table(spark, flat)).collect()} == {1}
    same = whiten(_table(spark, [(i, [3, 4], None, None) for i in range(3)])).collect()
    assert [(r.n, r.whitened, r.deviation) for r in same] == [(1, [], 0)] * 3
    assert whiten(_table(spark, [])).count() == whiten(_table(spark, [(1, None, None, None)])).count() == 0
