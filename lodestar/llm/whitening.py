"""Whiten vectors: project them on their leading principal directions, each scaled to variance 1.

The directions are found by Chebyshev-filtered subspace iteration.  A block of directions Q is multiplied
by the covariance, XᵀXQ over the centred vectors X, in one distributed pass that returns no more than a
block.  A polynomial of such passes damps the part of the spectrum that is not wanted and so turns the block
towards the leading directions.  QR and a Rayleigh-Ritz step then separate them, until the residual of each
certifies it.  The covariance itself is never built, so wide vectors cost a block and not a square.

Vectors are integers (fixed-point values), so sums and means are exact however far the values lie from zero,
and a vector is centred before anything is multiplied.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.session import checkpoint_root

# Vectors packed into one value, and the bytes of them that a task of a pass reads.
_BLOCK_ROWS = 2048
_TASK_BYTES = 1 << 24
# Tasks that add up what the tasks of a pass found, so that the driver gets so many blocks at most.
_MERGERS = 8
# A polynomial may favour the first direction over the last wanted one by this factor, or rounding hides the last.
_MOST_FAVOUR = 1e7
_SCHEMA = "id long, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"


class Spectrum(NamedTuple):
    """Leading directions (one in each column) and variances of ``n`` vectors that sum to ``sums``."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), _BLOCK_ROWS):
            values = batch.column(0).slice(first, _BLOCK_ROWS).flatten().to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array([values.tobytes()], pa.binary())], ["block"])


def _summed(blocks: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of what ``measure`` makes of each block's vectors, over all blocks."""
    def one_each(batches: Iterator[pa.RecordBatch], make: Callable) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for value in batch.column(0):
                found = make(value.as_buffer())
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["found"])

    def measured(batches):
        return one_each(batches, lambda b: measure(np.frombuffer(b, np.int64).reshape(-1, width)).astype(kind))

    def merged(batches):
        return one_each(batches, lambda b: np.frombuffer(b, kind))

    shape, kind = (like := measure(np.zeros((1, width), np.int64))).shape, like.dtype
    found = blocks.mapInArrow(measured, "found binary")
    if blocks.rdd.getNumPartitions() > _MERGERS:
        found = found.repartition(_MERGERS).mapInArrow(merged, "found binary")
    parts = [np.frombuffer(r.found, kind) for r in found.collect()]
    return np.sum(parts, axis=0, dtype=kind).reshape(shape)


def _centring(n: int, sums: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Subtracts the mean from integer vectors: its whole part exactly, then what is left of it."""
    whole = np.array([round(int(s) / n) for s in sums], np.int64)
    rest = np.array([(int(s) - n * int(w)) / n for s, w in zip(sums, whole)])
    return lambda x: (x - whole) - rest


def _filter(apply: Callable, block: np.ndarray, applied: np.ndarray, values: np.ndarray, wanted: int) -> np.ndarray:
    """Damp in ``block`` all directions whose variance is below the smallest of ``values``.

    The recurrence of the Chebyshev polynomials, which stay within 1 between 0 and that bound and grow
    steeply beyond it.  ``applied`` is the covariance times ``block``, the first step.
    """
    half = max(values[-1], values[0] * 1e-9) / 2
    growth = [(v := max(1.0 + 1e-9, x / half - 1)) + math.sqrt(v * v - 1) for x in (values[0], values[wanted - 1])]
    favour = math.log(growth[0] / growth[1]) if growth[0] > growth[1] else 0.0
    degree = int(np.clip(math.log(_MOST_FAVOUR) / favour if favour else 16, 2, 16))
    before, now = block, applied / half - block
    for _ in range(degree - 1):
        before, now = now, 2 * (apply(now) / half - now) - before
        size = np.abs(now).max()
        before, now = before / size, now / size
    return now / np.linalg.norm(now, axis=0)


def find_spectrum(blocks: DataFrame, width: int, n: int, components: int, tolerance: float = 1e-13,
                  most_rounds: int = 100) -> Spectrum:
    """The leading directions of ``n`` packed vectors, certified to ``tolerance``.

    A direction is certified when the covariance moves it by no more than ``tolerance`` times the largest
    variance away from its own line.  Raises an error if that fails in ``most_rounds`` rounds.  Directions
    without variance are left out.
    """
    sums = _summed(blocks, width, lambda x: x.sum(axis=0))
    centred = _centring(n, sums)
    total = float(_summed(blocks, width, lambda x: np.array([np.square(centred(x)).sum()]))[0]) / n

    def apply(block: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            own = centred(x)
            return own.T @ (own @ block)
        return _summed(blocks, width, product) / n

    wanted = min(components, width)
    block = np.random.default_rng(11).normal(size=(width, min(width, 3 * wanted)))
    for _ in range(most_rounds):
        block, _ = np.linalg.qr(block)
        applied = apply(block)
        inner = block.T @ applied
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, applied = block @ turn, applied @ turn
        residuals = np.linalg.norm(applied - block * values, axis=0)[:wanted]
        if residuals.max() <= tolerance * max(values[0], 0.0):
            kept = int((values[:wanted] > 1e-12 * values[0]).sum()) if values[0] > 0 else 0
            return Spectrum(n, sums, block[:, :kept], values[:kept], total)
        block = _filter(apply, block, applied, values, wanted)
    raise RuntimeError(f"principal directions are off by {residuals.max() / values[0]:.1e} after {most_rounds} rounds")


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Each vector in terms of the ``components`` leading principal directions, scaled to variance 1.

    ``vectors`` has ``id`` (long) and ``vector`` (array of long); other columns are ignored.  Mean, variances
    and directions are those of the different vectors, however often each occurs.  Returns for each row
    ``id``, ``n`` (how many different vectors there are), ``deviation`` (the squared distance from the mean
    times n squared, exact), ``whitened``, ``explained`` (each direction's share of the whole variance) and
    ``identity_error``, the largest difference between the covariance of all whitened vectors and the
    identity.  The arrays start with the direction of the largest variance; a direction's sign is arbitrary
    but the same for all rows.  They are shorter if fewer directions have any variance, and empty if all
    vectors are equal.  Vectors that are null or hold nulls take no part, nor do those of another length than
    most vectors have.  Ids may be null or repeated.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = vectors.select("id", "vector").where("vector is not null and forall(vector, x -> x is not null)")
    common = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if common is None or common.width == 0:
        return spark.createDataFrame([], _SCHEMA)
    width = common.width
    rows = rows.where(F.size("vector") == width)
    packed = rows.select("vector").distinct().mapInArrow(_pack, "block binary").checkpoint()
    n = packed.agg(F.sum(F.octet_length("block"))).first()[0] // (8 * width)
    blocks = packed.coalesce(max(1, 8 * width * n // _TASK_BYTES))
    found = find_spectrum(blocks, width, n, components)

    centred = _centring(n, found.sums)
    scaled = found.directions / np.sqrt(found.variances)
    k = scaled.shape[1]

    def moments(x: np.ndarray) -> np.ndarray:
        own = centred(x) @ scaled
        return np.vstack((own.T @ own, own.sum(axis=0)))
    error = 0.0
    if k:
        products = _summed(blocks, width, moments) / n
        error = float(np.abs(products[:k] - np.outer(products[k], products[k]) - np.eye(k)).max())
    explained = (found.variances / found.total_variance).tolist() if k else []
    sums = found.sums

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, width)
            off = n * (x - sums // n) - sums % n
            if float(np.abs(off).max(initial=0)) ** 2 * width < 2**62:
                deviation = pa.array(np.square(off).sum(axis=1)).cast(pa.decimal128(38, 0))
            else:
                deviation = pa.array([sum(v * v for v in row) for row in off.tolist()], pa.decimal128(38, 0))
            ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * k)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), deviation, pa.ListArray.from_arrays(ends, pa.array((centred(x) @ scaled).ravel()))],
                ["id", "deviation", "whitened"])

    return rows.mapInArrow(project, "id long, deviation decimal(38,0), whitened array<double>").select(
        "id", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.lit(explained).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))
