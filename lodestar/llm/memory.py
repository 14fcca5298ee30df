"""Keep what tasks hold of a batch small, in Spark's own process and in Python workers."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def bound_batches(spark: SparkSession) -> None:
    """Let batches for Python workers have 8 MB at most, for the rest of the session.

    Both sides hold a batch several times over while it is handed on.  A smaller bound that the session has
    already stays.
    """
    given = spark.conf.get(_BATCH_SETTING).lower().removesuffix("b")
    if not given.isdigit() or int(given) > _BATCH_BYTES:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))


def few_texts(batches: Iterator[pa.RecordBatch], rows: int = 512, most_bytes: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut batches into smaller ones, as arrays made from texts take many times their size.

    A text that is larger than ``most_bytes`` comes alone.  After the last batch the worker gives the memory that
    it no longer uses back to the system, as it lives on and would keep it through later stages.
    """
    for batch in batches:
        first = 0
        while first < len(batch):
            n = rows
            while n > 1 and batch.slice(first, n).nbytes > most_bytes:
                n //= 2
            yield batch.slice(first, n)
            first += n
    release_memory()


def release_memory() -> None:
    """Give memory that this process has freed back to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim is not None:
        trim(0)
