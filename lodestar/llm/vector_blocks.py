"""Search a table of vectors for a set of queries, block by block.

A block holds a bounded number of queries.  It is broadcast, every task runs its share of the table
past it and keeps only each query's best rows, and those are merged per query.  The table itself is
never shuffled.  What a block finds is checkpointed before the next block starts, so the driver
holds one block at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.operators.best_rows import Best
from lodestar.session import checkpoint_root


def matrix(column: pa.Array, width: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """A list column as a matrix of doubles, and which rows are whole.

    Rows that are null or hold null or non-finite components are not whole.  Shorter rows are filled
    with zeros, up to ``width`` columns at least.
    """
    lengths = np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    row = np.repeat(np.arange(len(column)), lengths)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((len(column), max(width, int(lengths.max(initial=0)))))
    out[row, place] = values
    return out, np.isfinite(out).all(axis=1) & column.is_valid().to_numpy(zero_copy_only=False)


def search_in_blocks(vectors: DataFrame, queries: DataFrame, k: int, score: str,
                     searcher: Callable[[np.ndarray, np.ndarray], Callable], usable: Callable,
                     block_queries: int = 8192) -> DataFrame:
    """Each query's ``k`` best rows of ``vectors``, never the row with the query's own id.

    Both tables have ``id`` and ``vector``.  ``searcher(query ids, query matrix)`` gives a function
    that takes a task's batches of (ids, matrix) and returns a ``Best``; ``usable`` says which rows
    of a matrix take part.  Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    n_blocks = max(1, -(-queries.count() // block_queries))
    schema = f"query_id long, id long, score {score}"
    found = []
    for block in range(n_blocks):
        table = queries.where(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == block).select("id", "vector").toArrow()
        table = table.combine_chunks()
        vector = table["vector"].combine_chunks() if len(table) else pa.array([], pa.list_(pa.float64()))
        vector = vector.chunk(0) if isinstance(vector, pa.ChunkedArray) else vector
        held, whole = matrix(vector)
        whole &= usable(held)
        shared = spark.sparkContext.broadcast((table["id"].to_numpy()[whole], held[whole]))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, wanted = shared.value

            def rows():
                for batch in batches:
                    own, whole = matrix(batch.column(1), wanted.shape[1])
                    whole &= usable(own)
                    if whole.any():
                        yield batch.column(0).to_numpy()[whole], own[whole]
            if len(ids):
                best = searcher(ids, wanted)(rows())
                yield pa.RecordBatch.from_arrays([pa.array(ids[best.query]), pa.array(best.id), pa.array(best.score)],
                                                 ["query_id", "id", "score"])

        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        found.append(vectors.select("id", "vector").mapInArrow(search, schema)
                     .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                     .select("query_id", "rank", "id", "score").checkpoint())
        shared.unpersist()
    return reduce(DataFrame.unionByName, found)
