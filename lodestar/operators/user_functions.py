"""Run a user's own Python function over the groups of a table.

The rows of a group reach the function one after the other, in the order asked for, so a group need
not fit in memory.  One task runs the function over a whole group, as only the function knows how its
rows depend on each other.  A function that only looks at rows near each other can run over slices of a
group instead (``value_per_group_in_slices``), which spreads a large group.  Where a built-in aggregate can express the result, prefer it: it is
computed partially in every task, however large the group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Rows handed back to Spark at a time.
_ROWS_OUT = 4096


def _same(value: object) -> object:
    """The value of a key, with one NaN for all: they are equal to Spark, but to Python only if they are one object."""
    return math.nan if value != value else value


def rows_per_group(df: DataFrame, group: Sequence[str], fn: Callable[[Iterator[tuple]], Iterable[tuple]],
                   result: str, order: Sequence[str | Column] = ()) -> DataFrame:
    """All rows that ``fn`` makes from each group, beside the group's key.

    ``fn`` takes an iterator over a group's rows, each a tuple of the columns that are not in
    ``group``, sorted by ``order``.  It gives any number of tuples of the columns that ``result``
    declares, as in ``"first int, last int"``.  Rows with a null key form a group of their own.
    """
    n_keys = len(group)
    rows = df.select(*group, *[c for c in df.columns if c not in group])
    schema = StructType(rows.schema.fields[:n_keys] + StructType.fromDDL(result).fields)
    columns = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        made = (key + tuple(out) for key, members in groupby(values, lambda row: tuple(map(_same, row[:n_keys])))
                for out in fn(row[n_keys:] for row in members))
        while chunk := list(islice(made, _ROWS_OUT)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*chunk), columns)], schema=columns)

    return rows.repartition(*group).sortWithinPartitions(*group, *order).mapInArrow(run, schema)


def value_per_group(df: DataFrame, group: Sequence[str], fn: Callable[[Iterator[tuple]], object],
                    result: str, order: Sequence[str | Column] = ()) -> DataFrame:
    """One row per group: its key and the value of ``fn``, named and typed by ``result`` (``"peak long"``).

    ``fn`` takes the group's rows as in ``rows_per_group``.
    """
    return rows_per_group(df, group, lambda rows: [(fn(rows),)], result, order)


def value_per_group_in_slices(df: DataFrame, group: Sequence[str], fn: Callable[[Iterator[tuple]], object], result: str,
                              along: str, span: int, merge: Callable[[str], Column] = F.max,
                              length: int | None = None) -> DataFrame:
    """``value_per_group`` for a function that depends only on rows less than ``span`` apart in column ``along``.

    A group is cut into slices of ``length`` (64 spans if not given), which are spread over tasks.  Rows less than
    ``span`` into a slice are in the slice before as well, so all rows that belong together meet in a slice.
    ``fn`` takes a slice's rows, sorted by ``along``; ``merge`` makes the group's value from those of its
    slices and must not mind rows that two slices have.  Rows in which ``along`` is null form a slice.
    """
    length = length or 64 * span
    own = F.floor(F.col(along) / F.lit(length)).cast("long")
    into = F.col(along) - own * F.lit(length)
    sliced = df.withColumn("_slice", F.explode(F.when(into < span, F.array(own, own - 1)).otherwise(F.array(own))))
    values = value_per_group(sliced, [*group, "_slice"], fn, result, [along])
    name = StructType.fromDDL(result).names[0]
    return values.groupBy(*group).agg(merge(name).alias(name))
