"""User-defined functions in Python, one example per shape.

The built-in expressions elsewhere in the package cover every analysis; these
show how to plug in your own Python logic when no built-in fits, using Arrow
batches so rows are never handed over one at a time:

* scalar: ``null_propagating_udf`` wraps a plain function of one or more non-null values;
* grouped aggregate: ``pooled_word_length`` reduces a group's queries to one value;
* table function: ``TextWords`` turns one text into rows of positioned words.

Each is registered with ``spark.udf.register`` / ``spark.udtf.register`` to be
usable from SQL as well.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql.functions import pandas_udf, udf, udtf
from pyspark.sql.types import DataType, DoubleType, IntegerType, StringType, StructField, StructType


def null_propagating_udf(fn: Callable, return_type: DataType | str):
    """A UDF that gives ``fn`` of one or more row values, transferred in Arrow batches.

    If any of the values is null the result is null, without a call of ``fn``.
    """
    return udf(lambda *values: None if any(v is None for v in values) else fn(*values), return_type, useArrow=True)


@pandas_udf(DoubleType())
def pooled_word_length(queries: pd.Series) -> float:
    """Characters over tokens of all queries in a group, splitting on single
    spaces (empty pieces are tokens).  Use as ``groupBy(...).agg(...)``."""
    pieces = queries.dropna().str.split(" ", regex=False)
    tokens = pieces.map(len).sum()
    chars = pieces.map(lambda ws: sum(len(w) for w in ws)).sum()
    return float(chars) / float(tokens) if tokens else None


_WORD = re.compile(r"^[^a-z']*([a-z']+)[^a-z']*$")


@udtf(returnType=StructType([StructField("position", IntegerType()), StructField("word", StringType())]))
class TextWords:
    """One row per kept word of a text, numbered from 1 (see ``words_from_text``)."""

    def eval(self, text: str):
        if text is None:
            return
        position = 0
        for token in re.split(r"\s+", text.lower(), flags=re.ASCII):
            m = _WORD.match(token)
            if m:
                position += 1
                yield position, m.group(1)
