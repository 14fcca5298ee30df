"""Top-k, per-group top-k and arg-max.

All of them keep memory bounded per task: a global top-k is planned as
``TakeOrderedAndProject`` (each task keeps k rows), a per-group top-k is a
rank-limited window that Spark splits into a partial limit before the shuffle and
a final one after it, and an arg-max is a struct ``min``/``max`` aggregate with
partial aggregation, so a hot group never has to be sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of a total ``order``, numbered from 1 in ``rank_col``.

    ``order`` must end with a unique tie-breaker for the result to be stable.
    """
    limited = df.orderBy(*order).limit(k)
    # The window runs over at most k rows.
    ranked = limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_col, *[c for c in df.columns])


def top_k_per_group(df: DataFrame, group: Sequence[str], k: int, order: Sequence[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The best ``k`` rows of every group, numbered from 1 in ``rank_col``.

    The ``row_number() <= k`` filter lets Spark insert a partial per-task limit
    before the exchange (``WindowGroupLimit``), so only ``k`` rows per group and
    task cross the network whatever the group size.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def collect_ranked(df: DataFrame, group: Sequence[str], rank_col: str,
                   fields: Sequence[str], out: str) -> DataFrame:
    """Gather an already rank-limited table into one ordered array per group."""
    packed = F.struct(F.col(rank_col).alias("_rank"), *[F.col(f) for f in fields])
    ordered = F.array_sort(F.collect_list(packed))
    return df.groupBy(*group).agg(
        F.transform(ordered, lambda e: F.struct(*[e[f].alias(f) for f in fields])).alias(out))


def arg_best(df: DataFrame, group: Sequence[str], sort_key: Sequence[Column],
             payload: Sequence[str]) -> DataFrame:
    """One row per group: the ``payload`` columns of the row with the smallest
    ``sort_key`` (a tuple compared left to right; negate a number to prefer the
    largest).  Runs as a partially aggregated ``min`` over a struct."""
    key_fields = [c.alias(f"_k{i}") for i, c in enumerate(sort_key)]
    best = F.min(F.struct(*key_fields, *[F.col(p) for p in payload])).alias("_best")
    agg = df.groupBy(*group).agg(best)
    return agg.select(*group, *[F.col("_best")[p].alias(p) for p in payload])


def enumerate_in_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                       out: str = "i", bucket: Column | None = None) -> DataFrame:
    """Zero-based position of every row within its group in ``order``.

    Without ``bucket`` one group's rows meet in one task.  For groups that may be large, give a
    number that never falls along ``order``, such as the hour of a time: rows are then numbered
    within their bucket, and shifted by the sizes of the group's earlier buckets.  To pick the
    first or last row of each group prefer ``arg_best``, which aggregates partially.
    """
    if bucket is None:
        return df.withColumn(out, F.row_number().over(Window.partitionBy(*group).orderBy(*order)) - 1)
    keys = [*group, "_bucket"]
    placed = df.withColumn("_bucket", bucket)
    placed = placed.withColumn("_place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1)
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = placed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).select(
        *[F.col(key).alias(f"_key{i}") for i, key in enumerate(keys)],
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    same = reduce(and_, [F.col(key).eqNullSafe(F.col(f"_key{i}")) for i, key in enumerate(keys)])
    return placed.join(shifts, same).withColumn(out, F.col("_shift") + F.col("_place")).select(*df.columns, out)
