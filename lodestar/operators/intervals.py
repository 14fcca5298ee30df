"""Strict overlap join of per-key intervals.

Two intervals overlap strictly when the one that starts later starts strictly
inside the other: ``a.start < b.start < a.end`` or ``b.start < a.start < b.end``.
Equal starts and touching ends do not match.

Each direction is a point-in-interval join on ``(key, time bucket)``: intervals
are replicated into the buckets they cover and each start point probes only its
own bucket, so the equi-join spreads a busy key over many tasks instead of
pairing all of its intervals.  For sessions, intervals of one key on one side
never overlap each other (they are separated by more than the session gap), so
a bucket holds at most ``bucket / gap + 2`` of them and the fan-out per probe is
bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKET_MS = 60 * 60 * 1000


def _covering(df: DataFrame, start: str, end: str, bucket_ms: int) -> DataFrame:
    first = F.floor(F.col(start) / F.lit(bucket_ms))
    last = F.floor(F.col(end) / F.lit(bucket_ms))
    return df.withColumn("_bucket", F.explode(F.sequence(first, last)))


def _points(df: DataFrame, start: str, bucket_ms: int) -> DataFrame:
    return df.withColumn("_bucket", F.floor(F.col(start) / F.lit(bucket_ms)))


def overlap_join(left: DataFrame, right: DataFrame, key: str,
                 start: str = "start_ms", end: str = "end_ms",
                 bucket_ms: int = DEFAULT_BUCKET_MS, strict: bool = True) -> DataFrame:
    """All strictly overlapping pairs with equal ``key``.

    With ``strict=False`` the later start may also equal the earlier interval's
    start or end, so equal starts and touching ends match (pairs with equal
    starts are then reported once, from the first direction).

    ``left`` and ``right`` must both carry ``key``, ``start`` and ``end``; their
    other columns must not clash.  The result has ``key`` once and the other
    columns of both sides, with the sides' ``start``/``end`` renamed to
    ``left_start``, ``left_end``, ``right_start`` and ``right_end``.
    """
    lcols = [c for c in left.columns if c not in (key, start, end)]
    rcols = [c for c in right.columns if c not in (key, start, end)]
    lft = left.select(key, *lcols, F.col(start).alias("left_start"), F.col(end).alias("left_end"))
    rgt = right.select(key, *rcols, F.col(start).alias("right_start"), F.col(end).alias("right_end"))

    # right starts strictly inside left
    a = _covering(lft, "left_start", "left_end", bucket_ms).join(
        _points(rgt, "right_start", bucket_ms), [key, "_bucket"])
    if strict:
        a = a.where((F.col("left_start") < F.col("right_start"))
                    & (F.col("right_start") < F.col("left_end")))
    else:
        a = a.where((F.col("left_start") <= F.col("right_start"))
                    & (F.col("right_start") <= F.col("left_end")))
    # left starts strictly inside right
    b = _points(lft, "left_start", bucket_ms).join(
        _covering(rgt, "right_start", "right_end", bucket_ms), [key, "_bucket"])
    if strict:
        b = b.where((F.col("right_start") < F.col("left_start"))
                    & (F.col("left_start") < F.col("right_end")))
    else:
        b = b.where((F.col("right_start") < F.col("left_start"))
                    & (F.col("left_start") <= F.col("right_end")))
    out = [key, *lcols, "left_start", "left_end", *rcols, "right_start", "right_end"]
    # The two directions exclude each other (one needs left.start < right.start,
    # the other the reverse), and a point lies in exactly one bucket, so no pair
    # is found twice.
    return a.select(*out).unionByName(b.select(*out))
