"""Sessionization: split each user's events wherever they pause for too long.

A window over one user's whole history would put all of a very active user's
events into one task.  Instead events are first cut into fixed time buckets per
user and numbered locally within ``(user, bucket)``; a small per-bucket summary
(first time, last time, number of local sessions) then decides where a session
continues across a bucket boundary, and a running sum over those summaries turns
local numbers into the user's session numbers.  Every window is bounded by the
bucket width, and the summary has at most one row per user and active bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.session import checkpoint_root

# Width of the time buckets that bound every window: a window holds one user's
# events of one bucket, and the cross-bucket pass holds one row per active bucket.
DEFAULT_BUCKET_MS = 10 * 60 * 1000


def sessionize(df: DataFrame, user: str, time_ms: str, gap_ms: int = 30 * 60 * 1000,
               session_col: str = "session_index", bucket_ms: int = DEFAULT_BUCKET_MS,
               materialize: bool = True) -> DataFrame:
    """Number each user's sessions from 1 in time order.

    A new session starts at an event more than ``gap_ms`` after the user's
    previous event; a pause of exactly ``gap_ms`` stays in the session and equal
    times share one.  Rows with a null user or time are dropped.

    The events are read by two passes (bucket summaries, then numbering).  With
    ``materialize`` they are first written once as a reliable checkpoint in the
    cluster's shared checkpoint folder, so the passes do not each recompute the
    input (parsing, de-duplication); this runs a job when called.
    """
    if bucket_ms < 1:
        raise ValueError("bucket_ms must be positive")
    events = (df.where(F.col(user).isNotNull() & F.col(time_ms).isNotNull())
              .withColumn("_bucket", F.floor(F.col(time_ms) / F.lit(bucket_ms))))
    if materialize:
        checkpoint_root(df.sparkSession)
        events = events.checkpoint()

    local_w = Window.partitionBy(user, "_bucket").orderBy(time_ms)
    prev = F.lag(time_ms).over(local_w)
    starts = F.when(prev.isNull() | (F.col(time_ms) - prev > F.lit(gap_ms)), 1).otherwise(0)
    local = (events.withColumn("_start", starts)
             .withColumn("_local", F.sum("_start").over(
                 local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))

    summary = local.groupBy(user, "_bucket").agg(
        F.min(time_ms).alias("_first"), F.max(time_ms).alias("_last"),
        F.max("_local").alias("_count"))
    user_w = Window.partitionBy(user).orderBy("_bucket")
    prev_last = F.lag("_last").over(user_w)
    joined_prev = F.when(prev_last.isNotNull() & (F.col("_first") - prev_last <= F.lit(gap_ms)),
                         1).otherwise(0)
    summary = (summary.withColumn("_continues", joined_prev)
               .withColumn("_new", F.col("_count") - F.col("_continues"))
               .withColumn("_before", F.coalesce(F.sum("_new").over(
                   user_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .select(user, "_bucket", "_continues", "_before"))

    numbered = local.join(summary, [user, "_bucket"], "inner")
    index = (F.col("_before") + F.col("_local") - F.col("_continues")).cast("int")
    return numbered.withColumn(session_col, index).drop(
        "_bucket", "_start", "_local", "_continues", "_before")


def session_bounds(df: DataFrame, user: str, time_ms: str,
                   session_col: str = "session_index") -> DataFrame:
    """Start, end and size of every session of a sessionized table."""
    return df.groupBy(user, session_col).agg(
        F.min(time_ms).alias("start_ms"), F.max(time_ms).alias("end_ms"),
        F.count(F.lit(1)).alias("events"))
