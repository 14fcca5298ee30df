"""How many parts to divide work into, by the data's size and the session's number of shuffle partitions."""

from __future__ import annotations

from pyspark.sql import SparkSession


def prime_parts(spark: SparkSession, times: int = 1, least: int = 1) -> int:
    """The smallest prime that gives ``times`` parts for each shuffle partition, and ``least`` parts in all.

    Callers set ``least`` by the size of their data, so that a part fits in a task's memory whatever
    ``spark.sql.shuffle.partitions`` is; a task works on its parts one after the other.  A prime keeps ids that
    share a common step from meeting in a few parts.
    """
    n = max(3, least, times * int(spark.conf.get("spark.sql.shuffle.partitions")))
    while any(n % d == 0 for d in range(2, int(n**0.5) + 1)):
        n += 1
    return n
