"""Application-log archives: tab-separated lines whose last field keeps its tabs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.schemas import APP_LOG_FIELDS


def split_app_log(lines: DataFrame, line_col: str = "line",
                  leading: Sequence[str] = APP_LOG_FIELDS) -> DataFrame:
    """Split each line at its first ``len(leading)`` tabs.

    ``message`` is everything after the last leading field, tabs included.  Lines
    with fewer tabs give null for the missing fields and the message.
    """
    n = len(leading)
    parts = F.split(F.col(line_col), "\t", n + 1)
    cols = [F.get(parts, i).alias(name) for i, name in enumerate(leading)]
    cols.append(F.get(parts, n).alias("message"))
    return lines.select(*cols)


def read_app_log(spark: SparkSession, paths: str | list[str],
                 leading: Sequence[str] = APP_LOG_FIELDS) -> DataFrame:
    """Read archive text files (plain or compressed) and split them."""
    return split_app_log(spark.read.text(paths).withColumnRenamed("value", "line"),
                         leading=leading)
