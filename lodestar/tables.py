"""Loading the Parquet tables the analyses read.

Each raw input is one Parquet table named after it below a root folder, e.g.
``<root>/access_log.parquet``.  Readers select only the columns an analysis needs,
so the scan prunes everything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """Read table ``name`` below ``root``, optionally keeping only ``columns``.

    The tables' times are UTC, so the session is set to render times in UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a narrow input before regex-heavy parsing.

    A table stored as one or few splits (a single small file, a gzip file) would
    be parsed by as many tasks; it is redistributed round-robin to the session's
    parallelism.  An input that already has enough splits, as any large table
    does, is returned unchanged, so no shuffle of raw data is added at scale.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
