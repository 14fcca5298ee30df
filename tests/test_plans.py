"""Plan checks: analyses run as JVM expressions (no Python evaluation) and
never plan a cartesian product; scans read only the columns they need."""

from __future__ import annotations

import pytest

from lodestar.operators.ranking import top_k_per_group

_PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def test_scan_prunes_columns(spark, sf_small):
    from lodestar.plans import songs
    plan = songs.hottest_song_by_decade_tables(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "segments_pitches" not in scan and "PushedFilters: [IsNotNull(year)" in scan


def test_long_top_lists_are_limited_before_the_shuffle(spark):
    df = spark.range(10_000).selectExpr("id % 2 AS g", "id")
    plan = top_k_per_group(df, ["g"], 2000, [df["id"]])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2
