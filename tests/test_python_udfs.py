"""The Python function examples agree with the built-in expressions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lodestar import tables
from lodestar.functions.labels import split_words_stats
from lodestar.functions.python_udfs import TextWords, null_propagating_udf, pooled_word_length
from lodestar.functions.text import words_from_text
from lodestar.operators.ranking import enumerate_in_group


def test_scalar_udf_keeps_nulls(spark):
    df = spark.createDataFrame([("ab",), (None,), ("",)], "s string")
    got = [r[0] for r in df.select(null_propagating_udf(len, "int")("s")).collect()]
    assert got == [2, None, 0]


def test_grouped_aggregate_matches_builtin(spark, sf_small):
    s = tables.load(spark, sf_small, "searches").where("user_id is not null and query is not null")
    chars, toks = split_words_stats("query")
    builtin = {r[0]: r[1] for r in s.groupBy("user_id").agg((F.sum(chars) / F.sum(toks)).alias("a")).collect()}
    udf = {r[0]: r[1] for r in s.groupBy("user_id").agg(pooled_word_length("query")).collect()}
    assert udf.keys() == builtin.keys()
    for k, v in builtin.items():
        assert udf[k] == pytest.approx(v)


def test_table_udf_matches_builtin(spark, sf_small):
    posts = tables.load(spark, sf_small, "posts", "id_str", "text").dropDuplicates(["id_str"])
    spark.udtf.register("text_words", TextWords)
    posts.createOrReplaceTempView("p")
    udtf_rows = spark.sql("SELECT id_str, w.position, w.word FROM p, LATERAL text_words(text) w").collect()
    builtin = posts.select("id_str", F.posexplode(words_from_text("text"))).collect()
    assert sorted(tuple(r) for r in udtf_rows) == sorted((r[0], r[1] + 1, r[2]) for r in builtin)


def test_enumerate_in_group(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("b", 2)], "g string, t int")
    got = sorted(tuple(r) for r in enumerate_in_group(df, ["g"], [F.col("t")]).collect())
    assert got == [("a", 1, 0), ("a", 3, 1), ("b", 2, 0)]
