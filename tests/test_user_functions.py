"""Users' own functions over rows and groups, and analyses worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from lodestar.functions.python_udfs import null_propagating_udf
from lodestar.operators.ranking import enumerate_in_group
from lodestar.operators.user_functions import rows_per_group, value_per_group, value_per_group_in_slices
from lodestar.plans.ngrams import unbroken_years
from lodestar.plans.posts import post_sentiment_scores
from lodestar.plans.searches import most_in_span, search_refinements
from lodestar.plans.songs import unevenness
from lodestar.plans.web_sessions import conversion_funnel


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_function_of_several_values_is_not_called_for_nulls(spark):
    df = spark.createDataFrame([(7, "a"), (None, "b"), (2, None)], "n long, s string")
    repeated = null_propagating_udf(lambda n, s: s * n, "string")
    assert [r[0] for r in df.select(repeated("n", "s")).collect()] == ["aaaaaaa", None, None]


def test_groups_reach_the_function_whole_and_in_order(spark):
    rows = [("a", i % 50, i) for i in range(20_000)] + [(None, 1, 5), (None, 1, 3), ("b", 0, 1)]
    df = spark.createDataFrame(rows, "g string, x int, n long").repartition(7)
    sums = value_per_group(df.select("g", "n"), ["g"], lambda rows: sum(n for (n,) in rows), "total long")
    assert _rows(sums) == [("a", 199_990_000), ("b", 1), (None, 8)]

    def first_two(rows):
        yield next(rows)
        yield from (row for row in [next(rows, None)] if row)
    firsts = rows_per_group(df, ["g"], first_two, "x int, n long", [F.col("n").desc()])
    assert _rows(firsts) == [("a", 48, 19_998), ("a", 49, 19_999), ("b", 0, 1), (None, 1, 3), (None, 1, 5)]
    assert value_per_group(df.where("false"), ["g"], lambda rows: 1, "v int").collect() == []


def test_slices_give_the_value_of_the_whole_group(spark):
    """One group has a third of all rows; no call sees more than a small part of it."""
    times = [("busy", t * t % 90_001) for t in range(3000)] + [(f"u{t % 50}", t * 7 - 9000) for t in range(6000)]
    df = spark.createDataFrame(times + [(None, 5), (None, 604)], "g string, t long")
    whole = value_per_group(df, ["g"], most_in_span, "most long", ["t"])
    for length in (600, 1700, None):
        assert _rows(value_per_group_in_slices(df, ["g"], most_in_span, "most long", "t", 600, length=length)) == _rows(whole)
    seen = value_per_group_in_slices(df, ["g"], lambda rows: sum(1 for _ in rows), "n long", "t", 600, length=6000)
    assert 0 < seen.where("g = 'busy'").first().n < 600


def test_example_functions():
    assert unevenness("1,2,4") == unevenness("4, 1 ,nan,2") == 2 / 1.5
    assert unevenness("1,2,3") == 1 and unevenness("3,3") is None and unevenness("") is None
    assert most_in_span(iter([(0,), (300,), (600,)])) == 2
    assert most_in_span(iter([(0,), (300,), (599,)])) == 3
    assert list(unbroken_years(iter([(1990, 1), (1990, 2), (1991, 4), (1993, 8)]))) == [(1990, 1991, 7), (1993, 1993, 8)]


def test_numbering_by_bucket_equals_plain_numbering(spark):
    df = spark.createDataFrame([(g, t * 37 % 1000, t) for g in ("a", "b", None) for t in range(300)], "g string, t int, u int")
    order = [F.col("t").desc(), F.col("u")]
    assert _rows(enumerate_in_group(df, ["g"], order, bucket=-F.floor(F.col("t") / 100))) == _rows(
        enumerate_in_group(df, ["g"], order))


def test_refinements_follow_each_other_in_a_session(spark):
    # Searches made up for this test; the last one is in a session of its own.
    searches = spark.createDataFrame(
        [("u", "240916100000", "Tea"), ("u", "240916100100", "tea "), ("u", "240916100200", None),
         ("u", "240916101500", "green  tea"), ("u", "240916104000", "tea"), ("u", "240916120000", "milk")],
        "user_id string, timestamp string, query string")
    assert _rows(search_refinements(searches)) == [("green tea", 1, "tea", 1, 1), ("tea", 1, "green tea", 1, 1)]


def test_funnel_steps_come_after_each_other_within_the_window(spark):
    day = 86_400
    # Events made up for this test.
    events = spark.createDataFrame(
        [("a@x", 0, "viewed page"), ("a@x", 5, "signed in"), ("a@x", 5, "started trial"), ("a@x", 7 * day, "started trial"),
         ("a@x", 7 * day + 1, "upgraded plan"), ("b@x", 9, "viewed page"), ("b@x", 9, "signed in"), ("anonymous", 1, "viewed page")],
        "_p string, _t long, _n string")
    assert _rows(conversion_funnel(events)) == [
        ("1970-01-01", 1, "viewed page", 2, 1.0), ("1970-01-01", 2, "signed in", 1, 0.5),
        ("1970-01-01", 3, "started trial", 1, 0.5), ("1970-01-01", 4, "upgraded plan", 0, 0.0)]


def test_intensifiers_strengthen_negative_words_too(spark):
    expected = {"very good": 2, "not good": -0.5, "bad": -1, "very bad": -2, "really very bad": -3, "not bad": 0.5,
                "not very bad": 1, "not not bad": 0.25, "not a bad": -1, "": 0, None: None}
    posts = spark.createDataFrame([(str(i), text) for i, text in enumerate(expected)], "id_str string, text string")
    scores = dict(post_sentiment_scores(posts, intensify="magnitude").collect())
    assert [scores[str(i)] for i in range(len(expected))] == list(expected.values())


def test_nan_keys_are_one_group(spark):
    rows = spark.createDataFrame([(float("nan"), 1), (float("nan"), 2), (1.0, 3), (None, 4), (None, 5)], "key double, n int")
    got = value_per_group(rows, ["key"], lambda members: sum(n for n, in members), "total long").collect()
    assert sorted((str(r.key), r.total) for r in got) == [("1.0", 3), ("None", 9), ("nan", 3)]
