"""Analyses whose result SQL cannot state, checked against plain-Python models,
error bounds or worked examples, plus a run over the odd-rows tables."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestar import tables
from lodestar.plans import access, flights, posts, searches
from tests.test_functions import model_score

FLIGHT_COLS = ("year int, month int, unique_carrier string, origin_airport_id string, dest_airport_id string, "
               "dep_delay int, dep_delay_new int, arr_delay int, arr_delay_new int, cancelled int")


def test_ranked_carriers_example(spark):
    rows = [(2023, 1, "X", "A", "B", 10, 10, 20, 20, 0), (2023, 1, "Y", "B", "A", None, None, None, None, 1),
            (2023, 1, "X", "A", "C", 30, 30, 40, 40, 0)]
    df = spark.createDataFrame(rows, FLIGHT_COLS)
    got = {r[0]: r[1] for r in flights.ranked_carriers(df).collect()}
    assert got == pytest.approx({"X": -300.0, "Y": 270.0})
    dest = {r[0]: r[1] for r in flights.ranked_carriers(df, arrival_key="dest").collect()}
    assert dest == pytest.approx({"X": -20.0, "Y": 0.0})


def test_searches_by_age_example(spark):
    s = spark.createDataFrame([("u", "t", "ab cde"), ("u", "t", "f  g"), ("v", "t", ""), (None, "t", "x"),
                               ("w", "t", None)], "user_id string, timestamp string, query string")
    u = spark.createDataFrame([("u", 27), ("v", None)], "user_id string, age int")
    got = {r[0]: (r[1], r[2]) for r in searches.searches_by_age(s, u).collect()}
    assert got == {"20 - 29": (2, pytest.approx(1.4)), None: (1, 0.0)}


def test_daily_report_lines(spark):
    report = spark.createDataFrame(
        [("2024-07-01", 3, None, [("/a", 2, None), ("/b", 1, 5)])],
        "date string, num_requests long, num_bytes long, "
        "top_uris array<struct<uri:string,num_requests:long,num_bytes:long>>")
    assert access.daily_report_lines(report).first()[0] == "2024-07-01\t3\t\t{(/a,2,),(/b,1,5)}"


def test_sentiment_associations_match_model(spark, sf_small):
    df = tables.load(spark, sf_small, "posts", "text")
    got = {(r.polarity, r.word): r for r in posts.sentiment_word_associations(df).collect()}
    texts = [r[0] for r in df.select(posts.words_from_text("text").alias("w")).collect()]
    lists = posts.DEFAULT_LISTS
    counts = {"positive": Counter(), "negative": Counter(), "corpus": Counter()}
    for words in texts:
        if words is None:
            continue
        s = model_score(words)
        long_words = [w for w in words if len(w) >= 5]
        counts["corpus"].update(long_words)
        if s > 0:
            counts["positive"].update(long_words)
        elif s < 0:
            counts["negative"].update(long_words)
    totals = {k: sum(v.values()) for k, v in counts.items()}
    expected = {}
    for pol, own in (("positive", lists.positive), ("negative", lists.negative)):
        rows = []
        for w, n in counts[pol].items():
            cf = counts["corpus"][w] / totals["corpus"]
            if cf > 1.25e-6 and w not in own:
                rows.append((-(n / totals[pol]) / cf, w))
        for rank, (neg_rel, w) in enumerate(sorted(rows)[:100], start=1):
            expected[(pol, w)] = (rank, -neg_rel)
    assert set(got) == set(expected)
    for key, (rank, rel) in expected.items():
        assert got[key].rank == rank and got[key].rel_frequency == pytest.approx(rel, rel=1e-12)


def test_distinct_hosts_within_bounds(spark, sf_small):
    req = access.requests_table(spark, sf_small)
    approx = {r.date: r for r in access.distinct_hosts_per_day(req).collect()}
    exact = access.utc_requests(req).groupBy(F.substring("utc_time", 1, 10).alias("date")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("addr").alias("d")).collect()
    assert len(approx) == len(exact)
    for r in exact:
        a = approx[r.date]
        assert a.requests == r.n
        tolerance = 1 if r.d <= 100 else round(0.05 * r.d)
        assert abs(a.distinct_hosts - r.d) <= tolerance


def test_delay_quantiles_rank_bounds(spark, sf_small):
    df = tables.load(spark, sf_small, "flights")
    got = {r.unique_carrier: r for r in flights.delay_quantiles(df).collect()}
    values = {}
    for carrier, v in df.where("arr_delay_new is not null").select("unique_carrier", "arr_delay_new").collect():
        values.setdefault(carrier, []).append(v)
    assert set(got) == set(values)
    for carrier, vs in values.items():
        vs.sort()
        n = len(vs)
        r = got[carrier]
        assert r.flights == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in vs if x < v)
            hi = sum(1 for x in vs if x <= v)
            target = q * n
            assert v in vs and lo - 0.01 * n <= target <= hi + 0.01 * n


def test_top_words_bounds(spark, sf_small):
    df = tables.load(spark, sf_small, "posts", "text")
    got = {r.word: r.occurrences for r in posts.top_words(df).collect()}
    counts = Counter()
    for (w,) in df.select(posts.words_from_text("text")).collect():
        counts.update(w or [])
    total = sum(counts.values())
    for word, n in counts.items():
        if n >= 0.005 * total:
            assert word in got
        if n < 0.0025 * total:
            assert word not in got
    for word, n in got.items():
        assert abs(n - counts[word]) <= 0.001 * total


def test_last_web_action_filter(spark, sf_small):
    from lodestar.plans import web_sessions
    events = web_sessions.web_session_events_tables(spark, sf_small)
    all_rows = web_sessions.last_web_action(events).collect()
    name = all_rows[0].event
    only = web_sessions.last_web_action(events, last_event=name).collect()
    assert sorted(only) == sorted(r for r in all_rows if r.event == name)


def test_daily_report_keeps_unparsable_day(spark):
    # Made-up log lines; the second carries a time stamp that does not parse.
    lines = ['h - - [01/Jul/2024:10:00:00 +0000] "GET /a.html HTTP/1.0" 200 5',
             'h - - [not a time] "GET /b.html HTTP/1.0" 200 7']
    req = access.parse_access_log(spark.createDataFrame([(x,) for x in lines], "line string"))
    rows = {r.date: r for r in access.daily_top_uris(req).collect()}
    assert rows["2024-07-01"].top_uris[0].uri == "/a.html"
    assert rows[None].num_requests == 1 and rows[None].top_uris[0].uri == "/b.html"


def test_post_sentiment_scores_match_model(spark, sf_small):
    got = {r[0]: r[1] for r in posts.post_sentiment_scores_tables(spark, sf_small).collect()}
    src = tables.load(spark, sf_small, "posts", "id_str", "text").select(
        "id_str", posts.words_from_text("text").alias("w")).collect()
    assert len(got) == len({i for i, _ in src})
    for i, words in src:
        if words is None:
            assert got[i] is None
        else:
            assert got[i] == pytest.approx(model_score(words), abs=1e-12)
