"""Column helpers and operators on small hand-made rows, including odd ones."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lodestar.functions.labels import age_bucket, comma_item_count, decade_label, is_page_request, uri_extension
from lodestar.functions.text import keyword_flag, place_state, trim_control, words_from_text
from lodestar.functions.time import clf_to_iso, iso_millis_text, iso_to_millis
from lodestar.operators.intervals import overlap_join
from lodestar.operators.sentiment import DEFAULT_LISTS, WordLists, sentiment_score
from lodestar.operators.sessions import sessionize
from lodestar.plans.posts import DEFAULT_KEYWORDS


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_keyword_flag(spark):
    df = one_col(spark, ["Nice LATTE today", "latte!", "a flat white", None, "", "  coffee\tbreak"])
    got = [r[0] for r in df.select(keyword_flag("v", DEFAULT_KEYWORDS)).collect()]
    assert got == [1, 0, 0, 0, 0, 1]
    phrase = [r[0] for r in df.select(keyword_flag("v", DEFAULT_KEYWORDS, match="phrase")).collect()]
    assert phrase == [1, 0, 1, 0, 0, 1]


def test_place_state(spark):
    df = one_col(spark, ["a, b, NY ", ",KY", "Texas", "X,", None, "Town,\tST\r\n"])
    assert [r[0] for r in df.select(place_state("v")).collect()] == ["NY", None, None, "", None, "ST"]


def test_words_from_text(spark):
    df = one_col(spark, ["Totally!!! C3P0 don't well-spoken #Tag café", None, "", "   "])
    got = [r[0] for r in df.select(words_from_text("v")).collect()]
    assert got == [["totally", "don't", "tag", "caf"], None, [], []]


SENTIMENT_CASES = [
    ("good", 1, 1), ("very good", 2, 2), ("not good", -0.5, -0.5), ("not very good", -1, -1),
    ("not not good", -0.25, -0.25), ("not a good", 1, 1), ("bad", -1, -1), ("very bad", 0, -2),
    ("really very bad", 1, -3), ("not bad", 0.5, 0.5), ("not very bad", 0, 1), ("", 0, 0),
]


@pytest.mark.parametrize("text,default,magnitude", SENTIMENT_CASES)
def test_sentiment_examples(spark, text, default, magnitude):
    df = one_col(spark, [text]).select(words_from_text("v").alias("w"))
    got = df.select(sentiment_score("w"), sentiment_score("w", intensify="magnitude")).first()
    assert got[0] == pytest.approx(default) and got[1] == pytest.approx(magnitude)


def test_sentiment_null_and_overlapping_lists(spark):
    df = one_col(spark, [None]).select(words_from_text("v").alias("w"))
    assert df.select(sentiment_score("w")).first()[0] is None
    with pytest.raises(ValueError):
        WordLists(("good",), ("good",), (), ())


def model_score(words, lists=DEFAULT_LISTS):
    """Plain-Python score: scan back from each list word over its modifier run."""
    mods = set(lists.intensifiers) | set(lists.negations)
    total = 0.0
    for idx, w in enumerate(words):
        if w not in lists.positive and w not in lists.negative:
            continue
        i = n = 0
        j = idx - 1
        while j >= 0 and words[j] in mods:
            if words[j] in lists.intensifiers:
                i += 1
            else:
                n += 1
            j -= 1
        base = 1 + i if w in lists.positive else -1 + i
        total += base * (-(0.5 ** n)) if n > 0 else base
    return total


def test_sentiment_matches_model_on_random_texts(spark):
    rng = random.Random(7)
    vocab = ["good", "bad", "very", "not", "no", "so", "the", "love", "hate", "really", "x"]
    texts = [" ".join(rng.choice(vocab) for _ in range(rng.randint(0, 12))) for _ in range(300)]
    df = one_col(spark, texts).select("v", words_from_text("v").alias("w"))
    for v, w, s in df.select("v", "w", sentiment_score("w")).collect():
        assert s == pytest.approx(model_score(w)), v


def test_labels(spark):
    df = spark.createDataFrame([(1998, 27, "0.1,0.5,0.9"), (2000, 30, ""), (None, None, None)],
                               "y int, a int, s string")
    got = df.select(decade_label("y"), age_bucket("a"), comma_item_count("s")).collect()
    assert [tuple(r) for r in got][:2] == [("1990s", "20 - 29", 3), ("2000s", "30 - 39", 1)]
    assert got[2][0] is None and got[2][1] is None


def test_uri_extension_and_kept(spark):
    df = one_col(spark, ["/a.html", "/a.Gif", "/a.jpeg", "/a.gif?x=1", "/a.GIF", "/dir/", "/a.b/c"])
    got = [tuple(r) for r in df.select(uri_extension("v"), is_page_request("v"),
                                       is_page_request("v", keep_extensionless=True)).collect()]
    assert got == [("html", True, True), ("Gif", True, True), ("jpeg", True, True),
                   ("gif?x=1", True, True), ("GIF", False, False), (None, False, True),
                   ("b/c", True, True)]


def test_clf_times(spark):
    df = one_col(spark, ["01/Jul/1995:00:00:01 -0400", "01/Jul/1995:23:00:00 +0530", "bad", "32/Jul/1995:00:00:01 -0400"])
    got = [tuple(r) for r in df.select(clf_to_iso("v"), clf_to_iso("v", "utc")).collect()]
    assert got == [("1995-06-30T20:00:01", "1995-07-01T04:00:01"),
                   ("1995-07-02T04:30:00", "1995-07-01T17:30:00"), (None, None), (None, None)]


def test_iso_round_trip(spark):
    df = one_col(spark, ["2024-09-01T00:25:08.123Z", "2024-09-01T00:25:08-04:00", "2024-09-01", None, "junk"])
    ms = [r[0] for r in df.select(iso_to_millis("v")).collect()]
    assert ms == [1725150308123, 1725164708000, None, None, None]
    text = spark.createDataFrame([(1725150308123,)], "m long").select(iso_millis_text("m")).first()[0]
    assert text == "2024-09-01T00:25:08.123Z"


def test_trim_control(spark):
    df = one_col(spark, ["\t\n a b \x01", ""])
    assert [r[0] for r in df.select(trim_control("v")).collect()] == ["a b", ""]


def model_sessions(times, gap):
    out, idx, prev = [], 0, None
    for t in sorted(times):
        if prev is None or t - prev > gap:
            idx += 1
        out.append((t, idx))
        prev = t
    return out


def test_sessionize_example(spark):
    df = spark.createDataFrame([("u", 0), ("u", 1_800_000), ("u", 3_601_000)], "u string, t long")
    got = sorted(tuple(r) for r in sessionize(df, "u", "t").select("t", "session_index").collect())
    assert got == [(0, 1), (1_800_000, 1), (3_601_000, 2)]


@pytest.mark.parametrize("bucket_ms", [60_000, 600_000, 86_400_000])
def test_sessionize_matches_model(spark, bucket_ms):
    rng = random.Random(bucket_ms)
    rows = []
    for user in ["a", "b", "c", None]:
        t = 0
        for _ in range(rng.randint(0, 80)):
            t += rng.choice([0, 1_000, 1_799_999, 1_800_000, 1_800_001, 7_200_000, 59_000, 600_000])
            rows.append((user, t))
    rows.append(("d", None))
    df = spark.createDataFrame(rows, "u string, t long")
    got = sorted((r[0], r[1], r[2]) for r in sessionize(df, "u", "t", bucket_ms=bucket_ms)
                 .select("u", "t", "session_index").collect())
    expected = []
    for user in ["a", "b", "c"]:
        expected += [(user, t, i) for t, i in model_sessions([t for u, t in rows if u == user], 1_800_000)]
    assert got == sorted(expected)


def test_overlap_join_examples(spark):
    left = spark.createDataFrame([("k", 1, 0, 10)], "k string, lid int, start_ms long, end_ms long")
    right = spark.createDataFrame([("k", 1, 5, 15), ("k", 2, 5, 5), ("k", 3, 0, 8), ("k", 4, 10, 20),
                                   ("j", 5, 5, 6)], "k string, rid int, start_ms long, end_ms long")
    got = sorted(r["rid"] for r in overlap_join(left, right, "k", bucket_ms=3).collect())
    assert got == [1, 2]


def test_overlap_join_matches_brute_force(spark):
    rng = random.Random(3)
    def intervals(n):
        out = []
        for i in range(n):
            s = rng.randint(0, 500)
            out.append((rng.choice("xyz"), i, s, s + rng.randint(0, 60)))
        return out
    a, b = intervals(120), intervals(120)
    left = spark.createDataFrame(a, "k string, lid int, start_ms long, end_ms long")
    right = spark.createDataFrame(b, "k string, rid int, start_ms long, end_ms long")
    got = sorted((r["lid"], r["rid"]) for r in overlap_join(left, right, "k", bucket_ms=37).collect())
    expected = sorted((x[1], y[1]) for x in a for y in b if x[0] == y[0] and
                      ((x[2] < y[2] < x[3]) or (y[2] < x[2] < y[3])))
    assert got == expected


def test_overlap_join_closed_matches_brute_force(spark):
    rng = random.Random(11)
    a = [(rng.choice("xy"), i, s, s + rng.randint(0, 30)) for i, s in enumerate(rng.randint(0, 200) for _ in range(80))]
    b = [(rng.choice("xy"), i, s, s + rng.randint(0, 30)) for i, s in enumerate(rng.randint(0, 200) for _ in range(80))]
    left = spark.createDataFrame(a, "k string, lid int, start_ms long, end_ms long")
    right = spark.createDataFrame(b, "k string, rid int, start_ms long, end_ms long")
    got = sorted((r["lid"], r["rid"]) for r in overlap_join(left, right, "k", bucket_ms=17, strict=False).collect())
    expected = sorted((x[1], y[1]) for x in a for y in b if x[0] == y[0] and
                      ((x[2] <= y[2] <= x[3]) or (y[2] < x[2] <= y[3])))
    assert got == expected
