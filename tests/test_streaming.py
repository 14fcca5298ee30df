"""Streaming jobs: after a stop and a restart over more arriving files, the
result equals the batch analysis over everything that arrived."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from datetime import UTC, datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from lodestar import tables
from lodestar.plans import access, posts, web_sessions
from lodestar.streaming import jobs
from lodestar.streaming.tables import CurrentTable


def _canon(rows):
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, float):
                v = round(v, 9)
            elif isinstance(v, list):
                v = tuple(tuple(x) for x in v)
            vals.append(v)
        out.append(tuple(vals))
    return Counter(out)


def _land_in_two_waves(spark, df, folder):
    """Write rows in table order as files 0-2 (first wave) and 3-5 (second wave)."""
    ordered = df.withColumn("_row", F.monotonically_increasing_id())
    # One window over the small test table numbers its six slices in order.
    parts = ordered.withColumn("_wave", F.ntile(6).over(Window.orderBy("_row")))
    for wave in (range(1, 4), range(4, 7)):
        for i in wave:
            parts.where(F.col("_wave") == i).drop("_row", "_wave").coalesce(1).write.parquet(f"{folder}/f{i}")
        yield


def _run_twice(spark, table_df, start):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, state = os.path.join(work, "landing"), os.path.join(work, "state")
    for _ in _land_in_two_waves(spark, table_df, landing):
        q = start(f"{landing}/*", state)
        q.awaitTermination()
        assert q.exception() is None
    return state


def test_daily_top_uris_stream_restart(spark, sf_small):
    lines = tables.load(spark, sf_small, "access_log", "line")
    state = _run_twice(spark, lines, lambda src, st: jobs.start_daily_top_uris(
        spark, src, st, available_now=True))
    got = jobs.current_daily_top_uris(spark, state).collect()
    assert _canon(got) == _canon(access.daily_top_uris_tables(spark, sf_small).collect())


def test_status_counts_stream_restart(spark, sf_small):
    lines = tables.load(spark, sf_small, "access_log", "line")
    state = _run_twice(spark, lines, lambda src, st: jobs.start_status_counts(
        spark, src, st, available_now=True))
    got = jobs.current_status_counts(spark, state).collect()
    assert _canon(got) == _canon(access.hourly_requests_by_status_tables(spark, sf_small).collect())


def test_keyword_rate_stream_restart(spark, sf_small):
    table = tables.load(spark, sf_small, "posts")
    state = _run_twice(spark, table, lambda src, st: jobs.start_keyword_rate(
        spark, src, st, available_now=True))
    got = jobs.current_keyword_rate(spark, state).collect()
    assert _canon(got) == _canon(posts.keyword_rate_by_state_tables(spark, sf_small).collect())


def test_client_sessions_stream_restart(spark, sf_small):
    table = tables.load(spark, sf_small, "client_events")
    state = _run_twice(spark, table, lambda src, st: jobs.start_client_sessions(
        spark, src, st, available_now=True))
    got = jobs.current_client_sessions(spark, state).collect()
    batch = web_sessions.session_bounds_tables(spark, sf_small).where("side = 'client'").drop("side")
    assert _canon(got) == _canon(batch.collect())


def _model_bounds(times, gap):
    out, cur = [], None
    for t in sorted(times):
        if cur is None or t - cur[1] > gap:
            cur = [t, t, 0]
            out.append(cur)
        cur[1] = t
        cur[2] += 1
    return [tuple(x) for x in out]


def test_merge_sessions_equals_sessions_of_all_events(spark):
    import random
    rng = random.Random(9)
    gap = 1_800_000
    rows, expected = [], []
    for user in ("a", "b", "c"):
        t, times = 0, []
        for _ in range(rng.randint(1, 60)):
            t += rng.choice([0, 60_000, 1_799_999, 1_800_000, 1_800_001, 5_000_000])
            times.append(t)
        first = [x for x in times if rng.random() < 0.5]
        second = list(times)
        for x in first:
            second.remove(x)
        for part in (first, second):
            rows += [(user, s, e, n) for s, e, n in _model_bounds(part, gap)]
        expected += [(user, s, e, n) for s, e, n in _model_bounds(times, gap)]
    df = spark.createDataFrame(rows, "user string, start_ms long, end_ms long, events long")
    got = sorted(tuple(r) for r in jobs.merge_sessions(df, gap).select("user", "start_ms", "end_ms", "events").collect())
    assert got == sorted(expected)


def test_last_web_action_stream(spark):
    """Made-up visits that arrive out of order: sessions merge, and an action that no longer holds is withdrawn."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    minute = 60
    base = 1_725_177_600 // 60 * 60

    def request(number, user, at):
        stamp = datetime.fromtimestamp(base + at * minute, UTC).strftime("%Y-%m-%dT%H:%M:%S.000Z")
        body = f'app_request{{"user_id"\t"{user}", "timestamp"\t"{stamp}"}}'
        return ("\t".join([str(number), *"abcdefgh", body]),)

    def event(person, at, name):
        return (f"{person}@example.org", base + at * minute, name, None, None)

    ids = spark.createDataFrame([("ann@example.org", "1"), ("bob@example.org", "2"), ("cy@example.org", "3")], "email string, id string")
    waves = [
        ([request(1, 1, 5), request(2, 1, 15)], [event("ann", 0, "view"), event("ann", 10, "buy"), event("cy", 0, "view")]),
        # Bob's client session starts within the server's; a second delivery of Ann's event.
        ([request(3, 2, 0), request(4, 2, 20)], [event("bob", 10, "view"), event("bob", 12, "pay"), event("ann", 10, "buy")]),
        # Bob's earlier event and request give both sessions the same start, so they no longer overlap strictly.
        ([request(5, 2, -20)], [event("bob", -20, "late")]),
        ([request(6, 3, -5), request(7, 3, 5)], [event("ann", 35, "leave")]),
    ]
    lines, events, state = [], [], os.path.join(work, "state")
    for number, (server, client) in enumerate(waves):
        lines += server
        events += client
        spark.createDataFrame(server, "line string").coalesce(1).write.parquet(f"{work}/server/{number}")
        spark.createDataFrame(client, "_p string, _t long, _n string, referrer string, url string").coalesce(1).write.parquet(f"{work}/client/{number}")
        query = jobs.start_last_web_action(spark, f"{work}/server/*", f"{work}/client/*", ids, state, available_now=True)
        query.awaitTermination()
        assert query.exception() is None
        found = {r.user_email.split("@")[0]: (r.event, r.unix_time // 1000 - base) for r in jobs.current_last_web_action(spark, state).collect()}
        assert found == [{"ann": ("buy", 600)}, {"ann": ("buy", 600), "bob": ("pay", 720)}, {"ann": ("buy", 600)},
                         {"ann": ("leave", 2100), "cy": ("view", 0)}][number]


def test_current_table_holds_one_row_per_key_after_replays(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "table")
    table = CurrentTable(spark, folder, "key string, n long", ["key"], buckets=3)

    def add(batch_id, counts):
        """Adds to what was there before the batch."""
        new = spark.createDataFrame(list(counts.items()), "key string, n long")
        people = new.select("key")
        table.replace(new.union(table.before(people, batch_id)).groupBy("key").agg(F.sum("n").alias("n")), people, batch_id)

    want = Counter()
    for batch_id in range(7):
        counts = {f"k{i}": batch_id + i for i in range(batch_id, batch_id + 4)}
        want.update(counts)
        for _ in range(1 + batch_id % 3):  # some batches run again
            add(batch_id, counts)
        rows = spark.read.parquet(folder).collect()
        assert {r.key: r.n for r in rows} == want and len(rows) == len(want)
    versions = spark.read.parquet(f"{folder}/_versions")
    assert versions.select("bucket", "slot").distinct().count() <= 6 and versions.count() <= 2 * len(want) + 6
    everyone = table.read().select("key").persist()
    everyone.count()
    table.replace(spark.createDataFrame([], "key string, n long"), everyone, 7)
    assert table.read().count() == 0
