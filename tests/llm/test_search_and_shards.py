"""Vector searches and sharding against brute force."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestar.llm.bin_packing import best_fit_decreasing
from lodestar.llm.sharding import _fill, assign_shards
from lodestar.llm.topk_search import top_inner_products
from lodestar.llm.vantage_search import nearest_by_cosine


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(2)
    out = {i: v.tolist() for i, v in enumerate(draw.normal(size=(900, 12)).astype(np.float32))}
    return out | {i: out[40] for i in range(900, 960)} | {  # many copies of one
        960: None, 961: [None] * 12, 962: [float("nan")] * 12, 963: [0.0] * 12, 964: []}


@pytest.fixture(scope="module")
def table(spark, vectors):
    return spark.createDataFrame(list(vectors.items()), "id long, vector array<float>").repartition(4)


def _best(vectors, score, queries, k):
    whole = {i: np.array(v, float) for i, v in vectors.items() if v is not None and None not in v and np.isfinite(v).all()}
    return {q: sorted((-score(whole[q], v), i) for i, v in whole.items() if i != q and len(v) == 12)[:k]
            for q in queries if q in whole}


def test_top_inner_products(table, vectors):
    got = defaultdict(list)
    for r in top_inner_products(table, table.where("id % 20 = 0"), 20).orderBy("query_id", "rank").collect():
        got[r.query_id].append((-r.score, r.id))
    queries = [i for i in range(0, 960, 20)]
    assert got.keys() == set(queries)
    assert got == _best(vectors, lambda a, b: int(np.floor(64 * a) @ np.floor(64 * b)), queries, 20)


def test_products_of_large_components(spark):
    """The largest scores need all 64 bits; a score beyond them is an error."""
    large = {1: [200_000.0, 1.0], 2: [1.0, 2.0], 3: [2.0**25, 3.0], 4: [-2.0**25, 5.0], 5: [0.5, 0.25]}
    rows = spark.createDataFrame(list(large.items()), "id long, vector array<double>")
    got = defaultdict(list)
    for r in top_inner_products(rows, rows, 4).orderBy("query_id", "rank").collect():
        got[r.query_id].append((-r.score, r.id))
    products = {q: [(-sum(int(64 * x) * int(64 * y) for x, y in zip(large[q], v)), i) for i, v in large.items() if i != q] for q in large}
    assert got == {q: sorted(found) for q, found in products.items()}
    beyond = spark.createDataFrame([(1, [2.0**40]), (2, [2.0**30])], "id long, vector array<double>")
    with pytest.raises(Exception, match="OverflowError"):
        top_inner_products(beyond, beyond, 4).collect()


def test_nearest_is_exact_at_factor_one_and_near_it_below(table, vectors):
    usable = {i: v for i, v in vectors.items() if v and v != [0.0] * 12}
    want = _best(usable, lambda a, b: round(float(a @ b / np.linalg.norm(a) / np.linalg.norm(b)), 12), range(0, 960, 50), 5)
    for factor, least in ((1.0, 1.0), (0.4, 0.9)):
        got = defaultdict(set)
        for r in nearest_by_cosine(table, table.where("id % 50 = 0"), 5, factor).collect():
            got[r.query_id].add(r.id)
        hits = sum(len(got[q] & {i for _, i in found}) for q, found in want.items())
        assert hits >= least * sum(map(len, want.values()))


def test_best_fit_decreasing():
    draw = random.Random(3)
    for _ in range(100):
        sizes, loads, want = [draw.randint(0, 25) for _ in range(draw.randint(0, 50))], [], {}
        for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
            fitting = [(25 - load, b) for b, load in enumerate(loads) if load + sizes[i] <= 25]
            b = min(fitting)[1] if fitting else len(loads)
            loads += [0] * (b == len(loads))
            loads[b] += sizes[i]
            want[i] = b
        assert best_fit_decreasing(sizes, 25) == ([want[i] for i in range(len(sizes))], len(loads))


def test_shards(spark):
    texts = {i: "é" * (i % 90) + str(i % 300) for i in range(1200)} | {i: "copy " * 20 for i in range(1200, 1400)} | {1400: None, 1401: ""}
    rows = assign_shards(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 6).collect()
    loads, slots, homes = defaultdict(int), defaultdict(set), defaultdict(set)
    for r in rows:
        data = (texts[r.id] or "").encode()
        assert (r.size, r.crc32) == (len(data) + 8, zlib.crc32(data))
        loads[r.shard] += r.size
        slots[r.shard].add(r.slot)
        homes[data].add(r.shard)
    assert len(rows) == len(texts) and set(loads) == set(range(6))
    assert all(s == set(range(len(s))) for s in slots.values()) and sum(map(len, slots.values())) == len(rows)
    assert all(len(h) == 1 for h in homes.values())
    assert max(loads.values()) - min(loads.values()) < 0.05 * sum(loads.values()) / 6
    assert assign_shards(spark.createDataFrame([], "doc_id long, text string"), 6).count() == 0


def test_shards_of_fixed_capacity(spark):
    """Made-up texts: copies stay together, no shard is over-full unless by one group, and few bytes are left free."""
    draw = random.Random(4)
    rows = [(i, "x" * draw.choice([3, 40, 900]) + str(i % 1500)) for i in range(3000)] + [(None, None), (-1, ""), (-2, "y" * 9000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    sized = documents.select(F.col("doc_id").alias("id"), (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
                             F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("crc32"),
                             F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash"))
    total = sized.agg(F.sum("size")).first()[0]
    for found in (assign_shards(documents, capacity=8000), _fill(sized, 8000, total, 256, room_shards=20)):
        got = found.collect()
        assert len(got) == len(rows)
        loads, shards_of = Counter(), defaultdict(set)
        for r in got:
            loads[r.shard] += r.size
            shards_of[r.size, r.crc32].add(r.shard)
        assert all(len(shards) == 1 for shards in shards_of.values())
        assert sorted(loads) == list(range(len(loads))) and len(loads) <= total / 8000 * 1.1 + 1
        assert [n for n in loads.values() if n > 8000] == [9008]
    slots = assign_shards(documents, capacity=8000).groupBy("shard").agg(F.min("slot"), F.max("slot") + 1, F.count("*"), F.countDistinct("slot"))
    assert all(low == 0 and high == n == different for _, low, high, n, different in slots.collect())
    assert assign_shards(documents.where("false"), capacity=8000).count() == 0
