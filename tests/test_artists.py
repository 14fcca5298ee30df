"""Similar artists against a comparison of all pairs."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter, defaultdict
from math import sqrt

import pytest

from lodestar import tables
from lodestar.cli import main
from lodestar.plans.artists import similar_artists, similar_artists_tables
from lodestar.sources.text import write_tsv


def _check(songs, rows, k=10):
    weights = defaultdict(Counter)
    for artist, terms in songs:
        weights[artist].update({t for t in (terms or "").split(",") if t not in ("", "nan")})

    def cosine(a, b):
        dot = sum(n * weights[b][t] for t, n in weights[a].items())
        return dot / sqrt(sum(n * n for n in weights[a].values()) * sum(n * n for n in weights[b].values())) if dot else 0.0

    got = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.artist_id, r.rank)):
        got[r.artist_id].append((r.rank, r.similar_artist_id, r.similarity))
    for a in weights:
        true = sorted((s for b in weights if b != a and (s := cosine(a, b)) > 0), reverse=True)[:k]
        found = got.pop(a, [])
        assert [rank for rank, _, _ in found] == list(range(1, len(true) + 1))
        assert len({b for _, b, _ in found}) == len(found) and a not in {b for _, b, _ in found}
        for (_, b, s), best in zip(found, true):
            assert s == pytest.approx(cosine(a, b), abs=1e-9) and s >= 0.9 * best - 1e-9
    assert not got


@pytest.mark.parametrize("common", [2, 12, 1000])
def test_similarities(spark, common):
    """Made-up songs: a few terms are very common, some artists have only those."""
    draw = random.Random(6)
    songs = [(f"a{i % 70}", ",".join(f"t{min(int(draw.expovariate(0.12)), 40)}" for _ in range(draw.randint(1, 5)))) for i in range(200)]
    songs += [(f"b{i}", "t0" if i % 3 else "t0,t1") for i in range(40)]
    songs += [("c1", None), ("c2", "nan,,"), ("c3", "alone"), ("c4", "t0,t0,nan")]
    _check(songs, similar_artists(spark.createDataFrame(songs, "artist_id string, artist_terms string"), common=common).collect())


def _alike(n):
    """Made-up artists of whom nearly all share a term with each other."""
    draw = random.Random(n)
    return [(f"a{i}", ",".join(draw.sample([f"t{t}" for t in range(40)], 12))) for i in range(n)]


def test_stored_bytes_grow_with_the_artists_not_their_pairs(spark):
    before = spark.sparkContext.getCheckpointDir()

    def stored(n):
        work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.sparkContext.setCheckpointDir(work)
        found = similar_artists(spark.createDataFrame(_alike(n), "artist_id string, artist_terms string"))
        size = sum(os.path.getsize(os.path.join(folder, name)) for folder, _, names in os.walk(work) for name in names)
        assert found.count() == 10 * n
        return size
    try:
        assert stored(600) < 3 * stored(300)
    finally:
        spark.sparkContext.setCheckpointDir(before)


def test_table_and_command(spark, sf_small):
    songs = [tuple(r) for r in tables.load(spark, sf_small, "songs", "artist_id", "artist_terms").collect()]
    _check(songs, similar_artists_tables(spark, sf_small).collect())
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_tsv(tables.load(spark, sf_small, "songs"), os.path.join(work, "songs"))
    assert main(["similar_artists", os.path.join(work, "songs"), os.path.join(work, "out"), "--k", "3"]) == 0
    lines = [r[0].split("\t") for r in spark.read.text(os.path.join(work, "out")).collect()]
    assert lines and {rank for _, rank, _, _ in lines} <= {"1", "2", "3"}
