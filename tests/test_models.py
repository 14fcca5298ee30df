"""Models are held against simple guesses on rows that they have not seen, and against planted groups."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lodestar import tables
from lodestar.plans.models import (AUDIO_FEATURES, FLIGHT_FEATURES, HOTNESS_FEATURES, _flight_cells, _numbers, expected_delays,
                                   expected_hotness, song_clusters, train_delays, train_hotness)

FLIGHTS = "unique_carrier string, origin_airport_id string, dest_airport_id string, month int, arr_delay int"


def test_delays_beat_the_carriers_mean_on_unseen_flights(spark, sf_small):
    flights = tables.load(spark, sf_small, "flights", *FLIGHT_FEATURES, "arr_delay").where("arr_delay is not null")
    seen, unseen = (part.persist() for part in flights.randomSplit([0.7, 0.3], seed=3))
    carrier = seen.groupBy("unique_carrier").agg(F.avg("arr_delay").alias("guess"))
    rows = train_delays(seen).transform(_flight_cells(unseen)).join(carrier, "unique_carrier")
    # Squared errors of single flights differ from those of the cells' means by the same amount for both.
    ours, theirs = rows.agg(*[F.sum(F.col("flights") * F.pow(F.col("avg_arrival_delay") - F.col(c), 2))
                              for c in ("expected_delay", "guess")]).first()
    assert ours < theirs


def test_delays_recover_planted_effects(spark):
    """Made-up delays that are a sum of effects; one route was never flown by its carrier in that month."""
    draw = random.Random(5)
    effect = {"A": 5, "B": -5, "x": 20, "y": 0, "z": -10}
    rows = [(c, o, d, m, 10 + effect[c] + effect[o] + m) for c in "AB" for o in "xyz" for d in "xyz" for m in (1, 2)
            for _ in range(draw.randint(50, 90)) if (c, o, d, m) != ("A", "x", "y", 2)]
    rows += [("A", "x", "y", 2, None), (None, None, "x", 1, 3)]
    got = {tuple(r)[:4]: r for r in expected_delays(spark.createDataFrame(rows, FLIGHTS), prior_flights=0.01).collect()}
    assert len(got) == 37 and abs(got["A", "x", "y", 2].expected_delay - 37) < 0.5
    assert got["A", "x", "y", 2].avg_arrival_delay is None and got["A", "x", "y", 2].flights == 1
    nothing = spark.createDataFrame([("A", "x", "y", 1, None)], FLIGHTS)
    assert [r.expected_delay for r in expected_delays(nothing).collect()] == [None]
    assert expected_delays(nothing.where("false")).count() == 0


def test_hotness_beats_the_mean_on_unseen_songs(spark):
    """Made-up songs as hot as their artists, some without known artist hotness, which makes them cold."""
    draw = random.Random(6)
    rows = []
    for i in range(1500):
        artist = None if i % 5 == 0 else draw.random()
        hotness = 0.1 if artist is None else 0.8 * artist + draw.gauss(0, 0.05)
        rows.append((str(i), None if i % 7 == 0 else hotness, artist, "nan" if i % 3 else "0.5", 200.0, draw.uniform(60, 180), "", 0))
    songs = spark.createDataFrame(rows, "track_id string, song_hotness double, artist_hotness double, artist_familiarity string, "
                                        "duration double, tempo double, loudness string, year int")
    unseen = songs.where("track_id % 4 = 0 and song_hotness is not null")
    found = train_hotness(songs.where("track_id % 4 <> 0")).transform(_numbers(unseen, HOTNESS_FEATURES))
    error, spread = found.agg(F.avg(F.expr("pow(expected_hotness - song_hotness, 2)")), F.var_pop("song_hotness")).first()
    assert error < 0.2 * spread
    every = expected_hotness(songs)
    assert every.count() == 1500 and every.where("expected_hotness is null").count() == 0
    assert expected_hotness(songs.where("song_hotness is null")).where("expected_hotness is null").count() == 215


def test_clusters_recover_planted_groups(spark):
    """Made-up songs in three groups, one with missing values."""
    draw = random.Random(7)
    centres = {"slow": (70, -20, 500), "fast": (170, -5, 180), "quiet": (110, -40, 240)}
    rows = [(f"{name}{i}", draw.gauss(t, 3), str(draw.gauss(v, 1)), draw.gauss(d, 10)) for name, (t, v, d) in centres.items()
            for i in range(100)]
    schema = "track_id string, tempo double, loudness string, duration double"
    got = song_clusters(spark.createDataFrame(rows, schema), k=3).collect()
    groups = {name: {r.cluster for r in got if r.track_id.startswith(name)} for name in centres}
    assert len(got) == 300 and sorted(c for found in groups.values() for c in found) == [0, 1, 2]
    odd = spark.createDataFrame([("a", None, "nan", None), ("b", None, "", 0.0)], schema)
    assert [r.cluster for r in song_clusters(odd).collect()] == [0, 0]
    assert song_clusters(odd.where("false")).count() == 0


def test_every_song_has_a_cluster(spark, sf_small):
    songs = tables.load(spark, sf_small, "songs", "track_id", *AUDIO_FEATURES)
    assert song_clusters(songs).where("cluster is not null").count() == songs.count()
