"""Song metadata: hottest song per decade, segment density and artist summaries."""

from __future__ import annotations

import re
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar import schemas, tables
from lodestar.functions.labels import comma_item_count, decade_label
from lodestar.functions.python_udfs import null_propagating_udf
from lodestar.operators.ranking import arg_best, top_k
from lodestar.sources.text import read_tsv, write_tsv


def hottest_song_by_decade(songs: DataFrame) -> DataFrame:
    """Per decade, the song with the largest hotness (ties: smallest track id)."""
    kept = songs.where((F.col("year") > 0) & (F.col("song_hotness") > 0)).withColumn(
        "decade", decade_label("year"))
    best = arg_best(kept, ["decade"], [-F.col("song_hotness"), F.col("track_id")],
                    ["artist_name", "title", "year", "song_hotness"])
    return best.select("decade", "artist_name", "title", "year", "song_hotness")


def segment_density(songs: DataFrame) -> DataFrame:
    """``(track_id, segments, density)`` for songs with a positive duration."""
    kept = songs.where((F.col("duration") > 0) & F.col("segments_start").isNotNull())
    seg = comma_item_count("segments_start")
    return kept.select("track_id", "artist_name", "title", seg.cast("int").alias("segments"),
                       (seg / F.col("duration").cast("double")).alias("density"))


def top_density_songs(songs: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` songs with the most segments per second, ranked (ties: track id)."""
    d = segment_density(songs)
    ranked = top_k(d, k, [F.col("density").desc(), F.col("track_id").asc()])
    return ranked.select(F.col("rank").cast("int"), "artist_name", "title", "density")


def artist_song_stats(songs: DataFrame) -> DataFrame:
    """Per artist: songs, mean hotness, tempo and duration, and known-year span."""
    known = F.when(F.col("year") > 0, F.col("year"))
    return songs.groupBy("artist_name").agg(
        F.count(F.lit(1)).alias("songs"), F.avg("song_hotness").alias("avg_song_hotness"),
        F.avg("tempo").alias("avg_tempo"), F.avg(F.col("duration").cast("double")).alias("avg_duration"),
        F.min(known).alias("first_year"), F.max(known).alias("last_year"))


_DECIMAL = re.compile(r" *[0-9]+(\.[0-9]+)? *")


def unevenness(starts: str) -> float | None:
    """Longest gap between neighbouring start times over the mean gap: 1 for a steady beat.

    ``starts`` is a comma-separated list in any order; items that are not plain decimal numbers
    are ignored.  None when fewer than two times are left or all are equal.
    """
    times = sorted(float(item) for item in starts.split(",") if _DECIMAL.fullmatch(item))
    if len(times) < 2 or times[0] == times[-1]:
        return None
    longest = max(after - before for before, after in pairwise(times))
    return max(1.0, longest * (len(times) - 1) / (times[-1] - times[0]))


def beat_unevenness(songs: DataFrame) -> DataFrame:
    """``(track_id, unevenness)``: how unevenly each song's beats are spaced."""
    return songs.select("track_id", null_propagating_udf(unevenness, "double")("beats_start").alias("unevenness"))


_COLS = ("track_id", "artist_name", "title", "year", "song_hotness", "duration", "segments_start", "tempo")


def _songs(spark, root):
    return tables.load(spark, root, "songs", *_COLS)


def hottest_song_by_decade_tables(spark, root):
    return hottest_song_by_decade(_songs(spark, root))


def top_density_songs_tables(spark, root):
    return top_density_songs(_songs(spark, root))


def segment_density_tables(spark, root):
    return segment_density(_songs(spark, root)).select("track_id", "segments", "density")


def artist_song_stats_tables(spark, root):
    return artist_song_stats(_songs(spark, root))


def beat_unevenness_tables(spark, root):
    return beat_unevenness(tables.load(spark, root, "songs", "track_id", "beats_start"))


def run_hottest_song_by_decade(spark: SparkSession, input_path: str, output_path: str, replace: bool = False) -> None:
    """Read the 54-column song TSV and write ``output_path``, ascending by year."""
    songs = read_tsv(spark, input_path, schemas.SONGS)
    write_tsv(hottest_song_by_decade(songs).orderBy("year", "decade"), output_path, replace=replace)


def run_top_density_songs(spark: SparkSession, input_path: str, output_path: str, k: int = 50, replace: bool = False) -> None:
    """Read the 54-column song TSV and write ``output_path`` in rank order."""
    songs = read_tsv(spark, input_path, schemas.SONGS)
    write_tsv(top_density_songs(songs, k).orderBy("rank").drop("rank"), output_path, replace=replace)
