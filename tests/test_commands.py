"""The command-line jobs read raw text files and write tab-separated folders."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from lodestar import tables
from lodestar.cli import main
from lodestar.plans import access, flights, ngrams, searches, songs
from lodestar.sources.text import write_lines, write_tsv


def _read_lines(spark, folder):
    return sorted(r[0] for r in spark.read.text(folder).collect())


def test_daily_top_uris_command(spark, sf_small):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = os.path.join(work, "log")
    write_lines(tables.load(spark, sf_small, "access_log", "line"), raw, compression="gzip")
    out = os.path.join(work, "out")
    access.run_daily_top_uris(spark, raw, out)
    expected = access.daily_report_lines(access.daily_top_uris_tables(spark, sf_small))
    assert _read_lines(spark, out) == sorted(r[0] for r in expected.collect())


def test_flights_command_writes_three_folders(spark, sf_small):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(work, "flights")
    tables.load(spark, sf_small, "flights").write.option("header", "true").csv(src)
    out = os.path.join(work, "out")
    flights.run_airline_delay_report(spark, src, out)
    assert len(_read_lines(spark, f"{out}/worst_departures")) == 20
    assert len(_read_lines(spark, f"{out}/ranked_carriers")) == flights.airline_delay_report_tables(spark, sf_small).count()


def test_tsv_commands(spark, sf_small):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s, u, n, so = (os.path.join(work, x) for x in ("s", "u", "n", "so"))
    write_tsv(tables.load(spark, sf_small, "searches", "user_id", "timestamp", "query"), s, compression="bzip2")
    write_tsv(tables.load(spark, sf_small, "search_users"), u)
    write_tsv(tables.load(spark, sf_small, "ngrams", "word", "year", "occurrences"), n, compression="gzip")
    write_tsv(tables.load(spark, sf_small, "songs"), so)
    searches.run_searches_by_age(spark, s, u, os.path.join(work, "o1"))
    # Empty queries read back as null from text and are dropped, so compare with
    # the table after the same change.
    src = tables.load(spark, sf_small, "searches").withColumn("query", F.when(F.col("query") != "", F.col("query")))
    expected = searches.searches_by_age(src, tables.load(spark, sf_small, "search_users"))
    assert len(_read_lines(spark, os.path.join(work, "o1"))) == expected.count()
    ngrams.run_ngram_word_frequencies(spark, n, os.path.join(work, "o2"))
    assert _read_lines(spark, os.path.join(work, "o2", "stats")) == [
        "\t".join(str(v) for v in ngrams.stats_tables(spark, sf_small).first())]
    songs.run_top_density_songs(spark, so, os.path.join(work, "o3"))
    assert len(_read_lines(spark, os.path.join(work, "o3"))) == songs.top_density_songs_tables(spark, sf_small).count()
    assert main(["--master", "local[2]", "hottest_song_by_decade", so, os.path.join(work, "o4")]) == 0
    assert main(["--master", "local[2]", "hottest_song_by_decade", so, os.path.join(work, "o4"), "--replace"]) == 0
    assert len(_read_lines(spark, os.path.join(work, "o4"))) == songs.hottest_song_by_decade_tables(spark, sf_small).count()
