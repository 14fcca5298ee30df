"""Book word counts per year: case-folded dictionary with shares, totals and
each word's peak year."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar import schemas, tables
from lodestar.functions.text import whole_match
from lodestar.operators.ranking import arg_best
from lodestar.operators.user_functions import rows_per_group
from lodestar.operators.words import with_share
from lodestar.sources.text import read_tsv, write_tsv


def _letters_only(ngrams: DataFrame) -> DataFrame:
    return ngrams.where(whole_match("word", "[A-Za-z]+")).withColumn("word", F.lower("word"))


def dictionary(ngrams: DataFrame, start_year: int = 2004, end_year: int = 9999) -> DataFrame:
    """``(word, occurrences)`` over the inclusive year range, case-folded.

    Only words made of ASCII letters are kept; the year filter reaches the scan.
    """
    in_range = ngrams.where(F.col("year").between(start_year, end_year))
    return _letters_only(in_range).groupBy("word").agg(
        F.sum(F.col("occurrences").cast("long")).alias("occurrences"))


def word_frequencies(ngrams: DataFrame, start_year: int = 2004, end_year: int = 9999) -> DataFrame:
    """``(word, occurrences, frequency)``; frequencies sum to 1."""
    return with_share(dictionary(ngrams, start_year, end_year), "occurrences", "frequency")


def stats(ngrams: DataFrame, start_year: int = 2004, end_year: int = 9999) -> DataFrame:
    """One row ``(num_unique_words, total_num_words)``; none when nothing is kept."""
    d = dictionary(ngrams, start_year, end_year)
    agg = d.agg(F.count(F.lit(1)).alias("num_unique_words"),
                F.sum("occurrences").cast("long").alias("total_num_words"))
    return agg.where(F.col("num_unique_words") > 0)


def word_peaks(ngrams: DataFrame) -> DataFrame:
    """Per case-folded word: total, peak year (earliest on ties) and year span."""
    per_year = _letters_only(ngrams).groupBy("word", "year").agg(
        F.sum(F.col("occurrences").cast("long")).alias("_n"))
    best = arg_best(per_year, ["word"], [-F.col("_n"), F.col("year")], ["year", "_n"])
    spans = per_year.groupBy("word").agg(F.sum("_n").alias("total"), F.min("year").alias("first_year"),
                                         F.max("year").alias("last_year"))
    return spans.join(best, "word").select("word", "total", F.col("year").alias("peak_year"),
                                           F.col("_n").alias("peak_occurrences"), "first_year", "last_year")


def unbroken_years(rows: Iterator[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
    """First year, last year and sum of each run of consecutive years in ``(year, count)`` rows by year."""
    run = None
    for year, count in rows:
        if run and year <= run[1] + 1:
            run = run[0], year, run[2] + count
        else:
            if run:
                yield run
            run = year, year, count
    if run:
        yield run


def word_periods(ngrams: DataFrame) -> DataFrame:
    """``(word, first_year, last_year, occurrences)``: the periods in which each case-folded word was in use."""
    return rows_per_group(_letters_only(ngrams).select("word", "year", "occurrences"), ["word"], unbroken_years,
                          "first_year int, last_year int, occurrences long", ["year"])


def word_frequencies_tables(spark, root):
    return word_frequencies(tables.load(spark, root, "ngrams", "word", "year", "occurrences"))


def stats_tables(spark, root):
    return stats(tables.load(spark, root, "ngrams", "word", "year", "occurrences"))


def word_peaks_tables(spark, root):
    return word_peaks(tables.load(spark, root, "ngrams", "word", "year", "occurrences"))


def word_periods_tables(spark, root):
    return word_periods(tables.load(spark, root, "ngrams", "word", "year", "occurrences"))


def run_ngram_word_frequencies(spark: SparkSession, input_path: str, output_path: str,
                               start_year: int = 2004, end_year: int = 9999, replace: bool = False) -> None:
    """Read ``word, year, occurrences`` TSV and write ``dictionary`` (ascending
    by frequency, ties by word) and ``stats`` below ``output_path``."""
    ngrams = read_tsv(spark, input_path, schemas.NGRAMS)
    freqs = word_frequencies(ngrams, start_year, end_year).persist()
    try:
        write_tsv(freqs.orderBy("frequency", "word"), f"{output_path}/dictionary", replace=replace)
        totals = freqs.agg(F.count(F.lit(1)).alias("num_unique_words"),
                           F.sum("occurrences").cast("long").alias("total_num_words"))
        write_tsv(totals.where(F.col("num_unique_words") > 0), f"{output_path}/stats", replace=replace)
    finally:
        freqs.unpersist()
