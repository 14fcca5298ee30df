"""Word counting and frequency comparison over tokenized text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def word_totals(df: DataFrame, words_col: str = "words", min_length: int = 1) -> DataFrame:
    """``(word, occurrences)`` for every word of at least ``min_length`` characters.

    Counting is a partially aggregated ``groupBy``, so a very common word is
    pre-counted in every task before the shuffle.
    """
    exploded = df.select(F.explode(F.col(words_col)).alias("word"))
    kept = exploded.where(F.length("word") >= min_length)
    return kept.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def with_share(df: DataFrame, count_col: str, out: str, total_col: str | None = None) -> DataFrame:
    """Add ``out = count / total`` with the total over the whole table.

    The total is a one-row aggregate joined to every row (a broadcast of one row).
    Optionally keep the total as ``total_col``.
    """
    total = df.agg(F.sum(count_col).alias("_total"))
    joined = df.crossJoin(F.broadcast(total))
    joined = joined.withColumn(out, F.col(count_col) / F.col("_total"))
    if total_col:
        return joined.withColumnRenamed("_total", total_col)
    return joined.drop("_total")


def word_frequencies(totals: DataFrame) -> DataFrame:
    """``(word, occurrences, frequency)``: each word's share of all occurrences."""
    return with_share(totals, "occurrences", "frequency").select("word", "occurrences", "frequency")


def relative_frequencies(subset: DataFrame, corpus: DataFrame,
                         min_frequency: float = 0.0) -> DataFrame:
    """Compare a subset's word frequencies with the corpus's.

    Both inputs are ``word_frequencies`` results.  Keeps words present in both
    whose corpus frequency is strictly above ``min_frequency``.
    """
    s = subset.select("word", F.col("occurrences").alias("subset_occurrences"),
                      F.col("frequency").alias("subset_frequency"))
    c = corpus.select("word", F.col("occurrences").alias("corpus_occurrences"),
                      F.col("frequency").alias("corpus_frequency"))
    j = s.join(c.where(F.col("corpus_frequency") > F.lit(min_frequency)), "word")
    return j.select("word", "subset_occurrences", "corpus_occurrences",
                    "subset_frequency", "corpus_frequency",
                    (F.col("subset_frequency") / F.col("corpus_frequency")).alias("rel_frequency"))


def tagged_word_counts(df: DataFrame, words_col: str, tags: dict[str, Column],
                       min_length: int = 1) -> DataFrame:
    """Count words once for several subsets of the rows at the same time.

    ``tags`` maps an output column to a boolean row condition; the result has one
    row per word with ``occurrences`` (all rows) and one count per tag, from a
    single explode and a single shuffle.
    """
    flags = [F.coalesce(cond, F.lit(False)).cast("int").alias(name) for name, cond in tags.items()]
    exploded = df.select(F.explode(F.col(words_col)).alias("word"), *flags)
    kept = exploded.where(F.length("word") >= min_length)
    return kept.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"),
                                    *[F.sum(name).cast("long").alias(name) for name in tags])
