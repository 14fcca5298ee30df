"""Short public posts: keyword rates by place and day, words, sentiment and
word associations.

Words are computed once per post as an ordered array with built-in higher-order
functions; every count is a partially aggregated ``groupBy`` on the word, and
several subsets are counted in one pass with conditional sums.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar import schemas, tables
from lodestar.functions.text import keyword_flag, place_state, words_from_text
from lodestar.operators.ranking import top_k_per_group
from lodestar.operators.sentiment import DEFAULT_LISTS, WordLists, sentiment_score
from lodestar.operators.words import (relative_frequencies, tagged_word_counts,
                                      word_frequencies, word_totals)
from lodestar.sources.text import read_json, write_tsv

# Default keywords: coffee drinks and words around them.
DEFAULT_KEYWORDS = ("coffee", "latte", "espresso", "cappuccino", "macchiato", "cortado",
                    "barista", "flat white", "pour over", "french press")

MIN_WORD_LENGTH = 5
MIN_FREQUENCY = 1.25e-6


def _place(key: str):
    return F.col("place")[key]


def post_states(posts: DataFrame) -> DataFrame:
    """``(full_name, us_state)`` for every distinct place name."""
    names = posts.select(_place("full_name").alias("full_name")).where(F.col("full_name").isNotNull())
    return names.distinct().select("full_name", place_state("full_name").alias("us_state"))


def keyword_flags(posts: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS,
                  match: str = "token") -> DataFrame:
    """``(text, flag)`` for every distinct text (null included)."""
    return posts.select("text").distinct().select("text", keyword_flag("text", keywords, match).alias("flag"))


def keyword_rate_by_state(posts: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS,
                          match: str = "token") -> DataFrame:
    """Share of geotagged US city posts mentioning a keyword, per state.

    ``num_tweets`` counts posts with non-null text; repeated posts count each
    time; states are not validated and are case-sensitive.
    """
    geo = posts.where((_place("country_code") == "US") & (_place("place_type") == "city"))
    rows = geo.select(place_state(_place("full_name")).alias("us_state"),
                      keyword_flag("text", keywords, match).alias("flag"), "text")
    agg = (rows.where(F.col("us_state").isNotNull()).groupBy("us_state")
           .agg(F.sum("flag").cast("long").alias("num_coffee_tweets"),
                F.count("text").alias("num_tweets")))
    pct = F.when(F.col("num_tweets") > 0, F.lit(100.0) * F.col("num_coffee_tweets") / F.col("num_tweets"))
    return agg.select("us_state", "num_coffee_tweets", "num_tweets", pct.alias("pct_coffee_tweets"))


def keyword_rate_by_day(posts: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Daily share of distinct posts mentioning a keyword, regardless of place.

    Repeated deliveries of a post are identical, so each row is first reduced
    to its day, text presence and flag; only those small values are shuffled to
    keep one copy per post, never the text itself.
    """
    # Day names can only be formatted, not parsed, so check the leading
    # 'EEE ' by pattern and parse the rest.
    created = F.col("created_at")
    parsable = created.rlike(r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ")
    ts = F.when(parsable, F.try_to_timestamp(F.substring(created, 5, 1 << 20),
                                             F.lit("MMM dd HH:mm:ss Z yyyy")))
    seconds = F.unix_timestamp(ts)
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int")).cast("string")
    rows = posts.select("id_str", day.alias("day"), F.col("text").isNotNull().cast("int").alias("has_text"),
                        keyword_flag("text", keywords).alias("flag"))
    one = rows.groupBy("id_str").agg(F.first("day").alias("day"), F.first("has_text").alias("has_text"),
                                     F.first("flag").alias("flag"))
    agg = one.where(F.col("day").isNotNull()).groupBy("day").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("has_text").cast("long").alias("with_text"),
        F.sum("flag").cast("long").alias("keyword_posts"))
    pct = F.when(F.col("with_text") > 0, F.lit(100.0) * F.col("keyword_posts") / F.col("with_text"))
    return agg.select("day", "posts", "with_text", "keyword_posts", pct.alias("pct"))


def post_words(posts: DataFrame) -> DataFrame:
    """``(id_str, position, word)``: the ordered words of every distinct post."""
    one = posts.groupBy("id_str").agg(F.first("text").alias("text"))
    return one.select("id_str", F.posexplode(words_from_text("text")).alias("_pos", "word")).select(
        "id_str", (F.col("_pos") + 1).cast("int").alias("position"), "word")


def post_sentiment_scores(posts: DataFrame, lists: WordLists = DEFAULT_LISTS,
                          intensify: str = "additive", negation: str = "flip") -> DataFrame:
    """``(id_str, score)`` for every distinct post; null text scores null."""
    # Copies of a post are identical: score every row, then keep one score per
    # post, so only ids and scores are shuffled.
    scored = posts.select("id_str", sentiment_score(words_from_text("text"), lists, intensify, negation).alias("s"))
    return scored.groupBy("id_str").agg(F.first("s").alias("score"))


def post_word_totals(posts: DataFrame, min_length: int = MIN_WORD_LENGTH) -> DataFrame:
    """``(word, occurrences)`` over every post row (repeats count)."""
    return word_totals(posts.select(words_from_text("text").alias("words")), "words", min_length)


def post_word_frequencies(posts: DataFrame, min_length: int = MIN_WORD_LENGTH) -> DataFrame:
    return word_frequencies(post_word_totals(posts, min_length))


def keyword_relative_frequencies(posts: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS,
                                 min_length: int = MIN_WORD_LENGTH,
                                 min_frequency: float = MIN_FREQUENCY) -> DataFrame:
    """How much more often each word occurs in keyword posts than in all posts."""
    words = posts.select(words_from_text("text").alias("words"),
                         (keyword_flag("text", keywords) == 1).alias("_hit"))
    counts = tagged_word_counts(words, "words", {"subset": F.col("_hit")}, min_length)
    corpus = word_frequencies(counts.select("word", "occurrences"))
    subset = word_frequencies(counts.where(F.col("subset") > 0)
                              .select("word", F.col("subset").alias("occurrences")))
    return relative_frequencies(subset, corpus, min_frequency)


def sentiment_word_associations(posts: DataFrame, lists: WordLists = DEFAULT_LISTS,
                                min_length: int = MIN_WORD_LENGTH,
                                min_frequency: float = MIN_FREQUENCY, k: int = 100,
                                intensify: str = "additive",
                                negation: str = "flip") -> DataFrame:
    """Words over-represented in positive and in negative posts.

    Posts are scored on all their words; posts above zero form the positive set,
    below zero the negative set, and all posts the corpus.  Words of at least
    ``min_length`` characters are counted for the three sets in one pass.
    Words of the polarity's own list are left out.  The top ``k`` per polarity by
    ``rel_frequency`` (ties by word) are returned with their rank.
    """
    scored = posts.select(words_from_text("text").alias("words")).where(F.col("words").isNotNull())
    scored = scored.withColumn("_score", sentiment_score("words", lists, intensify, negation))
    counts = tagged_word_counts(scored, "words", {"positive": F.col("_score") > 0,
                                                  "negative": F.col("_score") < 0}, min_length)
    totals = counts.agg(*[F.sum(c).alias(f"_t_{c}") for c in ("occurrences", "positive", "negative")])
    base = counts.crossJoin(F.broadcast(totals))
    corpus_freq = F.col("occurrences") / F.col("_t_occurrences")
    parts = []
    for polarity, own in (("positive", lists.positive), ("negative", lists.negative)):
        sub_freq = F.col(polarity) / F.col(f"_t_{polarity}")
        part = (base.where((F.col(polarity) > 0) & (corpus_freq > F.lit(min_frequency))
                           & ~F.col("word").isin(*own))
                .select(F.lit(polarity).alias("polarity"), "word",
                        F.col(polarity).alias("subset_occurrences"),
                        F.col("occurrences").alias("corpus_occurrences"),
                        sub_freq.alias("subset_frequency"), corpus_freq.alias("corpus_frequency")))
        parts.append(part)
    both = parts[0].unionByName(parts[1]).withColumn(
        "rel_frequency", F.col("subset_frequency") / F.col("corpus_frequency"))
    ranked = top_k_per_group(both, ["polarity"], k, [F.col("rel_frequency").desc(), F.col("word").asc()])
    return ranked.select("polarity", F.col("rank").cast("int"), "word", "subset_occurrences",
                         "corpus_occurrences", "subset_frequency", "corpus_frequency", "rel_frequency")


def top_words(posts: DataFrame, min_share: float = 0.005, max_share: float = 0.0025) -> DataFrame:
    """Heavy-hitter words: every word with at least ``min_share`` of all word
    occurrences, none below ``max_share``, with their estimated counts.

    Each task keeps a frequent-items sketch, and sketches are merged, so memory depends on the shares asked for
    and not on the number of different words.  A sketch of m items is off by at most 3.5 / m of all occurrences;
    here that is a seventh of the distance between the two shares, and the cut between them lies halfway.
    """
    tracked = ceil(3.5 * 7 / (min_share - max_share))
    words = posts.select(F.explode(words_from_text("text")).alias("word"))
    sketched = words.agg(F.expr(f"approx_top_k(word, {ceil(1 / max_share)}, {tracked})").alias("top"), F.count("word").alias("_w"))
    cut = (min_share + max_share) / 2.0
    return (sketched.select("_w", F.inline("top").alias("word", "occurrences"))
            .where(F.col("occurrences") >= F.lit(cut) * F.col("_w")).select("word", "occurrences"))


# ---------------------------------------------------------------- table entries

def _posts(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return tables.spread(tables.load(spark, root, "posts", *cols))


def keyword_rate_by_state_tables(spark, root):
    return keyword_rate_by_state(_posts(spark, root, "place", "text"))


def keyword_rate_by_state_phrase_tables(spark, root):
    return keyword_rate_by_state(_posts(spark, root, "place", "text"), match="phrase")


def post_states_tables(spark, root):
    return post_states(_posts(spark, root, "place"))


def keyword_flags_tables(spark, root):
    return keyword_flags(_posts(spark, root, "text"))


def keyword_rate_by_day_tables(spark, root):
    return keyword_rate_by_day(_posts(spark, root, "id_str", "created_at", "text"))


def post_words_tables(spark, root):
    return post_words(_posts(spark, root, "id_str", "text"))


def post_sentiment_scores_tables(spark, root):
    return post_sentiment_scores(_posts(spark, root, "id_str", "text"))


def word_totals_tables(spark, root):
    return post_word_totals(_posts(spark, root, "text"))


def word_frequencies_tables(spark, root):
    return post_word_frequencies(_posts(spark, root, "text"))


def relative_word_frequencies_tables(spark, root):
    return keyword_relative_frequencies(_posts(spark, root, "text"))


def sentiment_magnitudes_tables(spark, root):
    """Sentiment scores for which an intensifier strengthens a negative word too."""
    return post_sentiment_scores(_posts(spark, root, "id_str", "text"), intensify="magnitude")


def sentiment_word_associations_tables(spark, root):
    return sentiment_word_associations(_posts(spark, root, "text"))


def top_words_tables(spark, root):
    return top_words(_posts(spark, root, "text"))


# ---------------------------------------------------------------- commands

def run_keyword_rate_by_state(spark: SparkSession, input_path: str, output_path: str,
                              keywords: Sequence[str] = DEFAULT_KEYWORDS, match: str = "token", replace: bool = False) -> None:
    """Read posts JSON lines with the declared 18-field schema and write the
    per-state rates as TSV, descending by percentage (ties by state)."""
    posts = read_json(spark, input_path, schemas.POSTS)
    out = keyword_rate_by_state(posts, keywords, match)
    write_tsv(out.orderBy(F.col("pct_coffee_tweets").desc_nulls_last(), F.col("us_state").asc()), output_path, replace=replace)


def run_sentiment_word_associations(spark: SparkSession, input_path: str, output_path: str,
                                    min_length: int = MIN_WORD_LENGTH,
                                    min_frequency: float = MIN_FREQUENCY, k: int = 100,
                                    positive: Sequence[str] = DEFAULT_LISTS.positive,
                                    negative: Sequence[str] = DEFAULT_LISTS.negative,
                                    intensifiers: Sequence[str] = DEFAULT_LISTS.intensifiers,
                                    negations: Sequence[str] = DEFAULT_LISTS.negations,
                                    intensify: str = "additive", negation: str = "flip", replace: bool = False) -> None:
    """Read only the text field of posts JSON lines, score it by the given word
    lists and write ``positive`` and ``negative`` word folders below ``output_path``."""
    posts = read_json(spark, input_path, schemas.POST_TEXT)
    lists = WordLists(tuple(positive), tuple(negative), tuple(intensifiers), tuple(negations))
    out = sentiment_word_associations(posts, lists, min_length, min_frequency, k, intensify, negation).persist()
    try:
        for polarity in ("positive", "negative"):
            rows = out.where(F.col("polarity") == polarity).orderBy("rank").drop("polarity", "rank")
            write_tsv(rows, f"{output_path}/{polarity}", replace=replace)
    finally:
        out.unpersist()
