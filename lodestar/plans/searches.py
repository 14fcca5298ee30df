"""Search-engine logs: searches and word length by age, per-user statistics,
top terms, search sessions, related searches and distinct searchers per day.

Searches are reduced per user before they meet the user table, so an automated
user with a large share of all searches is pre-aggregated in every task rather
than concentrated in one join partition.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar import schemas, tables
from lodestar.functions.labels import age_bucket, split_words_stats
from lodestar.functions.text import whitespace_tokens
from lodestar.functions.time import compact_search_time_seconds, utc_text_from_seconds
from lodestar.operators.ranking import arg_best, top_k, top_k_per_group
from lodestar.operators.sessions import DEFAULT_BUCKET_MS, sessionize
from lodestar.operators.user_functions import value_per_group_in_slices
from lodestar.sources.text import read_tsv, write_tsv


def _per_user(searches: DataFrame) -> DataFrame:
    kept = searches.where(F.col("user_id").isNotNull() & F.col("query").isNotNull())
    chars, tokens = split_words_stats("query")
    return kept.groupBy("user_id").agg(F.count(F.lit(1)).alias("num_searches"),
                                       F.sum(chars).cast("long").alias("_chars"),
                                       F.sum(tokens).cast("long").alias("_tokens"))


def query_word_length_by_user(searches: DataFrame) -> DataFrame:
    """``(user_id, num_searches, avg_word_length)``; queries split on single spaces."""
    return _per_user(searches).select("user_id", "num_searches",
                                      (F.col("_chars") / F.col("_tokens")).alias("avg_word_length"))


def searches_by_age(searches: DataFrame, users: DataFrame) -> DataFrame:
    """Searches and pooled average word length per ten-year age bucket.

    A user listed twice doubles that user's searches; a null age is one bucket.
    """
    per_user = _per_user(searches)
    joined = per_user.join(users.select("user_id", age_bucket("age").alias("age_bucket")), "user_id")
    agg = joined.groupBy("age_bucket").agg(F.sum("num_searches").alias("num_searches"),
                                           F.sum("_chars").alias("_c"), F.sum("_tokens").alias("_t"))
    return agg.select("age_bucket", "num_searches", (F.col("_c") / F.col("_t")).alias("avg_word_length"))


def _term_counts(searches: DataFrame) -> DataFrame:
    """``(term, occurrences, users)`` for every lower-cased whitespace term."""
    terms = searches.where(F.col("query").isNotNull()).select(
        "user_id", F.explode(whitespace_tokens(F.lower("query"))).alias("term")).where(F.col("term") != "")
    per_user = terms.groupBy("term", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_user.groupBy("term").agg(F.sum("_n").alias("occurrences"), F.count("user_id").alias("users"))


def search_top_terms(searches: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent lower-cased whitespace terms and their distinct users."""
    ranked = top_k(_term_counts(searches), k, [F.col("occurrences").desc(), F.col("term").asc()])
    return ranked.select(F.col("rank").cast("int"), "term", "occurrences", "users")


def timed_searches(searches: DataFrame) -> DataFrame:
    """Searches with a valid ``yyMMddHHmmss`` time, as epoch seconds ``_s``."""
    return searches.withColumn("_s", compact_search_time_seconds("timestamp")).where(F.col("_s").isNotNull())


def search_sessions(searches: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per user, sessions of searches separated by more than ``gap_minutes``."""
    t = timed_searches(searches).where(F.col("user_id").isNotNull()).select(
        "user_id", "query", (F.col("_s") * 1000).alias("_ms"))
    s = sessionize(t, "user_id", "_ms", gap_minutes * 60 * 1000)
    agg = s.groupBy("user_id", "session_index").agg(
        F.min("_ms").alias("_a"), F.max("_ms").alias("_b"), F.count(F.lit(1)).alias("searches"),
        F.count_distinct("query").alias("distinct_queries"))
    return agg.select("user_id", "session_index",
                      utc_text_from_seconds(F.col("_a") / 1000, sep=" ").alias("start"),
                      utc_text_from_seconds(F.col("_b") / 1000, sep=" ").alias("end"),
                      "searches", "distinct_queries")


def search_refinements(searches: DataFrame, k: int = 10, gap_minutes: int = 30) -> DataFrame:
    """For each query the ``k`` queries that most users went on to in the same session.

    Queries are compared in lower case with single spaces; null and blank ones are passed over.
    Each pair of different queries in a row is a step, ``times`` counts steps and ``users`` who took
    them.  Ranked by users, then times, then text.
    """
    text = F.trim(F.regexp_replace(F.lower("query"), r"[ \t\n\x0B\f\r]+", " "))
    timed = timed_searches(searches).where(F.col("user_id").isNotNull()).select(
        "user_id", text.alias("query"), (F.col("_s") * 1000).alias("_ms"))
    said = sessionize(timed, "user_id", "_ms", gap_minutes * 60 * 1000).where(F.col("query") != "").withColumn(
        "_bucket", F.floor(F.col("_ms") / DEFAULT_BUCKET_MS))
    # A session that never pauses may be very long, so it is cut by time: steps within a piece, and
    # steps from the last query of a piece to the first of the next.
    piece = ["user_id", "session_index", "_bucket"]
    within = said.select("user_id", "query", F.lead("query").over(
        Window.partitionBy(*piece).orderBy("_ms", "query")).alias("next_query"))
    ends = said.groupBy(*piece).agg(F.min(F.struct("_ms", "query")).alias("_first"),
                                    F.max(F.struct("_ms", "query")).alias("_last"))
    between = ends.select("user_id", F.col("_last.query").alias("query"), F.lead("_first.query").over(
        Window.partitionBy("user_id", "session_index").orderBy("_bucket")).alias("next_query"))
    steps = within.unionByName(between).where(F.col("query") != F.col("next_query"))
    per_user = steps.groupBy("query", "next_query", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    counts = per_user.groupBy("query", "next_query").agg(F.sum("_n").alias("times"), F.count(F.lit(1)).alias("users"))
    ranked = top_k_per_group(counts, ["query"], k, [F.col("users").desc(), F.col("times").desc(), F.col("next_query")])
    return ranked.select("query", F.col("rank").cast("int"), "next_query", "times", "users")


def search_spellings(searches: DataFrame, ratio: float = 10.0) -> DataFrame:
    """``(term, users, suggestion, suggestion_users)``: for a term the far more popular one a typing error away.

    An error is a character inserted, left out or replaced, or two neighbours swapped; the suggestion has at least
    ``ratio`` times the users.  Terms an error apart are equal once one character or none is taken out of each, so
    they meet on what is left, and the places of the missing characters tell whether it is one error.
    """
    def without(term: str | Column, place: str | Column) -> Column:
        term, place = (F.col(c) if isinstance(c, str) else c for c in (term, place))
        return F.when(place.isNull(), term).otherwise(
            F.concat(F.substring(term, F.lit(1), place), F.substring(term, place + 2, F.length(term))))

    terms = _term_counts(searches).where("users > 0").select("term", "users")
    places = F.concat(F.array(F.lit(None).cast("int")), F.sequence(F.lit(0), F.length("term") - 1))
    # Only hashes of the rests travel, as a long term has as many rests as characters.
    rests = terms.select("term", "users", F.explode(F.transform(places, lambda i: F.struct(
        i.alias("place"), F.xxhash64(without("term", i)).alias("rest")))).alias("_r")).select("term", "users", "_r.*")
    popular = rests.where(F.col("users") >= ratio).select(
        F.col("term").alias("suggestion"), F.col("users").alias("suggestion_users"), F.col("place").alias("other"), "rest")
    near, char = F.col("place") - F.col("other"), lambda term, place: F.substring(F.col(term), F.col(place) + 1, F.lit(1))
    one_error = (F.col("place").isNull() != F.col("other").isNull()) | (near == 0) | (
        (F.abs(near) == 1) & (char("term", "place") == char("suggestion", "other")))
    pairs = rests.join(popular, "rest").where(
        (F.col("suggestion_users") >= F.col("users") * ratio) & (F.col("term") != F.col("suggestion")) & one_error
        & (without("term", "place") == without("suggestion", "other")))
    best = arg_best(pairs, ["term", "users"], [-F.col("suggestion_users"), F.col("suggestion")], ["suggestion", "suggestion_users"])
    return best.select("term", "users", "suggestion", "suggestion_users")


def most_in_span(rows: Iterator[tuple[int]], span: int = 600) -> int:
    """The largest number of ascending times that lie within ``span`` of each other, its end excluded."""
    recent, most = deque(), 0
    for (time,) in rows:
        recent.append(time)
        while recent[0] <= time - span:
            recent.popleft()
        most = max(most, len(recent))
    return most


def peak_searches(searches: DataFrame) -> DataFrame:
    """``(user_id, peak_searches)``: searches in each user's busiest ten minutes, which exposes robots.

    A robot's searches are many, so each user's are counted in slices of several hours.
    """
    timed = timed_searches(searches).where(F.col("user_id").isNotNull()).select("user_id", "_s")
    return value_per_group_in_slices(timed, ["user_id"], most_in_span, "peak_searches long", "_s", 600)


def distinct_searchers_per_day(searches: DataFrame, lg_registers: int = 14) -> DataFrame:
    """Exact searches and approximate distinct users per day (see ``distinct_hosts_per_day``)."""
    t = timed_searches(searches).select(
        F.date_from_unix_date(F.floor(F.col("_s") / 86400).cast("int")).cast("string").alias("date"), "user_id")
    return t.groupBy("date").agg(F.count(F.lit(1)).alias("searches"),
                                 F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_registers)).alias("users"))


def tsv_roundtrip(spark: SparkSession, searches: DataFrame, folder: str) -> DataFrame:
    """Write searches as unquoted TSV to ``folder`` and read them back with the
    positional schema; null and empty text both read back as null."""
    write_tsv(searches.select("user_id", "timestamp", "query"), folder)
    return read_tsv(spark, folder, schemas.SEARCHES)


# ---------------------------------------------------------------- table entries

def _searches(spark, root):
    return tables.load(spark, root, "searches", "user_id", "timestamp", "query")


def searches_by_age_tables(spark, root):
    return searches_by_age(_searches(spark, root), tables.load(spark, root, "search_users", "user_id", "age"))


def query_word_length_by_user_tables(spark, root):
    return query_word_length_by_user(_searches(spark, root))


def search_top_terms_tables(spark, root):
    return search_top_terms(_searches(spark, root))


def search_sessions_tables(spark, root):
    return search_sessions(_searches(spark, root))


def search_refinements_tables(spark, root):
    return search_refinements(_searches(spark, root))


def search_spellings_tables(spark, root):
    return search_spellings(_searches(spark, root))


def peak_searches_tables(spark, root):
    return peak_searches(_searches(spark, root))


def tsv_roundtrip_tables(spark, root):
    from lodestar.session import scratch_path
    return tsv_roundtrip(spark, _searches(spark, root), scratch_path(spark, "searches-tsv"))


def distinct_searchers_per_day_tables(spark, root):
    return distinct_searchers_per_day(_searches(spark, root))


# ---------------------------------------------------------------- command

def run_searches_by_age(spark: SparkSession, searches_path: str, users_path: str, output_path: str, replace: bool = False) -> None:
    """Read searches and users as positional TSV (plain or compressed) and
    write the buckets as TSV to ``output_path``."""
    searches = read_tsv(spark, searches_path, schemas.SEARCHES)
    users = read_tsv(spark, users_path, schemas.SEARCH_USERS)
    write_tsv(searches_by_age(searches, users), output_path, replace=replace)


def run_search_refinements(spark: SparkSession, input_path, output_path: str, k: int = 10,
                           gap_minutes: int = 30, replace: bool = False) -> None:
    """Read a search log as positional TSV and write each query's follow-up queries
    as TSV to ``output_path``."""
    found = search_refinements(read_tsv(spark, input_path, schemas.SEARCHES), k, gap_minutes)
    write_tsv(found, output_path, replace=replace)


def run_search_spellings(spark: SparkSession, input_path, output_path: str, ratio: float = 10.0, replace: bool = False) -> None:
    """Read a search log as positional TSV and write the suggested spellings as TSV to ``output_path``."""
    write_tsv(search_spellings(read_tsv(spark, input_path, schemas.SEARCHES), ratio), output_path, replace=replace)
