"""Drop lines that follow a template which recurs across documents.

Lines are sorted into a tree of fixed depth: first by their number of tokens, then by each of their
leading tokens, where a token with a digit in it counts as a variable field and takes any value.
The tokens after the leading ones are free as well.  A leaf of the tree is a template; one that
lines of many documents reach is boilerplate, such as a notice, a menu or a log message.

Short lines and templates recur by chance, but a long line that a second document repeats token by
token is a copy.  Long lines are therefore counted by all their tokens as well.

A leaf is one hash of its path, so the tree is a grouped count.  A very frequent line is counted
within each task before anything is shuffled, and texts move only once, to meet their own flags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.session import checkpoint_root


def template(tokens: Column, depth: int) -> Column:
    """Hash of a line's path through the tree."""
    leading = F.transform(F.slice(tokens, 1, depth), lambda t: F.when(t.rlike("[0-9]"), F.lit("\x00")).otherwise(t))
    return F.xxhash64(F.size(tokens), leading)


def line_keys(line: Column, depth: int, long_line: int) -> Column:
    """What a line is counted by: its template, and for a line of ``long_line`` tokens or more all its tokens.

    An array of ``leaf`` and ``exact``, empty for a line without tokens.  ``exact`` is 0 for templates and a
    second hash for whole lines, as two different lines that share one hash would be enough to lose one.
    """
    plain = F.trim(F.regexp_replace(line, r"\s+", " "))
    tokens = F.split(plain, " ")
    by_template = F.struct(template(tokens, depth).alias("leaf"), F.lit(0).alias("exact"))
    whole = F.struct(F.xxhash64(plain).alias("leaf"), F.hash(plain).bitwiseOR(F.lit(1)).alias("exact"))
    return (F.when(~line.rlike(r"\S"), F.array().cast("array<struct<leaf:bigint,exact:int>>"))
            .when(F.size(tokens) >= long_line, F.array(by_template, whole)).otherwise(F.array(by_template)))


def drop_recurring_lines(documents: DataFrame, min_documents: int = 10, depth: int = 12,
                         id_col: str = "doc_id", text_col: str = "text", long_line: int = 13) -> DataFrame:
    """Remove from each text the lines whose template lines of ``min_documents`` documents follow.

    A line of ``long_line`` tokens or more also goes if a second document has the same tokens.  The document with the smallest id keeps them, so nothing is lost altogether.  Returns the input's
    rows and columns with the shortened text and a last column ``lines_dropped`` (int), which
    replaces any of that name.  Lines end at line feeds; a blank line follows no template.  Null and
    empty texts stay as they are.  Rows without id are neither counted nor changed.  Rows that
    repeat an id are one document; if their texts differ, lines dropped from one may stay in another.
    """
    checkpoint_root(documents.sparkSession)
    key = F.col(id_col)
    lines = (documents.where(key.isNotNull()).select(key.alias("_id"), F.posexplode(F.split(text_col, "\n")))
             .select("_id", F.col("pos").alias("_place"), F.explode(line_keys(F.col("col"), depth, long_line)).alias("_key"))
             .select("_id", "_place", F.col("_key.leaf").alias("_leaf"), F.col("_key.exact").alias("_exact")).checkpoint())
    least = F.when(F.col("_exact") == 0, min_documents).otherwise(2)
    # Checkpointed, as Spark spreads a very common line over several tasks only if this side is no aggregate.
    frequent = (lines.groupBy("_leaf", "_exact", "_id").agg(F.lit(1).alias("_one"))
                .groupBy("_leaf", "_exact").agg(F.count(F.lit(1)).alias("_documents"), F.min("_id").alias("_first"))
                .where(F.col("_documents") >= least).select("_leaf", "_exact", "_first").checkpoint())
    marked = lines.join(frequent, ["_leaf", "_exact"]).where("_id > _first").select("_id", "_place").distinct()
    words = (marked.groupBy("_id", (F.col("_place") / 64).cast("int").alias("_word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, _place % 64)")).alias("_bits"), F.count(F.lit(1)).alias("_n")))
    # Flags of 64 lines share a long in an array, so a line's flag is read directly however many lines there are.
    flags = (words.groupBy("_id").agg(F.map_from_entries(F.collect_list(F.struct("_word", "_bits"))).alias("_map"),
                                      F.max("_word").alias("_last"), F.sum("_n").cast("int").alias("_n"))
             .selectExpr("_id", "_n", "transform(sequence(0, _last), w -> coalesce(_map[w], 0L)) AS _flags"))
    kept = F.expr(f"""array_join(filter(split(given.`{text_col}`, '\n'),
        (line, i) -> getbit(coalesce(get(found._flags, cast(i div 64 AS int)), 0L), i % 64) = 0), '\n')""")
    given = {c: F.col(f"given.`{c}`") for c in documents.columns if c != "lines_dropped"}
    given[text_col] = F.when(F.col("found._n").isNull(), given[text_col]).otherwise(kept)
    return (documents.alias("given").join(flags.alias("found"), F.col(f"given.`{id_col}`") == F.col("found._id"), "left")
            .select(*[column.alias(c) for c, column in given.items()],
                    F.coalesce("found._n", F.lit(0)).alias("lines_dropped")))
