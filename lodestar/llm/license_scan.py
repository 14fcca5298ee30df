"""Find the licences that texts state.

A text is cut into sentences, which are normalised to their words in lower case and looked up among
known licence sentences.  Each text's sentence identifiers, in order, are then matched against
ordered rules that name a licence by the sequence of its sentences.  Only known sentences leave the
lookup, so what is grouped by text is small however long the texts are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.license_texts import RULES, SENTENCES


# Ends of sentences: signs before white space, but not the full stops of "v. 2.0" and of "Inc. nor", nor the colon of a
# licence tag, and lines without letters and digits.
_BREAK = (r"(?!(?<=\b(?:v|ver))\.[^\p{L}\p{N}]+\p{N}|\.[^\p{L}\p{N}]+nor\b|(?<=SPDX-License-Identifier):)[.;:!?]+(?=\s|$)"
          r"|\n[^\p{L}\p{N}\n]*(?=\n)")
# Where licences name the holder of the rights, any name will do.
_HOLDER = r"(?<=\bneither the name of ).*(?= nor the names of)"


def normalised(sentence: Column) -> Column:
    """Letters and digits of a sentence in lower case, with one blank for whatever lies between, and without names."""
    return F.regexp_replace(F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " ")), _HOLDER, "holder")


def scan_licenses(documents: DataFrame, sentences: Mapping[str, Sequence[str]] = SENTENCES,
                  rules: Sequence[tuple[str, Sequence[str]]] = tuple(RULES),
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licences and licence sentences of each text: ``id``, ``licenses`` and ``sentences`` (arrays).

    A sentence ends at ``.``, ``;``, ``:``, ``!`` or ``?`` before white space, or at a line without
    letters and digits, as between the paragraphs of a comment.  The full stop of ``v. 2.0`` and the
    colon of ``SPDX-License-Identifier: MIT`` end none.
    A sentence may run over several lines, and a line by itself is tried too, as headings have no full stop.
    A rule applies where its identifiers follow each other; those it takes are no longer there for
    later rules.  Both arrays are empty for texts without known sentences and for null texts.  One
    row per id; rows that repeat an id count as one text, and rows without id are left out.
    """
    spark = documents.sparkSession
    known = (spark.createDataFrame([(s, name) for name, given in sentences.items() for s in given],
                                   "sentence string, name string")
             .select(normalised(F.col("sentence")).alias("sentence"), "name").distinct())
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    parts = rows.select("id", F.posexplode(F.split("text", "(?i)" + _BREAK)).alias("place", "part"))
    parts = parts.select("id", "place", F.btrim("part", F.lit(" \t\r\n")).alias("part"))
    lines = F.when(F.contains("part", F.lit("\n")), F.concat(F.array("part"), F.split("part", "\n"))).otherwise(F.array("part"))
    found = (parts.select("id", "place", F.posexplode(lines).alias("line", "part"))
             .select("id", "place", "line", normalised(F.col("part")).alias("sentence"))
             .join(F.broadcast(known), "sentence")
             .groupBy("id").agg(F.array_sort(F.collect_list(F.struct("place", "line", "name"))).alias("found"))
             .select("id", F.col("found.name").alias("sentences")))
    steps = F.array(*[F.struct(F.lit("/" + "//".join(names) + "/").alias("path"), F.lit(licence).alias("licence"))
                      for licence, names in rules])
    start = F.struct(F.concat(F.lit("/"), F.array_join("sentences", "//"), F.lit("/")).alias("path"),
                     F.array().cast("array<string>").alias("licenses"))
    named = F.aggregate(steps, start, lambda state, rule: F.when(
        F.contains(state["path"], rule["path"]),
        F.struct(F.replace(state["path"], rule["path"], F.lit("|")).alias("path"),
                 F.array_append(state["licenses"], rule["licence"]).alias("licenses"))).otherwise(state),
        lambda state: F.array_distinct(state["licenses"]))
    none = F.array().cast("array<string>")
    return (rows.select("id").distinct().join(found.select("id", named.alias("licenses"), "sentences"), "id", "left")
            .select("id", F.coalesce("licenses", none).alias("licenses"), F.coalesce("sentences", none).alias("sentences")))
