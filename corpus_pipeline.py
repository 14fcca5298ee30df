"""Prepare a corpus for training: from raw documents to a de-duplicated, balanced, tokenized one.

Every stage takes (spark, docs, tables folder), works on all documents that the last one kept, and is
written before the next one reads it.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.byte_bpe import decode_tokens, encode_texts
from lodestar.llm.jaccard_join import near_duplicate_classes
from lodestar.llm.language_id import identify_languages, train_languages
from lodestar.llm.line_templates import drop_recurring_lines
from lodestar.llm.queries import TARGET_SHARES, rank_file
from lodestar.llm.source_mixing import labelled_domains, mixing_rates
from lodestar.session import delete_scratch, scratch_path
from lodestar.tables import load


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in none of the corpus's languages, and those without letters.

    Each text is judged by itself, also if several share an id or have none.  If no document names its language,
    there is none to know and all stay.
    """
    languages, likelihoods = train_languages(docs.selectExpr("doc_id AS id", "text", "lang AS language"))
    if not languages:
        return docs
    texts = docs.selectExpr("struct(doc_id, xxhash64(text) AS text) AS id", "text", "lang AS declared", "source AS host")
    rejected = identify_languages(texts, languages, likelihoods).where("not accepted").select("id.doc_id", "id.text").alias("rejected")
    same = F.col("docs.doc_id").eqNullSafe(F.col("rejected.doc_id")) & (F.xxhash64("docs.text") == F.col("rejected.text"))
    return docs.alias("docs").join(rejected, same, "left_anti").select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that recur across documents, and documents of which nothing else was left."""
    given = docs.withColumnRenamed("lines_dropped", "_given")  # a column of the documents' own may have that name
    shortened = drop_recurring_lines(given).where(r"lines_dropped = 0 or text rlike '\\S'")
    n_chars = F.when(F.col("lines_dropped") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return (shortened.withColumn("n_chars", n_chars).drop("lines_dropped").withColumnRenamed("_given", "lines_dropped")
            .select(docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates.

    Rows that repeat both id and text are one document.  Those without id all stay.
    """
    others = near_duplicate_classes(docs).where("id <> class_id").select(F.col("id").alias("doc_id"))
    kept = docs.where("doc_id is not null").join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
    return kept.select(docs.columns).unionByName(docs.where("doc_id is null"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample poor and toxic documents so that neither has more than its target share of tokens.

    Clean text is kept whole, and so is poor or toxic text that is below its share.  A document stays if its
    place between 0 and 1, set by its id, lies below its rate; none is repeated.  Those without id all stay.
    """
    labels = load(spark, sf_dir, "labels", "doc_id", "quality", "toxic")
    limits = {domain: share for domain, share in TARGET_SHARES.items() if domain != "clean"}
    rates = mixing_rates(docs, labelled_domains(docs, labels), limits, at_most=True)
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return docs.join(rates.where(place >= F.col("rate")).select(F.col("id").alias("doc_id")), "doc_id", "left_anti").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, their number, and the text that they decode to."""
    ranks = rank_file()
    return decode_tokens(encode_texts(docs, ranks), ranks).select(
        F.col("id").alias("doc_id"), F.size("tokens").alias("n_tokens"), "tokens",
        F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line de-duplication", drop_boilerplate),
    ("near-duplicate join", keep_one_of_near_duplicates),
    ("mixing to target weights", mix_to_targets),
    ("tokenizing", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result.

    What a stage wrote is deleted as soon as the next stage has been written.
    """
    docs, last = load(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        if last:
            delete_scratch(spark, last)
        docs, last = spark.read.parquet(path), path
    return docs
