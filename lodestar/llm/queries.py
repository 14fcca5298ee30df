"""The corpus operators applied to whole tables.

Each function takes the session and the folder that holds ``documents.parquet``,
``embeddings.parquet``, ``labels.parquet`` and ``pages.parquet``, and returns the operator's result
for every row, texts and token lists as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.byte_bpe import decode_tokens, encode_texts
from lodestar.llm.jaccard_join import near_duplicate_classes
from lodestar.llm.language_id import identify_languages, train_languages
from lodestar.llm.license_scan import scan_licenses
from lodestar.llm.line_templates import drop_recurring_lines
from lodestar.llm.sharding import assign_shards
from lodestar.llm.source_mixing import labelled_domains, mixing_rates
from lodestar.llm.substring_dedup import drop_repeated_passages
from lodestar.llm.token_alignment import align_tokens
from lodestar.llm.topk_search import top_inner_products
from lodestar.llm.vantage_search import nearest_by_cosine
from lodestar.llm.warc import ID_PREFIX, read_warc, write_warc
from lodestar.llm.whitening import whiten
from lodestar.session import delete_scratch, scratch_path
from lodestar.tables import load

# Shares of tokens that a training mix gives to clean, poor and toxic documents.
TARGET_SHARES = {"clean": 0.9, "poor": 0.09, "toxic": 0.01}
SHARDS = 24


def vocabulary_file(name: str, tokenizer_dir: str | None = None) -> bytes:
    """Contents of a file in a folder of tokenizers, by default TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def rank_file(tokenizer_dir: str | None = None) -> bytes:
    """Contents of the byte-level BPE rank file."""
    return vocabulary_file("byte_bpe_50k.tiktoken", tokenizer_dir)


def _sha256(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def recurring_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines dropped from each document because their template recurs, and the text that is left."""
    return drop_recurring_lines(load(spark, sf_dir, "documents", "doc_id", "text")).select(
        "doc_id", "lines_dropped", "text")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document that repeat passages of earlier ones, and a digest of the others."""
    found = drop_repeated_passages(load(spark, sf_dir, "documents", "doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["begin"])
    return found.select(F.col("id").alias("doc_id"), "n_words", removed.alias("n_removed"),
                        _sha256(F.col("kept_text")).alias("kept_sha256"))


def _vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load(spark, sf_dir, "embeddings", "vec_id", "embedding").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))


def top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product with each query, every 20th id being one."""
    vectors = _vectors(spark, sf_dir)
    return top_inner_products(vectors, vectors.where("id % 20 = 0"), 20).withColumnRenamed("id", "vec_id")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 vectors nearest to each query by cosine, every 50th id being one."""
    vectors = _vectors(spark, sf_dir)
    return nearest_by_cosine(vectors, vectors.where("id % 50 = 0"), 5).withColumnRenamed("id", "vec_id")


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document and every web page.

    A document declares its language in a column and comes from a source; a page declares it in its
    markup and comes from its address.  ``doc_id`` is null for pages and ``page_id`` for documents.
    """
    documents = load(spark, sf_dir, "documents", "doc_id", "text", "lang", "source")
    model = train_languages(documents.selectExpr("doc_id AS id", "text", "lang AS language"))
    visible = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>|&\w+;", " ")
    pages = load(spark, sf_dir, "pages", "page_id", "url", "html").select(
        F.struct(F.lit(None).cast("long").alias("doc_id"), "page_id").alias("id"), visible.alias("text"),
        F.regexp_extract("html", r"""(?i)<html[^>]*\blang=["']?([a-z-]+)""", 1).alias("declared"),
        F.regexp_extract("url", r"^[a-z]+://([^/:?#]+)", 1).alias("host"))
    texts = documents.select(
        F.struct("doc_id", F.lit(None).cast("long").alias("page_id")).alias("id"), "text",
        F.col("lang").alias("declared"), F.col("source").alias("host")).unionByName(pages)
    return identify_languages(texts, *model).select("id.doc_id", "id.page_id", "language", "confidence", "accepted")


def licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that each document states, and the sentences by which they were recognised."""
    return scan_licenses(load(spark, sf_dir, "documents", "doc_id", "text")).withColumnRenamed("id", "doc_id")


def document_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often each document is to occur for clean, poor and toxic text to get their target shares."""
    documents = load(spark, sf_dir, "documents", "doc_id", "text")
    labels = load(spark, sf_dir, "labels", "doc_id", "quality", "toxic")
    return mixing_rates(documents, labelled_domains(documents, labels), TARGET_SHARES).withColumnRenamed("id", "doc_id")


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The number of BPE tokens of each document, with digests of their ids and of the decoded text."""
    ranks = rank_file()
    decoded = decode_tokens(encode_texts(load(spark, sf_dir, "documents", "doc_id", "text"), ranks), ranks)
    return decoded.select(F.col("id").alias("doc_id"), F.size("tokens").cast("long").alias("n_tokens"),
                          _sha256(F.array_join(F.col("tokens").cast("array<string>"), " ")).alias("ids_sha256"),
                          _sha256(F.col("decoded")).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near duplicates of each document, and its number of links."""
    return near_duplicate_classes(load(spark, sf_dir, "documents", "doc_id", "text")).withColumnRenamed("id", "doc_id")


def shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A shard of near-equal size and a slot in it for each document, equal texts staying together."""
    return assign_shards(load(spark, sf_dir, "documents", "doc_id", "text"), SHARDS).select(
        F.col("id").alias("doc_id"), "size", F.col("crc32").alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page as a WARC record and return what the archives then say of each.

    The archives are deleted once their records have been read.
    """
    path = scratch_path(spark, "archives")
    write_warc(load(spark, sf_dir, "pages", "page_id", "url", "html").selectExpr("page_id AS id", "url AS uri", "html AS payload"), path)

    def page(record: str) -> Column:
        return F.url_decode(F.substring(record, len(ID_PREFIX) + 1, 1 << 20))
    page_type = spark.read.parquet(f"{sf_dir}/pages.parquet").schema["page_id"].dataType
    read = read_warc(spark, path).where("payload_bytes is not null").select(
        page("record_id").cast(page_type).alias("page_id"), "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"), "record_type",
        page("refers_to").cast(page_type).alias("refers_to")).checkpoint()
    delete_scratch(spark, path)
    return read


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens that two tokenizers make of each document fit together, with a digest of their groups."""
    found = align_tokens(load(spark, sf_dir, "documents", "doc_id", "text"), vocabulary_file("byte_bpe_50k.json"),
                         vocabulary_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, _sha256(F.col("groups"))).otherwise("")
    return found.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        digest.alias("groups_sha256"))


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each embedding's place along the 16 leading principal directions, one row for each direction."""
    fixed = F.transform("vector", lambda c: F.floor(F.lit(64.0) * c.cast("double")) + F.lit(1_000_000))
    whole = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    found = whiten(_vectors(spark, sf_dir).where(whole).select("id", fixed.alias("vector")), 16)
    return found.select(F.col("id").alias("vec_id"), "n", F.col("deviation").cast("long").alias("deviation"), "identity_error",
                        F.posexplode(F.arrays_zip("whitened", "explained"))).select(
        "vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation", "col.whitened", "col.explained", "identity_error")
