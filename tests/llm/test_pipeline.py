"""Stages of the corpus pipeline on made-up documents."""

from __future__ import annotations

import tempfile

import pytest

import corpus_pipeline
from lodestar.llm.source_mixing import limit_rates


def test_lack_of_bad_text_costs_no_clean_documents(spark):
    """The words of clean, poor and toxic documents are made up for the test; one in a hundred is poor or toxic."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    kinds = {i: {0: "poor", 1: "toxic"}.get(i % 200, "clean") for i in range(1000)}
    docs = spark.createDataFrame([(i, f"{kind} {kind}ish text") for i, kind in kinds.items()] + [(None, "clean text")],
                                 "doc_id long, text string")
    labels = [(i, int(kind == "clean"), int(kind == "toxic")) for i, kind in kinds.items()]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    kept = {r.doc_id for r in corpus_pipeline.mix_to_targets(spark, docs, folder).collect()}
    assert kept == {*kinds, None}


def test_limits_hold_and_other_domains_stay_whole(spark):
    rows = [(i, 100, {"a": a, "b": b, "c": 1 - a - b}) for i, (a, b) in enumerate([(1.0, 0.0), (0.1, 0.9), (0.0, 0.0), (1.0, 0.0)] * 20)]
    table = spark.createDataFrame(rows, "id long, tokens long, posterior map<string,double>")
    rated = limit_rates(table, {"b": 0.1, "c": 0.5}).collect()
    tokens = {d: sum(r.rate * r.tokens * r.posterior[d] for r in rated) for d in "abc"}
    assert tokens["b"] / sum(tokens.values()) == pytest.approx(0.1, abs=1e-6)
    assert all(r.rate == 1 for r in rated if r.posterior["b"] == 0)


DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, lines_dropped string"


def test_language_and_line_stages_keep_other_texts_of_an_id(spark):
    """Made-up rows; one text in digits shares its id with a proper one."""
    words = "the cat and the dog went to the house of the man who had seen them"
    rows = [(i, f"{words} {i}", "en", "a.example", 70, "own") for i in range(30)]
    rows += [(3, "0000 1111 2222", None, None, 14, None), (None, f"{words} too", None, None, 70, "own"), (None, "12", "en", None, 2, "own"),
             (40, None, None, None, None, None), (41, "", "en", None, 0, None)]
    docs = spark.createDataFrame(rows, DOCUMENT)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([*rows[:30], rows[31]], key=str)
    noted = spark.createDataFrame([(i, f"text {'abcdefghijkl'[i]}\nthis line is in all of them", "en", "a", 40, "own") for i in range(12)], DOCUMENT)
    left = corpus_pipeline.drop_boilerplate(spark, noted, "").orderBy("doc_id").collect()
    assert [r.text for r in left][1:] == [f"text {c}" for c in "bcdefghijkl"] and {r.lines_dropped for r in left} == {"own"}
    assert [r.n_chars for r in left] == [40] + [6] * 11


def test_all_stages(spark):
    """Made-up documents, and none at all."""
    texts = [" ".join(f"{'bcdfghklmn'[i % 10]}{'aeio'[i // 10]}{'bcdfghklmn'[k]}e" for k in range(10)) for i in range(40)]
    for rows in ([(i, text, "en", "a.example", 50) for i, text in enumerate(texts)], []):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.createDataFrame(rows, DOCUMENT.rsplit(",", 1)[0]).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(i, 1, 0) for i, *_ in rows], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        found = {r.doc_id: r.text for r in corpus_pipeline.run(spark, folder).collect()}
        assert found == {i: text for i, text, *_ in rows}


def test_near_duplicates_keep_rows_without_id_and_texts_that_share_one(spark):
    """Made-up rows."""
    text = " ".join(f"word{i}" for i in range(50))
    rows = [(1, text), (1, text), (2, text), (3, "one text"), (3, "quite another one"), (None, "no id"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([rows[0], *rows[3:]], key=str)
