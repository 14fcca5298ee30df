"""Passage, line and near-duplicate removal against brute force over small odd tables."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from lodestar.llm.jaccard_join import choose_bands, near_duplicate_classes
from lodestar.llm.line_templates import drop_recurring_lines
from lodestar.llm.substring_dedup import drop_repeated_passages

SCHEMA = "doc_id long, text string, _id string, part int"


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: shared passages, copies, edited copies, repeated words, null and empty texts."""
    draw = random.Random(8)
    words = [f"w{i}é" for i in range(400)]
    passage = draw.choices(words, k=40)
    out = {}
    for i in range(60):
        own = draw.choices(words, k=draw.choice([1, 4, 30, 200]))
        at = draw.randrange(len(own))
        out[i] = " ".join(own[:at] + (passage if i % 3 == 0 else []) + own[at:])
    for i in range(60, 100):  # copies of a long text, most with a word changed
        copy = out[0].split() + passage + words[:200]
        copy[draw.randrange(len(copy))] = f"x{i % 7}"
        out[i] = "\t".join(copy)
    return out | {100: None, 101: "", 102: " \n ", 103: "a " * 500, 104: "a " * 500, 105: "a\x0bb c"}


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], SCHEMA).repartition(5)


def test_repeated_passages(documents, texts):
    width, first = 13, {}
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    for i, own in words.items():
        for k in range(len(own) - width + 1):
            first.setdefault(tuple(own[k:k + width]), i)
    got = {r.id: r for r in drop_repeated_passages(documents, width).collect()}
    assert got.keys() == texts.keys()
    for i, own in words.items():
        gone = {p for k in range(len(own) - width + 1) if first[tuple(own[k:k + width])] < i for p in range(k, k + width)}
        assert got[i].n_words == len(own)
        assert {p for span in got[i].removed for p in range(span.begin, span.end)} == gone
        assert got[i].kept_text == b" ".join(w for p, w in enumerate(own) if p not in gone).decode()


@pytest.mark.parametrize("block_members", [2048, 7])
def test_near_duplicates(documents, texts, block_members):
    sets = {}
    for i, text in texts.items():
        own = (text or "").encode().split()
        sets[i] = {tuple(own[k:k + 5]) for k in range(len(own) - 4)} or {tuple(own)}
    linked = defaultdict(set)
    for a in sets:
        for b in sets:
            if a != b and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                linked[a].add(b)
    root = {i: i for i in sets}
    for _ in sets:
        root = {i: min([root[i], *(root[j] for j in linked[i])]) for i in sets}
    got = {r.id: (r.class_id, r.n_links) for r in near_duplicate_classes(documents, block_members=block_members).collect()}
    assert got == {i: (root[i], len(linked[i])) for i in sets}


@pytest.mark.parametrize("block_members", [2048, 5])
def test_near_duplicates_in_a_long_chain(spark, block_members):
    """Made-up texts, each sharing most words with the next: one group of candidates, in which few pairs agree on a band."""
    words = [f"w{i}" for i in range(3700)]
    texts = {i: " ".join(words[i * 9:i * 9 + 100]) for i in range(400)}
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(96)} for i, t in texts.items()}
    links = {a: sum(a != b and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]) for b in sets) for a in sets}
    got = near_duplicate_classes(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), block_members=block_members)
    assert {r.id: (r.class_id, r.n_links) for r in got.collect()} == {i: (0, n) for i, n in links.items()}


def test_bands_reach_the_recall():
    bands, rows = choose_bands(0.8, 0.9999)
    assert 1 - (1 - 0.8**rows)**bands >= 0.9999 and bands * rows <= 200


def test_recurring_lines(spark):
    """Made-up log lines whose numbers vary, in 12 documents; the first keeps its line."""
    rows = [(i, f"own {chr(97 + i)}\njob {i} took {i * 7}s on node\n\nend", "x", i) for i in range(12)]
    rows += [(20, None, None, None), (21, "", "y", 0), (None, "job 1 took 2s on node", "y", 0), (3, rows[3][1], "x", 3)]
    got = drop_recurring_lines(spark.createDataFrame(rows, SCHEMA), min_documents=10)
    assert got.columns == ["doc_id", "text", "_id", "part", "lines_dropped"]
    found = defaultdict(list)
    for r in got.collect():
        found[r.doc_id].append((r.text, r.lines_dropped))
    assert found[0] == [(rows[0][1], 0)]
    assert found[5] == [("own f\n", 2)] and found[3] == [("own d\n", 2)] * 2
    assert found[20] == [(None, 0)] and found[21] == [("", 0)] and found[None] == [("job 1 took 2s on node", 0)]


def test_long_lines_that_a_second_document_repeats(spark):
    """Made-up lines: a long one goes where it recurs, a short one and a long one with another last word stay."""
    long, short = " ".join(f"word{chr(97 + i)}" for i in range(13)), "a short line"
    rows = [(1, f"{long}\n{short}"), (2, f"{short}\n {long.replace(' ', '  ')}"), (3, f"{long}x\n{short}"), (4, f"{short}\n{short}")]
    got = drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.lines_dropped) for r in got} == {
        1: (rows[0][1], 0), 2: (short, 1), 3: (rows[2][1], 0), 4: (rows[3][1], 0)}


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert drop_repeated_passages(none).count() == drop_recurring_lines(none).count() == near_duplicate_classes(none).count() == 0
