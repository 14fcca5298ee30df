"""Token alignment against a comparison of all token pairs of each text."""

from __future__ import annotations

import os
from collections import Counter
from itertools import accumulate

import pytest

from lodestar.llm.token_alignment import align_tokens

TEXTS = {1: "Hello world, it's 12345 o'clock", 2: "Hello world", 3: None, 4: "", 5: "naïve 東京 🙂🙂 \x00 \t end", 6: " ", 7: "▁ keeps no bytes",
         8: "<|endoftext|> and <s> are text", 9: "Hello world " * 700, 10: "a" * 3000, 11: "x\r\n\r\n  y   "}


@pytest.fixture(scope="module")
def files():
    found = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            found.append(file.read())
    return found


@pytest.fixture(scope="module")
def expected(files):
    """(n_a, n_b, n_groups, n_links, groups, n_best, count_sum) of each text."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    first, second = Tokenizer.from_str(files[0].decode()), SentencePieceProcessor(model_proto=files[1])
    first.encode_special_tokens = True
    assert isinstance(first.decoder, decoders.ByteLevel)
    links, groups = {}, {}
    for key, text in TEXTS.items():
        links[key], groups[key] = [], []
        if not text or "▁" in text:
            continue
        encoded = first.encode(" " + text, add_special_tokens=False)
        a, size = encoded.ids, len((" " + text).encode())
        # Each character of a token's name stands for a byte.
        ends_a = list(accumulate(map(len, encoded.tokens)))
        b = second.encode(text)
        lengths = [1 if second.is_byte(i) else len(second.id_to_piece(i).replace("▁", " ").encode()) for i in b]
        ends_b = list(accumulate(lengths))
        assert ends_a[-1] == ends_b[-1] == size
        spans_a, spans_b = list(zip([0, *ends_a], ends_a)), list(zip([0, *ends_b], ends_b))
        links[key] = [(x, y) for x, (i, j) in zip(a, spans_a) for y, (k, m) in zip(b, spans_b) if i < m and k < j]
        begin = 0
        for end in sorted(set(ends_a) & set(ends_b)):
            groups[key].append("|".join(",".join(str(x) for x, (i, j) in zip(ids, spans) if begin <= i and j <= end)
                                        for ids, spans in ((a, spans_a), (b, spans_b))))
            begin = end
        links[key, "n"] = len(a), len(b)
    counts = Counter(pair for key in TEXTS for pair in links[key])
    highest = {}
    for (_, y), n in counts.items():
        highest[y] = max(n, highest.get(y, 0))
    return {key: (*links.get((key, "n"), (0, 0)), len(groups[key]), len(links[key]), ";".join(groups[key]),
                  sum(counts[pair] == highest[pair[1]] for pair in links[key]), sum(counts[pair] for pair in links[key]))
            for key in TEXTS}


@pytest.mark.parametrize("most_broadcast", [0, 1_000_000])
def test_links_and_groups(spark, files, expected, most_broadcast):
    rows = spark.createDataFrame([(i, text, 5) for i, text in TEXTS.items()], "doc_id long, text string, n_a int").repartition(3)
    got = {r.id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum)
           for r in align_tokens(rows, *files, most_broadcast=most_broadcast).collect()}
    assert got == expected


def test_ids_may_be_missing_or_repeated(spark, files):
    rows = spark.createDataFrame([(None, "one two"), (1, "one"), (1, "one")], "doc_id long, text string")
    for most_broadcast in (0, 100):
        got = align_tokens(rows, *files, most_broadcast=most_broadcast).collect()
        assert sorted((str(r.id), r.n_links, r.count_sum) for r in got) == [("1", 1, 3), ("1", 1, 3), ("None", 2, 4)]
    assert align_tokens(rows.limit(0), *files).count() == 0


def test_long_runs_of_white_space(spark, files):
    from tokenizers import Tokenizer

    text = " " * 1_200_000 + "z"
    row = align_tokens(spark.createDataFrame([(1, text)], "doc_id long, text string"), *files).first()
    assert row.n_a == len(Tokenizer.from_str(files[0].decode()).encode(" " + text, add_special_tokens=False).ids)
    assert row.n_links >= max(row.n_a, row.n_b) and row.n_groups > 0
