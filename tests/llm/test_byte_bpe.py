"""Byte-level BPE against the tiktoken library, and its round trip."""

from __future__ import annotations

import random

import numpy as np
import pytest
import tiktoken

from lodestar.llm.byte_bpe import SPLIT_PATTERN, Encoder, decode_tokens, encode_texts
from lodestar.llm.queries import rank_file


@pytest.fixture(scope="module")
def encoder():
    return Encoder(rank_file())


@pytest.fixture(scope="module")
def library(encoder):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})


def test_encodes_as_the_library_does(encoder, library):
    draw = random.Random(4)
    kinds = ["ab", "etaoin shrdl", "é€😀漢", " \t\n\x0b\x85 ", "0123²", "aaaa", "!?.,'sdt", "œßÆ"]
    for _ in range(1500):
        text = "".join(draw.choice(draw.choice(kinds)) for _ in range(draw.randint(0, 60)))
        assert np.frombuffer(encoder.encode(text), np.int32).tolist() == library.encode_ordinary(text), text


def test_very_long_pieces(encoder, library):
    for text in ("a" * 30_000, "thetion" * 5_000, "=-" * 10_000):
        assert np.frombuffer(encoder.encode(text), np.int32).tolist() == library.encode_ordinary(text)


def test_whole_table_round_trip(spark):
    texts = {1: "one two\n", 2: None, 3: "", 4: "<|endoftext|> é漢", 5: "one two\n"}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    ranks = rank_file()
    got = {r.id: r for r in decode_tokens(encode_texts(rows, ranks), ranks).collect()}
    assert {i: bytes(r.decoded).decode() for i, r in got.items()} == {i: t or "" for i, t in texts.items()}
    assert got[2].tokens == got[3].tokens == [] and got[1].tokens == got[5].tokens
    assert encode_texts(rows.limit(0), ranks).count() == 0
