"""Word extraction, keyword flags and place states agree with plain-Python
models on random text with odd whitespace, punctuation and letters."""

from __future__ import annotations

import random
import re

from lodestar.functions.text import keyword_flag, place_state, words_from_text
from lodestar.plans.posts import DEFAULT_KEYWORDS

_WS = " \t\n\r\x0b\x0c"
_WORD = re.compile(r"^[^a-z']*([a-z']+)[^a-z']*$")
_PIECES = ["latte", "Latte", "LATTE!", "flat", "white", "don't", "'", "#tag", "@bob", "café", "C3P0",
           "well-spoken", "coffee.", "x", "", "é", "naïve", "quote\"d", "espresso", "Pour", "over"]


def _random_text(rng: random.Random) -> str | None:
    if rng.random() < 0.05:
        return None
    out = []
    for _ in range(rng.randint(0, 10)):
        out.append(rng.choice(_PIECES))
        out.append("".join(rng.choice(_WS) for _ in range(rng.randint(1, 3))))
    text = "".join(out)
    return text if rng.random() < 0.7 else rng.choice(_WS) + text


def _split_ws(text: str) -> list[str]:
    return [t for t in re.split(f"[{re.escape(_WS)}]+", text) if t != ""]


def model_words(text):
    if text is None:
        return None
    out = []
    for tok in _split_ws(text.lower()):
        m = _WORD.match(tok)
        if m:
            out.append(m.group(1))
    return out


def model_flag(text, keywords=DEFAULT_KEYWORDS):
    if not text:
        return 0
    return int(any(t in set(keywords) for t in _split_ws(text.lower())))


def model_state(name):
    if name is None or "," not in name:
        return None
    pos = name.rfind(",")
    if pos == 0:
        return None
    return name[pos + 1:].strip(_WS)


def test_words_and_flags_match_models(spark):
    rng = random.Random(42)
    texts = [_random_text(rng) for _ in range(400)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", words_from_text("t").alias("w"), keyword_flag("t", DEFAULT_KEYWORDS).alias("f")).collect()
    for t, w, f in rows:
        assert w == model_words(t), repr(t)
        assert f == model_flag(t), repr(t)


def test_place_state_matches_model(spark):
    rng = random.Random(5)
    parts = ["Town", " ST", "NY ", ",", ", ", "\t", "ky", "", "Ñ", "a,b"]
    names = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 5))) for _ in range(300)] + [None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    for n, s in df.select("n", place_state("n")).collect():
        assert s == model_state(n), repr(n)
