"""Text helpers: tokenizing, word extraction, keyword flags, place names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace the way a plain string ``strip()`` removes it: space, tab, LF, CR,
# vertical tab and form feed.
_WS = r"[ \t\n\r\x0B\f]"

# Characters a word may be made of: lower-case ASCII letters and the apostrophe,
# so contractions such as don't survive.
_WORD_RUN = r"^[^a-z']*([a-z']+)[^a-z']*$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing whitespace (space, tab, CR, LF, VT, FF)."""
    return F.regexp_replace(col_(c), rf"^{_WS}+|{_WS}+$", "")


def trim_control(c: str | Column) -> Column:
    """Remove leading and trailing characters of code 32 or below.

    Spark's ``trim`` removes only spaces; this also strips tabs, line breaks and
    other control characters, as a record-oriented ``TRIM`` does.
    """
    return F.regexp_replace(col_(c), r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def whitespace_tokens(c: str | Column) -> Column:
    """Split text on runs of whitespace; may contain one leading empty token."""
    return F.split(col_(c), r"\s+")


def whole_match(c: str | Column, pattern: str) -> Column:
    """True when the whole string matches ``pattern`` (not just a substring)."""
    return col_(c).rlike(rf"\A(?:{pattern})\z")


def delimiter_tokens(c: str | Column) -> Column:
    """Split on space, double quote, comma, parentheses and asterisk; drop empties."""
    return F.array_remove(F.split(col_(c), r'[ ",()*]'), "")


def words_from_text(c: str | Column) -> Column:
    """Ordered words of a text: lower-case, split on whitespace runs, and keep a
    token's single run of ``[a-z']`` when only other characters surround it.

    ``'Totally!!! C3P0 don't well-spoken #Tag café'`` gives
    ``[totally, don't, tag, caf]``.  Null text gives null.
    """
    tokens = whitespace_tokens(F.lower(col_(c)))
    runs = F.transform(tokens, lambda t: F.regexp_extract(t, _WORD_RUN, 1))
    return F.filter(runs, lambda w: w != F.lit(""))


def keyword_flag(text: str | Column, keywords: Iterable[str],
                 match: str = "token") -> Column:
    """1 when the text mentions a keyword, else 0 (null or empty text gives 0).

    ``match='token'`` compares each keyword with single whitespace-separated
    tokens of the lower-cased text, so punctuation stays on tokens and keywords of
    several words never match.  ``match='phrase'`` instead looks for the keyword
    as a run of whole tokens anywhere in the text.
    """
    words = [k.lower() for k in keywords]
    lowered = F.lower(col_(text))
    if match == "token":
        hit = F.arrays_overlap(whitespace_tokens(lowered),
                               F.array(*[F.lit(w) for w in words]))
    elif match == "phrase":
        padded = F.concat(F.lit(" "), F.regexp_replace(lowered, r"\s+", " "), F.lit(" "))
        hit = F.lit(False)
        for w in words:
            hit = hit | F.contains(padded, F.lit(" " + " ".join(w.split()) + " "))
    else:
        raise ValueError(f"unknown match mode {match!r}")
    return F.coalesce(hit, F.lit(False)).cast("int")


def place_state(full_name: str | Column) -> Column:
    """The part of a place name after its last comma, stripped of whitespace.

    Null when there is no comma or the last comma is the first character; may be
    the empty string; the value is not validated.  ``'a, b, NY '`` gives ``'NY'``.
    """
    c = col_(full_name)
    last_comma = F.length(c) - F.locate(",", F.reverse(c)) + 1
    has_usable_comma = (F.locate(",", c) > 0) & (last_comma > 1)
    return F.when(has_usable_comma, strip_whitespace(F.substring_index(c, ",", -1)))
