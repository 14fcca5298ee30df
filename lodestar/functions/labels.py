"""Small per-row labels and numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodestar.functions.text import col_

# Image extensions the traffic reports leave out; matched exactly (case-sensitive).
IMAGE_EXTENSIONS = ("jpg", "JPG", "gif", "GIF", "png", "PNG", "tiff", "TIFF")


def null_to(c: str | Column, value: float) -> Column:
    """Replace null by ``value`` (as a double)."""
    return F.coalesce(col_(c).cast("double"), F.lit(float(value)))


def decade_label(year: str | Column) -> Column:
    """1998 gives ``'1990s'``."""
    y = col_(year)
    return F.concat((y - F.pmod(y, F.lit(10))).cast("string"), F.lit("s"))


def age_bucket(age: str | Column) -> Column:
    """27 gives ``'20 - 29'``; null stays null."""
    a = col_(age)
    lo = a - F.pmod(a, F.lit(10))
    return F.concat(lo.cast("string"), F.lit(" - "), (lo + 9).cast("string"))


def comma_item_count(c: str | Column) -> Column:
    """Number of comma-separated pieces; the empty string counts one piece."""
    return F.size(F.split(col_(c), ",", -1))


def uri_extension(uri: str | Column) -> Column:
    """Text after the last '.' of the uri (query string included); null without '.'."""
    return F.get(F.regexp_extract_all(col_(uri), F.lit(r"(?s).*\.(.*)"), F.lit(1)), 0)


def is_page_request(uri: str | Column, extensions=IMAGE_EXTENSIONS,
                    keep_extensionless: bool = False) -> Column:
    """True when the traffic reports keep the uri: its extension is not an image
    extension.  Dot-less uris are dropped unless ``keep_extensionless``."""
    ext = uri_extension(uri)
    not_image = ~ext.isin(*extensions)
    if keep_extensionless:
        return F.coalesce(not_image, F.lit(True))
    return F.coalesce(not_image, F.lit(False))


def split_words_stats(query: str | Column):
    """(characters, tokens) of a query split on every single space.

    Empty pieces count as tokens; spaces are not characters.
    """
    q = col_(query)
    chars = F.length(F.replace(q, F.lit(" "), F.lit("")))
    tokens = F.size(F.split(q, " ", -1))
    return chars, tokens
