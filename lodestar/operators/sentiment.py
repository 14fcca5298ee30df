"""Word-list sentiment scoring with intensifier and negation runs."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodestar.functions.text import col_


@dataclass(frozen=True)
class WordLists:
    """The four word lists a score uses.  They must be pairwise disjoint."""

    positive: tuple[str, ...]
    negative: tuple[str, ...]
    intensifiers: tuple[str, ...]
    negations: tuple[str, ...]

    def __post_init__(self):
        groups = [set(self.positive), set(self.negative), set(self.intensifiers), set(self.negations)]
        for i in range(len(groups)):
            for j in range(i + 1, len(groups)):
                common = groups[i] & groups[j]
                if common:
                    raise ValueError(f"word lists overlap: {sorted(common)}")


# Default lists: common English opinion words and modifiers.
DEFAULT_LISTS = WordLists(
    positive=("good", "great", "love", "happy", "nice", "best", "awesome", "excellent",
              "wonderful", "enjoy"),
    negative=("bad", "awful", "hate", "sad", "worst", "terrible", "poor", "boring",
              "angry", "ugly"),
    intensifiers=("very", "really", "extremely", "so", "totally"),
    negations=("not", "never", "no"),
)


def _member(w: Column, words: Iterable[str]) -> Column:
    return w.isin(*list(words))


def sentiment_score(words: str | Column, lists: WordLists = DEFAULT_LISTS,
                    intensify: str = "additive", negation: str = "flip") -> Column:
    """Score an ordered word array in one left-to-right pass.

    Each positive or negative word takes the unbroken run of modifiers right
    before it: ``i`` intensifiers and ``n`` negations.  A positive word adds
    ``1 + i``.  A negative word adds ``-1 + i`` (``intensify='additive'``, so
    "very bad" scores 0) or ``-1 - i`` (``intensify='magnitude'``).  When
    ``n > 0`` the contribution is multiplied by ``-(0.5 ** n)``
    (``negation='flip'``: "not not good" is -0.25) or by ``(-0.5) ** n``
    (``negation='alternate'``).  Any other word breaks the run.  An empty array
    scores 0; null stays null.
    """
    if intensify not in ("additive", "magnitude"):
        raise ValueError(f"unknown intensify mode {intensify!r}")
    if negation not in ("flip", "alternate"):
        raise ValueError(f"unknown negation mode {negation!r}")

    zero = F.struct(F.lit(0.0).alias("score"), F.lit(0).alias("i"), F.lit(0).alias("n"))

    def step(acc: Column, w: Column) -> Column:
        i, n, score = acc["i"], acc["n"], acc["score"]
        if negation == "flip":
            mult = F.when(n > 0, -F.pow(F.lit(0.5), n)).otherwise(F.lit(1.0))
        else:
            mult = F.pow(F.lit(-0.5), n)
        neg_base = (F.lit(-1) + i) if intensify == "additive" else (F.lit(-1) - i)
        contribution = (F.when(_member(w, lists.positive), (F.lit(1) + i).cast("double") * mult)
                        .when(_member(w, lists.negative), neg_base.cast("double") * mult))
        is_int = _member(w, lists.intensifiers)
        is_neg = _member(w, lists.negations)
        return F.struct(
            (score + F.coalesce(contribution, F.lit(0.0))).alias("score"),
            F.when(is_int, i + 1).when(is_neg, i).otherwise(F.lit(0)).alias("i"),
            F.when(is_neg, n + 1).when(is_int, n).otherwise(F.lit(0)).alias("n"),
        )

    return F.aggregate(col_(words), zero, step, lambda acc: acc["score"])
