"""Word extraction from review text.

A word is a maximal run of Unicode letters and digits; every other character
separates words.  Words are compared lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expression of a separator run.
SEPARATOR_RUN = r"[^\p{L}\p{N}]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(c: str | Column) -> Column:
    """Array of the lower-cased words of a text (empty strings removed)."""
    # Lower-casing can add marks to a letter, so words are cut first.
    parts = F.array_remove(F.split(_col(c), SEPARATOR_RUN, -1), "")
    return F.transform(parts, F.lower)


def has_word(c: str | Column, word: str) -> Column:
    """True when the text holds ``word`` as a whole word, ignoring case."""
    return F.array_contains(words(c), word.lower())
