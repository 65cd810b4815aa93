"""Row predicates for missing values.

The review-site data marks a missing text value with the literal ``NaN``.
Ratings are floats, where NaN is a real float value distinct from null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "NaN"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def known_text(c: str | Column) -> Column:
    """Non-null and not exactly ``NaN`` (case-sensitive; empty passes)."""
    col = _col(c)
    return col.isNotNull() & (col != F.lit(MISSING))


def usable_user(c: str | Column) -> Column:
    """A reviewer id that names someone: non-null, non-empty, not ``NaN``."""
    col = _col(c)
    return col.isNotNull() & (col != F.lit("")) & (col != F.lit(MISSING))


def is_rating(c: str | Column) -> Column:
    """A usable rating: neither null nor NaN."""
    col = _col(c)
    return col.isNotNull() & ~F.isnan(col)


def rating_or_null(c: str | Column) -> Column:
    """The rating as double, or null when it is null or NaN (for averaging usable ratings)."""
    col = _col(c)
    return F.when(is_rating(col), col.cast("double"))


def contains_ci(c: str | Column, needle: str) -> Column:
    """Case-insensitive literal substring test."""
    return F.lower(_col(c)).contains(needle.lower())
