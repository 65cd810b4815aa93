"""Parsing of category list text such as ``['Food', 'Books, Mags, Music & Video']``.

Names are quoted and separated by ``, `` inside brackets; a name may itself
hold commas, so the text is matched quote to quote rather than split on commas.
A name holding an apostrophe is written in double quotes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One quoted name: opened after '[' or ', ', closed by the same quote when the
# next thing is ', <quote>' or the final ']'.
CATEGORY_ITEM = r"""(?:\[|, )(['"])(.*?)\1(?=, ['"]|\]$)"""


def parse_categories(c: str | Column) -> Column:
    """Array of category names; empty for ``[]``, ``NaN`` and text that is not a list."""
    col = F.col(c) if isinstance(c, str) else c
    names = F.regexp_extract_all(col, F.lit(CATEGORY_ITEM), 2)
    return F.when(col.isNull(), F.array().cast("array<string>")).otherwise(names)
