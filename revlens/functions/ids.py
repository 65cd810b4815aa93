"""Cleaning of business and user ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of an id: every code point from U+0000 to
# U+0020 (control characters, tab, newline and space), as Java's String.trim does.
STRIP_CHARS = "".join(chr(code) for code in range(0x21))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_id(c: str | Column) -> Column:
    """Remove leading and trailing characters up to U+0020; inner text and case stay."""
    return F.btrim(_col(c), F.lit(STRIP_CHARS))


def is_padded(c: str | Column) -> Column:
    """True when the id carries characters up to U+0020 at either end."""
    return _col(c) != strip_id(c)
