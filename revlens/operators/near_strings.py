"""Keys that two strings share if few edits turn one into the other.

A string is cut into one segment more than there may be edits, so at least one
segment stands unchanged in the other string, shifted by no more than the edits
before it and near enough that the rest can make up for the difference in length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _cut(length: Column, number: int, parts: int) -> Column:
    return F.floor(length * number / parts).cast("int")


def segment_keys(text: Column, max_edits: int) -> Column:
    """One key for each segment of a string, an array of 64-bit numbers."""
    length, parts = F.char_length(text), max_edits + 1
    keys = []
    for i in range(parts):
        start, stop = _cut(length, i, parts), _cut(length, i + 1, parts)
        keys.append(F.xxhash64(F.lit(i), length, F.substring(text, start + 1, stop - start)))
    return F.array(*keys)


def partner_keys(text: Column, max_edits: int) -> Column:
    """The segment keys that strings at most ``max_edits`` away can have in common with this one.

    Every string that near has at least one of these among its ``segment_keys``.
    """
    own, parts = F.char_length(text), max_edits + 1
    keys = []
    for longer in range(-max_edits, max_edits + 1):  # by how much this string is longer than the other
        length = own - longer
        for i in range(parts):
            start, stop = _cut(length, i, parts), _cut(length, i + 1, parts)
            shifts = [s for s in range(-max_edits, max_edits + 1) if abs(s) + abs(longer - s) <= max_edits]
            # Nothing changes before an unchanged first segment, nor behind an unchanged last one.
            shifts = [longer] if i == parts - 1 else [0] if i == 0 else shifts
            for shift in shifts:
                inside = (length >= 0) & (start + shift >= 0) & (stop + shift <= own)
                part = F.substring(text, start + shift + 1, stop - start)
                keys.append(F.when(inside, F.xxhash64(F.lit(i), length, part)))
    return F.array_distinct(F.array_compact(F.array(*keys)))
