"""Near-duplicate documents by Order MinHash and banded alignment.

Every word of a text is labelled with its occurrence number.  Each of ``SKETCHES``
hash functions takes the ``SKETCH_WORDS`` least labelled words and keeps them in
the order of the text, which makes equal sketches likely for texts a small edit
distance apart and unlikely for texts that share the same words in another order.
With a fifth of the words edited, two texts of 300 words share a sketch in 99% of
cases and two of ten words in 94%.  Shorter texts, where one edit is the most,
also have sketches that always meet.  Texts with an equal sketch are candidates; an alignment of their words within a
band decides.  Every set of texts linked this way is one class.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from revlens.llm.near_texts import text_classes
from revlens.llm.words import chunks, mixed, powers, word_hashes

SKETCHES = 40
SKETCH_WORDS = 5
#: Up to this many words, similar texts are at most one edit apart.
SHORT_WORDS = 9
SIMILARITY = 0.8
#: Texts of more words are aligned edit by edit.
LONG_WORDS = 20_000

_random = np.random.default_rng(23)
_FACTORS = _random.integers(0, 1 << 63, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _with_one_left_out(words: np.ndarray) -> np.ndarray:
    """Hashes of a short text and of what is left without each of its words: any text one edit away shares one."""
    rows = [words, *(np.delete(words, i) for i in range(len(words)))]
    return np.unique(mixed(np.array([(r * powers(len(r))).sum(dtype=np.uint64) for r in rows if len(r)])))


def order_sketches(texts: list[str | None]) -> list[np.ndarray]:
    """``SKETCHES`` hashes per whole text, more for short ones; a text without words has none."""
    out = [np.array([], dtype=np.int64)] * len(texts)
    for first, encoded in chunks(texts):
        words, bounds = word_hashes(encoded)
        filled = np.flatnonzero(np.diff(bounds))
        if not len(filled):
            continue
        starts, sizes = bounds[:-1][filled], np.diff(bounds)[filled]
        text = np.repeat(np.arange(len(filled)), sizes)
        # Number the occurrences of each word within its text, in text order.
        order = np.lexsort((words, text))
        fresh = np.append(True, (words[order][1:] != words[order][:-1]) | (text[order][1:] != text[order][:-1]))
        at = np.arange(len(words))
        occurrence = np.empty(len(words), dtype=np.uint64)
        occurrence[order] = at - np.maximum.accumulate(np.where(fresh, at, 0))
        labelled = mixed(words + occurrence * np.uint64(0xA0761D6478BD642F))
        found = np.empty((len(filled), SKETCHES), dtype=np.uint64)
        for i, factor in enumerate(_FACTORS):
            values = labelled * factor
            places = []
            for _ in range(SKETCH_WORDS):
                least = np.minimum.reduceat(values, starts)
                hit = np.flatnonzero(values == np.repeat(least, sizes))
                place = np.empty(len(filled), dtype=np.int64)
                place[text[hit]] = hit
                places.append(place)
                values[hit] = np.iinfo(np.uint64).max
            total = np.full(len(filled), i, dtype=np.uint64)
            for place in np.sort(places, axis=0):
                total = total * np.uint64(3) + labelled[place]
            found[:, i] = mixed(total)
        for row, k, start, size in zip(found, filled, starts, sizes):
            if size <= SHORT_WORDS:
                row = np.concatenate([row, _with_one_left_out(words[start : start + size])])
            out[first + k] = row.view(np.int64)
    return out


class _Words:
    """Hashes of a text's words with prefix sums that compare any two runs of words."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * powers(len(hashes)), dtype=np.uint64)])


def _aligned(a: list[int], b: list[int], most: int) -> int | None:
    """Edits between two lists within a band of ``most`` places, or None if more.

    Bit ``i`` of a number stands for one place of the band in the current
    column, after Hyyroe's bit-parallel alignment along diagonals (2003).  The
    distance is counted along the diagonal that ends in the last corner.
    """
    width = 2 * most + 1
    full = (1 << width) - 1
    shift = len(a) - len(b)
    corner = 1 << (most + shift)
    up, down = (full >> most) << most, 0  # where the value grows or falls by one from the place above
    distance = max(shift, 0)
    block = max(2 * most, 256)
    for first in range(0, len(b), block):
        # Places of the words of ``a`` that the band meets in these columns.
        low = max(first - most, 0)
        places: dict[int, int] = {}
        for at, word in enumerate(a[low : first + block + most]):
            places[word] = places.get(word, 0) | 1 << at
        for column, word in enumerate(b[first : first + block], first):
            equal = places.get(word, 0)
            offset = column - most - low
            equal = (equal >> offset if offset >= 0 else equal << -offset) & full
            same = (((equal & up) + up) ^ up) | equal | down
            right = down | (full & ~(same | up))
            left = same & up
            if not same & corner:
                distance += 1
                if distance > most:
                    return None
            same = (same & full) >> 1
            up, down = left & full | (full & ~(same | right)), same & right
    return distance


def edit_distance(a: np.ndarray, b: np.ndarray, most: int) -> int | None:
    """Word edits between two hashed texts, or None if more than ``most``."""
    if abs(len(a) - len(b)) > most or max((~np.isin(a, b)).sum(), (~np.isin(b, a)).sum()) > most:
        return None
    if max(len(a), len(b)) <= LONG_WORDS:
        return _aligned(a.tolist(), b.tolist(), most)
    return _few_edits(a, b, most)


def _few_edits(a: np.ndarray, b: np.ndarray, most: int) -> int | None:
    """``edit_distance`` of long texts, in time that grows with the edits found and not with the band.

    For each number of edits the furthest aligned place is kept on every
    diagonal of the band that so many edits can reach.
    """
    one, two = _Words(a), _Words(b)
    n, m = len(a), len(b)
    power = powers(max(n, m) + 1)
    top = 1 << max(min(n, m).bit_length() - 1, 0)

    def slide(i: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
        """Follow equal words from a[i] and b[i + diagonal], by doubling steps backwards."""
        step, i = top, i.copy()
        while step:
            j = i + diagonal
            inside = (i + step <= n) & (j + step <= m) & (i >= 0) & (j >= 0)
            x, y = np.where(inside, i, 0), np.where(inside, j, 0)
            reach_x, reach_y = np.where(inside, x + step, 0), np.where(inside, y + step, 0)
            same = (one.sums[reach_x] - one.sums[x]) * power[y] == (two.sums[reach_y] - two.sums[y]) * power[x]
            i += step * (inside & same)
            step >>= 1
        return i

    far = slide(np.array([0]), np.array([0]))
    for edits in range(most + 1):
        if abs(m - n) <= edits and far[m - n + edits] >= n:
            return edits
        # One diagonal more on either side: change a word, drop one of a, or add one of b.
        diagonal = np.arange(-edits - 1, edits + 2)
        changed = np.concatenate([[-2], far, [-2]]) + 1
        dropped = np.concatenate([far, [-2, -2]]) + 1
        added = np.concatenate([[-2, -2], far])
        best = np.maximum(np.maximum(changed, dropped), added)
        best = np.minimum(best, np.minimum(n, m - diagonal))
        far = np.where(best >= np.maximum(0, -diagonal), slide(best, diagonal), -2)
    return None


def similar(a: str, b: str, similarity: float = SIMILARITY) -> bool:
    """Whether at most a share ``1 - similarity`` of the longer text's words is edited."""
    words, bounds = word_hashes([x.lower().encode("utf-8", "surrogatepass") for x in (a, b)])
    one, two = words[: bounds[1]], words[bounds[1] :]
    return edit_distance(one, two, int((1 - similarity) * max(len(one), len(two)) + 1e-9)) is not None


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``text_key, class_id, keeper_key`` of every different text; see ``near_texts.text_classes``.

    Two texts are linked if at most a share ``1 - similarity`` of the longer
    one's words has to be edited.
    """
    # An edit takes at most one word from either text, so neither has more words of its own than there
    # are edits.  The longer text has as many more of them as it is longer.
    return text_classes(
        docs,
        order_sketches,
        lambda a, b: similar(a, b, similarity),
        lambda texts: word_hashes([x.lower().encode("utf-8", "surrogatepass") for x in texts]),
        lambda a, b: 2 * np.floor((1 - similarity) * np.maximum(a, b) + 1e-9) - np.abs(a - b),
    )
