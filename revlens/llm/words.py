"""Vectorised 64-bit hashes of the words and word shingles of many texts.

A word is a run of characters above the ASCII space, lower-cased.  All texts of
a chunk are hashed together: a prefix sum of ``byte * BASE**position`` (modulo
2**64) gives the hash of any span as a difference, shifted back to position
zero by the inverse power.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5
#: Texts hashed together; the arrays made on the way take some fifty times as much.
CHUNK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> np.ndarray:
    """``BASE ** 0 .. BASE ** (n - 1)`` modulo 2**64."""
    return _power_table("up", _BASE, n)


def _inverse_powers(n: int) -> np.ndarray:
    return _power_table("down", pow(_BASE, -1, 1 << 64), n)


def _power_table(name: str, base: int, n: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[name] = np.multiply.accumulate(steps)
    return table[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def chunks(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """(index of the first text, encoded texts) in runs of about ``CHUNK_BYTES``."""
    first, part, size = 0, [], 0
    for i, text in enumerate(texts):
        data = (text or "").lower().encode("utf-8", "surrogatepass")
        if part and size + len(data) > CHUNK_BYTES:
            yield first, part
            first, part, size = i, [], 0
        part.append(data)
        size += len(data) + 1
    if part:
        yield first, part


def word_hashes(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, where each text's words begin; one more entry marks the end)."""
    data = np.frombuffer(b" ".join(encoded) + b" ", dtype=np.uint8)
    text_starts = np.cumsum([0] + [len(x) + 1 for x in encoded])
    inside = np.concatenate([[False], data > 32])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate([[np.uint64(0)], np.cumsum(data * powers(len(data)), dtype=np.uint64)])
    hashes = mixed((sums[ends] - sums[starts]) * _inverse_powers(len(data))[starts])
    return hashes, np.searchsorted(starts, text_starts)


def shingle_hashes(
    words: np.ndarray, bounds: np.ndarray, size: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every run of ``size`` words, where each text's runs begin).

    A text of fewer words has one shingle of them all; an empty text has none.
    """
    counts = np.diff(bounds)
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(per_text)])
    first = np.repeat(bounds[:-1] - out_bounds[:-1], per_text) + np.arange(out_bounds[-1])
    stop = np.repeat(bounds[1:], per_text)
    total = np.zeros(len(first), dtype=np.uint64)
    factor = np.uint64(1)
    with np.errstate(over="ignore"):
        for j in range(size):
            at = first + j
            there = at < stop
            total += np.where(there, words[np.minimum(at, len(words) - 1)], 0) * factor if len(words) else 0
            factor *= _SHINGLE_BASE
    return mixed(total), out_bounds
