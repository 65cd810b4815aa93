"""MinHash fingerprints of texts and the joins built on them.

Each of ``HASHES`` universal hash functions permutes the five-word shingles of a
text, and the fingerprint keeps the least value under each.  The share of equal
values in two fingerprints estimates the Jaccard similarity of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.near_texts import text_classes
from revlens.llm.words import SHINGLE_WORDS, chunks, mixed, shingle_hashes, word_hashes

HASHES = 128
#: Values of a fingerprint in one band: two texts of similarity s share a given band with odds s**4.
BAND_VALUES = 4
SIMILARITY = 0.8
#: Documents dealt together when each is joined to the next, and most such groups.
GROUP_ROWS = 2_000
MAX_GROUPS = 100_000
#: Ids looked at for each bound between such groups.
IDS_PER_BOUND = 8

_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(0, 1 << 63, HASHES, dtype=np.uint64)


def fingerprints(texts: list[str | None]) -> np.ndarray:
    """One row of ``HASHES`` 16-bit values per whole text; empty texts share the highest values."""
    out = np.full((len(texts), HASHES), 0xFFFF, dtype=">u2")
    for first, encoded in chunks(texts):
        shingles, bounds = shingle_hashes(*word_hashes(encoded), SHINGLE_WORDS)
        filled = np.flatnonzero(np.diff(bounds))
        if not len(filled):
            continue
        starts = bounds[:-1][filled]
        for i, (factor, offset) in enumerate(zip(_FACTORS, _OFFSETS)):
            # The least value is found on all 64 bits; 16 of them from the middle are kept.
            least = np.minimum.reduceat(shingles * factor + offset, starts)
            out[first + filled, i] = (least >> np.uint64(24)) & np.uint64(0xFFFF)
    return out


def _unpacked(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=">u2").reshape(-1, HASHES)


def fingerprinted(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``fingerprint``, the binary MinHash fingerprint of each whole text."""

    @F.pandas_udf("binary")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([row.tobytes() for row in fingerprints(batch.tolist())], dtype=object)

    return docs.withColumn("fingerprint", fingerprint(F.col(text)))


def bands(texts: list[str]) -> list[np.ndarray]:
    """The bands of each text's fingerprint, one 64-bit number each; a text without words has none."""
    values = fingerprints(texts)
    rows = np.ascontiguousarray(values).view(">u8").astype(np.uint64)
    rows = mixed(rows + np.arange(rows.shape[1], dtype=np.uint64) * np.uint64(0xA0761D6478BD642F)).view(np.int64)
    return [row if text.strip() else row[:0] for text, row in zip(texts, rows)]


def jaccard(a: str, b: str) -> float:
    """Exact similarity of two texts' shingle sets; 1 if both have none."""
    shingles, bounds = shingle_hashes(*word_hashes([x.lower().encode("utf-8", "surrogatepass") for x in (a, b)]))
    one, two = np.unique(shingles[: bounds[1]]), np.unique(shingles[bounds[1] :])
    both = len(np.intersect1d(one, two, assume_unique=True))
    return both / (len(one) + len(two) - both) if len(one) + len(two) else 1.0


def _distinct_shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(different shingles of each text, where each text's begin)."""
    encoded = [x.lower().encode("utf-8", "surrogatepass") for x in texts]
    shingles, bounds = shingle_hashes(*word_hashes(encoded))
    sets = [np.unique(shingles[i:j]) for i, j in zip(bounds[:-1], bounds[1:])]
    return np.concatenate([shingles[:0], *sets]), np.cumsum([0, *map(len, sets)])


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``text_key, class_id, keeper_key`` of every different text; see ``near_texts.text_classes``.

    Texts that share a band are compared, and linked from ``similarity`` on.
    """
    most = (1 - similarity) / (1 + similarity)
    return text_classes(
        docs,
        bands,
        lambda a, b: jaccard(a, b) >= similarity,
        _distinct_shingles,
        lambda a, b: most * (a + b) + 1e-6,
    )


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>`` from the document that follows by ``doc_id``.

    Documents without an id come first, equal ids are ordered by text, and the
    last document is followed by the first.  Ids are cut into ranges of about
    ``GROUP_ROWS`` documents, with bounds taken from ids drawn by their hash, so
    that it does not matter how the ids are spread; the first document of each range is also sent to
    the range before it, so every row crosses the network about once.
    """
    n = docs.count()
    groups = min(max(n // GROUP_ROWS, 1), MAX_GROUPS)
    every = max(n // (groups * IDS_PER_BOUND), 1)
    drawn = docs.select(F.col("doc_id").cast("long")).where(F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(every)) == 0)
    ids = np.sort(drawn.dropna().distinct().toPandas()["doc_id"].to_numpy(dtype=np.int64))
    bounds = ids[IDS_PER_BOUND::IDS_PER_BOUND]

    @F.pandas_udf("long")
    def range_of(doc_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, doc_id.to_numpy(), side="right"))

    group = range_of(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))))
    order = Window.orderBy("group")
    firsts = (
        docs.select("doc_id", group.alias("group"))
        .groupBy("group")
        .agg(F.when(F.count("doc_id") == F.count(F.lit(1)), F.min("doc_id")).alias("first_id"))
        # One row per range, of which there are at most MAX_GROUPS.
        .select("group", "first_id", F.lag("group").over(order).alias("before"), F.max("group").over(Window.partitionBy()).alias("last"))
        .select("group", "first_id", F.coalesce("before", "last").alias("before"))
    )
    guest = F.when(F.col("doc_id").eqNullSafe(F.col("first_id")), F.struct(F.col("before").alias("group"), F.lit(True).alias("guest")))
    dealt = (
        docs.withColumn("group", group)
        .join(F.broadcast(firsts), "group")
        .withColumn("place", F.explode(F.array_compact(F.array(F.struct("group", F.lit(False).alias("guest")), guest))))
        .select(*docs.columns, "place")
    )
    by_id = Window.partitionBy("place.group").orderBy("place.guest", F.asc_nulls_first("doc_id"), "text")
    following = [F.lead(c).over(by_id).alias(f"next_{c}") for c in columns]
    return dealt.select("*", *following).where(~F.col("place.guest")).drop("place")


def edited_likeness(docs: DataFrame) -> DataFrame:
    """How fingerprints respond to an edit: one row per document.

    The edited text has its last quarter replaced by the beginning of the next
    document.  ``near_edited`` and ``near_next`` compare the document's
    fingerprint with those of the edited text and of the next document.
    """
    rows = with_next(
        fingerprinted(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))), ["text", "fingerprint"]
    )
    n_chars = F.char_length("text")
    quarter = F.floor(n_chars / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - quarter), F.substring("next_text", F.lit(1), quarter))

    @F.pandas_udf("fingerprint binary, near_edited double, near_next double")
    def compare(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for own, following, changed in batches:
            new = fingerprints(changed.tolist())
            mine = _unpacked(own)
            yield pd.DataFrame(
                {
                    "fingerprint": [row.tobytes() for row in new],
                    "near_edited": (mine == new).mean(axis=1),
                    "near_next": (mine == _unpacked(following)).mean(axis=1),
                }
            )

    return (
        rows.select("doc_id", "fingerprint", "next_fingerprint", n_chars.cast("long").alias("n_chars"), edited.alias("edited"))
        .withColumn("to", compare("fingerprint", "next_fingerprint", "edited"))
        .select(
            "doc_id",
            "n_chars",
            F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
            F.lower(F.hex("fingerprint")).alias("fingerprint"),
            F.lower(F.hex("to.fingerprint")).alias("edited_fingerprint"),
            "to.near_edited",
            "to.near_next",
        )
    )
