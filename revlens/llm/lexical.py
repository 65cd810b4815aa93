"""Ranked lexical search by dense matrix products.

The terms of the searched items form a compact vocabulary.  Documents become tiles
of impacts, one row per document and one column per term, and the items a matrix of
term weights.  The product of the two scores every document of a tile for every
item.  Impacts and weights are whole numbers, and a tile has so few terms that all
partial sums stay below 2**53; so the products are exact in double precision and
the scores are sums of them in 64-bit integers.  Each task keeps the best documents
of every item, with all ties at the end of the list decided by the document id.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.sources.workspace import checkpointed

TOP_K = 50
#: Bytes of item texts that are searched in one pass over the documents.
PASS_BYTES = 4 << 20
#: Items, and bytes of their texts, whose terms form one matrix; a longer item has its own.
BLOCK_ITEMS = 512
BLOCK_BYTES = 128 << 10
#: Terms of a tile: the greatest impact and weight, times this, stay below 2**53.
TILE_TERMS = 4_096
TILE_DOCS = 1_024
#: Results that a task gathers before it drops all but the best.
GATHERED = 200_000
#: Partial lists of an item that are merged separately at first.
MERGES = 64
_LAST = np.iinfo(np.int64).max

#: Bytes: A-Z in lower case, other ASCII characters but letters and digits a space.
_TERM_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """Terms of a UTF-8 text: runs of ASCII letters and digits and all characters beyond ASCII."""
    return (text or b"").translate(_TERM_BYTES).split()


def term_weight(docs: int, holding: int) -> int:
    """Weight of a term that ``holding`` of ``docs`` documents hold."""
    return math.floor(1000 * math.log((2 * docs + 2) / (2 * holding + 1)))


def impacts(counts: np.ndarray, sizes: np.ndarray, docs: int, total: int) -> np.ndarray:
    """Impact of terms that occur ``counts`` times in documents of ``sizes`` terms, below a million."""
    length = 50 + (50 * sizes * docs) // total
    return (1_000_000_000 * counts) // (1000 * counts + 20 * length)


def _counted(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """``doc_id, size, terms, counts``: the places in ``vocabulary`` of each document's terms; no row without terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {term: i for i, term in enumerate(vocabulary)}
        known = place.keys()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = terms(text.as_py())
                if found:
                    counts = Counter(found)
                    shared = list(known & counts.keys())
                    rows.append((doc_id, len(found), [place[t] for t in shared], [counts[t] for t in shared]))
            columns = list(zip(*rows)) if rows else [()] * 4
            types = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "size", "terms", "counts"]
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(count, "doc_id long, size long, terms array<int>, counts array<int>")


class Best:
    """The ``k`` highest scores of every item; equal scores go to the smaller document id."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, dtype=np.int64)
        self.item = self.doc = self.score = np.array([], dtype=np.int64)
        self.parts: list[tuple[np.ndarray, ...]] = []
        self.gathered = 0

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        """Take in ``scores``, one row per document and one column per item."""
        row, item = np.nonzero(scores >= self.least)
        self.parts.append((item, doc_ids[row], scores[row, item]))
        self.gathered += len(item)
        if self.gathered > GATHERED:
            self.settle()

    def settle(self) -> None:
        """Drop all but the best; a later document needs at least an item's last score."""
        item, doc, score = (np.concatenate(x) for x in zip((self.item, self.doc, self.score), *self.parts))
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        starts = np.searchsorted(item, item)
        rank = np.arange(len(item)) - starts
        last = rank == self.k - 1
        self.least[item[last]] = score[last]
        kept = rank < self.k
        self.item, self.doc, self.score = item[kept], doc[kept], score[kept]
        self.parts, self.gathered = [], 0


Item = tuple[int | None, bytes | None]


def _blocks(items: list[Item]) -> Iterator[list[Item]]:
    """The items in blocks whose matrix of terms and items fits a task."""
    block: list[Item] = []
    size = 0
    for item in items:
        if block and (len(block) == BLOCK_ITEMS or size + len(item[1]) > BLOCK_BYTES):
            yield block
            block, size = [], 0
        block.append(item)
        size += len(item[1])
    if block:
        yield block


def _searched(counted: DataFrame, place: dict[bytes, int], holding: np.ndarray, docs: int, total: int, items: list[Item], k: int) -> DataFrame:
    """``item, item_id, doc_id, score``: the best documents of a block of items in every task."""
    wanted = [sorted({place[t] for t in terms(text)}) for _, text in items]
    # Terms by how many documents hold them, so that tiles of rare ones are mostly empty.
    own = np.array(sorted(set().union(*wanted), key=lambda t: (-holding[t], t)), dtype=np.int64)
    column = np.full(len(place) + 1, -1, dtype=np.int64)
    column[own] = np.arange(len(own))
    at_item = np.repeat(np.arange(len(items)), [len(x) for x in wanted])
    at_column = column[np.array([t for x in wanted for t in x], dtype=np.int64)]
    weights = np.array([term_weight(docs, holding[t]) for t in own.tolist()], dtype=np.float64)
    item_ids = [item_id for item_id, _ in items]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = np.zeros((len(own), len(items)))
        matrix[at_column, at_item] = weights[at_column]
        best = Best(len(items), k)
        for batch in batches:
            for first in range(0, batch.num_rows, TILE_DOCS):
                rows = batch.slice(first, TILE_DOCS)
                doc = np.repeat(np.arange(rows.num_rows), rows.column(2).value_lengths().to_numpy())
                at = column[rows.column(2).flatten().to_numpy()]
                counts, sizes = rows.column(3).flatten().to_numpy().astype(np.int64), rows.column(1).to_numpy()
                impact = impacts(counts, sizes[doc], docs, total).astype(np.float64)
                scores = np.zeros((rows.num_rows, len(items)), dtype=np.int64)
                for tile in np.unique(at[at >= 0] // TILE_TERMS).tolist():
                    here = (at >= 0) & (at // TILE_TERMS == tile)
                    used, spot = np.unique(at[here], return_inverse=True)
                    dense = np.zeros((rows.num_rows, len(used)))
                    dense[doc[here], spot] = impact[here]
                    scores += (dense @ matrix[used]).astype(np.int64)
                best.add(scores, rows.column(0).fill_null(_LAST).to_numpy())
        best.settle()
        found = [pa.array(best.item), pa.array([item_ids[i] for i in best.item.tolist()], pa.int64())]
        found += [pa.array(best.doc, mask=best.doc == _LAST), pa.array(best.score)]
        yield pa.RecordBatch.from_arrays(found, names=["item", "item_id", "doc_id", "score"])

    return counted.mapInArrow(search, "item long, item_id long, doc_id long, score long")


def _best(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_documents(docs: DataFrame, items: DataFrame, k: int = TOP_K) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` highest-scoring documents of every item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` have ``item_id`` and ``text``;
    other columns are not read.  Only scores above 0 count.  Every row is a
    document or an item of its own, also one that repeats an id; documents
    without an id lose ties.  Null and empty texts have no terms, so they
    neither find nor are found.
    """
    asked = items.where(F.octet_length("text") > 0).select(
        F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text")
    )
    size = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = -(-size // PASS_BYTES)
    found = docs.sparkSession.createDataFrame([], "item long, item_id long, doc_id long, score long, part int")
    for turn in range(passes):
        some = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == turn)
        chosen = [tuple(row) for row in some.orderBy("item_id", "text").collect()]  # about PASS_BYTES
        vocabulary = sorted({t for _, text in chosen for t in terms(text)})
        counted = checkpointed(_counted(docs, vocabulary))
        n, total = counted.agg(F.count(F.lit(1)), F.sum("size")).first()
        if not n:
            break
        holding = np.zeros(len(vocabulary), dtype=np.int64)
        # At most one row for each term of these items.
        for term, holders in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = holders
        place = {term: i for i, term in enumerate(vocabulary)}
        for number, block in enumerate(_blocks(chosen)):
            best = _searched(counted, place, holding, n, total, block, k)
            first = (turn << 48) + number * BLOCK_ITEMS
            found = found.union(best.withColumns({"item": F.col("item") + first, "part": F.spark_partition_id() % MERGES}))
    # An item's lists from all tasks are merged in parts, so no task gets them all.
    merged = _best(found, ["item", "part"], k).drop("rank")
    return _best(merged, ["item"], k).select("item_id", "rank", "doc_id", "score")
