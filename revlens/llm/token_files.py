"""Token ids of a corpus as Parquet files that can be read in part.

Documents are written in ascending id order, one file for each range of ids.  A row
holds a document's ids as a list, with their number and the number of ids before
them in the file.  The ids are dictionary encoded, two bytes each or less before
compression; the columns about them are delta encoded.  Small pages with an index
and row groups of a set size let a reader fetch the columns about the tokens
alone, or the tokens of a few documents or of a stretch of the whole sequence.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.bpe import WORD_PATTERN, byte_symbols, default_vocabulary
from revlens.operators.joins import lookup_join

#: Follows the ids of every document.
END_ID = 0
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
#: Rows of a page at most, so that one document's columns lie in few bytes.
PAGE_ROWS = 2_000
#: Pieces that an encoder remembers; when full it starts afresh.
REMEMBERED_PIECES = 400_000
#: Bytes of text that are encoded together.
CHUNK_BYTES = 4 << 20

WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(ROW_GROUP_BYTES),
    "parquet.page.size": str(PAGE_BYTES),
    "parquet.page.row.count.limit": str(PAGE_ROWS),
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true",
}


def load_encoding(vocabulary: str) -> tiktoken.Encoding:
    """The byte-level BPE of a vocabulary file whose ids follow the order of its merges."""
    with open(vocabulary, encoding="utf-8") as file:
        spec = json.load(file)
    ids = spec["model"]["vocab"]
    merged = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
    if any(a >= b for a, b in zip(merged, merged[1:])):
        raise ValueError(f"the ids of {vocabulary} do not follow the order of its merges")
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    as_byte = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
    ranks = {bytes(as_byte[c] for c in entry): i for entry, i in ids.items() if entry not in special}
    return tiktoken.Encoding(os.path.basename(vocabulary), pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)


class PieceEncoder:
    """Encodes whole texts by the pieces between their spaces, which mostly recur.

    No token reaches from one piece into the next, unless a piece is empty or
    begins with white space; texts with such pieces are encoded as a whole.
    """

    def __init__(self, encoding: tiktoken.Encoding):
        self.encoding = encoding
        self.spaced = np.zeros(encoding.n_vocab, dtype=bool)
        self.spaced[[encoding.encode_single_token(t) for t in encoding.token_byte_values() if t[:1] == b" "]] = True
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.flat = np.array([], dtype=np.int32)
        self.bounds = np.zeros(1, dtype=np.int64)
        self.loose = np.array([], dtype=bool)

    def whole(self, text: str) -> list[int]:
        return self.encoding.encode(text, allowed_special="all")

    def _learn(self, pieces: list[str]) -> None:
        # A piece that begins a text has no space before it; its key has one instead.
        first = [p for p in pieces if p[:1] == " "]
        loose = [p for p in pieces if not p or (p[0] != " " and p[0].isspace())]
        others = list(set(pieces).difference(first, loose))
        found = [np.array(self.whole(p[1:]), dtype=np.int32) for p in first]
        # All others are encoded in one text; only the first id of a piece begins with a space.
        joined = self.encoding.encode_to_numpy("".join([" " + p for p in others]), allowed_special="all").astype(np.int32)
        starts = np.flatnonzero(self.spaced[joined])
        sizes = np.concatenate([[len(x) for x in found], np.zeros(len(loose)), np.diff(np.append(starts, len(joined)))])
        self.index.update(zip(chain(first, loose, others), range(len(self.index), len(self.index) + len(pieces))))
        self.flat = np.concatenate([self.flat, *found, joined])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes.astype(np.int64))])
        new = np.arange(len(pieces))
        self.loose = np.concatenate([self.loose, (new >= len(first)) & (new < len(first) + len(loose))])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, where each text's begin; one more entry marks the end)."""
        if len(self.index) > REMEMBERED_PIECES:
            self.forget()
        cut = [text.split(" ") for text in texts]
        for pieces in cut:
            pieces[0] = " " + pieces[0]
        index = self.index
        new = set().union(*cut) - index.keys()
        if new:
            self._learn(list(new))
        counts = np.fromiter(map(len, cut), dtype=np.int64, count=len(cut))
        at = np.fromiter(map(index.__getitem__, chain.from_iterable(cut)), dtype=np.int64, count=counts.sum())
        text_starts = np.cumsum(counts) - counts
        lengths = self.bounds[at + 1] - self.bounds[at]
        ends = np.cumsum(lengths)
        flat = self.flat[np.repeat(self.bounds[at] - ends + lengths, lengths) + np.arange(lengths.sum())]
        bounds = np.concatenate([[0], ends[text_starts + counts - 1]]) if len(cut) else np.zeros(1, dtype=np.int64)
        again = np.flatnonzero(np.logical_or.reduceat(self.loose[at], text_starts)) if len(cut) else []
        if len(again):
            parts = [flat[i:j] for i, j in zip(bounds[:-1], bounds[1:])]
            for i in again:
                parts[i] = np.array(self.whole(texts[i]), dtype=np.int32)
            flat, bounds = np.concatenate(parts), np.cumsum([0, *map(len, parts)])
        return flat, bounds


def _chunks(texts: list[str]) -> Iterator[slice]:
    """Slices of about ``CHUNK_BYTES`` characters."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= CHUNK_BYTES or i == len(texts) - 1:
            yield slice(first, i + 1)
            first, size = i + 1, 0


_encodings: dict[str, tiktoken.Encoding] = {}


def write_tokens(docs: DataFrame, path: str, vocabulary: str | None = None, end_id: int = END_ID) -> None:
    """Write the token ids of every whole text of ``docs`` (``doc_id``, ``text``) to the new folder ``path``.

    Each document's ids are followed by ``end_id``; a null or empty text has no
    others.  Documents without an id come first, those that share one are
    ordered by a hash of their text.  Other columns are not read.  File sizes
    follow ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.
    """
    vocabulary = vocabulary or default_vocabulary()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabulary not in _encodings:
            _encodings[vocabulary] = load_encoding(vocabulary)
        encoder = PieceEncoder(_encodings[vocabulary])
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            doc_ids, texts = batch.column(0), batch.column(1).to_pylist()
            for rows in _chunks(texts):
                ids, bounds = encoder.encode(texts[rows])
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                sizes = np.diff(bounds)
                yield pa.RecordBatch.from_arrays(
                    [
                        doc_ids[rows],
                        pa.array(np.full(len(sizes), part, dtype=np.int32)),
                        pa.array(before + bounds[:-1]),
                        pa.array(sizes),
                        pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids)),
                    ],
                    names=["doc_id", "part", "before", "n_tokens", "ids"],
                )
                before += int(bounds[-1])

    order = ["doc_id", "text_hash", "row"]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    # The row number keeps many copies of one document from meeting in one range.
    keyed = rows.withColumns({"text_hash": F.xxhash64("text"), "row": F.monotonically_increasing_id()})
    ranges = keyed.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    tokens = ranges.mapInArrow(encoded, "doc_id long, part int, before long, n_tokens long, ids array<int>")
    tokens.write.options(**WRITE_OPTIONS).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document written to ``path``.

    ``start`` counts the ids of all documents before it.  Spark reads only the
    columns that are used, and with a condition on ``doc_id`` only pages that can match.
    """
    tokens = spark.read.parquet(path)
    sizes = tokens.groupBy("part").agg(F.sum("n_tokens").alias("size"))  # one row per file
    starts = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("part_start"))
    return lookup_join(tokens, starts, "part").select(
        "doc_id", (F.col("part_start") + F.col("before")).alias("start"), "n_tokens", "ids"
    )


def tokens_between(spark: SparkSession, path: str, first: int, stop: int) -> DataFrame:
    """``doc_id, start, ids``: the ids from place ``first`` up to ``stop`` of the whole sequence, by document."""
    rows = read_tokens(spark, path).where((F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > first))
    skipped = F.greatest(F.lit(first) - F.col("start"), F.lit(0))
    taken = F.least(F.lit(stop) - F.col("start"), F.col("n_tokens")) - skipped
    return rows.select(
        "doc_id", (F.col("start") + skipped).alias("start"), F.slice("ids", (skipped + 1).cast("int"), taken.cast("int")).alias("ids")
    )


def ids_crc32(ids: Column) -> Column:
    """CRC-32 of a list of ids as little-endian unsigned 32-bit integers."""

    @F.pandas_udf("long")
    def crc32(lists: pd.Series) -> pd.Series:
        return pd.Series([zlib.crc32(np.asarray(x).astype("<u4").tobytes()) for x in lists], dtype="int64")

    return crc32(ids)
