"""Mixing sources to target weights by proportionate-fair scheduling.

The documents of each source are cut into blocks.  With its target share w of
all slots, the i-th block of a source (from 0) is released at slot floor(i / w)
and due by slot ceil((i + 1) / w); taking the released block with the earliest
deadline at every slot keeps each source within one block of its share at any
point of the mix, however long it is.  The schedule holds eight bytes a block.

A source that runs out leaves its slots to the others in proportion to their
weights.  Every document appears exactly once.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_DOCS = 8
#: Shares are whole multiples of this fraction, too fine to add up to a block.
RESOLUTION = 1 << 60
#: Sources are named by whoever collects them; more than this is a mistake in the column.
MAX_SOURCES = 1_000
#: Documents numbered together, on average.
PIECE_DOCS = 5_000


def schedule(blocks: list[int], weights: list[float]) -> list[np.ndarray]:
    """By source, the slots of its blocks in order: earliest deadline first, until all are placed."""
    left, start = list(blocks), 0
    slots = [array("q") for _ in blocks]
    while live := [s for s, n in enumerate(left) if n]:
        if len(live) == 1:
            slots[live[0]].extend(range(start, start + left[live[0]]))
            break
        # If only sources of weight zero are left, they share equally.
        given = [weights[s] for s in live] if any(weights[s] for s in live) else [1.0] * len(live)
        shares = {s: max(round(w / sum(given) * RESOLUTION), 1) for s, w in zip(live, given) if w}
        total = sum(shares.values())
        waiting = [(0, s, 0) for s in shares]  # release, source, block
        ready: list[tuple[int, int, int]] = []  # deadline, source, block
        slot, ended = 0, False
        while not ended:
            while waiting and waiting[0][0] <= slot:
                _, s, i = heapq.heappop(waiting)
                heapq.heappush(ready, (-(-(i + 1) * total // shares[s]), s, i))
            _, s, i = heapq.heappop(ready)
            slots[s].append(start + slot)
            left[s] -= 1
            ended = not left[s]
            heapq.heappush(waiting, ((i + 1) * total // shares[s], s, i + 1))
            slot += 1
        start += slot
    return [np.array(own, dtype=np.int64) for own in slots]


def mixed(docs: DataFrame, weights: Mapping[str, float] | None = None, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """``docs`` in mixed order with ``mix_slot`` and ``mix_place``, the place within the slot's block.

    ``weights`` gives the target share of each source in relative terms; a
    source it does not name comes after all others have run out.  By default a
    source weighs the square root of its number of documents, which tempers
    large ones.  Documents without a source count as those of source "".  Each
    source's documents are taken in an order drawn from their ids, equal ones by
    text.  The result is written in order of the slots: every partition holds a
    stretch of the mix, sorted.
    """
    spark = docs.sparkSession
    source = F.coalesce("source", F.lit(""))
    counts = docs.groupBy(source.alias("name")).count().orderBy("name").limit(MAX_SOURCES + 1).collect()
    if len(counts) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    codes = {row["name"]: i for i, row in enumerate(counts)}
    share = [row["count"] ** 0.5 if weights is None else weights.get(row["name"], 0.0) for row in counts]
    blocks = [-(-row["count"] // block_docs) for row in counts]
    slots = schedule(blocks, share)

    # Number each source's documents: within pieces of the hash range, then across pieces.
    bits = (sum(row["count"] for row in counts) // PIECE_DOCS).bit_length()
    draw = F.xxhash64(F.lit(11), "doc_id")
    piece = F.shiftrightunsigned(F.shiftrightunsigned(draw, 1), 63 - bits)
    drawn = docs.select("*", source.alias("mix_source"), piece.alias("mix_piece"), draw.alias("mix_draw"))
    before = Window.partitionBy("mix_source").orderBy("mix_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        drawn.groupBy("mix_source", "mix_piece")
        .count()
        .select("mix_source", "mix_piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("mix_before"))
    )
    within = Window.partitionBy("mix_source", "mix_piece").orderBy("mix_draw", "doc_id", "text")

    all_slots = spark.sparkContext.broadcast(np.concatenate([np.empty(0, dtype=np.int64), *slots]))

    @F.pandas_udf("long")
    def slot_of(source: pd.Series, block: pd.Series) -> pd.Series:
        starts = np.cumsum([0, *blocks])
        return pd.Series(all_slots.value[starts[source.map(codes).to_numpy(dtype=np.int64)] + block.to_numpy()])

    numbered = (
        drawn.withColumn("mix_number", F.row_number().over(within) - 1)
        .join(offsets, ["mix_source", "mix_piece"])
        .withColumn("mix_number", F.col("mix_number") + F.col("mix_before"))
    )
    placed = numbered.withColumn(
        "mix_slot", slot_of("mix_source", F.floor(F.col("mix_number") / block_docs))
    ).withColumn("mix_place", (F.col("mix_number") % block_docs).cast("int"))
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    stretch = F.floor(F.col("mix_slot") * parts / max(sum(blocks), 1)).cast("int")
    return (
        placed.repartitionById(parts, stretch)
        .sortWithinPartitions("mix_slot", "mix_place")
        .select(*docs.columns, "mix_slot", "mix_place")
    )
