"""Exact nearest vectors by inner product with block-at-a-time pruning.

Vectors are cut into blocks that keep the greatest and least value of every
dimension.  For a query, the greatest product that each dimension allows, summed,
bounds every score in a block.  Blocks are scored from their rows in the order of
these bounds, until the next bound cannot change the ``k`` best.

The vectors lie in groups and the queries in sets, both of bounded size, and each
pair of a group and a set is one unit of work, so no task holds them all.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.sources.workspace import checkpointed

BLOCK_ROWS = 128
GROUP_ROWS = 8_192
SET_QUERIES = 1_024
SCALE = 256
#: Products and sums below this are exact in double precision.
_EXACT = float(1 << 53)
#: Marks an empty place; as an id it sorts after all others.
MISSING = np.iinfo(np.int64).max
_WORST = -MISSING


def _similar_together(vectors: np.ndarray) -> np.ndarray:
    """An order in which similar vectors are mostly neighbours: by the signs of fixed projections."""
    planes = np.random.default_rng(5).normal(size=(vectors.shape[1], 12))
    signs = (vectors - vectors.mean(axis=0)) @ planes > 0
    return np.lexsort(signs.T)


class Blocks:
    """Vectors of one dimension in blocks with the range of every dimension."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, vectors: np.ndarray):
        order = _similar_together(vectors.astype(np.float64))
        self.ids, self.rows = ids[order], rows[order]
        reach = float(np.abs(vectors.astype(np.float64)).max(initial=0))
        # Whole numbers in doubles multiply fast and exactly; larger ones stay 64-bit integers.
        self.kind = np.float64 if reach**2 * vectors.shape[1] < _EXACT else np.int64
        self.vectors = vectors[order].astype(self.kind)
        self.starts = np.arange(0, len(ids), BLOCK_ROWS)
        self.high = np.maximum.reduceat(self.vectors, self.starts).astype(np.float64)
        self.low = np.minimum.reduceat(self.vectors, self.starts).astype(np.float64)
        self.least_id = np.minimum.reduceat(self.ids, self.starts)

    def best(self, queries: np.ndarray, query_rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores), one row per query, best first; empty places hold ``MISSING`` and the least score."""
        scores = np.full((len(queries), k), _WORST, dtype=np.int64)
        ids = np.full((len(queries), k), MISSING, dtype=np.int64)
        exact = self.kind is np.float64 and np.abs(queries.astype(np.float64)).max(initial=0) ** 2 * queries.shape[1] < _EXACT
        queries = queries.astype(np.float64 if exact else np.int64)
        up, down = np.maximum(queries, 0).astype(np.float64), np.minimum(queries, 0).astype(np.float64)
        bounds = up @ self.high.T + down @ self.low.T
        if not exact:  # rounded bounds prove nothing
            bounds[:] = np.inf
        order = np.argsort(-bounds, axis=1, kind="stable")
        live = np.arange(len(queries))
        for turn in range(len(self.starts)):
            block = order[live, turn]
            bound, last, last_id = bounds[live, block], scores[live, -1], ids[live, -1]
            live = live[(last_id == MISSING) | (bound >= last)]  # later blocks have lower bounds
            if not len(live):
                break
            block = order[live, turn]
            # On a tie only a smaller id can enter.
            useful = (ids[live, -1] == MISSING) | (bounds[live, block] > scores[live, -1]) | (self.least_id[block] < ids[live, -1])
            asked, block = live[useful], block[useful]
            by_block = np.argsort(block, kind="stable")
            for some in np.split(by_block, np.flatnonzero(np.diff(block[by_block])) + 1):
                if len(some):
                    self._score(block[some[0]], asked[some], queries, query_rows, ids, scores)
        return ids, scores

    def _score(self, block, asked, queries, query_rows, ids, scores) -> None:
        rows = slice(self.starts[block], self.starts[block] + BLOCK_ROWS)
        found = (queries[asked] @ self.vectors[rows].astype(queries.dtype).T).astype(np.int64)
        here = np.broadcast_to(self.ids[rows], found.shape)
        own = query_rows[asked][:, None] == self.rows[rows]
        found = np.concatenate([scores[asked], np.where(own, _WORST, found)], axis=1)
        here = np.concatenate([ids[asked], np.where(own, MISSING, here)], axis=1)
        k = scores.shape[1]
        best = np.lexsort((here, -found))[:, :k]
        ids[asked] = np.take_along_axis(here, best, axis=1)
        scores[asked] = np.take_along_axis(found, best, axis=1)


def whole_numbers(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, vector`` with each component x as floor(scale * x), computed on doubles.

    Vectors that are null, empty or hold null, infinite or NaN components are left out.
    """
    x = F.col("embedding").cast("array<double>")
    usable = x.isNotNull() & (F.size(x) > 0) & F.forall(
        x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    )
    return vectors.where(usable).select("vec_id", F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))


def top_scores(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of every query row.

    ``vectors`` has ``vec_id`` and ``vector`` (integers).  Every row but the
    query's own is a candidate, also one that repeats its id; ties go to the
    smaller id.  Rows without an id and vectors of another length than the
    query's take no part in its result.
    """
    rows = vectors.where(F.col("vec_id").isNotNull()).withColumn("row", F.monotonically_increasing_id())
    kept = checkpointed(rows.withColumn("query", F.coalesce(is_query, F.lit(False))))
    n, asked = kept.agg(F.count(F.lit(1)), F.count_if("query")).first()
    groups, sets = max(-(-n // GROUP_ROWS), 1), max(-(-asked // SET_QUERIES), 1)
    size = F.size("vector").alias("size")
    spread = F.xxhash64("row")
    candidates = kept.select("vec_id", "vector", "row", size, F.pmod(spread, F.lit(groups)).alias("group")).withColumn(
        "set", F.explode(F.sequence(F.lit(0), F.lit(sets - 1)))
    )
    queries = (
        kept.where("query")
        .select("vec_id", "vector", "row", size, F.pmod(spread, F.lit(sets)).cast("int").alias("set"))
        .withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    )

    def search(asking: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": [], "query_row": [], "vec_id": [], "score": []}, dtype="int64")
        if asking.empty or there.empty:
            return empty
        blocks = Blocks(there["vec_id"].to_numpy(), there["row"].to_numpy(), np.stack(there["vector"]))
        own = asking["row"].to_numpy()
        ids, scores = blocks.best(np.stack(asking["vector"]), own, k)
        flat = {"query_id": np.repeat(asking["vec_id"], k), "query_row": np.repeat(own, k), "vec_id": ids.ravel(), "score": scores.ravel()}
        out = pd.DataFrame({name: np.asarray(v) for name, v in flat.items()})
        return out[out["vec_id"] != MISSING]

    keys = ["group", "set", "size"]
    found = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(
        search, "query_id long, query_row long, vec_id long, score long"
    )
    best = Window.partitionBy("query_id", "query_row").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
