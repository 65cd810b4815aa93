"""Pairs of overlapping intervals without comparing all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.sources.workspace import checkpointed

#: Lengths below ``2 ** SHORTEST_BITS`` share one grid.
SHORTEST_BITS = 36


def overlapping(intervals: DataFrame, key: str) -> DataFrame:
    """``earlier, later``: every two intervals of different keys with a moment in common, each pair once.

    ``intervals`` has ``key`` and whole numbers ``start`` and ``end``, both
    included.  Of two such intervals one holds the start of the other.  Each
    interval lies on a grid whose cells are as long as itself or up to twice
    that, so it takes up two cells at most however long it lasts, and each
    start looks up one cell of every grid in use.
    """
    sized = checkpointed(
        intervals.select(
            F.struct(key, "start", "end").alias("interval"),
            F.greatest(F.length(F.bin(F.col("end") - F.col("start"))), F.lit(SHORTEST_BITS)).alias("bits"),
        )
    )
    grids = [row["bits"] for row in sized.select("bits").distinct().collect()]  # at most 64

    cells = F.sequence(F.expr("shiftright(interval.start, bits)"), F.expr("shiftright(interval.end, bits)"))
    lying = sized.select(F.col("interval").alias("earlier"), "bits", F.explode(cells).alias("cell"))
    places = F.array(*(F.struct(F.lit(b).alias("bits"), F.expr(f"shiftright(interval.start, {b})").alias("cell")) for b in grids or [0]))
    starting = sized.select(F.col("interval").alias("later"), F.explode(places).alias("at")).select("later", "at.*")
    earlier, later = F.struct("earlier.start", f"earlier.{key}"), F.struct("later.start", f"later.{key}")
    holds = (earlier < later) & (F.col("later.start") <= F.col("earlier.end")) & (F.col(f"earlier.{key}") != F.col(f"later.{key}"))
    return lying.join(starting, (lying["bits"] == starting["bits"]) & (lying["cell"] == starting["cell"]) & holds).select("earlier", "later")
