"""Nearest points of the same group on a sphere, by a grid that is searched in growing rings.

Positions become points in space, so the grid of cubes has no seam at 180 degrees
and no narrow cells at the poles.  A place first looks into the cells around it at
the coarsest level where its group is still spread thinly.  If it does not find
enough there within the width of a cell, it looks again with cells four times as
wide.  Places that still search are far from others of their group, so few of them
ever meet the same crowded cell, and no step compares all places of a group.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.joins import lookup_join
from revlens.sources.workspace import checkpointed

EARTH_KM = 6371.0088
#: Cell widths are ``2 / 4**level`` of the radius: level 0 spans the sphere, the last one about three metres.
LEVELS = 12
#: A group starts at the coarsest level with at most so many places in every cell.
CELL_PLACES = 64
PLACE = ["group", "latitude", "longitude"]


def distance_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Shortest distance over the surface between two positions in degrees."""
    up, across = F.radians(other_latitude - latitude) / 2, F.radians(other_longitude - longitude) / 2
    h = F.pow(F.sin(up), 2) + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * F.pow(F.sin(across), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cell(level: int) -> list[Column]:
    return [F.floor((F.col(axis) + 1) / (2 / 4**level)).alias(f"c{axis}") for axis in "xyz"]


def _start_levels(places: DataFrame) -> DataFrame:
    """``group, level``: where the places of each group begin to search."""
    cells = F.explode(F.array(*(F.struct(F.lit(level).alias("level"), *_cell(level)) for level in range(LEVELS))))
    filled = places.select("group", cells.alias("cell")).groupBy("group", "cell").agg(F.count(F.lit(1)).alias("places"))
    fullest = filled.groupBy("group", F.col("cell.level").alias("level")).agg(F.max("places").alias("places"))
    thin = F.min(F.when(F.col("places") <= CELL_PLACES, F.col("level")))
    return fullest.groupBy("group").agg(F.coalesce(thin, F.lit(LEVELS - 1)).alias("level"))


def _found(places: DataFrame, waiting: DataFrame, level: int, n: int) -> DataFrame:
    """The ``n`` nearest ids to each waiting place in the cells around it, with ``settled`` set if none can be nearer."""
    around = [F.sequence(F.col(f"c{axis}") - 1, F.col(f"c{axis}") + 1) for axis in "xyz"]
    asking = waiting.select(*PLACE, "x", "y", "z", *_cell(level))
    for axis, cells in zip("xyz", around):
        asking = asking.withColumn(f"c{axis}", F.explode(cells))
    asking = asking.select("group", "cx", "cy", "cz", *(F.col(c).alias(f"own_{c}") for c in ("latitude", "longitude", "x", "y", "z")))
    met = lookup_join(places.select(*PLACE, "x", "y", "z", "ids", *_cell(level)), asking, ["group", "cx", "cy", "cz"])
    straight = F.sqrt(sum(F.pow(F.col(axis) - F.col(f"own_{axis}"), 2) for axis in "xyz"))
    km = distance_km(F.col("own_latitude"), F.col("own_longitude"), F.col("latitude"), F.col("longitude"))
    others = met.select(
        "group",
        F.col("own_latitude").alias("latitude"),
        F.col("own_longitude").alias("longitude"),
        km.alias("km"),
        straight.alias("straight"),
        F.explode("ids").alias("other"),
    )
    nearest = Window.partitionBy(*PLACE).orderBy("km", "other")
    best = others.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= n)
    # Everything within a cell's width lies in the cells around; level 0 has it all.
    width = math.inf if level == 0 else 2 / 4**level * (1 - 1e-9)
    far = best.groupBy(*PLACE).agg(
        ((F.count(F.lit(1)) >= n) & (F.max("straight") <= width) | F.lit(level == 0)).alias("settled"),
        F.collect_list(F.struct("km", "other")).alias("others"),
    )
    return checkpointed(far)


def nearest_in_group(points: DataFrame, k: int) -> DataFrame:
    """``id, rank, other, km``: the ``k`` nearest other ids that share a group with each id.

    ``points`` has one row ``id, group, latitude, longitude`` per id and group,
    with positions in degrees.  Equal distances go to the smaller id.
    """
    n = k + 1  # one of them can be the id itself
    points = checkpointed(points.select("id", *PLACE).distinct())
    # Ids at one position have the same neighbours, and only its smallest ids can be among them.
    by_id = Window.partitionBy(*PLACE).orderBy("id")
    few = points.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= n)
    up, round_ = F.radians("latitude"), F.radians("longitude")
    places = checkpointed(
        few.groupBy(*PLACE)
        .agg(F.collect_list("id").alias("ids"))
        .withColumns({"x": F.cos(up) * F.cos(round_), "y": F.cos(up) * F.sin(round_), "z": F.sin(up)})
    )
    starting = checkpointed(lookup_join(places.drop("ids"), _start_levels(places), "group"))
    levels = {row["level"] for row in starting.select("level").distinct().collect()}  # at most LEVELS

    waiting = starting.limit(0)
    settled = _found(places, waiting, 0, n)
    for level in range(max(levels, default=0), -1, -1):
        waiting = checkpointed(waiting.union(starting.where(F.col("level") == level)))
        if waiting.isEmpty():
            continue
        found = _found(places, waiting, level, n)
        settled = settled.union(found.where("settled"))
        waiting = waiting.join(found.where("not settled").select(*PLACE), PLACE, "left_semi")

    listed = settled.select(*PLACE, F.explode("others").alias("other"))
    pairs = points.join(listed, PLACE).where(F.col("id") != F.col("other.other"))
    pairs = pairs.select("id", F.col("other.other").alias("other"), F.col("other.km").alias("km"))
    once = pairs.groupBy("id", "other").agg(F.min("km").alias("km"))
    nearest = Window.partitionBy("id").orderBy("km", "other")
    return once.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("id", "rank", "other", "km")
