"""The nearest businesses in the same trade."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.categories import parse_categories
from revlens.operators.nearest import EARTH_KM, nearest_in_group
from revlens.plans.business_queries import BUSINESS_CATEGORIES_CTE, current_versions


def nearest_competitors(businesses: DataFrame, k: int = 3) -> DataFrame:
    """``business_id, rank, competitor_id, distance_km``: the ``k`` nearest open businesses with a common category.

    Businesses that are closed or have no valid position take no part; one
    whose open flag is unknown counts as open.
    """
    current = current_versions(businesses, ["categories", "latitude", "longitude", "is_open"])
    # NaN compares greater than any number.
    placed = current.where(
        F.coalesce("is_open", F.lit(True)) & (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)
    )
    category = F.explode(F.array_distinct(parse_categories("categories"))).alias("group")
    points = placed.select(F.col("business_id").alias("id"), category, "latitude", "longitude")
    return nearest_in_group(points, k).toDF("business_id", "rank", "competitor_id", "distance_km")


NEAREST_COMPETITORS_SQL = "WITH " + BUSINESS_CATEGORIES_CTE + f""",
open AS (
  SELECT id, radians(latitude) AS up, radians(longitude) AS round FROM cur
  WHERE coalesce(is_open, true) AND abs(latitude) <= 90 AND abs(longitude) <= 180),
pairs AS (
  SELECT DISTINCT a.business_id, b.business_id AS competitor_id
  FROM cats a JOIN cats b ON a.category = b.category AND a.business_id <> b.business_id),
far AS (
  SELECT p.*, 2 * {EARTH_KM} * asin(sqrt(least(1,
      pow(sin((b.up - a.up) / 2), 2) + cos(a.up) * cos(b.up) * pow(sin((b.round - a.round) / 2), 2)))) AS distance_km
  FROM pairs p JOIN open a ON a.id = p.business_id JOIN open b ON b.id = p.competitor_id)
SELECT business_id, CAST(rank AS INTEGER) AS rank, competitor_id, distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY distance_km, competitor_id) AS rank FROM far)
WHERE rank <= 3
"""
