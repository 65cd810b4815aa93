"""Star schema of reviews: each review with the business details that held when it was written."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.ids import strip_id
from revlens.operators.joins import lookup_join, measured_dimension
from revlens.plans.review_queries import ID_SQL, LATEST_REVIEWS_CTE, clean_ids, latest_reviews

DETAILS = ["city", "state", "categories"]


def business_versions(businesses: DataFrame) -> DataFrame:
    """``business_id, version_at, city, state, categories, valid_from, valid_to``.

    A version holds from ``valid_from`` until just before ``valid_to``; null
    means without end.  The first version of a business also holds for all
    earlier times.
    """
    keys = [strip_id("business_id").alias("business_id"), F.col("updated_at").alias("version_at")]
    versions = businesses.groupBy(*keys).agg(F.min_by(F.struct(*DETAILS), businesses["business_id"]).alias("details"))
    history = Window.partitionBy("business_id").orderBy("version_at")
    return versions.select(
        "business_id",
        "version_at",
        "details.*",
        F.when(F.row_number().over(history) > 1, F.col("version_at")).alias("valid_from"),
        F.lead("version_at").over(history).alias("valid_to"),
    )


def review_facts(reviews: DataFrame, versions: DataFrame, reviewers: DataFrame) -> DataFrame:
    """One row per review id, its latest delivery, with the business version of its time.

    Reviews of unknown businesses and by unknown reviewers stay.
    """
    facts = clean_ids(latest_reviews(reviews, ["business_id", "user_id", "stars", "created_at"]))
    details, small = measured_dimension(versions.withColumnRenamed("business_id", "version_of"))
    holds = (
        (F.col("business_id") == F.col("version_of"))
        & (F.col("valid_from").isNull() | (F.col("created_at") >= F.col("valid_from")))
        & (F.col("valid_to").isNull() | (F.col("created_at") < F.col("valid_to")))
    )
    dated = facts.join(F.broadcast(details) if small else details, holds, "left")
    known = reviewers.select("user_id").distinct().withColumn("known", F.lit(True))
    return lookup_join(dated, known, "user_id", "left").select(
        "review_id",
        "business_id",
        "user_id",
        "stars",
        "created_at",
        "version_at",
        *DETAILS,
        F.col("known").isNotNull().alias("known_reviewer"),
    )


REVIEW_WAREHOUSE_SQL = "WITH " + LATEST_REVIEWS_CTE + f""",
versions AS (
  SELECT *, lead(updated_at) OVER w AS valid_to, row_number() OVER w AS version FROM (
    SELECT {ID_SQL} AS id, updated_at, city, state, categories FROM businesses
    QUALIFY row_number() OVER (PARTITION BY {ID_SQL}, updated_at ORDER BY business_id) = 1)
  WINDOW w AS (PARTITION BY id ORDER BY updated_at))
SELECT r.review_id, {ID_SQL.replace("business_id", "r.business_id")} AS business_id, r.user_id, r.stars, r.created_at,
  v.updated_at AS version_at, v.city, v.state, v.categories,
  coalesce(r.user_id IN (SELECT user_id FROM reviewers), false) AS known_reviewer
FROM kept r LEFT JOIN versions v
  ON v.id = {ID_SQL.replace("business_id", "r.business_id")}
  AND (v.version = 1 OR r.created_at >= v.updated_at) AND (v.valid_to IS NULL OR r.created_at < v.valid_to)
"""
