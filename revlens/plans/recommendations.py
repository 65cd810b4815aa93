"""Businesses recommended to reviewers, learned from past reviews and judged on later ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.predicates import usable_user
from revlens.functions.time import before
from revlens.operators.joins import lookup_join
from revlens.operators.ranking import row_positions
from revlens.plans.review_queries import ID_SQL, USABLE_USER_SQL, clean_ids
from revlens.sources.workspace import checkpointed

LEARN_BEFORE = "2024-01-01"


def _visits(reviews: DataFrame) -> DataFrame:
    return clean_ids(reviews.where(usable_user("user_id"))).select("user_id", "business_id").distinct()


def recommend_businesses(reviews: DataFrame, k: int = 5, learn_before: str = LEARN_BEFORE) -> DataFrame:
    """``user_id, rank, business_id``: the ``k`` businesses most reviewers went to that each has not reviewed.

    Businesses are placed once by their number of past reviewers.  If a
    reviewer's own businesses, best first, stand at places p1 < p2 < ..., then
    p(i) - i others stand before the i-th, which gives the places of the best
    ``k`` others by counting.  No reviewer is ever paired with all businesses.
    """
    past = checkpointed(_visits(reviews.where(before("created_at", learn_before))))
    popularity = past.groupBy("business_id").agg(F.count(F.lit(1)).alias("reviewers"))
    placed = checkpointed(popularity.orderBy(F.desc("reviewers"), "business_id"))
    places = checkpointed(row_positions(placed, "place").select("business_id", "place"))

    own = lookup_join(past, places, "business_id")
    others_before = F.col("place") - F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
    counted = own.select("user_id", others_before.alias("others_before")).groupBy("user_id").agg(
        *[(F.count_if(F.col("others_before") < rank) + rank).cast("int").alias(f"place_{rank}") for rank in range(1, k + 1)]
    )
    picks = [F.struct(F.lit(rank).alias("rank"), F.col(f"place_{rank}").alias("place")) for rank in range(1, k + 1)]
    wanted = counted.select("user_id", F.explode(F.array(*picks)).alias("pick")).select("user_id", "pick.*")
    return lookup_join(wanted, places, "place").select("user_id", "rank", "business_id")


def hit_rate(recommended: DataFrame, reviews: DataFrame, learn_before: str = LEARN_BEFORE) -> float | None:
    """Share of later first visits that were recommended; null if there are none.

    Only visits between reviewers and businesses that both occur in the past count.
    """
    older = before("created_at", learn_before)
    past = checkpointed(_visits(reviews.where(older)))
    later = _visits(reviews.where(~older)).join(past, ["user_id", "business_id"], "left_anti")
    for key in ("user_id", "business_id"):
        later = later.join(past.select(key).distinct(), key, "left_semi")
    marked = later.join(recommended.withColumn("hit", F.lit(1.0)), ["user_id", "business_id"], "left")
    return marked.agg(F.avg(F.coalesce("hit", F.lit(0.0)))).first()[0]


RECOMMEND_BUSINESSES_SQL = f"""
WITH past AS (
  SELECT DISTINCT user_id, {ID_SQL} AS business_id FROM reviews
  WHERE {USABLE_USER_SQL} AND created_at < TIMESTAMP '2024-01-01'),
popular AS (SELECT business_id, count(*) AS reviewers FROM past GROUP BY 1),
others AS (
  SELECT u.user_id, p.business_id, p.reviewers
  FROM (SELECT DISTINCT user_id FROM past) u CROSS JOIN popular p ANTI JOIN past o
    ON o.user_id = u.user_id AND o.business_id = p.business_id)
SELECT user_id, CAST(rank AS INTEGER) AS rank, business_id FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY reviewers DESC, business_id) AS rank FROM others)
WHERE rank <= 5
"""
