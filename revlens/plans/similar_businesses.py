"""Businesses with the most similar sets of reviewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.predicates import usable_user
from revlens.plans.review_queries import ID_SQL, USABLE_USER_SQL, clean_ids
from revlens.sources.workspace import stored

#: Businesses of up to this many reviewers carry them along, so pairs with too few in common are never sent.
LISTED_REVIEWERS = 32

#: The most active reviewers of all, of whom each business keeps one bit each in a ``bigint``.
MARKED_REVIEWERS = 64


def _numbered(visits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``visits`` as numbers ``business, person``, and the ``business, business_id, size`` behind them.

    Numbers take a fraction of the room of ids in the pairs.  Businesses are numbered
    in the order of their ids, reviewers from the one with most businesses on.
    """
    number = F.monotonically_increasing_id()
    businesses = visits.where("business_id IS NOT NULL").groupBy("business_id").agg(F.count(F.lit(1)).alias("size"))
    businesses = stored(businesses.orderBy("business_id").select(number.alias("business"), "business_id", "size"))
    people = visits.groupBy("user_id").agg(F.count(F.lit(1)).alias("visited"))
    people = stored(people.orderBy(F.desc("visited"), "user_id").select(number.alias("person"), "user_id"))
    return stored(visits.join(businesses, "business_id").join(people, "user_id").select("business", "person", "size")), businesses


def _shared_reviewers(visits: DataFrame, min_shared: int) -> DataFrame:
    """``a, b, n_shared, size_a, size_b`` for every two businesses with at least ``min_shared`` reviewers in common.

    Reviewers are ordered by how many businesses they reviewed.  Of the
    reviewers that two businesses share, all but ``min_shared - 1`` can be the
    most active ones of either, so pairs are formed without each business's
    ``min_shared - 1`` most active reviewers, if they are among the
    ``MARKED_REVIEWERS`` most active of all.  One who reviewed nearly every
    business therefore forms no pairs.  The bits of both businesses tell which
    of the reviewers left out they have in common.
    """
    busiest = Window.partitionBy("business").orderBy("person")
    bit = F.when(F.col("person") < MARKED_REVIEWERS, F.expr("shiftleft(1L, CAST(person AS INT))"))
    left_out = F.when(F.row_number().over(busiest) < min_shared, bit)
    ranked = stored(visits.select("business", "person", "size", bit.alias("bit"), left_out.alias("left_out")))
    known = ranked.groupBy("business").agg(
        F.max("size").alias("size"),
        F.coalesce(F.bit_or("bit"), F.lit(0)).alias("marked"),
        F.coalesce(F.bit_or("left_out"), F.lit(0)).alias("left_out"),
    )
    known = stored(known)
    listed = visits.where(F.col("size") <= LISTED_REVIEWERS).groupBy("business").agg(F.collect_list("person").alias("people"))
    forming = stored(ranked.where("left_out IS NULL").join(listed, "business", "left").select("business", "person", "people"))
    one, two = forming.toDF("a", "person", "people_a"), forming.toDF("b", "person", "people_b")
    enough = F.size(F.array_intersect("people_a", "people_b")) >= min_shared
    possible = F.col("people_a").isNull() | F.col("people_b").isNull() | enough
    pairs = one.join(two, "person").where(F.col("a") < F.col("b")).where(possible)
    pairs = stored(pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_shared")))

    for end in ("a", "b"):
        pairs = pairs.join(known.toDF(end, f"size_{end}", f"marked_{end}", f"left_out_{end}"), end)
    more = F.expr("bit_count(marked_a & marked_b & (left_out_a | left_out_b))")
    return pairs.withColumn("n_shared", F.col("n_shared") + more).where(F.col("n_shared") >= min_shared)


def similar_businesses(reviews: DataFrame, k: int = 5, min_shared: int = 2) -> DataFrame:
    """``business_id, rank, similar_id, n_shared, similarity``: the ``k`` businesses most like each one.

    The similarity of two businesses is the share of their joint reviewers that
    reviewed both.  Ties go to the greater number of common reviewers, then to
    the smaller id.  Reviewers without a usable id do not count.
    """
    visits = stored(clean_ids(reviews.where(usable_user("user_id"))).select("user_id", "business_id").distinct())
    visits, businesses = _numbered(visits)
    pairs = _shared_reviewers(visits, min_shared)
    similarity = F.col("n_shared") / (F.col("size_a") + F.col("size_b") - F.col("n_shared"))
    scored = stored(pairs.select("a", "b", "n_shared", similarity.alias("similarity")))
    both = scored.union(scored.select("b", "a", "n_shared", "similarity")).toDF("business", "similar", "n_shared", "similarity")
    best = Window.partitionBy("business").orderBy(F.desc("similarity"), F.desc("n_shared"), "similar")
    top = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    similar = businesses.select(F.col("business").alias("similar"), F.col("business_id").alias("similar_id"))
    return (
        top.join(businesses.select("business", "business_id"), "business")
        .join(similar, "similar")
        .select("business_id", "rank", "similar_id", "n_shared", "similarity")
    )


SIMILAR_BUSINESSES_SQL = f"""
WITH visits AS (SELECT DISTINCT user_id, {ID_SQL} AS business_id FROM reviews WHERE {USABLE_USER_SQL}),
sizes AS (SELECT business_id, count(*) AS size FROM visits GROUP BY 1),
pairs AS (
  SELECT a.business_id, b.business_id AS similar_id, count(*) AS n_shared
  FROM visits a JOIN visits b ON a.user_id = b.user_id AND a.business_id <> b.business_id
  GROUP BY 1, 2 HAVING count(*) >= 2),
scored AS (
  SELECT p.*, n_shared / (a.size + b.size - n_shared) AS similarity
  FROM pairs p JOIN sizes a ON a.business_id = p.business_id JOIN sizes b ON b.business_id = p.similar_id)
SELECT business_id, CAST(rank AS INTEGER) AS rank, similar_id, n_shared, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY similarity DESC, n_shared DESC, similar_id) AS rank
  FROM scored)
WHERE rank <= 5
"""
