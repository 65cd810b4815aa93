"""Reviewers scored by influence over the businesses that they share with others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.predicates import usable_user
from revlens.operators.joins import lookup_join
from revlens.plans.review_queries import clean_ids, latest_reviews
from revlens.sources.workspace import checkpointed

#: Share of the scores that the links pass on; the rest is dealt out evenly.
PASSED_ON = 0.85
#: Steps after which a result that still moves counts as an error.
MAX_STEPS = 200


def _links(reviews: DataFrame) -> DataFrame:
    """``user_id, business_id, n_businesses, share``, one row per reviewer and business.

    ``share`` is the reviewer's part of the weights at the business, where a
    review weighs one and one more for each reader who found it useful.
    """
    kept = clean_ids(latest_reviews(reviews, ["business_id", "user_id", "useful"]).where(usable_user("user_id")))
    links = checkpointed(kept.groupBy("user_id", "business_id").agg(F.sum(1 + F.col("useful")).alias("weight")))
    visited = links.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_businesses"))
    weights = links.groupBy("business_id").agg(F.sum("weight").alias("total"))
    joined = lookup_join(lookup_join(links, visited, "user_id"), weights, "business_id")
    return checkpointed(joined.select("user_id", "business_id", "n_businesses", (F.col("weight") / F.col("total")).alias("share")))


def influential_reviewers(reviews: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """``user_id, n_businesses, score``: a reviewer counts for more where other influential ones also go.

    Every reviewer deals their score out evenly to the businesses they
    reviewed, and a business passes it on to its reviewers by how useful their
    reviews there were.  The scores sum to 1.  Only the latest version of a
    review counts, and none without a usable reviewer.

    All start equal, which already gives every group of connected reviewers its
    final sum, so the steps only have to settle scores within a group.  They end
    when no score can be expected to move by more than the share ``tolerance``.
    """
    links = _links(reviews)
    scores = checkpointed(links.groupBy("user_id").agg(F.first("n_businesses").alias("n_businesses")))
    n_users = scores.count()
    if not n_users:
        return scores.withColumn("score", F.lit(0.0))
    even = (1 - PASSED_ON) / n_users
    scores = scores.withColumn("score", F.lit(1.0 / n_users))
    for _ in range(MAX_STEPS):
        dealt = links.join(scores.select("user_id", "score"), "user_id")
        # Materialised first, so that Spark can split the links of a very busy business in the next join.
        received = checkpointed(dealt.groupBy("business_id").agg(F.sum(F.col("score") / F.col("n_businesses")).alias("received")))
        passed = links.join(received, "business_id").groupBy("user_id").agg(F.sum(F.col("received") * F.col("share")).alias("passed"))
        stepped = checkpointed(
            scores.join(passed, "user_id").select(
                "user_id", "n_businesses", (even + PASSED_ON * F.col("passed")).alias("score"), F.col("score").alias("before")
            )
        )
        moved = stepped.agg(F.max(F.abs(F.col("score") - F.col("before")) / F.col("score"))).first()[0]
        scores = stepped.drop("before")
        if moved * PASSED_ON / (1 - PASSED_ON) <= tolerance:
            return scores
    raise RuntimeError(f"scores still moved by {moved} after {MAX_STEPS} steps")
