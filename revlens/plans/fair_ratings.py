"""Business ratings corrected for reviewers who are stricter or more lenient than others.

A rating is taken as the overall mean plus a deviation of the business and one of
its reviewer.  The deviations minimise the squared errors plus ``PENALTY`` times
their own squares, so few ratings move a business or a reviewer only a little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.predicates import is_rating, usable_user
from revlens.operators.joins import lookup_join
from revlens.plans.review_queries import clean_ids, latest_reviews
from revlens.sources.workspace import checkpointed

PENALTY = 10.0
#: Estimated distance from the solution, in stars, at which the steps end.
TOLERANCE = 1e-4
#: Deviations up to this size are broadcast, which sends them through Spark's driver in every step.
LOOKUP_BYTES = 1 << 20


def _deviations(pairs: DataFrame, of: str, given: DataFrame | None = None) -> DataFrame:
    """``of, deviation``: the best value of each, with those of the other side in ``given``."""
    known = F.lit(0.0)
    if given is not None:
        pairs = lookup_join(pairs, given, [c for c in given.columns if c != "deviation"], max_bytes=LOOKUP_BYTES)
        known = F.col("deviation")
    rest = F.sum(F.col("above_mean") - F.col("n") * known)
    return pairs.groupBy(of).agg((rest / (F.sum("n") + PENALTY)).alias("deviation"))


def reviewer_adjusted_ratings(reviews: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``business_id, n_rated, avg_stars, adjusted`` over the latest version of every review.

    Businesses and reviewers are solved for in turn, each side exactly for the
    other's last values.  Every step shrinks the error by a steady factor, which
    two steps in a row reveal.  Ratings are first summed per business and
    reviewer, and a step is one aggregation of these sums for each side.
    """
    latest = clean_ids(latest_reviews(reviews, ["business_id", "user_id", "stars"]))
    sums = checkpointed(
        latest.where(usable_user("user_id") & is_rating("stars"))
        .groupBy("business_id", "user_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("stars").cast("double")).alias("stars"))
    )
    mean = F.lit(sums.agg(F.sum("stars") / F.sum("n")).first()[0]).cast("double")
    pairs = sums.withColumn("above_mean", F.col("stars") - F.col("n") * mean)

    businesses = checkpointed(_deviations(pairs, "business_id"))
    last_move = float("inf")
    while True:
        reviewers = _deviations(pairs, "user_id", businesses)
        better = checkpointed(_deviations(pairs, "business_id", reviewers))
        steps = better.join(businesses.withColumnRenamed("deviation", "before"), "business_id")
        move = steps.agg(F.max(F.abs(F.col("deviation") - F.col("before")))).first()[0] or 0.0
        businesses = better
        if move < tolerance and move * move <= tolerance * (last_move - move):
            break
        last_move = move

    plain = sums.groupBy("business_id").agg(F.sum("n").alias("n_rated"), (F.sum("stars") / F.sum("n")).alias("avg_stars"))
    return plain.join(businesses, "business_id").select(
        "business_id", "n_rated", "avg_stars", (mean + F.col("deviation")).alias("adjusted")
    )
