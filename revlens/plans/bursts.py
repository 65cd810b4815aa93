"""Bursts of reviews that businesses got at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.time import MICROS_PER_DAY
from revlens.operators.overlaps import overlapping
from revlens.operators.sessions import sessions
from revlens.plans.review_queries import LATEST_REVIEWS_CTE, STRIP_SQL, clean_ids, latest_reviews


def overlapping_bursts(reviews: DataFrame, gap_days: int = 14, min_reviews: int = 3) -> DataFrame:
    """Two bursts of different businesses with a moment in common, to spot shared events or campaigns.

    A burst is a longest run of a business's reviews, each at most ``gap_days``
    after the one before, with at least ``min_reviews``.  Columns:
    ``business_a, start_a, business_b, start_b, overlap_seconds``, the smaller id first.
    """
    events = clean_ids(latest_reviews(reviews, ["business_id", "created_at"]))
    bursts = sessions(events, "business_id", "created_at", gap_days * MICROS_PER_DAY).where(F.col("n") >= min_reviews)
    pairs = overlapping(bursts, "business_id")
    first = F.col("earlier.business_id") < F.col("later.business_id")
    one, two = (F.when(first, F.col(x)).otherwise(F.col(y)) for x, y in (("earlier", "later"), ("later", "earlier")))
    common = F.least("earlier.end", "later.end") - F.col("later.start")
    return pairs.select(one.alias("one"), two.alias("two"), F.floor(common / 1_000_000).alias("overlap_seconds")).select(
        F.col("one.business_id").alias("business_a"),
        F.timestamp_micros("one.start").alias("start_a"),
        F.col("two.business_id").alias("business_b"),
        F.timestamp_micros("two.start").alias("start_b"),
        "overlap_seconds",
    )


OVERLAPPING_BURSTS_SQL = "WITH " + LATEST_REVIEWS_CTE + f""",
timed AS (
  SELECT {STRIP_SQL.format('business_id')} AS id, created_at,
         created_at - lag(created_at) OVER w > INTERVAL 14 DAY AS apart
  FROM kept WINDOW w AS (PARTITION BY {STRIP_SQL.format('business_id')} ORDER BY created_at)),
numbered AS (
  SELECT id, created_at, count_if(apart) OVER (PARTITION BY id ORDER BY created_at) AS run FROM timed),
bursts AS (
  SELECT id, min(created_at) AS low, max(created_at) AS high FROM numbered GROUP BY id, run HAVING count(*) >= 3)
SELECT a.id AS business_a, a.low AS start_a, b.id AS business_b, b.low AS start_b,
       (epoch_us(least(a.high, b.high)) - epoch_us(greatest(a.low, b.low))) // 1000000 AS overlap_seconds
FROM bursts a JOIN bursts b ON a.id < b.id AND a.low <= b.high AND b.low <= a.high
"""
