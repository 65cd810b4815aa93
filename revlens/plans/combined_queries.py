"""Queries joining reviews to businesses or reviewers.

Review-side figures are aggregated per business (or reviewer) *before* they
meet the business dimension, so joins run on one row per key instead of on
raw, skewed review rows.  Where raw review rows must meet the dimension (row
level outputs), ``lookup_join`` measures the dimension and broadcasts it when
it fits; otherwise a shuffle join runs and AQE splits the partition of a very
popular business.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.ids import strip_id
from revlens.functions.predicates import contains_ci, is_rating, rating_or_null, usable_user
from revlens.functions.time import MICROS_PER_DAY, utc_year
from revlens.operators.graph import connected_components
from revlens.operators.joins import lookup_join
from revlens.operators.ranking import top_n_per_group
from revlens.operators.sessions import sessions
from revlens.operators.tagging import union_tagged
from revlens.plans.business_queries import (
    BUSINESS_CATEGORIES_CTE,
    CURRENT_BUSINESSES_CTE,
    business_categories,
    current_versions,
)
from revlens.plans.review_queries import (
    ID_SQL,
    LATEST_REVIEWS_CTE,
    RATING_SQL,
    USABLE_USER_SQL,
    clean_ids,
    latest_reviews,
)

PLACES = ("palo alto", "stanford", "menlo park")


def reviews_with_business(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Every (review row, business row) pair with equal cleaned ids."""
    r = clean_ids(reviews).select("review_id", "business_id", "user_id", "stars")
    b = businesses.select(strip_id("business_id").alias("business_id"), "name", "full_address")
    return lookup_join(r, b, "business_id").select(
        "review_id", "business_id", "user_id", "stars", "name", "full_address"
    )


def reviews_enriched_address(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Each review with its business's current address; reviews of unknown businesses dropped.

    The address dimension (one row per business) is measured and broadcast
    when it fits; otherwise a shuffle join runs and AQE splits the partition
    of a very popular business.
    """
    addresses = current_versions(businesses, ["full_address"])
    r = clean_ids(reviews).select("review_id", "business_id", "stars")
    return lookup_join(r, addresses, "business_id").select("review_id", "business_id", "stars", "full_address")


def union_tagged_means(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Business rows tagged ``B`` stacked on per-business means tagged ``R``."""
    b = businesses.select("business_id", "full_address", "categories")
    stars = F.col("stars").cast("double")
    means = clean_ids(reviews).groupBy("business_id").agg(F.avg(stars).alias("avg_stars"))
    stacked = union_tagged({"B": b, "R": means})
    return stacked.select(
        "source",
        "business_id",
        "full_address",
        "categories",
        F.col("avg_stars").cast("double").alias("avg_stars"),
    )


def _per_business_reviews(reviews: DataFrame) -> DataFrame:
    """Per cleaned id: review rows, usable ratings and their sum."""
    value = rating_or_null("stars")
    return clean_ids(reviews).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count(value).alias("n_rated"),
        F.sum(value).alias("sum_stars"),
    )


def _group_ratings(members: DataFrame, reviews: DataFrame, group: list[str]) -> DataFrame:
    """Businesses, reviews and mean usable rating per group of businesses."""
    per_business = _per_business_reviews(reviews)
    joined = members.join(per_business, "business_id", "left")
    return joined.groupBy(*group).agg(
        F.count_distinct("business_id").alias("n_businesses"),
        F.coalesce(F.sum("n_reviews"), F.lit(0)).cast("long").alias("n_reviews"),
        (F.sum("sum_stars") / F.sum("n_rated")).alias("avg_stars"),
    )


def category_rating_trend(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Usable ratings and their mean per category of the latest versions, per UTC year of writing.

    Ratings are summed per (business, year) first, so only one row per
    business and year meets the category pairs.
    """
    value = rating_or_null("stars")
    per_year = (
        clean_ids(reviews)
        .where(is_rating("stars"))
        .groupBy("business_id", utc_year("created_at").alias("year"))
        .agg(F.count(value).alias("n"), F.sum(value).alias("s"))
    )
    joined = business_categories(businesses).join(per_year, "business_id")
    return joined.groupBy("category", "year").agg(
        F.sum("n").alias("n_rated"),
        (F.sum("s") / F.sum("n")).alias("avg_stars"),
    )


def located_businesses(businesses: DataFrame) -> DataFrame:
    """Cleaned id with the city and state of its latest version (both known)."""
    latest = current_versions(businesses, ["city", "state"])
    return latest.where(F.col("city").isNotNull() & F.col("state").isNotNull())


def category_ratings(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per category of the latest versions: businesses, reviews and mean usable rating."""
    out = _group_ratings(business_categories(businesses), reviews, ["category"])
    return out.select("category", "n_businesses", "n_reviews", "avg_stars")


def city_ratings(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per (city, state) of the latest versions: businesses, reviews and mean usable rating."""
    out = _group_ratings(located_businesses(businesses), reviews, ["city", "state"])
    return out.select("city", "state", "n_businesses", "n_reviews", "avg_stars")


def _rated(reviews: DataFrame, min_ratings: int) -> DataFrame:
    value = rating_or_null("stars")
    stats = (
        clean_ids(reviews)
        .where(is_rating("stars"))
        .groupBy("business_id")
        .agg(F.count(value).alias("n_rated"), F.avg(value).alias("avg_stars"))
    )
    return stats.where(F.col("n_rated") >= min_ratings)


def top_rated_per_category(
    businesses: DataFrame, reviews: DataFrame, n: int = 3, min_ratings: int = 5
) -> DataFrame:
    """The ``n`` best-rated businesses (with ``min_ratings`` usable ratings) in every category."""
    ranked = top_n_per_group(
        business_categories(businesses).join(_rated(reviews, min_ratings), "business_id"),
        ["category"],
        [F.desc("avg_stars"), F.desc("n_rated"), F.asc("business_id")],
        n,
    )
    return ranked.select("category", "rank", "business_id", "avg_stars", "n_rated")


def top_rated_per_city(
    businesses: DataFrame, reviews: DataFrame, n: int = 3, min_ratings: int = 5
) -> DataFrame:
    """The ``n`` best-rated businesses (with ``min_ratings`` usable ratings) in every city."""
    ranked = top_n_per_group(
        located_businesses(businesses).join(_rated(reviews, min_ratings), "business_id"),
        ["city", "state"],
        [F.desc("avg_stars"), F.desc("n_rated"), F.asc("business_id")],
        n,
    )
    return ranked.select("city", "state", "rank", "business_id", "avg_stars", "n_rated")


def located_at(businesses: DataFrame, needle: str) -> DataFrame:
    """Cleaned ids whose current address contains ``needle``, ignoring case."""
    addresses = current_versions(businesses, ["full_address"])
    return addresses.where(contains_ci("full_address", needle)).select("business_id")


def reviews_by_location_typed(
    businesses: DataFrame, reviews: DataFrame, needle: str = "stanford"
) -> DataFrame:
    """Reviewer ids and texts of reviews of businesses currently located at ``needle``."""
    r = clean_ids(reviews).where(usable_user("user_id")).select("business_id", "user_id", "text")
    located = located_at(businesses, needle)
    return lookup_join(r, located, "business_id", "left_semi").select("user_id", "text")


def orphan_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Review rows whose cleaned business id matches no business row."""
    known = businesses.select(strip_id("business_id").alias("_id")).distinct()
    r = reviews.select("review_id", "business_id", strip_id("business_id").alias("_id"))
    return lookup_join(r, known, "_id", "left_anti").select("review_id", "business_id")


def businesses_without_reviews(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Cleaned business ids with no review row."""
    ids = businesses.select(strip_id("business_id").alias("business_id")).distinct()
    reviewed = reviews.select(strip_id("business_id").alias("business_id")).distinct()
    return ids.join(reviewed, "business_id", "left_anti")


def business_stars_reconciliation(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Listed stars of the latest version against the mean of latest review versions."""
    listed = current_versions(businesses, ["stars"]).withColumnRenamed("stars", "listed_stars")
    kept = latest_reviews(reviews, ["business_id", "stars"])
    value = rating_or_null("stars")
    computed = (
        clean_ids(kept)
        .where(is_rating("stars"))
        .groupBy("business_id")
        .agg(F.count(value).alias("n_rated"), F.avg(value).alias("computed_avg"))
    )
    joined = listed.join(computed, "business_id")
    return joined.select(
        "business_id",
        "listed_stars",
        "n_rated",
        "computed_avg",
        (F.col("computed_avg") - F.col("listed_stars").cast("double")).alias("diff"),
    )


def review_count_reconciliation(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Listed review count of the latest version against distinct review ids found."""
    listed = current_versions(businesses, ["review_count"]).withColumnRenamed("review_count", "listed_count")
    actual = (
        clean_ids(reviews)
        .groupBy("business_id")
        .agg(F.count_distinct("review_id").alias("actual_count"))
    )
    joined = listed.join(actual, "business_id", "left").fillna(0, subset=["actual_count"])
    return joined.select(
        "business_id",
        "listed_count",
        F.col("actual_count").cast("long").alias("actual_count"),
        (F.col("actual_count") - F.col("listed_count")).cast("long").alias("diff"),
    )


def reviewer_stats_reconciliation(reviewers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Listed count and average of every reviewer against their latest review versions."""
    kept = latest_reviews(reviews, ["user_id", "stars"])
    value = rating_or_null("stars")
    actual = kept.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("actual_count"),
        F.avg(value).alias("actual_avg"),
    )
    joined = reviewers.select("user_id", "review_count", "average_stars").join(actual, "user_id", "left")
    return joined.select(
        "user_id",
        F.col("review_count").alias("listed_count"),
        F.coalesce("actual_count", F.lit(0)).cast("long").alias("actual_count"),
        F.col("average_stars").alias("listed_avg"),
        "actual_avg",
    )


def business_summary(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per business: latest name and city, distinct reviews, mean rating, last review."""
    details = current_versions(businesses, ["name", "city"])
    kept = clean_ids(latest_reviews(reviews, ["business_id", "stars", "created_at"]))
    value = rating_or_null("stars")
    stats = kept.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg(value).alias("avg_stars"),
        F.max("created_at").alias("last_review_at"),
    )
    joined = details.join(stats, "business_id", "left")
    return joined.select(
        "business_id",
        "name",
        "city",
        F.coalesce("n_reviews", F.lit(0)).cast("long").alias("n_reviews"),
        "avg_stars",
        "last_review_at",
    )


def user_activity(reviews: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Per reviewer: distinct reviews and businesses, mean rating, first and last review, name."""
    value = rating_or_null("stars")
    stats = (
        clean_ids(reviews)
        .where(usable_user("user_id"))
        .groupBy("user_id")
        .agg(
            F.count_distinct("review_id").alias("n_reviews"),
            F.count_distinct("business_id").alias("n_businesses"),
            F.avg(value).alias("avg_stars"),
            F.min("created_at").alias("first_review_at"),
            F.max("created_at").alias("last_review_at"),
        )
    )
    names = reviewers.select("user_id", "name")
    return stats.join(names, "user_id", "left").select(
        "user_id",
        "name",
        "n_reviews",
        "n_businesses",
        "avg_stars",
        "first_review_at",
        "last_review_at",
    )


def elite_reviewer_ratings(reviews: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Ratings given in a reviewer's elite years against all other ratings."""
    kept = latest_reviews(reviews, ["user_id", "stars", "created_at"]).where(is_rating("stars"))
    joined = kept.join(reviewers.select("user_id", "elite_years"), "user_id")
    elite = F.array_contains("elite_years", utc_year("created_at"))
    return joined.groupBy(elite.alias("elite")).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg(F.col("stars").cast("double")).alias("avg_stars"),
    )


def place_review_counts(
    businesses: DataFrame, reviews: DataFrame, needles: tuple[str, ...] = PLACES
) -> DataFrame:
    """For each place name: businesses currently located there and their review rows.

    Each business's matching names are computed as an array expression on its
    own row (no join against the name list), then exploded and counted.
    """
    spark = businesses.sparkSession
    addresses = current_versions(businesses, ["full_address"])
    lowered = F.lower("full_address")
    matched = F.filter(
        F.array(*[F.lit(n.lower()) for n in needles]), lambda n: F.instr(lowered, n) > 0
    )
    located = addresses.select("business_id", F.explode(matched).alias("needle"))
    per_business = clean_ids(reviews).groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
    per_needle = (
        located.join(per_business, "business_id", "left")
        .groupBy("needle")
        .agg(
            F.count_distinct("business_id").alias("n_businesses"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_reviews"),
        )
    )
    wanted = spark.createDataFrame([(n.lower(),) for n in needles], "needle string")
    return wanted.join(per_needle, "needle", "left").select(
        "needle",
        F.coalesce("n_businesses", F.lit(0)).cast("long").alias("n_businesses"),
        F.coalesce("n_reviews", F.lit(0)).cast("long").alias("n_reviews"),
    )


def approx_median_stars(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Median usable rating per (city, state) of the businesses' latest versions.

    Ratings are first counted per (business, rating value) -- a handful of
    rows per business however many reviews it has -- and only that histogram
    meets the business locations.  The median is then read off the cumulative
    histogram of each city: the first value whose cumulative count reaches
    half the ratings, so it is a value actually present with rank n / 2.
    """
    hist = (
        clean_ids(reviews)
        .where(is_rating("stars"))
        .groupBy("business_id", "stars")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    located = located_businesses(businesses).select("business_id", "city", "state")
    city_hist = (
        hist.join(located, "business_id")
        .groupBy("city", "state", "stars")
        .agg(F.sum("n").alias("n"))
    )
    w = Window.partitionBy("city", "state").orderBy("stars")
    totals = Window.partitionBy("city", "state")
    cum = city_hist.select(
        "city",
        "state",
        "stars",
        F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.sum("n").over(totals).alias("n_rated"),
    )
    return (
        cum.where(F.col("cum") * 2 >= F.col("n_rated"))
        .groupBy("city", "state")
        .agg(F.min("stars").alias("median_stars"), F.first("n_rated").alias("n_rated"))
        .select("city", "state", "median_stars", F.col("n_rated").cast("long").alias("n_rated"))
    )


SESSION_GAP_DAYS = 30


def reviewer_sessions(reviews: DataFrame, gap_days: int = SESSION_GAP_DAYS) -> DataFrame:
    """Each reviewer's reviews grouped into sessions: a gap of more than ``gap_days`` starts a new one.

    Reviews are the latest version per review_id with a usable reviewer.
    """
    events = latest_reviews(reviews, ["user_id", "created_at"]).where(usable_user("user_id"))
    return sessions(events, "user_id", "created_at", gap_days * MICROS_PER_DAY).select(
        "user_id",
        F.timestamp_micros("start").alias("session_start"),
        F.timestamp_micros("end").alias("session_end"),
        F.col("n").alias("n_reviews"),
    )


def co_review_components(reviews: DataFrame) -> DataFrame:
    """Clusters of businesses linked through shared reviewers.

    The graph is bipartite -- one edge per distinct (business, reviewer) --
    so a reviewer of many businesses adds one edge per business rather than
    one per pair.  Node names carry a prefix that sorts businesses before
    reviewers, so a component's smallest node is its smallest business id.
    """
    used = clean_ids(reviews).where(usable_user("user_id"))
    edges = used.select(
        F.concat(F.lit("b:"), F.col("business_id")).alias("src"),
        F.concat(F.lit("u:"), F.col("user_id")).alias("dst"),
    ).distinct()
    labelled = connected_components(edges)
    return labelled.where(F.col("node").startswith("b:")).select(
        F.expr("substr(node, 3)").alias("business_id"),
        F.expr("substr(component, 3)").alias("component"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.


REVIEWS_WITH_BUSINESS_SQL = f"""
SELECT r.review_id, r.id AS business_id, r.user_id, r.stars, b.name, b.full_address
FROM (SELECT *, {ID_SQL} AS id FROM reviews) r
JOIN (SELECT *, {ID_SQL} AS id FROM businesses) b ON r.id = b.id
"""

REVIEWS_ENRICHED_ADDRESS_SQL = "WITH " + CURRENT_BUSINESSES_CTE + f"""
SELECT r.review_id, r.id AS business_id, r.stars, cur.full_address
FROM (SELECT *, {ID_SQL} AS id FROM reviews) r JOIN cur ON r.id = cur.id
"""

UNION_TAGGED_MEANS_SQL = f"""
SELECT 'B' AS source, business_id, full_address, categories, CAST(NULL AS DOUBLE) AS avg_stars FROM businesses
UNION ALL
SELECT 'R', {ID_SQL}, NULL, NULL, avg(CAST(stars AS DOUBLE)) FROM reviews GROUP BY {ID_SQL}
"""

CATEGORY_RATINGS_SQL = "WITH " + BUSINESS_CATEGORIES_CTE + f""",
r AS (SELECT {ID_SQL} AS business_id, stars FROM reviews)
SELECT c.category, count(DISTINCT c.business_id) AS n_businesses, count(r.business_id) AS n_reviews,
       avg(CASE WHEN r.stars IS NOT NULL AND NOT isnan(r.stars) THEN CAST(r.stars AS DOUBLE) END) AS avg_stars
FROM cats c LEFT JOIN r USING (business_id) GROUP BY c.category
"""

CATEGORY_RATING_TREND_SQL = "WITH " + BUSINESS_CATEGORIES_CTE + f"""
SELECT c.category, CAST(year(r.created_at) AS INTEGER) AS year, count(*) AS n_rated,
       avg(CAST(r.stars AS DOUBLE)) AS avg_stars
FROM cats c JOIN (SELECT {ID_SQL} AS business_id, stars, created_at FROM reviews WHERE {RATING_SQL}) r
USING (business_id) GROUP BY 1, 2
"""

CITY_RATINGS_SQL = "WITH " + CURRENT_BUSINESSES_CTE + f""",
r AS (SELECT {ID_SQL} AS business_id, stars FROM reviews)
SELECT cur.city, cur.state, count(DISTINCT cur.id) AS n_businesses, count(r.business_id) AS n_reviews,
       avg(CASE WHEN r.stars IS NOT NULL AND NOT isnan(r.stars) THEN CAST(r.stars AS DOUBLE) END) AS avg_stars
FROM cur LEFT JOIN r ON r.business_id = cur.id
WHERE cur.city IS NOT NULL AND cur.state IS NOT NULL GROUP BY cur.city, cur.state
"""

RATED_FIVE_CTE = f"""
rated AS (
  SELECT {ID_SQL} AS business_id, count(*) AS n_rated, avg(CAST(stars AS DOUBLE)) AS avg_stars
  FROM reviews WHERE {RATING_SQL} GROUP BY 1 HAVING count(*) >= 5
)
"""

TOP_RATED_PER_CATEGORY_SQL = "WITH " + BUSINESS_CATEGORIES_CTE + "," + RATED_FIVE_CTE + """
SELECT category, CAST(rank AS INTEGER) AS rank, business_id, avg_stars, n_rated FROM (
  SELECT c.category, c.business_id, r.avg_stars, r.n_rated,
         row_number() OVER (PARTITION BY c.category ORDER BY r.avg_stars DESC, r.n_rated DESC, c.business_id) AS rank
  FROM cats c JOIN rated r USING (business_id))
WHERE rank <= 3
"""

TOP_RATED_PER_CITY_SQL = "WITH " + CURRENT_BUSINESSES_CTE + "," + RATED_FIVE_CTE + """
SELECT city, state, CAST(rank AS INTEGER) AS rank, business_id, avg_stars, n_rated FROM (
  SELECT cur.city, cur.state, cur.id AS business_id, r.avg_stars, r.n_rated,
         row_number() OVER (PARTITION BY cur.city, cur.state
                            ORDER BY r.avg_stars DESC, r.n_rated DESC, cur.id) AS rank
  FROM cur JOIN rated r ON r.business_id = cur.id
  WHERE cur.city IS NOT NULL AND cur.state IS NOT NULL)
WHERE rank <= 3
"""

REVIEWS_BY_LOCATION_TYPED_SQL = "WITH " + CURRENT_BUSINESSES_CTE + f"""
SELECT user_id, text FROM reviews
WHERE {USABLE_USER_SQL}
  AND {ID_SQL} IN (SELECT id FROM cur WHERE contains(lower(full_address), 'stanford'))
"""

ORPHAN_REVIEWS_SQL = f"""
SELECT review_id, business_id FROM reviews
WHERE {ID_SQL} NOT IN (SELECT {ID_SQL} FROM businesses)
"""

BUSINESSES_WITHOUT_REVIEWS_SQL = f"""
SELECT DISTINCT {ID_SQL} AS business_id FROM businesses
WHERE {ID_SQL} NOT IN (SELECT {ID_SQL} FROM reviews)
"""

BUSINESS_STARS_RECONCILIATION_SQL = "WITH " + CURRENT_BUSINESSES_CTE + "," + LATEST_REVIEWS_CTE + f""",
computed AS (
  SELECT {ID_SQL} AS business_id, count(*) AS n_rated, avg(CAST(stars AS DOUBLE)) AS computed_avg
  FROM kept WHERE {RATING_SQL} GROUP BY 1
)
SELECT cur.id AS business_id, cur.stars AS listed_stars, c.n_rated, c.computed_avg,
       c.computed_avg - CAST(cur.stars AS DOUBLE) AS diff
FROM cur JOIN computed c ON c.business_id = cur.id
"""

REVIEW_COUNT_RECONCILIATION_SQL = "WITH " + CURRENT_BUSINESSES_CTE + f""",
actual AS (SELECT {ID_SQL} AS business_id, count(DISTINCT review_id) AS n FROM reviews GROUP BY 1)
SELECT cur.id AS business_id, cur.review_count AS listed_count, coalesce(a.n, 0) AS actual_count,
       coalesce(a.n, 0) - cur.review_count AS diff
FROM cur LEFT JOIN actual a ON a.business_id = cur.id
"""

REVIEWER_STATS_RECONCILIATION_SQL = "WITH " + LATEST_REVIEWS_CTE + f""",
actual AS (
  SELECT user_id, count(*) AS n,
         avg(CASE WHEN {RATING_SQL} THEN CAST(stars AS DOUBLE) END) AS a
  FROM kept WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT u.user_id, u.review_count AS listed_count, coalesce(actual.n, 0) AS actual_count,
       u.average_stars AS listed_avg, actual.a AS actual_avg
FROM reviewers u LEFT JOIN actual USING (user_id)
"""

BUSINESS_SUMMARY_SQL = "WITH " + CURRENT_BUSINESSES_CTE + "," + LATEST_REVIEWS_CTE + f""",
stats AS (
  SELECT {ID_SQL} AS business_id, count(*) AS n,
         avg(CASE WHEN {RATING_SQL} THEN CAST(stars AS DOUBLE) END) AS a, max(created_at) AS last_at
  FROM kept GROUP BY 1
)
SELECT cur.id AS business_id, cur.name, cur.city, coalesce(s.n, 0) AS n_reviews, s.a AS avg_stars,
       s.last_at AS last_review_at
FROM cur LEFT JOIN stats s ON s.business_id = cur.id
"""

USER_ACTIVITY_SQL = f"""
SELECT s.user_id, u.name, s.n_reviews, s.n_businesses, s.avg_stars, s.first_review_at, s.last_review_at
FROM (
  SELECT user_id, count(DISTINCT review_id) AS n_reviews, count(DISTINCT {ID_SQL}) AS n_businesses,
         avg(CASE WHEN {RATING_SQL} THEN CAST(stars AS DOUBLE) END) AS avg_stars,
         min(created_at) AS first_review_at, max(created_at) AS last_review_at
  FROM reviews WHERE {USABLE_USER_SQL} GROUP BY user_id) s
LEFT JOIN reviewers u USING (user_id)
"""

ELITE_REVIEWER_RATINGS_SQL = "WITH " + LATEST_REVIEWS_CTE + f"""
SELECT list_contains(u.elite_years, CAST(year(k.created_at) AS INTEGER)) AS elite, count(*) AS n_reviews,
       avg(CAST(k.stars AS DOUBLE)) AS avg_stars
FROM kept k JOIN reviewers u USING (user_id)
WHERE k.stars IS NOT NULL AND NOT isnan(k.stars)
GROUP BY 1
"""

REVIEWER_SESSIONS_SQL = "WITH " + LATEST_REVIEWS_CTE + f""",
ev AS (
  SELECT user_id, created_at,
         CASE WHEN lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) IS NULL
                OR epoch_us(created_at) - epoch_us(lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at))
                   > 30 * 86400000000
              THEN 1 ELSE 0 END AS starts
  FROM kept WHERE {USABLE_USER_SQL}
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY created_at
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM ev
)
SELECT user_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS n_reviews
FROM numbered GROUP BY user_id, session
"""

PLACE_REVIEW_COUNTS_SQL = "WITH " + CURRENT_BUSINESSES_CTE + f""",
needles AS (SELECT unnest(['palo alto', 'stanford', 'menlo park']) AS needle),
hits AS (SELECT n.needle, cur.id FROM needles n JOIN cur ON contains(lower(cur.full_address), n.needle)),
r AS (SELECT {ID_SQL} AS id, count(*) AS c FROM reviews GROUP BY 1)
SELECT n.needle, count(DISTINCT h.id) AS n_businesses, coalesce(sum(r.c), 0) AS n_reviews
FROM needles n LEFT JOIN hits h USING (needle) LEFT JOIN r ON r.id = h.id
GROUP BY n.needle
"""
