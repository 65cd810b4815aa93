"""Queries over the typed review table.

Reviews are the largest table and the most skewed one (one business can hold
a tenth of all reviews, one reviewer a fiftieth).  Every per-business or
per-reviewer figure is a grouped aggregation with map-side partial
aggregation, so a hot key never gathers its raw rows in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.ids import strip_id
from revlens.functions.numbers import render_float32
from revlens.functions.predicates import is_rating, rating_or_null, usable_user
from revlens.functions.time import utc_month, utc_year
from revlens.functions.words import has_word, words
from revlens.operators.ranking import competition_rank, top_k
from revlens.operators.sketches import approx_distinct, heavy_hitters
from revlens.sources.workspace import checkpointed

LATE_AFTER_SECONDS = 86_400


def clean_ids(reviews: DataFrame) -> DataFrame:
    """Reviews with ``business_id`` replaced by its cleaned form."""
    return reviews.withColumn("business_id", strip_id("business_id"))


def latest_reviews(reviews: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per review_id: its latest delivered version (greatest ingested_at).

    Rows equal in review_id and ingested_at are copies, so the pick is unique.
    """
    cols = columns or [c for c in reviews.columns if c != "review_id"]
    payload = F.struct(*[F.col(c) for c in cols])
    picked = reviews.groupBy("review_id").agg(F.max_by(payload, "ingested_at").alias("_row"))
    return picked.select("review_id", *[F.col(f"_row.{c}").alias(c) for c in cols])


def business_means(reviews: DataFrame) -> DataFrame:
    """Per cleaned id: review rows, rated rows and mean rating (NaN if any rating is NaN)."""
    stars = F.col("stars").cast("double")
    return clean_ids(reviews).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count(stars).alias("n_rated"),
        F.avg(stars).alias("avg_stars"),
    )


def review_counts(reviews: DataFrame) -> DataFrame:
    """Review rows per cleaned business id, repeats counted."""
    return clean_ids(reviews).groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))


def rated_means(reviews: DataFrame) -> DataFrame:
    """Mean of non-null ratings per cleaned id (NaN if one is NaN); ids without a rating left out."""
    stars = F.col("stars").cast("double")
    return (
        clean_ids(reviews)
        .where(F.col("stars").isNotNull())
        .groupBy("business_id")
        .agg(F.avg(stars).alias("avg_stars"))
    )


def business_rank_by_mean(reviews: DataFrame) -> DataFrame:
    """Every rated business with its competition rank by mean rating (NaN best)."""
    return competition_rank(rated_means(reviews), "avg_stars", "rank").select(
        "business_id", "avg_stars", "rank"
    )


def top_k_by_mean(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rated businesses with the highest mean; ties by id."""
    return top_k(rated_means(reviews), [F.desc("avg_stars"), F.asc("business_id")], k)


def usable_stats(reviews: DataFrame, keys: list[str | Column] | None = None) -> DataFrame:
    """``n_rated``, ``sum_stars``, ``avg_stars`` over ratings that are neither null nor NaN."""
    value = rating_or_null("stars")
    group = keys or ["business_id"]
    return (
        clean_ids(reviews)
        .where(is_rating("stars"))
        .groupBy(*group)
        .agg(
            F.count(value).alias("n_rated"),
            F.sum(value).alias("sum_stars"),
            F.avg(value).alias("avg_stars"),
        )
    )


def top_rated_min_reviews(reviews: DataFrame, k: int = 10, min_ratings: int = 20) -> DataFrame:
    """Best means among businesses with at least ``min_ratings`` usable ratings."""
    stats = usable_stats(reviews).where(F.col("n_rated") >= min_ratings)
    return top_k(
        stats, [F.desc("avg_stars"), F.desc("n_rated"), F.asc("business_id")], k
    ).select("business_id", "avg_stars", "n_rated")


def bayesian_top_rated(reviews: DataFrame, k: int = 10, c: float = 10.0) -> DataFrame:
    """Best businesses by a mean shrunk toward the overall mean with weight ``c``."""
    stats = usable_stats(reviews)
    overall = stats.agg((F.sum("sum_stars") / F.sum("n_rated")).alias("m")).first()["m"]
    if overall is None:
        return stats.select("business_id", F.lit(None).cast("double").alias("score"), "n_rated").limit(0)
    score = (F.lit(c * overall) + F.col("sum_stars")) / (F.lit(c) + F.col("n_rated"))
    scored = stats.select("business_id", score.alias("score"), "n_rated")
    return top_k(scored, [F.desc("score"), F.desc("n_rated"), F.asc("business_id")], k)


def render_means_text(reviews: DataFrame) -> DataFrame:
    """Mean rating per business printed the way a 32-bit float prints (``5.0``, ``4.3333335``)."""
    return rated_means(reviews).select("business_id", render_float32("avg_stars").alias("avg_text"))


def rating_histogram(reviews: DataFrame) -> DataFrame:
    """Count of each usable star value per business."""
    return (
        clean_ids(reviews)
        .where(is_rating("stars"))
        .groupBy("business_id", "stars")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def monthly_review_counts(reviews: DataFrame) -> DataFrame:
    """Distinct reviews and rows written per UTC calendar month."""
    month = utc_month("created_at")
    return reviews.groupBy(month.alias("month")).agg(
        F.count_distinct("review_id").alias("n_reviews"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def business_rating_trend(reviews: DataFrame) -> DataFrame:
    """Usable ratings and their mean per business per UTC year."""
    stats = usable_stats(reviews, ["business_id", utc_year("created_at").alias("year")])
    return stats.select("business_id", "year", "n_rated", "avg_stars")


def text_length_stats(reviews: DataFrame) -> DataFrame:
    """Texts, mean and longest length in code points per business."""
    length = F.length("text")
    return (
        clean_ids(reviews)
        .where(F.col("text").isNotNull())
        .groupBy("business_id")
        .agg(
            F.count(F.lit(1)).alias("n_texts"),
            F.avg(length).alias("avg_chars"),
            F.max(length).cast("long").alias("max_chars"),
        )
    )


def keyword_reviews(reviews: DataFrame, word: str = "service") -> DataFrame:
    """Reviews whose text holds ``word`` as a whole word, ignoring case."""
    return reviews.where(F.col("text").isNotNull() & has_word("text", word)).select(
        "review_id", "business_id"
    )


def word_counts(reviews: DataFrame) -> DataFrame:
    """Occurrences of every lower-cased word over all texts."""
    exploded = reviews.where(F.col("text").isNotNull()).select(F.explode(words("text")).alias("word"))
    return exploded.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def business_monthly_trend(reviews: DataFrame, trailing_months: int = 3) -> DataFrame:
    """Review rows per business per UTC month, with the sum over the trailing months.

    Rows are first counted per (business, month) -- a few hundred rows per
    business at most -- and only those counts go through the per-business
    window, so a very popular business never puts its raw reviews in one task.
    ``trailing_n`` covers the month itself and the ``trailing_months - 1``
    calendar months before it.
    """
    month = utc_month("created_at")
    monthly = clean_ids(reviews).groupBy("business_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("n")
    )
    index = (F.year("month") * 12 + F.month("month")).cast("long")
    w = (
        Window.partitionBy("business_id")
        .orderBy(index)
        .rangeBetween(-(trailing_months - 1), 0)
    )
    return monthly.select("business_id", "month", "n", F.sum("n").over(w).alias("trailing_n"))


def late_reviews(reviews: DataFrame, threshold_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Rows that arrived more than ``threshold_seconds`` after they were written."""
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("created_at")
    return reviews.where(delay_us > F.lit(threshold_seconds * 1_000_000)).select(
        "review_id",
        "business_id",
        "created_at",
        "ingested_at",
        F.floor(delay_us / F.lit(1_000_000)).cast("long").alias("delay_seconds"),
    )


def reviews_audit(reviews: DataFrame, threshold_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """One row of data-quality figures for the review table.

    Rows; ratings that are null or NaN; reviews without a usable author or
    without text; rows whose business id carries surrounding white space;
    rows that arrived more than ``threshold_seconds`` after they were written;
    distinct review ids and the ids delivered more than once.  The row figures
    are summed per review id first, so one grouped pass also yields the id
    figures.  Always one row.
    """
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("created_at")
    flags = {
        "null_stars": F.col("stars").isNull(),
        "nan_stars": F.isnan("stars"),
        "unusable_users": ~usable_user("user_id"),
        "missing_text": F.col("text").isNull(),
        "padded_business_ids": F.col("business_id") != strip_id("business_id"),
        "late_rows": delay_us > F.lit(threshold_seconds * 1_000_000),
    }
    per_id = reviews.groupBy("review_id").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.when(cond, 1)).alias(name) for name, cond in flags.items()],
    )
    return per_id.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
        *[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in flags],
        F.count(F.lit(1)).alias("distinct_review_ids"),
        F.count(F.when(F.col("rows") >= 2, 1)).alias("repeated_review_ids"),
    )


def duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Review ids delivered in more than one row, with their delivery span."""
    return (
        reviews.groupBy("review_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("ingested_at").alias("n_versions"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .where(F.col("n_rows") >= 2)
    )


def dedup_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review: its latest delivered version, all columns verbatim."""
    return latest_reviews(reviews).select(*reviews.columns)


def repeat_reviewers(reviews: DataFrame) -> DataFrame:
    """(business, reviewer) pairs with two or more distinct reviews."""
    return (
        clean_ids(reviews)
        .where(usable_user("user_id"))
        .groupBy("business_id", "user_id")
        .agg(F.count_distinct("review_id").alias("n_reviews"))
        .where(F.col("n_reviews") >= 2)
    )


def reviewer_retention(reviews: DataFrame) -> DataFrame:
    """Share of the reviewers who started in a year that still wrote in each later year.

    One row per starting year and year since, up to the last year with reviews;
    years in which nobody wrote are zero.
    """
    years = reviews.where(usable_user("user_id")).groupBy("user_id").agg(F.collect_set(utc_year("created_at")).alias("years"))
    spans = years.select(F.array_min("years").alias("cohort_year"), F.explode("years").alias("year"))
    active = checkpointed(
        spans.groupBy("cohort_year", (F.col("year") - F.col("cohort_year")).alias("years_since")).agg(
            F.count(F.lit(1)).alias("n_active")
        )
    )
    last = active.agg(F.max(F.col("cohort_year") + F.col("years_since"))).first()[0]
    cohorts = active.where("years_since = 0").select(
        "cohort_year",
        F.col("n_active").alias("n_reviewers"),
        F.explode(F.sequence(F.lit(0), F.lit(last).cast("int") - F.col("cohort_year"))).alias("years_since"),
    )
    n_active = F.coalesce("n_active", F.lit(0))
    return cohorts.join(active, ["cohort_year", "years_since"], "left").select(
        "cohort_year", "years_since", "n_reviewers", n_active.alias("n_active"), (n_active / F.col("n_reviewers")).alias("retention")
    )


def search_reviews(reviews: DataFrame, query: str = "café service", k: int = 20) -> DataFrame:
    """The ``k`` latest review versions that best match the words of ``query``, by BM25.

    Only lengths and the counts of the query's words leave the pass over the
    texts.  A word's weight grows with its rarity; repeats count less and less,
    and long reviews need more of them.
    """
    terms = reviews.sparkSession.range(1).select(F.array_sort(F.array_distinct(words(F.lit(query))))).first()[0]
    found = latest_reviews(reviews, ["business_id", "text"]).withColumn("words", words("text")).where(F.size("words") > 0)
    counts = [(F.size("words") - F.size(F.array_remove("words", t))).alias(f"tf{i}") for i, t in enumerate(terms)]
    counted = checkpointed(found.select("review_id", "business_id", F.size("words").alias("len"), *counts))
    having = [F.count_if(F.col(f"tf{i}") > 0).alias(f"df{i}") for i in range(len(terms))]
    totals = counted.agg(F.count(F.lit(1)).alias("n"), F.avg("len").alias("avg_len"), *having).first()
    score = F.lit(0.0)
    for i in range(len(terms)):
        tf, df = F.col(f"tf{i}"), totals[f"df{i}"]
        weight = math.log(1 + (totals["n"] - df + 0.5) / (df + 0.5)) * 2.2
        score += F.lit(weight) * tf / (tf + 0.3 + 0.9 * F.col("len") / F.lit(totals["avg_len"]))
    matches = counted.where(sum((F.col(f"tf{i}") for i in range(len(terms))), F.lit(0)) > 0)
    best = top_k(matches.withColumn("score", F.round(score, 6)), [F.desc("score"), F.asc("review_id")], k)
    # At most k rows are numbered.
    rank = F.row_number().over(Window.orderBy(F.desc("score"), "review_id"))
    return best.select(rank.alias("rank"), "review_id", "business_id", "score")


def reviews_with_user(reviews: DataFrame) -> DataFrame:
    """Reviews naming a usable author."""
    return reviews.where(usable_user("user_id")).select("review_id", "user_id", "business_id")


def approx_distinct_reviewers(reviews: DataFrame) -> DataFrame:
    """HyperLogLog estimate of distinct reviewers per business."""
    used = clean_ids(reviews).where(usable_user("user_id"))
    return approx_distinct(used, "business_id", "user_id", alias="approx_reviewers")


def approx_heavy_businesses(reviews: DataFrame, share: float = 0.01) -> DataFrame:
    """Businesses holding at least ``share`` of all review rows."""
    hits = heavy_hitters(reviews, strip_id("business_id"), share, alias="est_n")
    return hits.select(F.col("key").alias("business_id"), "est_n")


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

STRIP_SQL = r"regexp_replace({0}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
ID_SQL = STRIP_SQL.format("business_id")
USABLE_USER_SQL = "user_id IS NOT NULL AND user_id <> '' AND user_id <> 'NaN'"
RATING_SQL = "stars IS NOT NULL AND NOT isnan(stars)"

BUSINESS_MEANS_SQL = f"""
SELECT {ID_SQL} AS business_id, count(*) AS n_reviews, count(stars) AS n_rated,
       avg(CAST(stars AS DOUBLE)) AS avg_stars
FROM reviews GROUP BY 1
"""

EXPORT_REVIEW_COUNTS_SQL = f"SELECT {ID_SQL} AS business_id, count(*) AS n FROM reviews GROUP BY 1"

RATED_MEANS_CTE = f"""
means AS (
  SELECT {ID_SQL} AS business_id, avg(CAST(stars AS DOUBLE)) AS avg_stars
  FROM reviews WHERE stars IS NOT NULL GROUP BY 1
)
"""

BUSINESS_RANK_BY_MEAN_SQL = "WITH " + RATED_MEANS_CTE + """
SELECT business_id, avg_stars, rank() OVER (ORDER BY avg_stars DESC) AS rank FROM means
"""

TOP_K_BY_MEAN_SQL = "WITH " + RATED_MEANS_CTE + """
SELECT business_id, avg_stars FROM means ORDER BY avg_stars DESC, business_id LIMIT 10
"""

USABLE_STATS_CTE = f"""
stats AS (
  SELECT {ID_SQL} AS business_id, count(*) AS n_rated, sum(CAST(stars AS DOUBLE)) AS sum_stars,
         avg(CAST(stars AS DOUBLE)) AS avg_stars
  FROM reviews WHERE {RATING_SQL} GROUP BY 1
)
"""

TOP_RATED_MIN_REVIEWS_SQL = "WITH " + USABLE_STATS_CTE + """
SELECT business_id, avg_stars, n_rated FROM stats WHERE n_rated >= 20
ORDER BY avg_stars DESC, n_rated DESC, business_id LIMIT 10
"""

BAYESIAN_TOP_RATED_SQL = "WITH " + USABLE_STATS_CTE + """,
overall AS (SELECT sum(sum_stars) / sum(n_rated) AS m FROM stats)
SELECT business_id, (10 * m + sum_stars) / (10 + n_rated) AS score, n_rated
FROM stats, overall ORDER BY score DESC, n_rated DESC, business_id LIMIT 10
"""

RATING_HISTOGRAM_SQL = f"""
SELECT {ID_SQL} AS business_id, stars, count(*) AS n FROM reviews WHERE {RATING_SQL} GROUP BY 1, 2
"""

MONTHLY_REVIEW_COUNTS_SQL = """
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month,
       count(DISTINCT review_id) AS n_reviews, count(*) AS n_rows
FROM reviews GROUP BY 1
"""

BUSINESS_RATING_TREND_SQL = f"""
SELECT {ID_SQL} AS business_id, CAST(year(created_at) AS INTEGER) AS year, count(*) AS n_rated,
       avg(CAST(stars AS DOUBLE)) AS avg_stars
FROM reviews WHERE {RATING_SQL} GROUP BY 1, 2
"""

TEXT_LENGTH_STATS_SQL = f"""
SELECT {ID_SQL} AS business_id, count(*) AS n_texts, avg(length(text)) AS avg_chars,
       max(length(text)) AS max_chars
FROM reviews WHERE text IS NOT NULL GROUP BY 1
"""

KEYWORD_REVIEWS_SQL = """
SELECT review_id, business_id FROM reviews
WHERE text IS NOT NULL AND regexp_matches(lower(text), '(^|[^\\p{L}\\p{N}])service([^\\p{L}\\p{N}]|$)')
"""

WORD_COUNTS_SQL = """
SELECT word, count(*) AS n FROM (
  SELECT unnest(regexp_split_to_array(lower(text), '[^\\p{L}\\p{N}]+')) AS word
  FROM reviews WHERE text IS NOT NULL)
WHERE word <> '' GROUP BY word
"""

BUSINESS_MONTHLY_TREND_SQL = f"""
WITH monthly AS (
  SELECT {ID_SQL} AS business_id, CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS n
  FROM reviews GROUP BY 1, 2
)
SELECT a.business_id, a.month, a.n, sum(b.n) AS trailing_n
FROM monthly a JOIN monthly b
  ON a.business_id = b.business_id AND b.month <= a.month AND b.month > a.month - INTERVAL 3 MONTH
GROUP BY a.business_id, a.month, a.n
"""

LATE_REVIEWS_SQL = """
SELECT review_id, business_id, created_at, ingested_at,
       CAST(floor((epoch_us(ingested_at) - epoch_us(created_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM reviews WHERE epoch_us(ingested_at) - epoch_us(created_at) > 86400000000
"""

REVIEWS_AUDIT_SQL = f"""
SELECT count(*) AS rows,
       count(*) FILTER (WHERE stars IS NULL) AS null_stars,
       count(*) FILTER (WHERE isnan(stars)) AS nan_stars,
       count(*) FILTER (WHERE NOT ({USABLE_USER_SQL})) AS unusable_users,
       count(*) FILTER (WHERE text IS NULL) AS missing_text,
       count(*) FILTER (WHERE business_id <> {ID_SQL}) AS padded_business_ids,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(created_at) > 86400000000) AS late_rows,
       (SELECT count(DISTINCT review_id) FROM reviews) AS distinct_review_ids,
       (SELECT count(*) FROM (SELECT review_id FROM reviews GROUP BY review_id HAVING count(*) >= 2))
         AS repeated_review_ids
FROM reviews
"""

DUPLICATE_REVIEWS_SQL = """
SELECT review_id, count(*) AS n_rows, count(DISTINCT ingested_at) AS n_versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM reviews GROUP BY review_id HAVING count(*) >= 2
"""

# Latest delivered version per review_id, as a CTE named "kept".
LATEST_REVIEWS_CTE = """
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn FROM reviews)
  WHERE rn = 1
)
"""

DEDUP_REVIEWS_SQL = "WITH " + LATEST_REVIEWS_CTE + """
SELECT review_id, business_id, user_id, stars, text, created_at, ingested_at, useful, funny, cool FROM kept
"""

REPEAT_REVIEWERS_SQL = f"""
SELECT {ID_SQL} AS business_id, user_id, count(DISTINCT review_id) AS n_reviews
FROM reviews WHERE {USABLE_USER_SQL} GROUP BY 1, 2 HAVING count(DISTINCT review_id) >= 2
"""

REVIEWS_WITH_USER_SQL = f"""
SELECT review_id, user_id, business_id FROM reviews WHERE {USABLE_USER_SQL}
"""

RENDER_MEANS_TEXT_SQL = "WITH " + RATED_MEANS_CTE + """
SELECT business_id,
       CASE WHEN isnan(avg_stars) THEN 'NaN'
            WHEN CAST(CAST(avg_stars AS FLOAT) AS VARCHAR) LIKE '%.%' THEN CAST(CAST(avg_stars AS FLOAT) AS VARCHAR)
            ELSE CAST(CAST(avg_stars AS FLOAT) AS VARCHAR) || '.0' END AS avg_text
FROM means
"""

REVIEWER_RETENTION_SQL = f"""
WITH active AS (
  SELECT DISTINCT user_id, year(created_at) AS y FROM reviews WHERE {USABLE_USER_SQL}
),
cohorts AS (SELECT user_id, min(y) AS cohort FROM active GROUP BY 1),
grid AS (
  SELECT cohort, count(*) AS n, unnest(range(0, (SELECT max(y) FROM active) - cohort + 1)) AS since
  FROM cohorts GROUP BY cohort
)
SELECT CAST(g.cohort AS INTEGER) AS cohort_year, CAST(since AS INTEGER) AS years_since, g.n AS n_reviewers,
       count(a.user_id) AS n_active, count(a.user_id) / g.n AS retention
FROM grid g JOIN cohorts c ON c.cohort = g.cohort
LEFT JOIN active a ON a.user_id = c.user_id AND a.y = g.cohort + g.since
GROUP BY g.cohort, since, g.n
"""

SEARCH_REVIEWS_SQL = "WITH " + LATEST_REVIEWS_CTE + """,
texts AS (
  SELECT review_id, business_id,
         list_transform(list_filter(regexp_split_to_array(text, '[^\\p{L}\\p{N}]+'), lambda x: x <> ''), lambda x: lower(x)) AS w
  FROM kept WHERE text IS NOT NULL
),
filled AS (SELECT * FROM texts WHERE len(w) > 0),
totals AS (SELECT count(*) AS n, avg(len(w)) AS avglen FROM filled),
hits AS (
  SELECT review_id, business_id, len(w) AS len, term, len(list_filter(w, lambda x: x = term)) AS tf
  FROM filled, (SELECT unnest(['café', 'service']) AS term)
),
found AS (SELECT *, count(*) OVER (PARTITION BY term) AS df FROM hits WHERE tf > 0),
scored AS (
  SELECT review_id, business_id,
         round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 0.3 + 0.9 * len / avglen)), 6) AS score
  FROM found, totals GROUP BY 1, 2
)
SELECT row_number() OVER (ORDER BY score DESC, review_id) AS rank, review_id, business_id, score
FROM scored ORDER BY rank LIMIT 20
"""
