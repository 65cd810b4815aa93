"""Jobs over the typed business, review and reviewer tables.

A job without its own docstring reads the tables it needs and returns the
plan of the same name in :mod:`revlens.plans`, whose docstring says what it
computes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from revlens.jobs._common import out_folder
from revlens.plans import business_queries as B
from revlens.plans import combined_queries as C
from revlens.plans import fair_ratings, phrase_index, rating_model, recommendations, warehouse
from revlens.plans import review_queries as R
from revlens.plans.bursts import overlapping_bursts as bursts_at_once
from revlens.plans.competitors import nearest_competitors as competitors
from revlens.plans.duplicate_businesses import duplicate_businesses as listed_twice
from revlens.plans.influence import influential_reviewers as by_influence
from revlens.plans.rating_cube import rating_cube as cube
from revlens.plans.similar_businesses import similar_businesses as most_alike
from revlens.sources import fs, versioned
from revlens.sources.tables import businesses, reviewers, reviews
from revlens.sources.text import read_tsv, write_tsv
from revlens.sources.workspace import checkpointed

COUNTS_SCHEMA = T.StructType(
    [T.StructField("business_id", T.StringType()), T.StructField("n", T.LongType())]
)


# Businesses ------------------------------------------------------------------


def current_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.current_businesses(businesses(spark, data_dir))


def known_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.known_businesses(businesses(spark, data_dir))


def businesses_by_address_ci(spark: SparkSession, data_dir: str, needle: str = "stanford") -> DataFrame:
    return B.businesses_by_address_ci(businesses(spark, data_dir), needle)


def businesses_by_address_typed(spark: SparkSession, data_dir: str, needle: str = "Palo") -> DataFrame:
    return B.businesses_by_address_typed(businesses(spark, data_dir), needle)


def distinct_business_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.distinct_business_rows(businesses(spark, data_dir))


def business_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.business_categories(businesses(spark, data_dir))


def business_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.business_version_changes(businesses(spark, data_dir))


def businesses_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.businesses_audit(businesses(spark, data_dir))


def normalize_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.normalize_ids(businesses(spark, data_dir), reviews(spark, data_dir))


def tag_and_untag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.tag_and_untag_rows(businesses(spark, data_dir))


# Reviews ---------------------------------------------------------------------


def export_review_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Review rows per business, written as ``business_id<TAB>n`` text lines (never overwriting)."""
    folder = out_folder(spark, "export_review_counts", out_dir)
    result = checkpointed(R.review_counts(reviews(spark, data_dir)))
    write_tsv(result, f"{folder}/counts")
    return result


def reload_review_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the review-count text export, then read it back with a declared schema."""
    folder = out_folder(spark, "reload_review_counts", out_dir)
    write_tsv(R.review_counts(reviews(spark, data_dir)), f"{folder}/counts")
    return read_tsv(spark, f"{folder}/counts", COUNTS_SCHEMA)


def business_means(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-business means saved as a table; the result is read from the saved table."""
    folder = out_folder(spark, "business_means", out_dir)
    version, _ = versioned.write_once(spark, folder, {"data": R.business_means(reviews(spark, data_dir))})
    return versioned.read(spark, version)


def business_rank_by_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.business_rank_by_mean(reviews(spark, data_dir))


def top_k_by_mean(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return R.top_k_by_mean(reviews(spark, data_dir), k)


def top_rated_min_reviews(spark: SparkSession, data_dir: str, k: int = 10, min_ratings: int = 20) -> DataFrame:
    return R.top_rated_min_reviews(reviews(spark, data_dir), k, min_ratings)


def bayesian_top_rated(spark: SparkSession, data_dir: str, k: int = 10, c: float = 10.0) -> DataFrame:
    return R.bayesian_top_rated(reviews(spark, data_dir), k, c)


def render_means_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.render_means_text(reviews(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rating_histogram(reviews(spark, data_dir))


def monthly_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_review_counts(reviews(spark, data_dir))


def business_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.business_rating_trend(reviews(spark, data_dir))


def text_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.text_length_stats(reviews(spark, data_dir))


def keyword_reviews(spark: SparkSession, data_dir: str, word: str = "service") -> DataFrame:
    return R.keyword_reviews(reviews(spark, data_dir), word)


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.word_counts(reviews(spark, data_dir))


def business_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.business_monthly_trend(reviews(spark, data_dir))


def late_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.late_reviews(reviews(spark, data_dir))


def reviews_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.reviews_audit(reviews(spark, data_dir))


def duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.duplicate_reviews(reviews(spark, data_dir))


def repeat_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.repeat_reviewers(reviews(spark, data_dir))


def reviewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.reviewer_retention(reviews(spark, data_dir))


def search_reviews(spark: SparkSession, data_dir: str, needle: str = "café service", k: int = 20) -> DataFrame:
    return R.search_reviews(reviews(spark, data_dir), needle, k)


def reviews_with_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.reviews_with_user(reviews(spark, data_dir))


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_distinct_reviewers(reviews(spark, data_dir))


def approx_heavy_businesses(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    return R.approx_heavy_businesses(reviews(spark, data_dir), share)


# Businesses with reviews or reviewers -----------------------------------------


def reviews_with_business(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.reviews_with_business(reviews(spark, data_dir), businesses(spark, data_dir))


def reviews_enriched_address(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.reviews_enriched_address(reviews(spark, data_dir), businesses(spark, data_dir))


def union_tagged_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.union_tagged_means(businesses(spark, data_dir), reviews(spark, data_dir))


def category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.category_ratings(businesses(spark, data_dir), reviews(spark, data_dir))


def category_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.category_rating_trend(businesses(spark, data_dir), reviews(spark, data_dir))


def city_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.city_ratings(businesses(spark, data_dir), reviews(spark, data_dir))


def top_rated_per_category(spark: SparkSession, data_dir: str, n: int = 3, min_ratings: int = 5) -> DataFrame:
    return C.top_rated_per_category(businesses(spark, data_dir), reviews(spark, data_dir), n, min_ratings)


def top_rated_per_city(spark: SparkSession, data_dir: str, n: int = 3, min_ratings: int = 5) -> DataFrame:
    return C.top_rated_per_city(businesses(spark, data_dir), reviews(spark, data_dir), n, min_ratings)


def reviews_by_location_typed(spark: SparkSession, data_dir: str, needle: str = "stanford") -> DataFrame:
    return C.reviews_by_location_typed(businesses(spark, data_dir), reviews(spark, data_dir), needle)


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.orphan_reviews(reviews(spark, data_dir), businesses(spark, data_dir))


def businesses_without_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.businesses_without_reviews(businesses(spark, data_dir), reviews(spark, data_dir))


def business_stars_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.business_stars_reconciliation(businesses(spark, data_dir), reviews(spark, data_dir))


def review_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.review_count_reconciliation(businesses(spark, data_dir), reviews(spark, data_dir))


def reviewer_stats_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.reviewer_stats_reconciliation(reviewers(spark, data_dir), reviews(spark, data_dir))


def business_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.business_summary(businesses(spark, data_dir), reviews(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.user_activity(reviews(spark, data_dir), reviewers(spark, data_dir))


def elite_reviewer_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.elite_reviewer_ratings(reviews(spark, data_dir), reviewers(spark, data_dir))


def place_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.place_review_counts(businesses(spark, data_dir), reviews(spark, data_dir))


def approx_median_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.approx_median_stars(businesses(spark, data_dir), reviews(spark, data_dir))


def reviewer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.reviewer_sessions(reviews(spark, data_dir))


def co_review_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.co_review_components(reviews(spark, data_dir))


def review_warehouse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write business versions, reviewers and reviews as three tables and return the reviews.

    Each table is written once: a rerun with the same ``out_dir`` goes on where
    a stopped run ended.
    """
    out = out_folder(spark, "review_warehouse", out_dir)
    versions, _ = versioned.write_once(
        spark, f"{out}/business_versions", {versioned.DATA: warehouse.business_versions(businesses(spark, data_dir))}
    )
    people, _ = versioned.write_once(spark, f"{out}/reviewers", {versioned.DATA: reviewers(spark, data_dir)})
    facts = warehouse.review_facts(
        reviews(spark, data_dir), versioned.read(spark, versions), versioned.read(spark, people)
    )
    written, _ = versioned.write_once(spark, f"{out}/reviews", {versioned.DATA: facts})
    return versioned.read(spark, written)


def similar_businesses(spark: SparkSession, data_dir: str, k: int = 5, min_shared: int = 2) -> DataFrame:
    return most_alike(reviews(spark, data_dir), k, min_shared)


def nearest_competitors(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return competitors(businesses(spark, data_dir), k)


def duplicate_businesses(spark: SparkSession, data_dir: str, max_edits: int = 2) -> DataFrame:
    return listed_twice(businesses(spark, data_dir), max_edits)


def overlapping_bursts(spark: SparkSession, data_dir: str, gap_days: int = 14, min_reviews: int = 3) -> DataFrame:
    return bursts_at_once(reviews(spark, data_dir), gap_days, min_reviews)


def rating_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return cube(reviews(spark, data_dir), businesses(spark, data_dir))


def phrase_search(spark: SparkSession, data_dir: str, phrase: str = "very good", index_dir: str | None = None) -> DataFrame:
    """Reviews with an exact phrase, from the word index in ``index_dir``, which is written if there is none."""
    folder = out_folder(spark, "phrase_search", index_dir)
    if not fs.exists(spark, f"{folder}/words/_SUCCESS"):
        phrase_index.write_index(reviews(spark, data_dir), f"{folder}/words")
    return phrase_index.find_phrase(phrase_index.stored_index(spark, f"{folder}/words"), phrase)


# Models of ratings and tastes --------------------------------------------------


def reviewer_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return fair_ratings.reviewer_adjusted_ratings(reviews(spark, data_dir))


def influential_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return by_influence(reviews(spark, data_dir))


def recommend_businesses(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return recommendations.recommend_businesses(reviews(spark, data_dir), k)


def star_rating_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on reviews written before 2024 and predict the stars of the newer ones."""
    return rating_model.star_rating_from_text(reviews(spark, data_dir))
