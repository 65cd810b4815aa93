"""Business, review and combined queries against their DuckDB statements."""

from __future__ import annotations

import pytest

from revlens.plans import business_queries as B
from revlens.plans import combined_queries as C
from revlens.plans import recommendations, warehouse
from revlens.plans import review_queries as R
from revlens.sources.tables import businesses, reviewers, reviews

from .conftest import assert_same_rows, data_dir, duck, duck_rows, rows_of

# name -> (build(businesses, reviews, reviewers), sql, ordered)
CASES = {
    "current_businesses": (lambda b, r, u: B.current_businesses(b), B.CURRENT_BUSINESSES_SQL, False),
    "known_businesses": (lambda b, r, u: B.known_businesses(b), B.KNOWN_BUSINESSES_SQL, False),
    "businesses_by_address_ci": (lambda b, r, u: B.businesses_by_address_ci(b), B.BUSINESSES_BY_ADDRESS_CI_SQL, False),
    "businesses_by_address_typed": (
        lambda b, r, u: B.businesses_by_address_typed(b),
        B.BUSINESSES_BY_ADDRESS_TYPED_SQL,
        True,
    ),
    "distinct_business_rows": (lambda b, r, u: B.distinct_business_rows(b), B.DISTINCT_BUSINESS_ROWS_SQL, False),
    "business_categories": (lambda b, r, u: B.business_categories(b), B.BUSINESS_CATEGORIES_SQL, False),
    "normalize_ids": (lambda b, r, u: B.normalize_ids(b, r), B.NORMALIZE_IDS_SQL, False),
    "businesses_audit": (lambda b, r, u: B.businesses_audit(b), B.BUSINESSES_AUDIT_SQL, False),
    "business_version_changes": (
        lambda b, r, u: B.business_version_changes(b),
        B.BUSINESS_VERSION_CHANGES_SQL,
        False,
    ),
    "tag_and_untag_rows": (lambda b, r, u: B.tag_and_untag_rows(b), B.TAG_AND_UNTAG_ROWS_SQL, False),
    "business_means": (lambda b, r, u: R.business_means(r), R.BUSINESS_MEANS_SQL, False),
    "export_review_counts": (lambda b, r, u: R.review_counts(r), R.EXPORT_REVIEW_COUNTS_SQL, False),
    "business_rank_by_mean": (lambda b, r, u: R.business_rank_by_mean(r), R.BUSINESS_RANK_BY_MEAN_SQL, False),
    "top_k_by_mean": (lambda b, r, u: R.top_k_by_mean(r), R.TOP_K_BY_MEAN_SQL, True),
    "top_rated_min_reviews": (lambda b, r, u: R.top_rated_min_reviews(r), R.TOP_RATED_MIN_REVIEWS_SQL, True),
    "bayesian_top_rated": (lambda b, r, u: R.bayesian_top_rated(r), R.BAYESIAN_TOP_RATED_SQL, True),
    "render_means_text": (lambda b, r, u: R.render_means_text(r), R.RENDER_MEANS_TEXT_SQL, False),
    "rating_histogram": (lambda b, r, u: R.rating_histogram(r), R.RATING_HISTOGRAM_SQL, False),
    "monthly_review_counts": (lambda b, r, u: R.monthly_review_counts(r), R.MONTHLY_REVIEW_COUNTS_SQL, False),
    "business_rating_trend": (lambda b, r, u: R.business_rating_trend(r), R.BUSINESS_RATING_TREND_SQL, False),
    "text_length_stats": (lambda b, r, u: R.text_length_stats(r), R.TEXT_LENGTH_STATS_SQL, False),
    "keyword_reviews": (lambda b, r, u: R.keyword_reviews(r), R.KEYWORD_REVIEWS_SQL, False),
    "word_counts": (lambda b, r, u: R.word_counts(r), R.WORD_COUNTS_SQL, False),
    "late_reviews": (lambda b, r, u: R.late_reviews(r), R.LATE_REVIEWS_SQL, False),
    "business_monthly_trend": (
        lambda b, r, u: R.business_monthly_trend(r),
        R.BUSINESS_MONTHLY_TREND_SQL,
        False,
    ),
    "duplicate_reviews": (lambda b, r, u: R.duplicate_reviews(r), R.DUPLICATE_REVIEWS_SQL, False),
    "reviews_audit": (lambda b, r, u: R.reviews_audit(r), R.REVIEWS_AUDIT_SQL, False),
    "dedup_reviews": (lambda b, r, u: R.dedup_reviews(r), R.DEDUP_REVIEWS_SQL, False),
    "repeat_reviewers": (lambda b, r, u: R.repeat_reviewers(r), R.REPEAT_REVIEWERS_SQL, False),
    "reviewer_retention": (lambda b, r, u: R.reviewer_retention(r), R.REVIEWER_RETENTION_SQL, False),
    "search_reviews": (lambda b, r, u: R.search_reviews(r), R.SEARCH_REVIEWS_SQL, True),
    "reviews_with_user": (lambda b, r, u: R.reviews_with_user(r), R.REVIEWS_WITH_USER_SQL, False),
    "recommend_businesses": (
        lambda b, r, u: recommendations.recommend_businesses(r),
        recommendations.RECOMMEND_BUSINESSES_SQL,
        False,
    ),
    "review_warehouse": (
        lambda b, r, u: warehouse.review_facts(r, warehouse.business_versions(b), u),
        warehouse.REVIEW_WAREHOUSE_SQL,
        False,
    ),
    "reviews_with_business": (lambda b, r, u: C.reviews_with_business(r, b), C.REVIEWS_WITH_BUSINESS_SQL, False),
    "reviews_enriched_address": (
        lambda b, r, u: C.reviews_enriched_address(r, b),
        C.REVIEWS_ENRICHED_ADDRESS_SQL,
        False,
    ),
    "union_tagged_means": (lambda b, r, u: C.union_tagged_means(b, r), C.UNION_TAGGED_MEANS_SQL, False),
    "category_ratings": (lambda b, r, u: C.category_ratings(b, r), C.CATEGORY_RATINGS_SQL, False),
    "city_ratings": (lambda b, r, u: C.city_ratings(b, r), C.CITY_RATINGS_SQL, False),
    "category_rating_trend": (
        lambda b, r, u: C.category_rating_trend(b, r),
        C.CATEGORY_RATING_TREND_SQL,
        False,
    ),
    "top_rated_per_category": (
        lambda b, r, u: C.top_rated_per_category(b, r),
        C.TOP_RATED_PER_CATEGORY_SQL,
        False,
    ),
    "top_rated_per_city": (lambda b, r, u: C.top_rated_per_city(b, r), C.TOP_RATED_PER_CITY_SQL, False),
    "reviews_by_location_typed": (
        lambda b, r, u: C.reviews_by_location_typed(b, r),
        C.REVIEWS_BY_LOCATION_TYPED_SQL,
        False,
    ),
    "orphan_reviews": (lambda b, r, u: C.orphan_reviews(r, b), C.ORPHAN_REVIEWS_SQL, False),
    "businesses_without_reviews": (
        lambda b, r, u: C.businesses_without_reviews(b, r),
        C.BUSINESSES_WITHOUT_REVIEWS_SQL,
        False,
    ),
    "business_stars_reconciliation": (
        lambda b, r, u: C.business_stars_reconciliation(b, r),
        C.BUSINESS_STARS_RECONCILIATION_SQL,
        False,
    ),
    "review_count_reconciliation": (
        lambda b, r, u: C.review_count_reconciliation(b, r),
        C.REVIEW_COUNT_RECONCILIATION_SQL,
        False,
    ),
    "reviewer_stats_reconciliation": (
        lambda b, r, u: C.reviewer_stats_reconciliation(u, r),
        C.REVIEWER_STATS_RECONCILIATION_SQL,
        False,
    ),
    "business_summary": (lambda b, r, u: C.business_summary(b, r), C.BUSINESS_SUMMARY_SQL, False),
    "user_activity": (lambda b, r, u: C.user_activity(r, u), C.USER_ACTIVITY_SQL, False),
    "elite_reviewer_ratings": (
        lambda b, r, u: C.elite_reviewer_ratings(r, u),
        C.ELITE_REVIEWER_RATINGS_SQL,
        False,
    ),
    "place_review_counts": (lambda b, r, u: C.place_review_counts(b, r), C.PLACE_REVIEW_COUNTS_SQL, False),
    "reviewer_sessions": (lambda b, r, u: C.reviewer_sessions(r), C.REVIEWER_SESSIONS_SQL, False),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", list(CASES))
def test_matches_duckdb(spark, scale, name):
    build, sql, ordered = CASES[name]
    folder = data_dir(scale)
    df = build(businesses(spark, folder), reviews(spark, folder), reviewers(spark, folder))
    assert_same_rows(rows_of(df), duck_rows(duck(folder), sql), ordered=ordered)
