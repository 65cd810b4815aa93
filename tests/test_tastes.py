"""Fair ratings, recommendations, alerts and business versions on rows made up for the test."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from revlens.plans import fair_ratings, warehouse
from revlens.plans.fair_ratings import PENALTY, reviewer_adjusted_ratings
from revlens.plans.recommendations import hit_rate, recommend_businesses
from revlens.sources.tables import BUSINESSES_SCHEMA, REVIEWERS_SCHEMA, REVIEWS_SCHEMA
from revlens.streaming.review_streams import FIRST_ARRIVALS, rating_alerts

UTC = dt.timezone.utc
START = dt.datetime(2020, 1, 1, tzinfo=UTC)


def review(number, business, user, stars=4.0, when=START):
    return (f"r{number:04d}", business, user, stars, "ok", when, when + dt.timedelta(minutes=number), 0, 0, 0)


def test_adjusted_ratings_solve_the_penalised_least_squares(spark):
    random = np.random.default_rng(8)
    pairs = [(0, 0)] * 80 + list(zip(random.integers(0, 5, 200).tolist(), random.integers(0, 9, 200).tolist()))
    stars = random.integers(1, 6, len(pairs)).astype(float)
    rows = [review(i, f"b{b} ", f"u{u}", float(s)) for i, ((b, u), s) in enumerate(zip(pairs, stars))]
    odd = [review(900, "b0", "NaN", 1.0), review(901, "b0", "u1", float("nan")), review(902, "b8", None, 5.0), rows[3]]
    design = np.zeros((len(pairs), 14))
    for i, (b, u) in enumerate(pairs):
        design[i, [b, 5 + u]] = 1
    exact = np.linalg.solve(design.T @ design + PENALTY * np.eye(14), design.T @ (stars - stars.mean()))
    got = {r.business_id: r for r in reviewer_adjusted_ratings(spark.createDataFrame(rows + odd, REVIEWS_SCHEMA)).collect()}
    assert sorted(got) == [f"b{b}" for b in range(5)]
    for b in range(5):
        own = stars[[p[0] == b for p in pairs]]
        assert abs(got[f"b{b}"].adjusted / (stars.mean() + exact[b]) - 1) < 1e-3
        assert got[f"b{b}"].n_rated == len(own) and abs(got[f"b{b}"].avg_stars - own.mean()) < 1e-9
    assert reviewer_adjusted_ratings(spark.createDataFrame([], REVIEWS_SCHEMA)).count() == 0


def test_many_deviations_do_not_pass_through_the_driver(spark):
    ids = spark.range(60_000).select(F.concat(F.lit("b"), "id").alias("business_id"))
    pairs = ids.select("business_id", F.lit("u").alias("user_id"), F.lit(1).alias("n"), F.lit(1.0).alias("above_mean"))
    for n, broadcast in ((10, True), (60_000, False)):
        given = ids.limit(n).withColumn("deviation", F.lit(0.5))
        plan = fair_ratings._deviations(pairs, "user_id", given)._jdf.queryExecution().logical().toString()
        assert ("strategy=broadcast" in plan) == broadcast


def test_recommended_businesses_are_new_to_the_reviewer(spark):
    later = dt.datetime(2024, 5, 1, tzinfo=UTC)
    visits = [("a", "x"), ("a", "y"), ("a", "z"), ("b", "x"), ("b", "y"), ("c", "x"), ("c", "x")]
    rows = [review(i, b, u) for i, (u, b) in enumerate(visits)]
    rows += [review(50, "z", "c", when=later), review(51, "x", "c", when=later), review(52, "new", "c", when=later)]
    reviews = spark.createDataFrame(rows, REVIEWS_SCHEMA)
    picks = recommend_businesses(reviews, k=1)
    assert {tuple(r) for r in picks.collect()} == {("b", 1, "z"), ("c", 1, "y")}
    assert hit_rate(picks, reviews) == 0.0
    assert hit_rate(recommend_businesses(reviews, k=2), reviews) == 1.0


def test_alerts_do_not_depend_on_the_batches(spark):
    stars = [5, 5, 1, 1, 1, 5, 5, 5, 1, 1, 1]
    rows = [(f"r{i:02d}", "b", float(s), START + dt.timedelta(days=i)) for i, s in enumerate(stars)]
    rows.append(("r99", "b", None, START))
    # Means of the last three: -, -, 3.67, 2.33, 1, 2.33, 3.67, 5, 3.67, 2.33, 1.
    for cuts in ([12], [1, 12], [3, 4, 9, 12], list(range(1, 13))):
        found, recent, begin = [], None, 0
        for end in cuts:
            alerts, recent = rating_alerts(spark.createDataFrame(rows[begin:end], FIRST_ARRIVALS), recent, 3, 3.0)
            found += [r.review_id for r in alerts.collect()]
            begin = end
        assert found == ["r03", "r09"]
        assert recent.count() == 3


def test_a_review_keeps_the_business_details_of_its_time(spark):
    def version(business, day, city):
        return (business, "n", "a", city, "CA", "[]", 0.0, 0.0, 4.0, 1, True, START + dt.timedelta(days=day))

    businesses = spark.createDataFrame(
        [version("b", 10, "Old"), version("b\t", 10, "Copy"), version("b", 20, "New")], BUSINESSES_SCHEMA
    )
    days = [0, 10, 19, 20, 90]
    rows = [review(i, " b", "u", when=START + dt.timedelta(days=d)) for i, d in enumerate(days)] + [review(9, "gone", None)]
    reviewers = spark.createDataFrame([("u", "U", START, 1, 4.0, 0, 0, [])], REVIEWERS_SCHEMA)
    facts = warehouse.review_facts(
        spark.createDataFrame(rows, REVIEWS_SCHEMA), warehouse.business_versions(businesses), reviewers
    )
    got = [(r.business_id, r.city, r.known_reviewer) for r in facts.orderBy("review_id").collect()]
    assert got == [("b", c, True) for c in ("Old", "Old", "Old", "New", "New")] + [("gone", None, False)]
