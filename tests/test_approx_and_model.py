"""Approximate queries against exact brute-force answers, and the rating model's quality."""

from __future__ import annotations

import pytest

from revlens.plans import combined_queries as C
from revlens.plans import rating_model as M
from revlens.plans import review_queries as R
from revlens.sources.tables import businesses, reviews

from .conftest import data_dir, duck

STRIP = r"regexp_replace(business_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_reviewers_within_bounds(spark, scale):
    folder = data_dir(scale)
    got = {r[0]: r[1] for r in R.approx_distinct_reviewers(reviews(spark, folder)).collect()}
    exact = dict(
        duck(folder)
        .execute(
            f"SELECT {STRIP}, count(DISTINCT user_id) FROM reviews "
            "WHERE user_id IS NOT NULL AND user_id <> '' AND user_id <> 'NaN' GROUP BY 1"
        )
        .fetchall()
    )
    assert set(got) == set(exact)
    errors = [abs(got[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.25
    assert sum(e <= 0.10 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_businesses_bounds(spark, scale):
    folder = data_dir(scale)
    got = {r[0]: r[1] for r in R.approx_heavy_businesses(reviews(spark, folder)).collect()}
    con = duck(folder)
    total = con.execute("SELECT count(*) FROM reviews").fetchone()[0]
    counts = dict(con.execute(f"SELECT {STRIP}, count(*) FROM reviews GROUP BY 1").fetchall())
    must = {k for k, v in counts.items() if v >= 0.01 * total}
    assert must <= set(got)
    assert all(counts[k] >= 0.005 * total for k in got)
    assert all(abs(got[k] - counts[k]) <= 0.005 * total for k in got)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_median_rank_error(spark, scale):
    folder = data_dir(scale)
    got = {(r[0], r[1]): (r[2], r[3]) for r in C.approx_median_stars(businesses(spark, folder), reviews(spark, folder)).collect()}
    sql = f"""
    WITH cur AS (
      SELECT * FROM (SELECT *, {STRIP} AS id,
                     row_number() OVER (PARTITION BY {STRIP} ORDER BY updated_at DESC, business_id) AS rn
                     FROM businesses) WHERE rn = 1 AND city IS NOT NULL AND state IS NOT NULL)
    SELECT cur.city, cur.state, list(r.stars ORDER BY r.stars)
    FROM cur JOIN (SELECT {STRIP} AS id, stars FROM reviews WHERE stars IS NOT NULL AND NOT isnan(stars)) r
    ON r.id = cur.id GROUP BY 1, 2
    """
    exact = {(c, s): v for c, s, v in duck(folder).execute(sql).fetchall()}
    assert set(got) == set(exact)
    for key, values in exact.items():
        median, n = got[key]
        assert n == len(values)
        assert median in values
        below = sum(v < median for v in values)
        at_or_below = sum(v <= median for v in values)
        assert below <= n / 2 + 0.01 * n
        assert at_or_below >= n / 2 - 0.01 * n


def test_rating_model_beats_baseline_and_is_deterministic(spark):
    table = reviews(spark, data_dir("sf0.01"))
    first = M.star_rating_from_text(table)
    stats = M.evaluate(table)
    assert stats["hits"] >= stats["baseline_hits"]
    assert stats["mae"] <= stats["baseline_mae"]
    again = M.star_rating_from_text(table)
    assert sorted(tuple(r) for r in first.collect()) == sorted(tuple(r) for r in again.collect())
    assert {r[0] for r in first.select("predicted").distinct().collect()} <= {1, 2, 3, 4, 5}


def test_class_sums_are_made_in_few_tasks(spark, monkeypatch):
    tasks = []
    fit = M.NaiveBayes.fit
    monkeypatch.setattr(M.NaiveBayes, "fit", lambda self, rows: tasks.append(rows.rdd.getNumPartitions()) or fit(self, rows))
    rows = spark.createDataFrame([("good food", 5.0), ("bad food", 1.0)] * 40, "text string, stars double")
    M.train(rows.repartition(80))
    assert tasks == [min(spark.sparkContext.defaultParallelism, M.SUM_TASKS)]


def test_rating_model_needs_training_rows(spark):
    from revlens.sources.tables import REVIEWS_SCHEMA

    with pytest.raises(ValueError, match="no usable reviews"):
        M.star_rating_from_text(spark.createDataFrame([], REVIEWS_SCHEMA))


def test_small_groups_are_counted_within_a_quarter(spark):
    rows = spark.range(60_000).selectExpr("id div 3 AS k", "md5(string(id)) AS v")
    from revlens.operators.sketches import approx_distinct

    assert approx_distinct(rows, "k", "v").where("approx_distinct != 3").count() == 0
