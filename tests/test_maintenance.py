"""Maintained tables: order-independent merges, idempotent reruns, resumable batches."""

from __future__ import annotations

import datetime as dt

from revlens.plans import business_queries as B
from revlens.plans import maintenance as M
from revlens.plans import review_queries as R
from revlens.sources import versioned
from revlens.sources.tables import businesses, reviews

from .conftest import assert_same_rows, rows_of


def test_upsert_any_order_equals_current(spark, odd, tmp_path):
    table = businesses(spark, odd)
    early = table.where("updated_at < '2016-01-01'")
    late = table.where("updated_at >= '2016-01-01'")
    expected = rows_of(B.current_businesses(table))
    for i, order in enumerate([[early, late], [late, early, late]]):
        root = str(tmp_path / f"t{i}")
        for updates in order:
            M.upsert(spark, root, updates, M.merge_business_updates)
        got = versioned.read_latest(spark, root).select("business_id", *M.BUSINESS_COLUMNS)
        assert_same_rows(rows_of(got), expected)


def test_review_merge_keeps_latest(spark, odd, tmp_path):
    table = reviews(spark, odd)
    root = str(tmp_path / "clean")
    for delivery in [table.where("ingested_at >= '2018-01-01'"), table.where("ingested_at < '2018-01-01'"), table]:
        M.upsert(spark, root, delivery, M.merge_review_deliveries)
    got = versioned.read_latest(spark, root).select(*M.REVIEW_COLUMNS)
    assert_same_rows(rows_of(got), rows_of(R.dedup_reviews(table)))


def test_daily_batches_resume_without_double_counting(spark, odd, tmp_path):
    table = reviews(spark, odd)
    root = str(tmp_path / "means")
    _, applied = M.apply_daily_batches(spark, root, table, through="2012-06-30")
    assert applied
    # A rerun with the same stop finds nothing new.
    _, applied_again = M.apply_daily_batches(spark, root, table, through="2012-06-30")
    assert not applied_again
    M.apply_daily_batches(spark, root, table)
    state = versioned.read_latest(spark, root, "state")
    got = rows_of(M.business_means_view(state))
    stats = R.usable_stats(table).select("business_id", "n_rated", "sum_stars", "avg_stars")
    assert_same_rows(got, rows_of(stats))
    applied_dates = versioned.read_latest(spark, root, "applied")
    assert applied_dates.count() == applied_dates.distinct().count()
    assert applied_dates.where(applied_dates.batch_date > dt.date(2030, 1, 1)).count() == 0


def test_rows_arriving_later_on_an_applied_day_are_counted(spark, tmp_path):
    rows = [("b", 4.0, dt.datetime(2020, 5, 1, 8)), ("b", 2.0, dt.datetime(2020, 5, 1, 20)), ("b", 3.0, dt.datetime(2020, 5, 2, 1))]
    table = spark.createDataFrame(rows, "business_id string, stars double, ingested_at timestamp")
    root = str(tmp_path / "means")
    for hour, n in (("2020-05-01 12:00", 1), ("2020-05-01 23:00", 2), ("2020-05-03", 3)):
        _, applied = M.apply_daily_batches(spark, root, table.where(f"ingested_at < '{hour}'"))
        assert applied
        assert [r.n_rated for r in M.business_means_view(versioned.read_latest(spark, root, "state")).collect()] == [n]
    state = versioned.read_latest(spark, root, "state")
    assert [r.avg_stars for r in M.business_means_view(state, through="2020-05-01").collect()] == [3.0]
    assert not M.apply_daily_batches(spark, root, table)[1]
