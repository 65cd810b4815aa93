"""Physical plans: intended operators appear, no Python runs in the batch queries,
and results do not depend on the number of shuffle partitions."""

from __future__ import annotations

import pytest

from revlens.plans import dump_queries as Q
from revlens.plans import review_queries as R
from revlens.sources.tables import businesses, dump_lines, reviewers, reviews

from .conftest import assert_same_rows, data_dir, rows_of
from .test_dump_queries import CASES as DUMP_CASES
from .test_typed_queries import CASES as TYPED_CASES

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_batch_plans(spark):
    folder = data_dir("sf0.01")
    dump = dump_lines(spark, folder)
    b, r, u = businesses(spark, folder), reviews(spark, folder), reviewers(spark, folder)
    plans = [build(dump) for _, build, _, _ in DUMP_CASES]
    plans += [build(b, r, u) for build, _, _ in TYPED_CASES.values()]
    for df in plans:
        text = plan_text(df)
        assert not any(node in text for node in PYTHON_NODES), text


def test_top_k_is_take_ordered(spark):
    folder = data_dir("sf0.01")
    assert "TakeOrderedAndProject" in plan_text(Q.top_rated(dump_lines(spark, folder)))
    assert "TakeOrderedAndProject" in plan_text(R.top_k_by_mean(reviews(spark, folder)))


def test_location_lookup_is_broadcast_semi_join(spark):
    df = Q.reviews_by_location(dump_lines(spark, data_dir("sf0.01")))
    df.collect()
    text = plan_text(df)
    assert "BroadcastHashJoin" in text and "LeftSemi" in text


@pytest.mark.parametrize("name", ["category_ratings", "business_rank_by_mean", "co_review_components", "user_activity"])
def test_results_do_not_depend_on_partitions(spark, name):
    from revlens.plans import combined_queries as C

    builders = {
        "category_ratings": lambda b, r, u: C.category_ratings(b, r),
        "business_rank_by_mean": lambda b, r, u: R.business_rank_by_mean(r),
        "co_review_components": lambda b, r, u: C.co_review_components(r),
        "user_activity": lambda b, r, u: C.user_activity(r, u),
    }
    folder = data_dir("odd")
    results = []
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            b, r, u = businesses(spark, folder), reviews(spark, folder), reviewers(spark, folder)
            results.append(rows_of(builders[name](b, r, u)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert_same_rows(results[0], results[1])


def test_no_window_runs_in_a_single_partition(spark):
    folder = data_dir("sf0.01")
    dump = dump_lines(spark, folder)
    b, r, u = businesses(spark, folder), reviews(spark, folder), reviewers(spark, folder)
    plans = [build(dump) for _, build, _, _ in DUMP_CASES]
    plans += [build(b, r, u) for build, _, _ in TYPED_CASES.values()]
    for df in plans:
        text = plan_text(df)
        # A single-partition exchange is fine for merging one partial row per task,
        # never as the input of a window.
        assert not ("SinglePartition" in text and "Window" in text), text
