"""Every query finishes on empty tables; global figures still give their one row."""

from __future__ import annotations

import pytest

from revlens.sources.tables import BUSINESSES_SCHEMA, DUMP_LINES_SCHEMA, REVIEWERS_SCHEMA, REVIEWS_SCHEMA

from .test_dump_queries import CASES as DUMP_CASES
from .test_typed_queries import CASES as TYPED_CASES

ONE_ROW = {"dump_line_audit", "reviews_audit", "businesses_audit"}


@pytest.fixture(scope="module")
def empty(spark):
    return {
        "dump": spark.createDataFrame([], DUMP_LINES_SCHEMA),
        "b": spark.createDataFrame([], BUSINESSES_SCHEMA),
        "r": spark.createDataFrame([], REVIEWS_SCHEMA),
        "u": spark.createDataFrame([], REVIEWERS_SCHEMA),
    }


@pytest.mark.parametrize("name,build", [(c[0], c[1]) for c in DUMP_CASES], ids=[c[0] for c in DUMP_CASES])
def test_dump_queries_on_empty_input(empty, name, build):
    rows = build(empty["dump"]).collect()
    assert len(rows) == (1 if name in ONE_ROW else 0)


@pytest.mark.parametrize("name", list(TYPED_CASES))
def test_typed_queries_on_empty_input(empty, name):
    build = TYPED_CASES[name][0]
    rows = build(empty["b"], empty["r"], empty["u"]).collect()
    if name in ONE_ROW:
        assert len(rows) == 1
    elif name == "place_review_counts":
        assert all(r.n_businesses == 0 and r.n_reviews == 0 for r in rows) and len(rows) == 3
    else:
        assert rows == []
