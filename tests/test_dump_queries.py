"""Dump queries against their DuckDB statements on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from revlens.plans import dump_queries as Q
from revlens.sources.tables import dump_lines

from .conftest import assert_same_rows, duck, duck_rows, rows_of

CASES = [
    ("parse_dump_fields", lambda d: Q.parse_dump_fields(d), Q.PARSE_DUMP_FIELDS_SQL, False),
    ("line_validation", lambda d: Q.line_validation(d), Q.LINE_VALIDATION_SQL, False),
    ("review_count", lambda d: Q.kind_count(d, "review"), Q.REVIEW_COUNT_SQL, False),
    ("business_count", lambda d: Q.kind_count(d, "business"), Q.BUSINESS_COUNT_SQL, False),
    ("user_count", lambda d: Q.kind_count(d, "user"), Q.USER_COUNT_SQL, False),
    ("kind_counts", Q.kind_counts, Q.KIND_COUNTS_SQL, False),
    ("kind_counts_ci", Q.kind_counts_ci, Q.KIND_COUNTS_CI_SQL, False),
    ("dump_line_audit", Q.dump_line_audit, Q.DUMP_LINE_AUDIT_SQL, False),
    ("businesses_by_address", Q.businesses_by_address, Q.BUSINESSES_BY_ADDRESS_SQL, True),
    ("top_rated", Q.top_rated, Q.TOP_RATED_SQL, True),
    (
        "top_rated_details",
        lambda d: Q.top_rated_details(Q.dump_means(d, strip=True), Q.known_dump_businesses(d)),
        Q.TOP_RATED_DETAILS_SQL,
        True,
    ),
    ("business_address_lookup", Q.business_address_lookup, Q.BUSINESS_ADDRESS_LOOKUP_SQL, False),
    ("reviews_by_location", Q.reviews_by_location, Q.REVIEWS_BY_LOCATION_SQL, False),
    ("ingest_dump", lambda d: Q.ingest_records(d)[0], Q.INGEST_DUMP_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,build,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, scale, name, build, sql, ordered):
    from .conftest import data_dir

    folder = data_dir(scale)
    actual = rows_of(build(dump_lines(spark, folder)))
    expected = duck_rows(duck(folder), sql)
    assert_same_rows(actual, expected, ordered=ordered)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fields_join_back_to_the_line(spark, scale):
    from pyspark.sql import functions as F

    from .conftest import data_dir

    dump = dump_lines(spark, data_dir(scale))
    parsed = Q.parse_dump_fields(dump).join(dump, "line_id")
    mismatches = parsed.where(F.array_join("fields", "::") != F.col("line")).count()
    assert mismatches == 0
    assert parsed.where(F.col("n_fields") > F.size("fields")).count() == 0
