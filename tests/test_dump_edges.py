"""Dump parsing and dump queries on small hand-built lines.

Every line below is made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql.utils import AnalysisException

from revlens.plans import dump_queries as Q
from revlens.sources import dump as D


def line(kind, business_id="NaN", address="NaN", categories="NaN", user="NaN", stars="NaN", text="NaN", last="x"):
    fields = ["NaN"] * 24
    fields[1] = text
    fields[2] = business_id
    fields[3] = address
    fields[8] = user
    fields[10] = categories
    fields[20] = stars
    fields[22] = kind
    fields[23] = last
    return "::".join(fields)


EDGE_LINES = [
    line("business", "b1", "2 Main St, Palo Alto", "['Food']"),
    line("business", "b2", "1 Oak Rd, Palos Verdes", "['Bars', 'Food']"),
    line("business", "b3", "palo alto", "['Shops']"),
    line("business", "b4", "Stanford, CA"),
    line("business", "b5", "NaN", "['Taxis']"),
    line("business", "b6", "9 STANFORD Ave", "['Books']"),
    line("business", "b1", "2 Main St, Palo Alto", "['Food']"),
    line("business", "b7", "Stanford, CA", "['Cafes']"),
    line("business", "b7", "Elm St, Dover", "['Cafes']"),
    line("review", "b1", user="u1", stars="5", text="t10"),
    line("review", "b1", user="u2", stars="4", text="t11"),
    line("review", "b1", user="u3", stars="4.0", text="t12"),
    line("review", "b4", user="u1", stars="5", text='say "hi"'),
    line("review", "b5", user="u1", stars="5", text="t14"),
    line("review", "b6", user="NaN", stars="3", text="t15"),
    line("REVIEW", "b6", user="u2", stars="2", text="t16"),
    line("review", "b7", user="u3", stars="3", text="t17"),
    line("review", "b9", user="u1", stars="5", text="t18"),
    line("review", "b6", user="", stars="3", text="t19"),
    line("review", "b6", user="u3", stars="1", text="t20", last=""),
    line("review", "b6", user="u3", stars="1", text="a::b"),
    line("user", user="u1"),
    "",
    "x::y",
]


@pytest.fixture(scope="module")
def edge_dump(spark):
    return spark.createDataFrame(list(enumerate(EDGE_LINES)), "line_id long, line string")


def test_field_counts(spark):
    cases = {
        "": 0,
        "a:::": 2,
        "::::": 0,
        ":::": 2,
        "a::": 1,
        "a::::": 1,
        "a:::::": 3,
        "x::y": 2,
        "a::b::": 2,
    }
    df = spark.createDataFrame([(i, s) for i, s in enumerate(cases)], "line_id long, line string")
    got = {r["line_id"]: (r["fields"], r["n_fields"]) for r in Q.parse_dump_fields(df).collect()}
    for i, (text, expected) in enumerate(cases.items()):
        fields, n = got[i]
        assert n == expected, text
        assert "::".join(fields) == text


def test_kind_counts(edge_dump):
    assert [tuple(r) for r in Q.kind_count(edge_dump, "review").collect()] == [("review", 9)]
    assert [tuple(r) for r in Q.kind_count(edge_dump, "business").collect()] == [("business", 9)]
    assert [tuple(r) for r in Q.kind_count(edge_dump, "user").collect()] == [("user", 1)]
    assert Q.kind_count(edge_dump, "nothing").count() == 0
    ci = {r["type"]: r["n"] for r in Q.kind_counts_ci(edge_dump).collect()}
    assert ci == {"review": 10, "business": 9, "user": 1}


def test_audit(edge_dump):
    row = Q.dump_line_audit(edge_dump).first()
    assert (row.lines_read, row.blank_lines, row.short_lines, row.well_formed) == (24, 1, 2, 21)


def test_businesses_by_address(edge_dump):
    assert [r[0] for r in Q.businesses_by_address(edge_dump).collect()] == ["b2", "b1", "b1"]


def test_top_rated(edge_dump):
    rows = [(r[0], round(r[1], 7)) for r in Q.top_rated(edge_dump).collect()]
    assert rows == [("b4", 5.0), ("b5", 5.0), ("b9", 5.0), ("b1", 4.3333333), ("b6", 3.0), ("b7", 3.0)]


def test_top_rated_details(edge_dump):
    result = Q.top_rated_details(Q.dump_means(edge_dump, strip=True), Q.known_dump_businesses(edge_dump))
    rows = [(r[0], r[1], r[2], round(r[3], 7)) for r in result.collect()]
    assert rows == [
        ("b1", "2 Main St, Palo Alto", "['Food']", 4.3333333),
        ("b6", "9 STANFORD Ave", "['Books']", 3.0),
        ("b7", "Elm St, Dover", "['Cafes']", 3.0),
        ("b7", "Stanford, CA", "['Cafes']", 3.0),
    ]


def test_reviews_by_location(edge_dump):
    rows = sorted(tuple(r) for r in Q.reviews_by_location(edge_dump).collect())
    assert rows == [("u1", 'say "hi"'), ("u2", "t16")]


def test_nan_rating_ranks_first(spark):
    lines = [line("review", "a", stars="5"), line("review", "a", stars="NaN"), line("review", "b", stars="5")]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    rows = Q.top_rated(df).collect()
    assert rows[0]["business_id"] == "a" and rows[0]["avg_stars"] != rows[0]["avg_stars"]


def test_bad_rating_fails(spark):
    lines = [line("review", "a", stars="abc")]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    with pytest.raises(Exception, match="not a number"):
        Q.top_rated(df).collect()
    assert Q.kind_count(df, "review").first()["n"] == 1


def test_padded_id_joins_after_strip(spark):
    lines = [
        line("business", "b6", "9 Stanford Ave", "['Books']"),
        line("review", "b6\t", user="u1", stars="4"),
    ]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    details = Q.top_rated_details(Q.dump_means(df, strip=True), Q.known_dump_businesses(df)).collect()
    assert [r["business_id"] for r in details] == ["b6"]
    # The location probe takes the id as written, so a padded review id misses.
    assert Q.reviews_by_location(df).count() == 0


def test_validation_and_ingest_laws(edge_dump):
    validation = {r["line_id"]: (r["type"], r["valid"], r["reason"]) for r in Q.line_validation(edge_dump).collect()}
    assert validation[22] == (None, False, "blank")
    assert validation[23] == (None, False, "short")
    assert validation[19][2] == "short"
    assert validation[15] == ("REVIEW", False, "unknown_kind")
    accepted, quarantine = Q.ingest_records(edge_dump)
    assert accepted.count() + quarantine.count() == len(EDGE_LINES)
    rows = Q.ingest_rows(edge_dump)
    assert rows.count() == len(EDGE_LINES)
    assert {r["table"] for r in rows.collect()} == {"business", "review", "user", "quarantine"}


def test_custom_separator(spark):
    df = spark.createDataFrame([(0, "a||b||"), (1, "a|||")], "line_id long, line string")
    got = {r["line_id"]: r["n_fields"] for r in D.parse_lines(df, "||").collect()}
    assert got == {0: 2, 1: 2}
    df2 = spark.createDataFrame([(0, "a;:b;:"), (1, ";:")], "line_id long, line string")
    got2 = {r["line_id"]: r["n_fields"] for r in D.parse_lines(df2, ";:").collect()}
    assert got2 == {0: 2, 1: 0}


def test_missing_table_is_an_error(spark, tmp_path):
    from revlens.sources.tables import dump_lines

    with pytest.raises(AnalysisException):
        dump_lines(spark, str(tmp_path)).count()


def test_ties_cut_by_id_and_details_join_before_cut(spark):
    lines = []
    for i in range(1, 13):
        bid = f"c{i:02d}"
        categories = "NaN" if i <= 2 else "['Food']"
        lines.append(line("business", bid, f"{i} Elm St", categories))
        lines.append(line("review", bid, user="u1", stars="5"))
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    assert [r[0] for r in Q.top_rated(df).collect()] == [f"c{i:02d}" for i in range(1, 11)]
    details = Q.top_rated_details(Q.dump_means(df, strip=True), Q.known_dump_businesses(df))
    assert [r[0] for r in details.collect()] == [f"c{i:02d}" for i in range(3, 13)]


def test_business_line_as_probe(spark):
    lines = [line("business", "b1", "1 Stanford Ave", "['Food']", user="owner1", text="about us")]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    assert [tuple(r) for r in Q.reviews_by_location(df).collect()] == [("owner1", "about us")]
