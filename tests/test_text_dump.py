"""Reading the dump from raw text files gives the same answers as the dump table."""

from __future__ import annotations

from pyspark.sql import functions as F

from revlens.plans import dump_queries as Q
from revlens.sources.dump import read_text_dump
from revlens.sources.tables import dump_lines

from .conftest import assert_same_rows, rows_of


def write_as_text_files(dump, folder, files=3):
    # One text file per range of line_id, named so that path order is read order.
    bounds = dump.approxQuantile("line_id", [i / files for i in range(1, files)], 0.0)
    edges = [None, *bounds, None]
    for i in range(files):
        cond = F.lit(True)
        if edges[i] is not None:
            cond &= F.col("line_id") > edges[i]
        if edges[i + 1] is not None:
            cond &= F.col("line_id") <= edges[i + 1]
        part = dump.where(cond).orderBy("line_id").coalesce(1).select(F.col("line").alias("value"))
        part.write.text(f"{folder}/file{i:02d}")


def test_text_dump_matches_table(spark, odd, tmp_path):
    table = dump_lines(spark, odd).where(~F.col("line").contains("\n") & ~F.col("line").contains("\r"))
    folder = str(tmp_path / "dump")
    write_as_text_files(table, folder)
    text = read_text_dump(spark, f"{folder}/*/part-*")
    assert text.count() == table.count()
    for build in (Q.kind_counts, Q.dump_line_audit, Q.top_rated, Q.business_address_lookup, Q.reviews_by_location):
        assert_same_rows(rows_of(build(text)), rows_of(build(table)))
    def field_rows(df):
        return sorted((tuple(r["fields"]), r["n_fields"]) for r in Q.parse_dump_fields(df).collect())

    assert field_rows(text) == field_rows(table)
