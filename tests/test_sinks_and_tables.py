"""Text sinks, text sources and versioned tables.

The rows below are made up for the test.
"""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import types as T

from revlens.sources import versioned
from revlens.sources.text import read_tsv, write_lines, write_tsv


def read_part_files(folder):
    data = b""
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path, "rb") as fh:
            data += fh.read()
    return data


def test_tsv_bytes_and_refusal(spark, tmp_path):
    df = spark.createDataFrame([("b,1", 3, None), ('q"x', 1, 2.5)], "id string, n long, v double")
    out = str(tmp_path / "tsv")
    write_tsv(df.coalesce(1), out)
    assert read_part_files(out) == 'b,1\t3\tNaN\nq"x\t1\t2.5\n'.encode()
    with pytest.raises(Exception):
        write_tsv(df, out)


def test_lines_have_no_trailing_tab(spark, tmp_path):
    df = spark.createDataFrame([("b2",), ("b1",)], "business_id string")
    out = str(tmp_path / "lines")
    write_lines(df.coalesce(1), "business_id", out)
    assert read_part_files(out) == b"b2\nb1\n"


def test_tsv_round_trip(spark, tmp_path):
    rows = [("plain", 1), ('quo"te', 22), ("com,ma", 3), ("ünï 日本", 4), ("tab\tinside", 5)]
    df = spark.createDataFrame(rows, "business_id string, n long")
    out = str(tmp_path / "rt")
    write_tsv(df, out)
    schema = T.StructType([T.StructField("business_id", T.StringType()), T.StructField("n", T.LongType())])
    assert sorted(tuple(r) for r in read_tsv(spark, out, schema).collect()) == sorted(rows)


def test_versioned_write_once_and_commit(spark, tmp_path):
    root = str(tmp_path / "table")
    first = spark.createDataFrame([(1,)], "x int")
    second = spark.createDataFrame([(2,)], "x int")
    v1, written = versioned.write_once(spark, root, {"data": first})
    assert written
    again, written_again = versioned.write_once(spark, root, {"data": second})
    assert (again, written_again) == (v1, False)
    assert [r.x for r in versioned.read_latest(spark, root).collect()] == [1]
    # A version without its commit marker is ignored.
    second.write.parquet(f"{root}/v000002-broken/data")
    assert versioned.latest_version(spark, root) == v1
    versioned.commit(spark, root, {"data": second})
    assert [r.x for r in versioned.read_latest(spark, root).collect()] == [2]


def test_schema_check_names_the_problem(spark, tmp_path):
    from revlens.sources.tables import SchemaMismatch, reviewers

    folder = tmp_path / "data"
    spark.createDataFrame([("u1", "x")], "user_id string, name string").write.parquet(
        str(folder / "reviewers.parquet")
    )
    with pytest.raises(SchemaMismatch, match="missing column member_since"):
        reviewers(spark, str(folder))
