"""Readers for the four review-site tables.

Each table is one Parquet dataset named ``<table>.parquet`` inside a data
folder.  Readers return lazy DataFrames, so Catalyst prunes columns and pushes
filters into the Parquet scan of whatever plan uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DUMP_LINES = "dump_lines"
BUSINESSES = "businesses"
REVIEWS = "reviews"
REVIEWERS = "reviewers"

DUMP_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

BUSINESSES_SCHEMA = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("full_address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("categories", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("stars", T.FloatType()),
        T.StructField("review_count", T.IntegerType()),
        T.StructField("is_open", T.BooleanType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

REVIEWS_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("stars", T.FloatType()),
        T.StructField("text", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("useful", T.IntegerType()),
        T.StructField("funny", T.IntegerType()),
        T.StructField("cool", T.IntegerType()),
    ]
)

REVIEWERS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("member_since", T.TimestampType()),
        T.StructField("review_count", T.IntegerType()),
        T.StructField("average_stars", T.FloatType()),
        T.StructField("fans", T.IntegerType()),
        T.StructField("useful", T.IntegerType()),
        T.StructField("elite_years", T.ArrayType(T.IntegerType())),
    ]
)

SCHEMAS = {
    DUMP_LINES: DUMP_LINES_SCHEMA,
    BUSINESSES: BUSINESSES_SCHEMA,
    REVIEWS: REVIEWS_SCHEMA,
    REVIEWERS: REVIEWERS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


class SchemaMismatch(ValueError):
    """A table lacks a column the jobs read, or holds it with another type."""


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Fail fast when ``df`` lacks a known column of table ``name`` or types it differently.

    Extra columns are allowed.  Only metadata is inspected; nothing is read.
    """
    expected = SCHEMAS.get(name)
    if expected is None:
        return df
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table as a lazy DataFrame, after checking its schema."""
    return check_schema(spark.read.parquet(table_path(data_dir, name)), name)


def dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw dump, one row per line."""
    return read_table(spark, data_dir, DUMP_LINES)


def businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business rows, one per version."""
    return read_table(spark, data_dir, BUSINESSES)


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows, one per delivery."""
    return read_table(spark, data_dir, REVIEWS)


def reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewer profiles."""
    return read_table(spark, data_dir, REVIEWERS)
