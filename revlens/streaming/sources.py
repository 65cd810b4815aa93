"""Streaming sources: folders of Parquet files that new data lands in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.sources.tables import DUMP_LINES_SCHEMA, REVIEWS_SCHEMA


def landing_stream(spark: SparkSession, landing_dir: str, schema, files_per_batch: int | None = 1) -> DataFrame:
    """Stream of the Parquet files landing in ``landing_dir``, oldest file first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def review_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Stream of review rows landing in ``landing_dir``."""
    return landing_stream(spark, landing_dir, REVIEWS_SCHEMA, files_per_batch)


def dump_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Stream of dump lines landing in ``landing_dir``."""
    return landing_stream(spark, landing_dir, DUMP_LINES_SCHEMA, files_per_batch)
