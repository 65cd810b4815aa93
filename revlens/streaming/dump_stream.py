"""Streaming ingest of dump lines into typed tables with a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.plans.dump_queries import RECORD_COLUMNS, ingest_rows


def run_dump_ingest(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Check each arriving line on its own and append it to its table.

    The same per-line rules as the batch ingest produce one row per line
    tagged with its ``table`` (business, review, user or quarantine); the
    Parquet file sink partitions by that tag, so each table is its own
    folder.  The sink's commit log and the checkpointed source offsets write
    every line exactly once across stops and restarts.
    """
    rows = ingest_rows(stream)
    writer = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", out_dir)
        .partitionBy("table")
        .outputMode("append")
    )
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def ingested_tables(spark: SparkSession, out_dir: str) -> DataFrame:
    """Everything the sink has committed (read through its log, so partial files never show)."""
    return spark.read.parquet(out_dir)


def accepted_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """The accepted lines the sink has committed, in the typed record layout."""
    loaded = ingested_tables(spark, out_dir)
    return loaded.where(F.col("table") != F.lit("quarantine")).select(*RECORD_COLUMNS)
