"""Helpers shared by the job modules."""

from __future__ import annotations

import json
import logging

from pyspark.sql import SparkSession

from revlens.sources.workspace import fresh_dir

log = logging.getLogger("revlens.jobs")


def out_folder(spark: SparkSession, label: str, out_dir: str | None) -> str:
    """The folder a job writes to: ``out_dir`` when given, else a fresh shared folder."""
    return out_dir.rstrip("/") if out_dir else fresh_dir(spark, label)


def write_figures(spark: SparkSession, path: str, figures: dict) -> None:
    """Record a job's figures (counters) as one JSON line next to its output."""
    log.info("%s: %s", path, json.dumps(figures, default=str))
    spark.createDataFrame([(json.dumps(figures, default=str),)], "value string").coalesce(1).write.mode(
        "errorifexists"
    ).text(path)
