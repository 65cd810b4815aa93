"""Append-only versions of a maintained table, committed atomically.

A maintained table (a deduplicated review table, a current-business table,
running per-business sums) lives in a folder of versions ``v000001-<tag>``.
A version holds one or more datasets written by Spark and counts only once a
small ``_commit`` marker has been written after all of them.  A job that dies
half-way leaves an uncommitted folder that readers ignore, and a rerun writes
the next version.  Readers always see the newest committed version.  Nothing
is ever deleted or overwritten, and every version is readable on its own, so
the lineage of a long chain of merges stays one Parquet scan long.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from revlens.sources import fs

DATA = "data"
MARKER = "_commit"


def _version_number(name: str) -> int | None:
    if not name.startswith("v") or "-" not in name:
        return None
    head = name[1:].split("-", 1)[0]
    return int(head) if head.isdigit() else None


def committed_versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(number, folder) of every committed version, oldest first."""
    found = []
    for name in fs.list_names(spark, root):
        number = _version_number(name)
        if number is not None and fs.exists(spark, f"{root}/{name}/{MARKER}/_SUCCESS"):
            found.append((number, f"{root}/{name}"))
    return sorted(found)


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed version, or None."""
    versions = committed_versions(spark, root)
    return versions[-1][1] if versions else None


def read(spark: SparkSession, version: str | None, name: str = DATA) -> DataFrame | None:
    """Dataset ``name`` of a committed version (None when there is no version)."""
    return spark.read.parquet(f"{version}/{name}") if version else None


def read_latest(spark: SparkSession, root: str, name: str = DATA) -> DataFrame | None:
    """Dataset ``name`` of the newest committed version, or None."""
    return read(spark, latest_version(spark, root), name)


def commit(
    spark: SparkSession,
    root: str,
    datasets: dict[str, DataFrame],
    partition_by: dict[str, list[str]] | None = None,
) -> str:
    """Write ``datasets`` as the next version under ``root``, then mark it committed."""
    versions = committed_versions(spark, root)
    number = versions[-1][0] + 1 if versions else 1
    path = f"{root}/v{number:06d}-{uuid.uuid4().hex[:8]}"
    for name, df in datasets.items():
        writer = df.write.mode("errorifexists")
        parts = (partition_by or {}).get(name)
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(f"{path}/{name}")
    spark.createDataFrame([(number,)], "version long").write.mode("errorifexists").json(f"{path}/{MARKER}")
    return path


def write_once(
    spark: SparkSession,
    root: str,
    datasets: dict[str, DataFrame],
    partition_by: dict[str, list[str]] | None = None,
) -> tuple[str, bool]:
    """Commit ``datasets`` unless a committed version exists; returns (version, written now).

    A rerun after a completed write leaves the existing version untouched, so
    the tables are written exactly once however often the job restarts.
    """
    existing = latest_version(spark, root)
    if existing:
        return existing, False
    return commit(spark, root, datasets, partition_by), True
