"""Shared work folders for job outputs, intermediates and stream checkpoints.

Jobs never write to a machine-local temporary folder: on a cluster every
executor must see what a job writes.  The shared root is the folder the
session names in ``spark.checkpoint.dir`` (the same place ``DataFrame.checkpoint``
writes to).  Each job run takes a fresh sub-folder, so runs never collide and
nothing has to be deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises if the session names none: a job cannot guess a folder that all
    executors share.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        sc_dir = spark.sparkContext.getCheckpointDir()
        root = sc_dir if sc_dir else None
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every executor can reach"
        )
    ensure_checkpoint_dir(spark, root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, root: str) -> None:
    """Make ``DataFrame.checkpoint`` usable under ``root`` if the context lacks a folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared root for one job run."""
    return f"{shared_root(spark)}/revlens/{label}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised to the shared checkpoint folder, with its lineage cut.

    Used where a result is read more than once, or where a long chain of
    iterations would otherwise grow the plan without bound.  Survives the loss
    of executors, unlike a local checkpoint or a cache.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to a fresh folder under the shared root and read back.

    For results that are joined again and again.  A checkpoint keeps the size that
    the planner guessed, and a join's guess is the product of its sides, so over
    a few rounds of self-joins it grows to a number of millions of digits in
    the driver.  Files are taken at the size they have.
    """
    path = fresh_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
