"""Exactly-once publishing of a micro-batch into a versioned table.

``foreachBatch`` may run the same batch again after a restart.  Each batch
commits version ``batch_id + 1`` of the target; a batch whose version is
already committed is only drained (run without publishing), so a replayed
batch changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from revlens.sources import versioned


def batch_committed(spark: SparkSession, root: str, batch_id: int) -> bool:
    """Whether ``batch_id`` already has a committed version under ``root``."""
    return any(number == batch_id + 1 for number, _ in versioned.committed_versions(spark, root))


def drain(batch: DataFrame) -> None:
    """Run a replayed batch to the end without publishing it.

    A stateful query commits its state only when every partition of the batch
    has been processed, so a batch that is skipped for publishing still runs
    through the no-op sink.
    """
    batch.write.format("noop").mode("overwrite").save()


def commit_batch(spark: SparkSession, root: str, batch_id: int, datasets: dict[str, DataFrame]) -> None:
    """Commit ``datasets`` as the version of ``batch_id`` unless it is already committed."""
    if batch_committed(spark, root, batch_id):
        return
    number = batch_id + 1
    path = f"{root}/v{number:06d}-{uuid.uuid4().hex[:8]}"
    for name, df in datasets.items():
        df.write.mode("errorifexists").parquet(f"{path}/{name}")
    spark.createDataFrame([(number,)], "version long").write.mode("errorifexists").json(
        f"{path}/{versioned.MARKER}"
    )
