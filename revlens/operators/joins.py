"""Joins to a dimension whose size is measured before it is broadcast.

The planner's own broadcast choice rests on size estimates, and after a
filter or an aggregation those estimates are often the size of the whole input
table, so a dimension that is in fact tiny (the few businesses at one place)
would be joined with a shuffle of the large side.  Here the dimension is
materialised once -- checkpointed to the shared checkpoint folder, which also
cuts its lineage -- its rows and bytes are measured, and it is broadcast only
when the measured size is within the bound; otherwise the join is left to a
shuffle join (with AQE's skew handling).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.sources.workspace import checkpointed

DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024
ROW_OVERHEAD_BYTES = 32


def _payload_bytes(df: DataFrame):
    sizes = []
    for field in df.schema.fields:
        col = F.col(field.name)
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            sizes.append(F.coalesce(F.octet_length(col), F.lit(0)))
        else:
            sizes.append(F.lit(8))
    total = sizes[0]
    for s in sizes[1:]:
        total = total + s
    return total


def measured_dimension(dim: DataFrame, max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> tuple[DataFrame, bool]:
    """(materialised dimension, whether it may be broadcast) after measuring its size."""
    materialised = checkpointed(dim)
    stats = materialised.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(_payload_bytes(materialised)), F.lit(0)).alias("bytes"),
    ).first()
    size = stats["bytes"] + stats["rows"] * ROW_OVERHEAD_BYTES
    return materialised, size <= max_bytes


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    on: str | list[str],
    how: str = "inner",
    max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> DataFrame:
    """``fact.join(dim, on, how)`` with ``dim`` broadcast only when its measured size allows."""
    materialised, small = measured_dimension(dim, max_bytes)
    right = F.broadcast(materialised) if small else materialised
    return fact.join(right, on, how)
