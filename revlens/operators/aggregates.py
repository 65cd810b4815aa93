"""Keyed aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    key: str,
    newest: str,
    tiebreak: str,
    columns: list[str],
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``newest``, ties to the smallest ``tiebreak``.

    Planned as a grouped ``min_by`` over a struct, which Spark aggregates
    partially on the map side, so only one candidate row per key and input
    partition crosses the shuffle (a hot key never gathers all its rows in one
    task).  ``newest`` must be a timestamp or number and is assumed non-null.
    """
    order = F.struct(
        (-F.col(newest).cast("double")).alias("age")
        if dict(df.dtypes)[newest] not in ("timestamp", "timestamp_ntz")
        else (-F.unix_micros(F.col(newest))).alias("age"),
        F.col(tiebreak).alias("tiebreak"),
    )
    payload = F.struct(*[F.col(c).alias(c) for c in columns])
    picked = df.groupBy(key).agg(F.min_by(payload, order).alias("_row"))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in columns])
