"""Sessions: runs of events with no long gap between neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.time import utc_month


def sessions(events: DataFrame, key: str, at: str, gap_us: int) -> DataFrame:
    """``<key>, start, end, n`` in microseconds: a gap of more than ``gap_us`` starts a new session.

    A window over all events of one key would put a very active key in one
    task, so sessions are first cut inside each (key, UTC month) chunk, and
    only the chunk-level summaries -- at most a few hundred per key -- go
    through a window per key that joins sessions continuing across a month
    boundary.
    """
    timed = events.select(key, F.unix_micros(at).alias("t"), utc_month(at).alias("chunk"))
    in_chunk = Window.partitionBy(key, "chunk").orderBy("t")
    flagged = timed.withColumn(
        "starts", F.coalesce((F.col("t") - F.lag("t").over(in_chunk) > gap_us).cast("int"), F.lit(1))
    ).withColumn("local", F.sum("starts").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = flagged.groupBy(key, "chunk", "local").agg(
        F.min("t").alias("start"), F.max("t").alias("end"), F.count(F.lit(1)).alias("n")
    )
    per_key = Window.partitionBy(key).orderBy("start")
    stitched = pieces.withColumn(
        "starts",
        F.coalesce((F.col("start") - F.lag("end").over(per_key) > gap_us).cast("int"), F.lit(1)),
    ).withColumn("session", F.sum("starts").over(per_key.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        stitched.groupBy(key, "session")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n").cast("long").alias("n"))
        .drop("session")
    )
