"""Ordering, top-k, per-group top-n and global ranks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.joins import lookup_join
from revlens.sources.workspace import checkpointed


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """First ``k`` rows in ``order`` (all rows if fewer); ties at the cut are not extended.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: every task keeps
    its own best ``k`` and only those reach the final merge.
    """
    return df.orderBy(*order).limit(k)


def top_n_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    n: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Rows at positions 1..n of ``order`` within each group, numbered in ``rank_column``.

    The ``row_number() <= n`` filter lets Spark insert a partial window group
    limit before the shuffle, so a group with millions of rows sends at most
    ``n`` per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (
        df.withColumn(rank_column, F.row_number().over(w))
        .where(F.col(rank_column) <= n)
    )


def competition_rank(
    df: DataFrame,
    value: str,
    rank_column: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``1 + number of rows with a strictly better value`` (best = greatest, NaN first).

    Rows are first counted per distinct value, so however many are tied they
    are one row here.  A global window over the values would still pull them
    into one task; instead they are range-partitioned and that layout is
    checkpointed.  The rows per range (one small row per range) give each
    range's offset, a window partitioned by range ranks inside it, and the
    ranks are joined back by value.  ``value`` must not be null.
    """
    parts = num_partitions or _shuffle_partitions(df.sparkSession)
    desc, rng, rows = F.desc(value), "_range", "_rows"
    values = df.groupBy(value).agg(F.count(F.lit(1)).alias(rows))
    ranged = checkpointed(values.repartitionByRange(parts, desc).withColumn(rng, F.spark_partition_id()))
    sizes = sorted(tuple(r) for r in ranged.groupBy(rng).agg(F.sum(rows)).collect())
    offsets: list = []
    running = 1
    for range_id, size in sizes:
        offsets += [F.lit(range_id), F.lit(running)]
        running += size
    offset = F.create_map(*offsets)[F.col(rng)] if offsets else F.lit(1)
    better = Window.partitionBy(rng).orderBy(desc).rowsBetween(Window.unboundedPreceding, -1)
    ranks = ranked_with(ranged, offset + F.coalesce(F.sum(rows).over(better), F.lit(0)), rank_column)
    return lookup_join(df, ranks.select(value, rank_column), value).select(*df.columns, rank_column)


def row_positions(df: DataFrame, column: str = "pos") -> DataFrame:
    """Number the rows of an ordered, checkpointed result 1, 2, ... without moving them.

    Row ids count up within a partition, so only the number of rows in the
    partitions before it has to be added: one small row per partition.
    """
    row_id = F.monotonically_increasing_id()
    placed = df.withColumn("_id", row_id).withColumn("_part", F.shiftright("_id", 33))
    sizes = sorted(tuple(r) for r in placed.groupBy("_part").count().collect())
    offsets, running = [], 1
    for part, rows in sizes:
        offsets += [F.lit(part), F.lit(running)]
        running += rows
    offset = F.create_map(*offsets)[F.col("_part")] if offsets else F.lit(1)
    within = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.withColumn(column, (offset + within).cast("int")).drop("_id", "_part")


def _shuffle_partitions(spark) -> int:
    setting = spark.conf.get("spark.sql.shuffle.partitions")
    return int(setting) if setting.isdigit() else spark.sparkContext.defaultParallelism


def ranked_with(df: DataFrame, rank: Column, rank_column: str) -> DataFrame:
    """Add the rank expression as a bigint column."""
    return df.withColumn(rank_column, rank.cast("long"))
