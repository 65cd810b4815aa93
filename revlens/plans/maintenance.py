"""Maintained tables: merges that keep one row per key, and running sums.

Merges are order-independent: for every key in a delivery the winning row is
picked from the stored row and the incoming rows by a grouped aggregation, so
applying the same updates in any order or grouping, or applying one twice,
gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.ids import strip_id
from revlens.functions.predicates import rating_or_null
from revlens.functions.time import utc_date
from revlens.operators.aggregates import latest_per_key
from revlens.operators.joins import measured_dimension
from revlens.sources import versioned
from revlens.sources.workspace import checkpointed

BUSINESS_COLUMNS = ["name", "full_address", "city", "categories", "stars", "is_open", "updated_at"]
REVIEW_COLUMNS = [
    "review_id",
    "business_id",
    "user_id",
    "stars",
    "text",
    "created_at",
    "ingested_at",
    "useful",
    "funny",
    "cool",
]


def merge_by_key(stored: DataFrame | None, incoming: DataFrame, key: str, pick) -> DataFrame:
    """Stored table with the keys of ``incoming`` re-picked from stored plus incoming rows.

    Only keys present in the delivery can change.  Their ids are measured
    and, when small, broadcast: stored rows of untouched keys pass through a
    broadcast anti-join and the stored rows of touched keys are found by a
    broadcast semi-join, so the stored table is scanned and rewritten but
    never shuffled; only the delivery-sized part goes through ``pick``.
    """
    if stored is None:
        return pick(incoming)
    touched, small = measured_dimension(incoming.select(key).distinct())
    ids = F.broadcast(touched) if small else touched
    untouched = stored.join(ids, key, "left_anti")
    affected = stored.join(ids, key, "left_semi").unionByName(incoming)
    return untouched.unionByName(pick(affected))


def merge_business_updates(stored: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Current-business table after merging ``updates`` (raw business rows).

    Stored rows keep their raw id in ``raw_id`` so a later update with an equal
    ``updated_at`` can still be compared on it.  An update wins when it is
    newer, or equally new with a smaller raw id; unknown ids are inserted.
    """
    incoming = updates.select(
        strip_id("business_id").alias("business_id"),
        F.col("business_id").alias("raw_id"),
        *BUSINESS_COLUMNS,
    )
    columns = ["raw_id"] + BUSINESS_COLUMNS

    def pick(rows: DataFrame) -> DataFrame:
        latest = latest_per_key(rows, "business_id", "updated_at", "raw_id", columns)
        return latest.select("business_id", *columns)

    current = None if stored is None else stored.select(incoming.columns)
    return merge_by_key(current, incoming, "business_id", pick)


def merge_review_deliveries(stored: DataFrame | None, deliveries: DataFrame) -> DataFrame:
    """Clean review table after merging ``deliveries``: the latest ingested_at per review_id."""
    incoming = deliveries.select(*REVIEW_COLUMNS)

    def pick(rows: DataFrame) -> DataFrame:
        payload = F.struct(*[F.col(c) for c in REVIEW_COLUMNS if c != "review_id"])
        picked = rows.groupBy("review_id").agg(F.max_by(payload, "ingested_at").alias("_row"))
        return picked.select("review_id", *[F.col(f"_row.{c}").alias(c) for c in REVIEW_COLUMNS[1:]])

    current = None if stored is None else stored.select(*REVIEW_COLUMNS)
    return merge_by_key(current, incoming, "review_id", pick)


def upsert(spark: SparkSession, root: str, updates: DataFrame, merge) -> str:
    """Merge ``updates`` into the maintained table under ``root`` and commit a new version."""
    stored = versioned.read_latest(spark, root)
    return versioned.commit(spark, root, {versioned.DATA: merge(stored, updates)})


def rating_sums(reviews: DataFrame, *keys: str) -> DataFrame:
    """Per cleaned id (and ``keys``): usable ratings and their sum."""
    value = rating_or_null("stars")
    return (
        reviews.where(value.isNotNull())
        .groupBy(*keys, strip_id("business_id").alias("business_id"))
        .agg(F.count(value).alias("n_rated"), F.sum(value).alias("sum_stars"))
    )


def apply_daily_batches(
    spark: SparkSession, root: str, reviews: DataFrame, through: str | None = None
) -> tuple[str | None, bool]:
    """Bring the stored sums up to date with every daily batch (UTC date of ingested_at) up to ``through``.

    The stored version holds the ``state``, one slice of per-id sums and counts
    for each batch date, and the ``applied`` ledger of batch dates with their
    number of rows.  A date whose number of rows differs from the ledger, such
    as the day still filling up, has its slice computed afresh; all other slices
    are kept.  Nothing is counted twice and no late row of a day is missed.
    Returns the version and whether anything was applied.
    """
    latest = versioned.latest_version(spark, root)
    state = versioned.read(spark, latest, "state")
    applied = versioned.read(spark, latest, "applied")
    dated = reviews.withColumn("batch_date", utc_date("ingested_at"))
    if through is not None:
        dated = dated.where(F.col("batch_date") <= F.lit(through).cast("date"))
    counts = dated.where(F.col("batch_date").isNotNull()).groupBy("batch_date").agg(F.count(F.lit(1)).alias("n_rows"))
    changed = checkpointed(counts if applied is None else counts.join(applied, ["batch_date", "n_rows"], "left_anti"))
    if changed.isEmpty():
        return latest, False
    # One row per day.
    dates = F.broadcast(changed.select("batch_date"))
    new_state = rating_sums(dated.join(dates, "batch_date", "left_semi"), "batch_date")
    if state is not None:
        new_state = state.join(dates, "batch_date", "left_anti").select(new_state.columns).unionByName(new_state)
        changed = applied.join(dates, "batch_date", "left_anti").unionByName(changed)
    version = versioned.commit(spark, root, {"state": new_state, "applied": changed})
    return version, True


def business_means_view(state: DataFrame, through: str | None = None) -> DataFrame:
    """Per-business sums and mean over all stored batch dates, or those up to ``through``."""
    if through is not None:
        state = state.where(F.col("batch_date") <= F.lit(through).cast("date"))
    sums = state.groupBy("business_id").agg(F.sum("n_rated").alias("n_rated"), F.sum("sum_stars").alias("sum_stars"))
    return sums.select(
        "business_id",
        F.col("n_rated").cast("long").alias("n_rated"),
        F.col("sum_stars").cast("double").alias("sum_stars"),
        (F.col("sum_stars") / F.col("n_rated")).alias("avg_stars"),
    )


# DuckDB statement of the stored table after every batch has been applied.
INCREMENTAL_BUSINESS_MEANS_SQL = r"""
SELECT regexp_replace(business_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS business_id,
       count(*) AS n_rated, sum(CAST(stars AS DOUBLE)) AS sum_stars, avg(CAST(stars AS DOUBLE)) AS avg_stars
FROM reviews WHERE stars IS NOT NULL AND NOT isnan(stars) GROUP BY 1
"""
