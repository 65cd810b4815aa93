"""Jobs that maintain tables by merging deliveries into them.

Each job run is one merge: the delivery is read from the data folder and
folded into the maintained table under ``out_dir``, which holds its committed
versions.  Running a job again with the same delivery leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.jobs._common import out_folder
from revlens.plans import maintenance as M
from revlens.sources import versioned
from revlens.sources.tables import businesses, reviews


def dedup_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the review rows into a clean table keyed by review_id (a newer ingested_at wins)."""
    root = out_folder(spark, "dedup_reviews", out_dir)
    M.upsert(spark, root, reviews(spark, data_dir), M.merge_review_deliveries)
    return versioned.read_latest(spark, root).select(*M.REVIEW_COLUMNS)


def upsert_current_businesses(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge business rows as updates into a current-business table keyed by cleaned id."""
    root = out_folder(spark, "upsert_current_businesses", out_dir)
    M.upsert(spark, root, businesses(spark, data_dir), M.merge_business_updates)
    return versioned.read_latest(spark, root).select("business_id", *M.BUSINESS_COLUMNS)


def incremental_business_means(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, through: str | None = None
) -> DataFrame:
    """Apply every not yet applied daily review batch up to ``through`` and return the sums."""
    root = out_folder(spark, "incremental_business_means", out_dir)
    M.apply_daily_batches(spark, root, reviews(spark, data_dir), through=through)
    return M.business_means_view(versioned.read_latest(spark, root, "state"))
