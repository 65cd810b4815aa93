"""Jobs over the raw ``::`` dump, given as a table or as text files.

A job without its own docstring reads the dump and returns the plan of the
same name in :mod:`revlens.plans.dump_queries`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.jobs._common import out_folder, write_figures
from revlens.operators.figures import counting_rows
from revlens.plans import dump_queries as Q
from revlens.sources import dump as D
from revlens.sources import versioned
from revlens.sources.fs import exists
from revlens.sources.text import write_lines, write_tsv
from revlens.sources.workspace import checkpointed


def parse_dump_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.parse_dump_fields(D.read_dump(spark, data_dir))


def line_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classify every line and write the rejected ones, with their reason, to a quarantine table."""
    folder = out_folder(spark, "line_validation", out_dir)
    # The text of accepted lines is not kept.
    rejected_line = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    classified = checkpointed(D.classify(D.read_dump(spark, data_dir)).select("line_id", rejected_line, "type", "reason"))
    rejected = classified.where(F.col("reason").isNotNull()).select("line_id", "line", "reason")
    rejected.write.mode("errorifexists").parquet(f"{folder}/quarantine")
    return classified.select("line_id", "type", F.col("reason").isNull().alias("valid"), "reason")


def _count_job(spark: SparkSession, data_dir: str, kind: str, out_dir: str | None) -> DataFrame:
    folder = out_folder(spark, f"{kind}_count", out_dir)
    result = checkpointed(Q.kind_count(D.read_dump(spark, data_dir), kind))
    write_tsv(result, f"{folder}/counts")
    return result


def review_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Well-formed ``review`` lines, written as ``review<TAB>n`` (no line when there are none)."""
    return _count_job(spark, data_dir, "review", out_dir)


def business_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _count_job(spark, data_dir, "business", out_dir)


def user_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _count_job(spark, data_dir, "user", out_dir)


def kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.kind_counts(D.read_dump(spark, data_dir))


def kind_counts_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.kind_counts_ci(D.read_dump(spark, data_dir))


def dump_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dump_line_audit(D.read_dump(spark, data_dir))


def businesses_by_address(
    spark: SparkSession, data_dir: str, needle: str = "Palo", out_dir: str | None = None
) -> DataFrame:
    """Ids of matching business lines, written one bare id per line in address order."""
    folder = out_folder(spark, "businesses_by_address", out_dir)
    # Sorted once: the checkpoint keeps the range-ordered partitions for both the file and the result.
    result = checkpointed(Q.businesses_by_address(D.read_dump(spark, data_dir), needle))
    write_lines(result, "business_id", f"{folder}/ids")
    return result


def top_rated(spark: SparkSession, data_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """Best ``k`` means, written as ``business_id<TAB>avg_stars`` lines."""
    folder = out_folder(spark, "top_rated", out_dir)
    result = checkpointed(Q.top_rated(D.read_dump(spark, data_dir), k))
    write_tsv(result.coalesce(1), f"{folder}/top")  # at most k rows: one ordered file
    return result


def business_address_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.business_address_lookup(D.read_dump(spark, data_dir))


def top_rated_details(
    spark: SparkSession, data_dir: str, k: int = 10, out_dir: str | None = None
) -> DataFrame:
    """Means saved as an intermediate table, joined to known businesses, top ``k`` written as text.

    The intermediate is a committed version under ``<out>/means``: a rerun in
    the same folder after a stop reuses a completed one and ignores a partial
    one, so it never fails on leftovers.  Each run writes its text into its
    own ``top-<run>`` folder.
    """
    folder = out_folder(spark, "top_rated_details", out_dir)
    dump = D.read_dump(spark, data_dir)
    version, _ = versioned.write_once(spark, f"{folder}/means", {"data": Q.dump_means(dump, strip=True)})
    means = versioned.read(spark, version)
    result = checkpointed(Q.top_rated_details(means, Q.known_dump_businesses(dump), k))
    text_dir = f"{folder}/top-{uuid.uuid4().hex[:12]}"
    write_tsv(result.coalesce(1), text_dir)  # at most k rows: one ordered file
    return result


def reviews_by_location(
    spark: SparkSession,
    data_dir: str,
    needle: str = "stanford",
    out_dir: str | None = None,
    lookup_dir: str | None = None,
) -> DataFrame:
    """User ids and texts for lines at ``needle``, written as ``user_id<TAB>text`` lines.

    Addresses are looked up in the dump ``lookup_dir``, by default the same one.

    Every line read -- blank and rejected ones too -- is counted while the
    job runs and recorded as the ``lines_read`` figure.
    """
    folder = out_folder(spark, "reviews_by_location", out_dir)
    probe, observation = counting_rows(D.read_dump(spark, data_dir), "reviews_by_location", "lines_read")
    lookup_source = D.read_dump(spark, lookup_dir or data_dir)
    result = checkpointed(Q.reviews_by_location_split(probe, lookup_source, needle))
    write_tsv(result, f"{folder}/rows")
    write_figures(spark, f"{folder}/_figures", observation.get)
    return result


def ingest_dump(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate every line and load business, review and user tables plus a quarantine table.

    All four tables come out of one pass over the dump as one dataset
    partitioned by ``table``, committed once: a rerun after a completed load
    leaves it untouched, a rerun after a crash loads it afresh.  The figures
    (lines read, accepted, rejected) are recorded next to the tables.
    """
    folder = out_folder(spark, "ingest_dump", out_dir)
    dump = D.read_dump(spark, data_dir)
    rows = Q.ingest_rows(dump)
    version, _ = versioned.write_once(
        spark, f"{folder}/tables", {"data": rows}, partition_by={"data": ["table"]}
    )
    loaded = versioned.read(spark, version)
    # A stop after the commit leaves a load without figures; the rerun adds them.
    if not exists(spark, f"{version}/_figures"):
        counts = {r["table"]: r["n"] for r in loaded.groupBy("table").agg(F.count(F.lit(1)).alias("n")).collect()}
        accepted = sum(v for k, v in counts.items() if k != "quarantine")
        rejected = counts.get("quarantine", 0)
        write_figures(
            spark,
            f"{version}/_figures",
            {"lines_read": accepted + rejected, "accepted": accepted, "rejected": rejected},
        )
    return ingested_records(loaded)


def ingested_records(loaded: DataFrame) -> DataFrame:
    """The accepted records of a loaded ingest dataset, in the typed record layout."""
    return loaded.where(F.col("table") != F.lit("quarantine")).select(*Q.RECORD_COLUMNS)
