"""The seven dump jobs in one run over plain text files, each with its own output folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.numbers import render_float32
from revlens.operators.ranking import row_positions
from revlens.plans import dump_queries as Q
from revlens.sources.dump import read_text_dump
from revlens.sources.text import tab_joined
from revlens.sources.workspace import checkpointed


def run_text_jobs(
    spark: SparkSession,
    dump: str,
    reviews: str,
    businesses: str,
    users: str,
    out_dir: str,
    needle: str = "Palo",
    place: str = "stanford",
    k: int = 10,
) -> DataFrame:
    """``job, pos, line``: every line that the jobs write, in the order of each job.

    The inputs are text files or folders of them: the whole ``dump`` and its
    review, business and user lines.  Each job writes to ``<out_dir>/<job>`` and
    fails if that exists.  Means are printed as 32-bit floats.  The location job
    looks addresses up in ``businesses``; its lines have no order.  ``needle`` is
    searched for in the addresses of the dump, ``place`` in those of reviewed businesses.
    """
    whole, review_lines, business_lines = (read_text_dump(spark, path) for path in (dump, reviews, businesses))
    means = Q.dump_means(whole, strip=True)
    results = {
        "review_count": Q.kind_count(review_lines, "review"),
        "business_count": Q.kind_count(business_lines, "business"),
        "user_count": Q.kind_count(read_text_dump(spark, users), "user"),
        "businesses_by_address": Q.businesses_by_address(whole, needle),
        "top_rated": Q.top_rated(whole, k),
        "top_rated_details": Q.top_rated_details(means, Q.known_dump_businesses(whole), k),
        "reviews_by_location": Q.reviews_by_location_split(review_lines, business_lines, place),
    }
    written = []
    for job, result in results.items():
        if "avg_stars" in result.columns:
            result = result.withColumn("avg_stars", render_float32("avg_stars"))
        lines = checkpointed(tab_joined(result))
        lines.write.mode("errorifexists").text(f"{out_dir.rstrip('/')}/{job}")
        ordered = job != "reviews_by_location"
        numbered = row_positions(lines) if ordered else lines.withColumn("pos", F.lit(None).cast("int"))
        written.append(numbered.select(F.lit(job).alias("job"), "pos", F.col("value").alias("line")))
    return reduce(DataFrame.union, written)
