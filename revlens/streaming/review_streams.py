"""Streaming jobs over arriving reviews.

The stream carries review rows in arrival (``ingested_at``) order.  Every
job is started with an ``availableNow`` trigger by default -- it processes
what has landed and stops -- and can equally run continuously with a
processing-time trigger.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions.ids import strip_id
from revlens.functions.predicates import is_rating, usable_user
from revlens.functions.time import utc_date
from revlens.operators.joins import measured_dimension
from revlens.plans.combined_queries import located_at
from revlens.sources import versioned
from revlens.sources.workspace import checkpointed
from revlens.streaming.sinks import batch_committed, commit_batch, drain

TOP_K = 10


def _run(writer, available_now: bool = True):
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _clean(stream: DataFrame) -> DataFrame:
    return stream.withColumn("business_id", strip_id("business_id"))


def run_review_counts(stream: DataFrame, out_root: str, checkpoint: str, available_now: bool = True):
    """Running review rows per cleaned business id.

    A stateful streaming aggregation (state in the checkpoint) emits the ids
    whose count changed in each batch; ``foreachBatch`` merges them into the
    published table and commits it under the batch id.
    """
    counts = _clean(stream).groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))

    def publish(updated: DataFrame, batch_id: int) -> None:
        spark = updated.sparkSession
        if batch_committed(spark, out_root, batch_id):
            drain(updated)
            return
        updated = updated.persist()
        stored = versioned.read_latest(spark, out_root)
        merged = updated if stored is None else stored.join(updated, "business_id", "left_anti").unionByName(updated)
        commit_batch(spark, out_root, batch_id, {versioned.DATA: merged})
        updated.unpersist()

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _run(writer, available_now)


def run_top_rated(
    stream: DataFrame, out_root: str, checkpoint: str, k: int = TOP_K, available_now: bool = True
):
    """A published top-``k`` list by mean rating, replaced after every batch.

    The per-id means are a stateful streaming aggregation; each batch merges
    the changed means into a stored means table and publishes the top ``k``
    of all ids (NaN first, ties by id) next to it.
    """
    stars = F.col("stars").cast("double")
    means = (
        _clean(stream)
        .where(F.col("stars").isNotNull())
        .groupBy("business_id")
        .agg(F.avg(stars).alias("avg_stars"))
    )

    def publish(updated: DataFrame, batch_id: int) -> None:
        spark = updated.sparkSession
        if batch_committed(spark, out_root, batch_id):
            drain(updated)
            return
        updated = updated.persist()
        stored = versioned.read_latest(spark, out_root, "means")
        merged = updated if stored is None else stored.join(updated, "business_id", "left_anti").unionByName(updated)
        top = merged.orderBy(F.desc("avg_stars"), "business_id").limit(k)
        commit_batch(spark, out_root, batch_id, {"means": merged, "top": top})
        updated.unpersist()

    writer = means.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _run(writer, available_now)


def run_location_reviews(
    stream: DataFrame,
    businesses: DataFrame,
    out_dir: str,
    checkpoint: str,
    needle: str = "stanford",
    available_now: bool = True,
):
    """Reviews of businesses currently at ``needle``, appended to a Parquet table.

    The business table is a static lookup (latest version per id), measured
    once at start and broadcast when small; the stream-static semi-join needs
    no streaming state.  The file sink's log makes the output exactly-once
    across restarts.
    """
    located, small = measured_dimension(located_at(businesses, needle))
    if small:
        located = F.broadcast(located)
    matches = (
        _clean(stream)
        .where(usable_user("user_id"))
        .join(located, "business_id", "left_semi")
        .select("user_id", "text")
    )
    writer = matches.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", out_dir)
    return _run(writer.outputMode("append"), available_now)


FIRST_ARRIVAL_COLUMNS = ["review_id", "business_id", "stars", "ingested_at"]
FIRST_ARRIVALS = "review_id string, business_id string, stars float, ingested_at timestamp"
ALERTS = "business_id string, review_id string, ingested_at timestamp, recent_avg double"


def run_dedup_reviews(
    stream: DataFrame,
    out_root: str,
    checkpoint: str,
    available_now: bool = True,
    derive: Callable[[DataFrame], dict[str, DataFrame]] = lambda arrivals: {},
):
    """Pass each review id through once, at its first arrival; later repeats and versions are dropped.

    Seen ids live in the keyed state of a streaming aggregation (in the
    checkpoint): per id it keeps the earliest row by ``ingested_at`` and the
    first and last micro-batch times the id was seen in (``current_timestamp``
    is the batch's time in a stream).  An id is new in a batch exactly when
    both times equal that batch's time; its earliest row is then published.
    Each batch commits under its batch id, so a replayed batch publishes
    nothing twice.  Should two batches ever carry the same time, that batch
    falls back to an anti-join with the ids already published.  ``derive`` makes
    further tables from a batch's first arrivals, committed together with them.
    """
    stamped = stream.withColumn("_batch_time", F.current_timestamp())
    firsts = stamped.groupBy("review_id").agg(
        F.min_by(F.struct("business_id", "stars", "ingested_at"), "ingested_at").alias("first"),
        F.min("_batch_time").alias("first_seen"),
        F.max("_batch_time").alias("last_seen"),
    )

    def publish(updated: DataFrame, batch_id: int) -> None:
        spark = updated.sparkSession
        if batch_committed(spark, out_root, batch_id):
            drain(updated)
            return
        # Run the batch's stateful plan once: stage its output, then work from the staged copy.
        staged = f"{out_root}/_staging/batch-{batch_id:06d}-{uuid.uuid4().hex[:8]}"
        updated.write.mode("errorifexists").parquet(staged)
        updated = spark.read.parquet(staged)
        this_time = updated.agg(F.max("last_seen")).first()[0]
        previous = versioned.read_latest(spark, out_root, "batch_time")
        previous_time = previous.first()[0] if previous is not None else None
        new = new_arrivals(updated, this_time, previous_time, lambda: first_arrivals(spark, out_root))
        rows = new.select("review_id", "first.business_id", "first.stars", "first.ingested_at")
        marker_time = this_time if this_time is not None else previous_time
        marker = spark.createDataFrame([(marker_time,)], "batch_time timestamp")
        commit_batch(spark, out_root, batch_id, {versioned.DATA: rows, "batch_time": marker, **derive(rows)})

    writer = firsts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _run(writer, available_now)


def new_arrivals(updated: DataFrame, this_time, previous_time, published) -> DataFrame:
    """Ids of a batch's aggregate output that arrived for the first time in that batch.

    Normally an id is new when the first and the last batch time it was seen
    in are equal (both are this batch's time).  If this batch's time does not
    exceed the previous batch's, batch times cannot tell batches apart, and
    the ids already published (``published()``) are removed instead.
    """
    if this_time is not None and previous_time is not None and this_time <= previous_time:
        return updated.join(published().select("review_id"), "review_id", "left_anti")
    return updated.where(F.col("first_seen") == F.col("last_seen"))


def _all_batches(spark: SparkSession, out_root: str, name: str, schema: str) -> DataFrame:
    paths = [f"{path}/{name}" for _, path in versioned.committed_versions(spark, out_root)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def first_arrivals(spark: SparkSession, out_root: str) -> DataFrame:
    """Every first arrival published so far (the union of the committed batches)."""
    return _all_batches(spark, out_root, versioned.DATA, FIRST_ARRIVALS)


def rating_alerts(arrivals: DataFrame, recent: DataFrame | None, span: int, limit: float) -> tuple[DataFrame, DataFrame]:
    """(alerts, new ``recent``) after a batch of first arrivals.

    ``recent`` holds the last ``span`` ratings of every business before the
    batch.  An alert marks a rating that takes the mean of the last ``span``
    below ``limit`` when it was not below before, or was not there yet.
    """
    rated = _clean(arrivals).where(is_rating("stars")).select(*FIRST_ARRIVAL_COLUMNS, F.lit(True).alias("new"))
    if recent is not None:
        rated = rated.union(recent.select(*FIRST_ARRIVAL_COLUMNS, F.lit(False)))
    in_order = Window.partitionBy("business_id").orderBy("ingested_at", "review_id")
    last = in_order.rowsBetween(1 - span, 0)
    mean = F.when(F.count(F.lit(1)).over(last) == span, F.avg(F.col("stars").cast("double")).over(last))
    rows = rated.withColumn("recent_avg", mean)
    # The rating ``span`` places on is missing for the last ``span`` ratings.
    is_last = F.lead("review_id", span).over(in_order).isNull()
    rows = checkpointed(rows.withColumn("before", F.lag("recent_avg").over(in_order)).withColumn("is_last", is_last))
    fell = (F.col("recent_avg") < limit) & (F.col("before").isNull() | (F.col("before") >= limit))
    alerts = rows.where(F.col("new") & fell).select("business_id", "review_id", "ingested_at", "recent_avg")
    return alerts, rows.where("is_last").select(*FIRST_ARRIVAL_COLUMNS)


def run_rating_alerts(
    stream: DataFrame, out_root: str, checkpoint: str, span: int = 10, limit: float = 3.0, available_now: bool = True
):
    """Publish an alert whenever the mean of a business's last ``span`` ratings falls below ``limit``.

    Works on first arrivals in the order of ``ingested_at``.  Between batches only the last
    ratings of every business are carried along, committed together with the
    batch's alerts, so a restart neither loses nor repeats one.
    """

    def derive(arrivals: DataFrame) -> dict[str, DataFrame]:
        recent = versioned.read_latest(arrivals.sparkSession, out_root, "recent")
        alerts, recent = rating_alerts(arrivals, recent, span, limit)
        return {"alerts": alerts, "recent": recent}

    return run_dedup_reviews(stream, out_root, checkpoint, available_now, derive)


def published_alerts(spark: SparkSession, out_root: str) -> DataFrame:
    """Every alert raised so far."""
    return _all_batches(spark, out_root, "alerts", ALERTS)


def run_windowed_counts(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    lateness: str = "30 days",
    available_now: bool = True,
):
    """Daily review counts per business by event time (``created_at``).

    The watermark trails the newest ``created_at`` seen by ``lateness``; a
    review written before the watermark when it arrives is dropped, and a
    day's count is written once the watermark has passed the end of the day.
    """
    counted = (
        _clean(stream)
        .withWatermark("created_at", lateness)
        .groupBy(F.window("created_at", "1 day").alias("day"), "business_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("business_id", utc_date(F.col("day.start")).alias("day"), "n")
    )
    writer = counted.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", out_dir)
    return _run(writer.outputMode("append"), available_now)


def published(spark: SparkSession, out_root: str, name: str = versioned.DATA) -> DataFrame | None:
    """The latest published table of a ``foreachBatch`` job."""
    return versioned.read_latest(spark, out_root, name)
