"""Streaming jobs on small built review rows landing in two rounds, with a restart between.

Every row below is made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from revlens.plans import review_queries as R
from revlens.sources.tables import DUMP_LINES_SCHEMA, REVIEWS_SCHEMA
from revlens.streaming import dump_stream as DS
from revlens.streaming import review_streams as RS
from revlens.streaming.sources import dump_stream, review_stream

from .conftest import assert_same_rows, rows_of

T0 = dt.datetime(2020, 1, 1)


def review(rid, bid, stars, minutes, user="u1", text="fine", created_days=0):
    ingested = T0 + dt.timedelta(minutes=minutes)
    created = ingested - dt.timedelta(days=created_days, minutes=1)
    return (rid, bid, user, stars, text, created, ingested, 0, 0, 0)


ROUND_ONE = [
    review("r1", "b1", 5.0, 1),
    review("r2", "b1 ", 3.0, 2),
    review("r3", "b2", 4.0, 3),
    review("r1", "b1", 5.0, 1),
]
ROUND_TWO = [
    review("r1", "b1", 1.0, 50),
    review("r4", "b2", float("nan"), 51),
    review("r5", "b3", None, 52, user=""),
    review("r6", "b3", 2.0, 53, created_days=400),
]


@pytest.fixture()
def folders(tmp_path):
    return {"landing": str(tmp_path / "landing"), "out": str(tmp_path / "out"), "ckpt": str(tmp_path / "ckpt")}


def land(spark, rows, landing):
    spark.createDataFrame(rows, REVIEWS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_counts_and_top_survive_restart(spark, folders):
    for rows in (ROUND_ONE, ROUND_TWO):
        land(spark, rows, folders["landing"])
        RS.run_review_counts(review_stream(spark, folders["landing"]), folders["out"] + "/c", folders["ckpt"] + "/c")
        RS.run_top_rated(review_stream(spark, folders["landing"]), folders["out"] + "/t", folders["ckpt"] + "/t")
    table = spark.createDataFrame(ROUND_ONE + ROUND_TWO, REVIEWS_SCHEMA)
    counts = RS.published(spark, folders["out"] + "/c")
    assert_same_rows(rows_of(counts), rows_of(R.review_counts(table)))
    top = RS.published(spark, folders["out"] + "/t", "top")
    assert_same_rows(rows_of(top), rows_of(R.top_k_by_mean(table)), ordered=False)
    # A run with nothing new changes nothing.
    RS.run_review_counts(review_stream(spark, folders["landing"]), folders["out"] + "/c", folders["ckpt"] + "/c")
    assert_same_rows(rows_of(RS.published(spark, folders["out"] + "/c")), rows_of(R.review_counts(table)))


def test_dedup_keeps_first_arrival(spark, folders):
    for rows in (ROUND_ONE, ROUND_TWO):
        land(spark, rows, folders["landing"])
        RS.run_dedup_reviews(review_stream(spark, folders["landing"], files_per_batch=None), folders["out"], folders["ckpt"])
    got = {r["review_id"]: r for r in RS.first_arrivals(spark, folders["out"]).collect()}
    assert sorted(got) == ["r1", "r2", "r3", "r4", "r5", "r6"]
    assert got["r1"]["stars"] == 5.0
    assert got["r4"]["stars"] != got["r4"]["stars"]


def test_windowed_counts_drop_late_rows(spark, folders):
    for rows in (ROUND_ONE, ROUND_TWO):
        land(spark, rows, folders["landing"])
        RS.run_windowed_counts(review_stream(spark, folders["landing"]), folders["out"], folders["ckpt"], lateness="1 day")
    land(spark, [review("r9", "b9", 4.0, 60 * 24 * 10)], folders["landing"])
    RS.run_windowed_counts(review_stream(spark, folders["landing"]), folders["out"], folders["ckpt"], lateness="1 day")
    out = spark.read.parquet(folders["out"])
    # r6 was written 400 days before it arrived: past the watermark, so dropped.
    assert out.where(F.col("business_id") == "b3").where(F.col("day") < dt.date(2019, 6, 1)).count() == 0
    assert out.where(F.col("business_id") == "b1").first()["n"] == 4


def test_dump_ingest_stream_equals_batch(spark, folders):
    from revlens.plans import dump_queries as Q

    from .test_dump_edges import EDGE_LINES

    rows = list(enumerate(EDGE_LINES))
    half = len(rows) // 2
    for chunk in (rows[:half], rows[half:]):
        spark.createDataFrame(chunk, DUMP_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(folders["landing"])
        DS.run_dump_ingest(dump_stream(spark, folders["landing"]), folders["out"], folders["ckpt"])
    got = DS.accepted_records(spark, folders["out"])
    expected, _ = Q.ingest_records(spark.createDataFrame(rows, DUMP_LINES_SCHEMA))
    assert_same_rows(rows_of(got), rows_of(expected))
    quarantined = DS.ingested_tables(spark, folders["out"]).where("table = 'quarantine'")
    assert quarantined.count() + got.count() == len(rows)


def forget_last_commit(checkpoint: str) -> None:
    """Imitate a crash after the sink wrote a batch but before the checkpoint recorded it."""
    import os

    commits = sorted(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    last = commits[-1]
    os.remove(f"{checkpoint}/commits/{last}")
    checksum = f"{checkpoint}/commits/.{last}.crc"
    if os.path.exists(checksum):
        os.remove(checksum)


def test_replayed_batch_changes_nothing(spark, folders):
    land(spark, ROUND_ONE + ROUND_TWO, folders["landing"])
    table = spark.createDataFrame(ROUND_ONE + ROUND_TWO, REVIEWS_SCHEMA)
    counts_out, counts_ckpt = folders["out"] + "/c", folders["ckpt"] + "/c"
    dedup_out, dedup_ckpt = folders["out"] + "/d", folders["ckpt"] + "/d"
    RS.run_review_counts(review_stream(spark, folders["landing"]), counts_out, counts_ckpt)
    RS.run_dedup_reviews(review_stream(spark, folders["landing"]), dedup_out, dedup_ckpt)
    forget_last_commit(counts_ckpt)
    forget_last_commit(dedup_ckpt)
    RS.run_review_counts(review_stream(spark, folders["landing"]), counts_out, counts_ckpt)
    RS.run_dedup_reviews(review_stream(spark, folders["landing"]), dedup_out, dedup_ckpt)
    assert_same_rows(rows_of(RS.published(spark, counts_out)), rows_of(R.review_counts(table)))
    firsts = RS.first_arrivals(spark, dedup_out)
    assert firsts.count() == firsts.select("review_id").distinct().count() == 6


def test_dump_ingest_replay_writes_each_line_once(spark, folders):
    from .test_dump_edges import EDGE_LINES

    rows = list(enumerate(EDGE_LINES))
    spark.createDataFrame(rows, DUMP_LINES_SCHEMA).coalesce(1).write.parquet(folders["landing"])
    DS.run_dump_ingest(dump_stream(spark, folders["landing"]), folders["out"], folders["ckpt"])
    forget_last_commit(folders["ckpt"])
    DS.run_dump_ingest(dump_stream(spark, folders["landing"]), folders["out"], folders["ckpt"])
    loaded = DS.ingested_tables(spark, folders["out"])
    assert loaded.count() == loaded.select("line_id").distinct().count() == len(rows)


def test_new_arrivals_falls_back_when_batch_times_tie(spark):
    # Made-up aggregate output of one batch: r1 was first seen in an earlier batch with the same time.
    t = dt.datetime(2020, 1, 1)
    updated = spark.createDataFrame(
        [("r1", t, t), ("r2", t, t)], "review_id string, first_seen timestamp, last_seen timestamp"
    )
    published = spark.createDataFrame([("r1",)], "review_id string")
    normal = {r.review_id for r in RS.new_arrivals(updated, t, t - dt.timedelta(seconds=1), lambda: published).collect()}
    assert normal == {"r1", "r2"}
    tied = {r.review_id for r in RS.new_arrivals(updated, t, t, lambda: published).collect()}
    assert tied == {"r2"}
