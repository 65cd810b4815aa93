"""Reviewer sessions across month boundaries (rows made up for the test)."""

from __future__ import annotations

import datetime as dt

from revlens.plans.combined_queries import reviewer_sessions
from revlens.sources.tables import REVIEWS_SCHEMA

UTC = dt.timezone.utc


def review(rid, user, when, version=0):
    ingested = when + dt.timedelta(hours=1 + version)
    return (rid, "b1", user, 4.0, "ok", when, ingested, 0, 0, 0)


def test_sessions_stitch_across_months(spark):
    t0 = dt.datetime(2020, 1, 20, tzinfo=UTC)
    rows = [
        review("r1", "u1", t0),
        review("r2", "u1", t0 + dt.timedelta(days=30)),  # exactly 30 days later, next month: same session
        review("r3", "u1", t0 + dt.timedelta(days=60, microseconds=1)),  # just over 30 days: new session
        review("r3", "u1", t0 + dt.timedelta(days=60, microseconds=1), version=1),  # re-sent version
        review("r4", "u2", t0),
        review("r5", "", t0),  # no usable reviewer
    ]
    df = spark.createDataFrame(rows, REVIEWS_SCHEMA)
    got = sorted((r.user_id, r.session_start, r.n_reviews) for r in reviewer_sessions(df).collect())
    assert [(u, n) for u, _, n in got] == [("u1", 2), ("u1", 1), ("u2", 1)]
