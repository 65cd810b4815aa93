"""Influence of reviewers against the exact solution of its equations."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from revlens.plans.influence import influential_reviewers
from revlens.sources.tables import REVIEWS_SCHEMA, reviews

START = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def review(number, business, user, useful=0, sent=0):
    return (f"r{number}", business, user, 4.0, "ok", START, START + dt.timedelta(minutes=sent), useful, 0, 0)


def exact(rows):
    """Scores from the matrix of the equations; ``rows`` as the reviews table has them."""
    latest = {}
    for row in rows:
        if row[0] not in latest or row[6] > latest[row[0]][6]:
            latest[row[0]] = row
    weight = defaultdict(int)
    for row in latest.values():
        if row[2] not in (None, "", "NaN"):
            weight[row[2], row[1].strip()] += 1 + row[7]
    users, places = (sorted({key[i] for key in weight}) for i in (0, 1))
    table = np.zeros((len(users), len(places)))
    for (user, place), w in weight.items():
        table[users.index(user), places.index(place)] = w
    visited = (table > 0).sum(axis=1)
    step = (table / table.sum(axis=0)) @ ((table > 0).T / visited)
    scores = np.linalg.solve(np.eye(len(users)) - 0.85 * step, np.full(len(users), 0.15 / len(users)))
    return {u: (int(n), s) for u, n, s in zip(users, visited, scores)}


def check(found, expected):
    found = {r.user_id: (r.n_businesses, r.score) for r in found.collect()}
    assert {u: n for u, (n, _) in found.items()} == {u: n for u, (n, _) in expected.items()}
    assert sum(s for _, s in found.values()) == pytest.approx(1)
    for user, (_, score) in expected.items():
        assert found[user][1] == pytest.approx(score, rel=1e-3)


def test_equals_matrix_solution(spark):
    random = np.random.default_rng(5)
    rows = [review(i, f"b{b}", f"u{u}", int(n)) for i, (b, u, n) in enumerate(random.integers(0, (12, 40, 9), (150, 3)))]
    # One busy business, a chain that settles slowly, a pair of its own, and reviewers that do not count.
    rows += [review(f"x{u}", "b0 ", f"u{u}", 2) for u in range(40)]
    rows += [review(f"c{i}{j}", f"chain{i}", f"v{i + j}", 5 * j) for i in range(12) for j in (0, 1)]
    rows += [review("p1", "alone", "w1", 7), review("p2", "alone", "w2")]
    rows += [review("n1", "b1", None), review("n2", "b1", ""), review("n3", "b1", "NaN")]
    # A re-sent review with another business, and an exact copy.
    rows += [review("p2", "b3", "w2", 1, sent=5), rows[0]]
    check(influential_reviewers(spark.createDataFrame(rows, REVIEWS_SCHEMA)), exact(rows))


def test_no_reviews(spark):
    assert influential_reviewers(spark.createDataFrame([], REVIEWS_SCHEMA)).collect() == []


def test_table_with_odd_rows(spark, odd):
    table = reviews(spark, odd)
    rows = [tuple(r) for r in table.select(*[f.name for f in REVIEWS_SCHEMA]).collect()]
    check(influential_reviewers(table), exact(rows))
