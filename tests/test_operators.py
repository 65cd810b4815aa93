"""Operators against brute-force answers on small built inputs (made up for the test)."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from revlens.operators.aggregates import latest_per_key
from revlens.operators.graph import connected_components
from revlens.operators.ranking import competition_rank, top_n_per_group


def brute_rank(values):
    def better(a, b):
        if math.isnan(b):
            return False
        return math.isnan(a) or a > b

    return [1 + sum(better(o, v) for o in values) for v in values]


def test_competition_rank_matches_brute_force(spark):
    rng = random.Random(7)
    values = [rng.choice([1.0, 2.5, 3.0, 4.0, 4.0, 5.0, float("nan")]) for _ in range(300)]
    df = spark.createDataFrame([(f"id{i:03d}", v) for i, v in enumerate(values)], "business_id string, v double")
    for parts in (1, 3, 8):
        got = {r["business_id"]: r["rank"] for r in competition_rank(df, "v", num_partitions=parts).collect()}
        expected = brute_rank(values)
        assert [got[f"id{i:03d}"] for i in range(len(values))] == expected
    nan_rows = competition_rank(df, "v").where(F.isnan("v")).collect()
    assert all(r["rank"] == 1 for r in nan_rows)


def test_top_n_per_group(spark):
    rows = [("a", "x1", 5.0), ("a", "x2", 4.0), ("a", "x3", 4.5), ("a", "x4", 1.0), ("b", "y1", 2.0)]
    df = spark.createDataFrame(rows, "g string, id string, v double")
    out = top_n_per_group(df, ["g"], [F.desc("v"), F.asc("id")], 2).collect()
    assert sorted((r["g"], r["rank"], r["id"]) for r in out) == [("a", 1, "x1"), ("a", 2, "x3"), ("b", 1, "y1")]


def test_latest_per_key_tiebreak(spark):
    rows = [
        ("k", "k\t", "2020-01-02", "padded"),
        ("k", "k", "2020-01-02", "plain"),
        ("k", "k", "2019-01-01", "old"),
        ("j", "j", "2018-01-01", "only"),
    ]
    df = spark.createDataFrame(rows, "key string, raw string, ts string, v string").withColumn(
        "ts", F.to_timestamp("ts")
    )
    got = {r["key"]: r["v"] for r in latest_per_key(df, "key", "ts", "raw", ["v"]).collect()}
    assert got == {"k": "plain", "j": "only"}


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    return {node: min(members) for members in groups.values() for node in members}


def test_connected_components_matches_union_find(spark):
    rng = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    # A long chain checks convergence on a large diameter.
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    expected = {k: v for k, v in union_find(edges).items() if any(k in e for e in edges if e[0] != e[1])}
    assert got == expected


def test_lookup_join_broadcasts_only_small_dimensions(spark):
    from revlens.operators.joins import lookup_join, measured_dimension

    fact = spark.createDataFrame([(i % 7, f"row{i}") for i in range(100)], "k int, v string")
    dim = spark.createDataFrame([(i, f"name{i}") for i in range(5)], "k int, name string")
    _, small = measured_dimension(dim)
    assert small
    _, too_big = measured_dimension(dim, max_bytes=10)
    assert not too_big
    joined = lookup_join(fact, dim, "k")
    assert joined.count() == sum(1 for i in range(100) if i % 7 < 5)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    shuffled = lookup_join(fact, dim, "k", max_bytes=10)
    assert shuffled.count() == joined.count()


def test_connected_components_keeps_isolated_nodes(spark):
    edges = spark.createDataFrame([("b", "a"), ("c", "b"), ("x", "y")], "src string, dst string")
    nodes = spark.createDataFrame([("lonely",), ("a",)], "node string")
    got = {r["node"]: r["component"] for r in connected_components(edges, nodes).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x", "lonely": "lonely"}


def test_the_planned_size_of_components_stays_small(spark):
    path = spark.range(60).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    found = connected_components(path)
    assert found.where("component != 0").isEmpty() and found.count() == 61
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 200
