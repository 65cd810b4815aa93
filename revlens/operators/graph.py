"""Connected components of an undirected graph given as an edge table.

Implements the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014).  Every round is a
pair of grouped aggregations and joins over the edge list, linear in the number
of edges; no round ever emits all pairs of a node's neighbours, so a node with
millions of neighbours costs millions of edges, not their square.  The edge
table is checkpointed to the shared checkpoint folder after every round to keep
the lineage short.  The result labels every node with the smallest node of its
component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.joins import lookup_join
from revlens.sources.workspace import stored

CHECKPOINT_EVERY = 1
MAX_ROUNDS = 100


def _large_star(edges: DataFrame) -> DataFrame:
    # For every node u: m = min(u, neighbours); link every neighbour v > u to m.
    both = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    # Materialised first: Spark never splits a hot node's edges in a join with an unfinished aggregation.
    mins = stored(both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("m")))
    return (
        both.where(F.col("dst") > F.col("src"))
        .join(mins, "src")
        .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    # For every node u: m = min(u, neighbours <= u); link u and those neighbours to m.
    low = edges.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).where(F.col("src") != F.col("dst"))
    mins = stored(low.groupBy("src").agg(F.min("dst").alias("m")))
    relinked = low.join(mins, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    own = mins.select(F.col("src"), F.col("m").alias("dst"))
    return relinked.union(own).where(F.col("src") != F.col("dst")).distinct()


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """``node, component``: every node with the smallest node of its component.

    ``edges`` has columns ``src`` and ``dst`` of one orderable type.  ``nodes``
    (column ``node``) adds isolated nodes, which are their own component.

    String nodes are first replaced by 64-bit hashes, so every round shuffles
    pairs of longs instead of pairs of strings; the smallest string of each
    component is restored at the end.  If two different nodes share a hash the
    rounds run on the strings themselves.
    """
    if dict(edges.dtypes).get("src") != "string":
        return _components(edges, nodes)
    names = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node")))
    if nodes is not None:
        names = names.union(nodes.select("node"))
    coded = stored(names.distinct().select("node", F.xxhash64("node").alias("code")))
    sizes = coded.agg(F.count(F.lit(1)).alias("nodes"), F.count_distinct("code").alias("codes")).first()
    if sizes["codes"] != sizes["nodes"]:
        return _components(edges, nodes)
    code_of = coded.select(F.col("node").alias("name"), "code")
    hashed = (
        edges.join(code_of.withColumnRenamed("name", "src"), "src")
        .select(F.col("code").alias("src"), "dst")
        .join(code_of.withColumnRenamed("name", "dst"), "dst")
        .select("src", F.col("code").alias("dst"))
    )
    hashed_nodes = None if nodes is None else coded.select(F.col("code").alias("node"))
    labels = _components(hashed, hashed_nodes)
    named = labels.join(code_of, labels["node"] == code_of["code"]).select("name", "component")
    smallest = named.groupBy("component").agg(F.min("name").alias("label"))
    return lookup_join(named, smallest, "component").select(F.col("name").alias("node"), F.col("label").alias("component"))


def _components(edges: DataFrame, nodes: DataFrame | None) -> DataFrame:
    current = stored(
        edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )
    for round_no in range(1, MAX_ROUNDS + 1):
        # The small star reads its edges twice.
        nxt = _small_star(stored(_large_star(current)))
        if round_no % CHECKPOINT_EVERY == 0:
            nxt = stored(nxt)
        current = nxt
        # Converged when every component is a star around its smallest node:
        # no node is both the smaller end of one edge and the larger end of another.
        centres = current.select(F.col("dst").alias("node")).distinct()
        leaves = current.select(F.col("src").alias("node"))
        if centres.join(leaves, "node", "left_semi").limit(1).count() == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    # After convergence every component is a star around its smallest node.
    labels = current.groupBy("src").agg(F.min("dst").alias("component"))
    labels = labels.select(F.col("src").alias("node"), "component")
    roots = current.select(F.col("dst").alias("node")).distinct().select("node", F.col("node").alias("component"))
    labelled = labels.union(roots.join(labels.select("node"), "node", "left_anti"))
    if nodes is not None:
        isolated = nodes.select("node").distinct().join(labelled.select("node"), "node", "left_anti")
        labelled = labelled.union(isolated.select("node", F.col("node").alias("component")))
    return labelled
