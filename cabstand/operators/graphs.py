"""PageRank and shortest paths on weighted graphs with the columns ``src``, ``dst`` and ``weight``.

Both run iterative joins until convergence. Each pass is materialized, so executor loss costs at most one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, when

from cabstand.operators.joins import join_on_keys, lookup_join
from cabstand.operators.sizing import broadcast_if_small
from cabstand.scratch import materialize

_STEPS_PER_PASS = 8


def stationary_distribution(
    edges: DataFrame, nodes: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute each node's stationary probability under a random walk (PageRank) as ``score``.

    Ranks multiple graphs at once: ``nodes`` has the columns ``graph`` and ``node``, and ``edges`` has
    one row per ``graph``, ``src`` and ``dst``. With probability ``damping`` the walk follows an edge chosen in
    proportion to its weight. Otherwise, and always from a dangling node, it teleports to any node in its graph.
    Power iteration stops once the L1 change over a pass is at most ``tolerance`` for every graph.
    """
    if not 0 <= damping < 1:
        raise ValueError("the walk only settles if damping is below 1")
    transitions = materialize(_build_transitions(materialize(edges), nodes, damping))
    ranks = transitions.filter("src IS NULL").selectExpr(
        "graph", "dst AS src", "chance AS share"
    )
    max_delta = 1.0
    while max_delta > tolerance:
        prev_ranks = ranks
        for _ in range(_STEPS_PER_PASS):
            contributions = join_on_keys(
                ranks, transitions, ["graph", "src"], "inner"
            ).groupBy("graph", "dst")
            ranks = contributions.agg(expr("sum(share * chance)")).toDF(
                "graph", "src", "share"
            )
        ranks = materialize(ranks)
        node_deltas = (
            ranks.union(prev_ranks.withColumn("share", -col("share")))
            .groupBy("graph", "src")
            .sum("share")
        )
        graph_deltas = node_deltas.groupBy("graph").agg(
            F.sum(F.abs("sum(share)")).alias("change")
        )
        max_delta = graph_deltas.agg(F.max("change")).first()[0] or 0
    node_ranks = ranks.filter("src IS NOT NULL")
    totals = node_ranks.groupBy("graph").agg(F.sum("share").alias("total"))
    return lookup_join(node_ranks, totals, "graph").selectExpr(
        "graph", "src AS node", "share / total AS score"
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the minimum total ``weight`` from each ``src`` to every other reachable node ``dst``.

    Weights must be non-negative and edges must be unique. Each pass extends only the paths improved by the
    previous one. ``edges`` is read on every pass, so it should be materialized.
    """
    next_hops = broadcast_if_small(
        edges.selectExpr("src AS via", "dst", "weight AS step")
    )
    paths = materialize(
        edges.filter("src != dst").selectExpr(
            "src", "dst", "weight", "true AS improved"
        )
    )
    while not (
        frontier := paths.filter("improved").withColumnRenamed("dst", "via")
    ).isEmpty():
        extended = (
            frontier.join(next_hops, "via")
            .filter("src != dst")
            .selectExpr("src", "dst", "weight + step", "true")
        )
        candidates = (
            paths.withColumn("improved", lit(False))
            .union(extended)
            .groupBy("src", "dst")
        )
        improved = expr(
            "NOT min(weight) <=> min(IF(improved, NULL, weight)) AS improved"
        )
        paths = materialize(candidates.agg(F.min("weight").alias("weight"), improved))
    return paths.drop("improved")


def _build_transitions(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Build the transition probabilities (``chance``) from ``src`` to ``dst``, which sum to 1 for each ``src``.

    Teleports go through one virtual node per graph, with a null ID, so they need two rows per node and no global
    sums. That node has a self-loop with probability 0.5, which prevents oscillation in a graph with no edges.
    """
    out_weights = edges.groupBy("graph", "src").agg(F.sum("weight").alias("leaving"))
    out_edges = join_on_keys(edges, out_weights, ["graph", "src"], "inner")
    nodes_with_count = lookup_join(
        nodes.withColumnRenamed("node", "src"), nodes.groupBy("graph").count(), "graph"
    )
    teleport_prob = when(isnull("leaving"), 1.0).otherwise(1 - damping)
    return (
        out_edges.select(
            "graph",
            "src",
            "dst",
            (col("weight") / col("leaving") * damping).alias("chance"),
        )
        .union(
            join_on_keys(
                nodes_with_count, out_weights, ["graph", "src"], "left"
            ).select("graph", "src", lit(None), teleport_prob)
        )
        .union(nodes_with_count.selectExpr("graph", "NULL", "src", "0.5D / count"))
        .union(
            nodes.select("graph").distinct().selectExpr("graph", "NULL", "NULL", "0.5D")
        )
    )
