"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows logarithmically, rather than linearly, with the length of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least

from cabstand.operators.joins import join_on_keys
from cabstand.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given a two-column edge list of any orderable type.

    Returns the columns ``node`` and ``root`` for every node that has an edge to another node.
    """
    src, dst = (edges[column] for column in edges.columns)
    links = materialize(
        _links(edges.filter(src != dst), greatest(src, dst), least(src, dst))
    )
    while not _is_star_forest(links):
        links = materialize(_small_star(materialize(_large_star(links))))
    return links.union(_links(links, col("root"), col("root")))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    min_roots = _min_roots(links).withColumnRenamed("node", "root")
    return _links(
        join_on_keys(links, min_roots, ["root"], "left"),
        col("node"),
        coalesce("least", "root"),
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of those neighbours."""
    joined = join_on_keys(links, _min_roots(links), ["node"], "inner")
    return _links(joined, expr("IF(root = least, node, root)"), col("least"))


def _min_roots(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("least"))


def _links(df: DataFrame, node: Column, root: Column) -> DataFrame:
    return df.select(node.alias("node"), root.alias("root")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every non-root node has exactly one link, pointing to a node with no outgoing links."""
    endpoints = links.selectExpr(
        "stack(2, node, true, root, false) AS (end, is_linked)"
    )
    violations = (
        endpoints.groupBy("end")
        .agg(expr("bool_or(is_linked) AND count(*) > 1 AS tangled"))
        .filter("tangled")
    )
    return violations.isEmpty()
