"""Compute connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Paths
shrink by a constant factor in each iteration, and a node's neighbours are only aggregated and
joined, never collected into a list.
"""

from pyspark.sql import DataFrame

from ringledger.files import materialize
from ringledger.functions.expressions import aliased_columns
from ringledger.operators.joins import lookup


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_roots = (
        edges.groupBy("node")
        .agg(*aliased_columns(lowest="min(root)"))
        .withColumnRenamed("node", "root")
    )
    return (
        lookup(edges, min_roots, ["root"], "left")
        .selectExpr("node", "coalesce(lowest, root) AS root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    min_roots = edges.groupBy("node").agg(*aliased_columns(lowest="min(root)"))
    return lookup(edges, min_roots, ["node"]).selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node points to exactly one root and no root has an outgoing edge."""
    return (
        edges.selectExpr("stack(2, node, true, root, false) AS (vertex, points)")
        .groupBy("vertex")
        .agg(*aliased_columns(unsettled="bool_or(points) AND count(*) > 1"))
        .filter("unsettled")
        .isEmpty()
    )


def component_roots(input_edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component.

    Nodes may be of any orderable type. The roots themselves are not listed as nodes.
    """
    edges = input_edges.selectExpr(
        f"greatest({src_col}, {dst_col}) AS node",
        f"least({src_col}, {dst_col}) AS root",
    ).filter("node != root")
    edges = materialize(edges, "components")
    while True:
        edges = materialize(_small_star(_large_star(edges)), "components")
        if _has_converged(edges):
            return edges
