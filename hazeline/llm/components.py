"""Connected components of a graph whose nodes are 64-bit integers."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from hazeline.operators.joins import join_lookup
from hazeline.workspace import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest reachable node. Roots are omitted.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a star. The edge count
    never grows, and long paths halve with each iteration. Each node's minimum neighbour is aggregated and joined back,
    so no task has to collect the neighbours of a high-degree node.
    """
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("root"),
    )
    edges = materialize(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))).distinct())
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) as (centre, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("centre")).agg(
        F.min("root").alias("lowest")
    )
    joined = join_lookup(
        edges.withColumnRenamed("root", "centre"), min_neighbours, ["centre"]
    )
    return joined.select("node", coalesce("lowest", "centre").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_lookup(
        edges, edges.groupBy("node").agg(F.min("root").alias("lowest")), ["node"]
    )
    return joined.selectExpr("if(root = lowest, node, root) as node", "lowest as root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("lowest"))
    )
    return nodes.filter("lowest < centre and degree > 1").count() == 0


def contract_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x N edge array to the fewest edges with the same connected components. Runs within a single task."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return np.stack([nodes[non_roots], nodes[roots[non_roots]]])
